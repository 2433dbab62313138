-- The latest successful fetch of every scan result.
select result_id, subject_id, start_time, composition
from scan_results
where composition is not null
qualify row_number() over (partition by result_id order by fetched_at desc, composition desc) = 1

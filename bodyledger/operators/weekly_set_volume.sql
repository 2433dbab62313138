-- Weekly working sets and volume per muscle group against the 10-20 sets guideline.
select subject_id, cast(date_trunc('week', workout_date) as date) as week_start, region,
       muscle_group, count(*) as working_sets, sum(volume_lbs) as volume_lbs,
       10.0::double as low, 20.0::double as high,
       count(*) between 10 and 20 as in_range
from mapped_sets
where muscle_group is not null
group by subject_id, cast(date_trunc('week', workout_date) as date), region, muscle_group

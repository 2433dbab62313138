-- Numeric samples of the five daily quantity metrics, dated as written.
select subject_id, metric, local_date as day, value_num as value,
       case when metric in ('active_energy', 'basal_energy') then source_name end as source_name
from health_records_typed
where metric in ('active_energy', 'basal_energy', 'dietary_protein', 'hrv_sdnn', 'resting_heart_rate')
  and value_num is not null and local_date is not null

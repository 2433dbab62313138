-- Sleep segments with start date, minute boundaries crossed and an asleep flag.
select subject_id, local_date as sleep_date, start_ts, end_ts, value_str as sleep_state,
       cast(floor(epoch(end_ts) / 60) - floor(epoch(start_ts) / 60) as bigint) as minutes,
       cast(case when starts_with(value_str, 'HKCategoryValueSleepAnalysisAsleep') then 1 else 0 end as integer) as is_asleep
from health_records_typed
where metric = 'sleep' and start_ts is not null and end_ts is not null

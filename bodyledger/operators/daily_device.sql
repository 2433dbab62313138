-- Every device signal per subject and day.
with r as (
    select *,
           metric in ('active_energy', 'basal_energy', 'dietary_protein', 'hrv_sdnn', 'resting_heart_rate')
               and value_num is not null and local_date is not null as is_sample,
           metric = 'sleep' and start_ts is not null and end_ts is not null as is_sleep
    from health_records_typed
)
select subject_id, local_date as day,
       sum(case when is_sample and metric = 'active_energy' then value_num end) as active_kcal,
       sum(case when is_sample and metric = 'basal_energy' then value_num end) as basal_kcal,
       sum(case when is_sample and metric = 'dietary_protein' then value_num end) as ah_protein_g,
       avg(case when is_sample and metric = 'resting_heart_rate' then value_num end) as resting_hr_bpm,
       avg(case when is_sample and metric = 'hrv_sdnn' then value_num end) as hrv_sdnn_ms,
       cast(sum(case when is_sleep and starts_with(value_str, 'HKCategoryValueSleepAnalysisAsleep')
                     then floor(epoch(end_ts) / 60) - floor(epoch(start_ts) / 60) end) as bigint) as asleep_minutes,
       count(*) filter (where is_sample and metric in ('active_energy', 'basal_energy')) as n_burn,
       count(*) filter (where (is_sample and metric in ('resting_heart_rate', 'hrv_sdnn')) or is_sleep) as n_recovery
from r
where is_sample or is_sleep
group by subject_id, local_date

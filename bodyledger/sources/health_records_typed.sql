-- Ten kept record types with short metric names, parsed times and split values.
select subject_id, metric, source_name, unit, start_ts, end_ts,
       case when start_ts is not null then cast(substr(start_date, 1, 10) as date) end as local_date,
       value_num,
       case when value_num is null then value end as value_str
from (
    select subject_id, source_name, unit, start_date, value,
           case type
        when 'HKQuantityTypeIdentifierActiveEnergyBurned' then 'active_energy'
        when 'HKQuantityTypeIdentifierBasalEnergyBurned' then 'basal_energy'
        when 'HKQuantityTypeIdentifierStepCount' then 'steps'
        when 'HKQuantityTypeIdentifierHeartRate' then 'heart_rate'
        when 'HKQuantityTypeIdentifierRestingHeartRate' then 'resting_heart_rate'
        when 'HKQuantityTypeIdentifierHeartRateVariabilitySDNN' then 'hrv_sdnn'
        when 'HKQuantityTypeIdentifierVO2Max' then 'vo2max'
        when 'HKQuantityTypeIdentifierDietaryProtein' then 'dietary_protein'
        when 'HKQuantityTypeIdentifierDietaryEnergyConsumed' then 'dietary_energy'
        when 'HKCategoryTypeIdentifierSleepAnalysis' then 'sleep'
           end as metric,
           case when regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') then timezone('UTC', try_strptime(start_date, '%Y-%m-%d %H:%M:%S %z')) end as start_ts,
           case when regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') then timezone('UTC', try_strptime(end_date, '%Y-%m-%d %H:%M:%S %z')) end as end_ts,
           case when regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then cast(value as double) end as value_num
    from latest_export_records
) r
where metric is not null

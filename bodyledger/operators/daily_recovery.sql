-- Mean resting HR and HRV, and asleep minutes, per day.
with v as (
    select subject_id, day,
           avg(case when metric = 'resting_heart_rate' then value end) as resting_hr_bpm,
           avg(case when metric = 'hrv_sdnn' then value end) as hrv_sdnn_ms
    from quantity_samples where metric in ('resting_heart_rate', 'hrv_sdnn')
    group by subject_id, day
), s as (
    select subject_id, sleep_date as day,
           cast(sum(case when is_asleep = 1 then minutes end) as bigint) as asleep_minutes
    from sleep_segments group by subject_id, sleep_date
), k as (
    select subject_id, day from v union select subject_id, day from s
)
select k.subject_id, k.day, v.resting_hr_bpm, v.hrv_sdnn_ms, s.asleep_minutes,
       round(s.asleep_minutes / 60.0::double, 2) as sleep_hours
from k
left join v on k.subject_id = v.subject_id and k.day = v.day
left join s on k.subject_id = s.subject_id and k.day = s.day

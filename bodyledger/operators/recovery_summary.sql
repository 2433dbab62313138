-- Window day count and mean recovery signals (0 when no data).
select subject_id, count(*) as days,
       round(coalesce(avg(resting_hr_bpm), 0.0), 1) as mean_resting_hr,
       round(coalesce(avg(hrv_sdnn_ms), 0.0), 1) as mean_hrv_sdnn,
       round(coalesce(avg(sleep_hours), 0.0), 2) as mean_sleep_hours
from daily_fact where is_analysis_window group by subject_id

-- Pearson correlation of daily volume with each recovery signal.
select subject_id,
       case when count(*) filter (where total_volume_lbs is not null and resting_hr_bpm is not null) >= 3 and min(total_volume_lbs) filter (where total_volume_lbs is not null and resting_hr_bpm is not null) < max(total_volume_lbs) filter (where total_volume_lbs is not null and resting_hr_bpm is not null) and min(resting_hr_bpm) filter (where total_volume_lbs is not null and resting_hr_bpm is not null) < max(resting_hr_bpm) filter (where total_volume_lbs is not null and resting_hr_bpm is not null) then round(corr(resting_hr_bpm, total_volume_lbs) filter (where total_volume_lbs is not null and resting_hr_bpm is not null), 3) end as corr_volume_resting_hr,
       case when count(*) filter (where total_volume_lbs is not null and hrv_sdnn_ms is not null) >= 3 and min(total_volume_lbs) filter (where total_volume_lbs is not null and hrv_sdnn_ms is not null) < max(total_volume_lbs) filter (where total_volume_lbs is not null and hrv_sdnn_ms is not null) and min(hrv_sdnn_ms) filter (where total_volume_lbs is not null and hrv_sdnn_ms is not null) < max(hrv_sdnn_ms) filter (where total_volume_lbs is not null and hrv_sdnn_ms is not null) then round(corr(hrv_sdnn_ms, total_volume_lbs) filter (where total_volume_lbs is not null and hrv_sdnn_ms is not null), 3) end as corr_volume_hrv,
       case when count(*) filter (where total_volume_lbs is not null and sleep_hours is not null) >= 3 and min(total_volume_lbs) filter (where total_volume_lbs is not null and sleep_hours is not null) < max(total_volume_lbs) filter (where total_volume_lbs is not null and sleep_hours is not null) and min(sleep_hours) filter (where total_volume_lbs is not null and sleep_hours is not null) < max(sleep_hours) filter (where total_volume_lbs is not null and sleep_hours is not null) then round(corr(sleep_hours, total_volume_lbs) filter (where total_volume_lbs is not null and sleep_hours is not null), 3) end as corr_volume_sleep
from daily_fact where is_analysis_window group by subject_id

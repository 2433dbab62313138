-- Daily load beside recovery and protein over each window.
select subject_id, day, total_volume_lbs, resting_hr_bpm, hrv_sdnn_ms, sleep_hours, protein_g_per_kg
from daily_fact where is_analysis_window
order by subject_id, day

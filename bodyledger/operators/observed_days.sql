-- Distinct days any energy or recovery input covers.
select subject_id, day from quantity_samples
where metric in ('active_energy', 'basal_energy', 'resting_heart_rate', 'hrv_sdnn')
union
select subject_id, sleep_date from sleep_segments
union
select subject_id, log_date from food_days

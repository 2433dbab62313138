-- Daily protein over each window, days with protein only.
select subject_id, day, protein_g, protein_g_per_kg
from daily_fact where is_analysis_window and protein_g is not null
order by subject_id, day

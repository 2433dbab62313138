-- Logging coverage and mean energy balance over the window.
select subject_id, count(*) as window_days,
       count(*) filter (where total_working_sets > 0) as lift_days,
       count(intake_kcal) as intake_days,
       round(avg(tdee_kcal), 1) as mean_tdee_kcal,
       round(avg(intake_kcal), 1) as mean_intake_kcal,
       round(avg(net_balance_kcal), 1) as mean_net_kcal
from daily_fact where is_analysis_window group by subject_id

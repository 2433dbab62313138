-- Daily food-log totals.
select subject_id, log_date,
       round(coalesce(sum(cal), 0.0), 1) as food_calories,
       round(coalesce(sum(protein), 0.0), 1) as protein_g,
       count(*) as n_entries
from food_entries group by subject_id, log_date

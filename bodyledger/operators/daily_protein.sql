-- Protein per kg of the latest weight, with the device's daily protein.
with device as (
    select subject_id, day, sum(value) as ah_protein_g
    from quantity_samples where metric = 'dietary_protein' group by subject_id, day
)
select f.subject_id, f.log_date as day, f.protein_g, f.n_entries, a.weight_lbs,
       round(f.protein_g / nullif(a.weight_lbs / 2.20462, 0), 2) as protein_g_per_kg,
       d.ah_protein_g
from food_days f
left join asof_weight a on f.subject_id = a.subject_id and f.log_date = a.log_date
left join device d on f.subject_id = d.subject_id and f.log_date = d.day

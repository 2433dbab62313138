-- Device burn against food-log intake per day.
with burn as (
    select subject_id, day,
           sum(case when metric = 'active_energy' then value end) as active_kcal,
           sum(case when metric = 'basal_energy' then value end) as basal_kcal
    from quantity_samples where metric in ('active_energy', 'basal_energy')
    group by subject_id, day
), k as (
    select subject_id, day from burn union select subject_id, log_date from food_days
)
select k.subject_id, k.day, b.active_kcal, b.basal_kcal,
       coalesce(b.active_kcal, 0.0) + coalesce(b.basal_kcal, 0.0) as tdee_kcal,
       f.food_calories as intake_kcal,
       f.food_calories - (coalesce(b.active_kcal, 0.0) + coalesce(b.basal_kcal, 0.0)) as net_balance_kcal
from k
left join burn b on k.subject_id = b.subject_id and k.day = b.day
left join food_days f on k.subject_id = f.subject_id and k.day = f.log_date

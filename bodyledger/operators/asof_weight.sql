-- Latest weigh-in on or before each food day (the day's highest when several).
with dw as (
    select subject_id, log_date, max(weight_lbs) as w
    from weight_readings group by subject_id, log_date
)
select f.subject_id, f.log_date, dw.w as weight_lbs
from food_days f asof left join dw
  on f.subject_id = dw.subject_id and f.log_date >= dw.log_date

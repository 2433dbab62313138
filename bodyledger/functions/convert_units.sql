-- Unit conversions applied to every weigh-in value.
select subject_id, log_date, weight_lbs as x,
       round(coalesce(weight_lbs, 0.0) * 2.20462, 2) as kg_to_lb,
       weight_lbs / 2.20462 as lb_to_kg,
       weight_lbs / 3500.0 as kcal_to_fat_lb,
       weight_lbs / 7.4 as lean_lb_to_gallons
from weight_readings

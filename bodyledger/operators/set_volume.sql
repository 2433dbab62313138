-- Every set with workout date, volume and warm-up flag.
select subject_id, performed_at, workout_name, exercise_name, set_order, weight_lbs, reps, rpe,
       cast(performed_at as date) as workout_date,
       weight_lbs * reps as volume_lbs,
       coalesce(upper(set_order) = 'W', false) as is_warmup
from workout_sets

-- One typed row per lifting set with a valid wall-clock start time.
select subject_id, performed_at, workout_name, exercise_name, set_order, weight_lbs, reps, rpe
from (
    select subject_id,
           case when regexp_full_match(trim(performed_at), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') then try_cast(trim(performed_at) as timestamp) end as performed_at,
           trim(workout_name, '"') as workout_name,
           trim(exercise_name, '"') as exercise_name,
           set_order,
           coalesce(case when regexp_full_match(weight, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then cast(weight as double) end, 0.0) as weight_lbs,
           coalesce(case when regexp_full_match(reps, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then cast(reps as double) end, 0.0) as reps,
           case when regexp_full_match(rpe, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then cast(rpe as double) end as rpe
    from lift_sets
) s
where performed_at is not null

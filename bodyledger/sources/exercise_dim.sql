-- The exercise lookup, unchanged.
select exercise_name, region, muscle_group from exercise_map

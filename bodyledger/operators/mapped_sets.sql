-- Working sets with region and muscle group; unmapped stay NULL.
select s.subject_id, s.workout_date, s.exercise_name, s.volume_lbs, s.reps, e.region, e.muscle_group
from set_volume s left join exercise_dim e on s.exercise_name = e.exercise_name
where not s.is_warmup

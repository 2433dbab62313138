-- Logged exercise names with no region in the lookup.
select distinct s.exercise_name
from workout_sets s
where not exists (select 1 from exercise_dim e where e.exercise_name = s.exercise_name and e.region is not null)

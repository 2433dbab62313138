-- Working-set volume, sets and reps per day and region.
select subject_id, workout_date, region, sum(volume_lbs) as volume_lbs,
       count(*) as working_sets, sum(reps) as total_reps
from mapped_sets group by subject_id, workout_date, region

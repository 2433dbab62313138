-- Daily volume with one column per trainable region.
select subject_id, workout_date as day,
       sum(case when region = 'arms' then volume_lbs end) as arms_volume_lbs,
       sum(case when region = 'legs' then volume_lbs end) as legs_volume_lbs,
       sum(case when region = 'trunk' then volume_lbs end) as trunk_volume_lbs,
       sum(volume_lbs) as total_volume_lbs,
       cast(sum(working_sets) as bigint) as total_working_sets
from daily_training_volume group by subject_id, workout_date

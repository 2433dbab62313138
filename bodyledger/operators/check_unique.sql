-- Duplicated grain keys.
select 'scan_table' as table_name, concat_ws('|', coalesce(cast(subject_id as varchar), 'NULL'), coalesce(cast(scan_date as varchar), 'NULL'), coalesce(cast(region as varchar), 'NULL')) as key_text, count(*) as n from scan_table group by subject_id, scan_date, region having count(*) > 1
union all
select 'daily_energy' as table_name, concat_ws('|', coalesce(cast(subject_id as varchar), 'NULL'), coalesce(cast(day as varchar), 'NULL')) as key_text, count(*) as n from daily_energy group by subject_id, day having count(*) > 1
union all
select 'daily_protein' as table_name, concat_ws('|', coalesce(cast(subject_id as varchar), 'NULL'), coalesce(cast(day as varchar), 'NULL')) as key_text, count(*) as n from daily_protein group by subject_id, day having count(*) > 1
union all
select 'daily_recovery' as table_name, concat_ws('|', coalesce(cast(subject_id as varchar), 'NULL'), coalesce(cast(day as varchar), 'NULL')) as key_text, count(*) as n from daily_recovery group by subject_id, day having count(*) > 1
union all
select 'calendar_days' as table_name, concat_ws('|', coalesce(cast(subject_id as varchar), 'NULL'), coalesce(cast(day as varchar), 'NULL')) as key_text, count(*) as n from calendar_days group by subject_id, day having count(*) > 1
union all
select 'daily_fact' as table_name, concat_ws('|', coalesce(cast(subject_id as varchar), 'NULL'), coalesce(cast(day as varchar), 'NULL')) as key_text, count(*) as n from daily_fact group by subject_id, day having count(*) > 1
union all
select 'scan_change' as table_name, concat_ws('|', coalesce(cast(subject_id as varchar), 'NULL'), coalesce(cast(region as varchar), 'NULL')) as key_text, count(*) as n from scan_change group by subject_id, region having count(*) > 1
union all
select 'daily_training_volume' as table_name, concat_ws('|', coalesce(cast(subject_id as varchar), 'NULL'), coalesce(cast(workout_date as varchar), 'NULL'), coalesce(cast(region as varchar), 'NULL')) as key_text, count(*) as n from daily_training_volume group by subject_id, workout_date, region having count(*) > 1
union all
select 'region_dim' as table_name, concat_ws('|', coalesce(cast(region as varchar), 'NULL')) as key_text, count(*) as n from region_dim where region is not null group by region having count(*) > 1
union all
select 'exercise_dim' as table_name, concat_ws('|', coalesce(cast(exercise_name as varchar), 'NULL')) as key_text, count(*) as n from exercise_dim where exercise_name is not null group by exercise_name having count(*) > 1

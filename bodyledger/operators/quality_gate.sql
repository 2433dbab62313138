-- All 38 checks, one row each.
with r(table_name, check_name, column_name, n_failures) as (
select table_name, 'not_null', column_name, n_failures from null_counts
union all
select 'scan_table', 'unique', 'subject_id,scan_date,region', count(*) filter (where n > 1) from (select count(*) as n from scan_table group by subject_id, scan_date, region) g
union all
select 'daily_energy', 'unique', 'subject_id,day', count(*) filter (where n > 1) from (select count(*) as n from daily_energy group by subject_id, day) g
union all
select 'daily_protein', 'unique', 'subject_id,day', count(*) filter (where n > 1) from (select count(*) as n from daily_protein group by subject_id, day) g
union all
select 'daily_recovery', 'unique', 'subject_id,day', count(*) filter (where n > 1) from (select count(*) as n from daily_recovery group by subject_id, day) g
union all
select 'calendar_days', 'unique', 'subject_id,day', count(*) filter (where n > 1) from (select count(*) as n from calendar_days group by subject_id, day) g
union all
select 'daily_fact', 'unique', 'subject_id,day', count(*) filter (where n > 1) from (select count(*) as n from daily_fact group by subject_id, day) g
union all
select 'scan_change', 'unique', 'subject_id,region', count(*) filter (where n > 1) from (select count(*) as n from scan_change group by subject_id, region) g
union all
select 'daily_training_volume', 'unique', 'subject_id,workout_date,region', count(*) filter (where n > 1) from (select count(*) as n from daily_training_volume group by subject_id, workout_date, region) g
union all
select 'region_dim', 'unique', 'region', count(*) filter (where n > 1) from (select count(*) as n from region_dim where region is not null group by region) g
union all
select 'exercise_dim', 'unique', 'exercise_name', count(*) filter (where n > 1) from (select count(*) as n from exercise_dim where exercise_name is not null group by exercise_name) g
union all
select 'scan_table', 'accepted_values', 'region', count(*) filter (where region is not null and region not in ('arms', 'legs', 'trunk', 'android', 'gynoid', 'total')) from scan_table
union all
select 'daily_training_volume', 'accepted_values', 'region', count(*) filter (where region is not null and region not in ('arms', 'legs', 'trunk')) from daily_training_volume
union all
select 'region_dim', 'accepted_values', 'region', count(*) filter (where region is not null and region not in ('arms', 'legs', 'trunk')) from region_dim
union all
select 'exercise_dim', 'accepted_values', 'region', count(*) filter (where region is not null and region not in ('arms', 'legs', 'trunk')) from exercise_dim
union all
select 'bodyfat_percentile_dim', 'accepted_values', 'sex', count(*) filter (where sex is not null and sex not in ('male', 'female')) from bodyfat_percentile_dim
union all
select 'workout_sets', 'exercises_mapped', 'exercise_name', count(*) from check_exercises_mapped
)
select table_name, check_name, column_name, cast(n_failures as bigint) as n_failures, n_failures = 0 as passed from r

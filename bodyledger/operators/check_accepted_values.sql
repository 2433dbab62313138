-- Values outside their accepted sets.
select 'scan_table' as table_name, 'region' as column_name, cast(region as varchar) as value, count(*) as n_rows from scan_table where region is not null and region not in ('arms', 'legs', 'trunk', 'android', 'gynoid', 'total') group by region
union all
select 'daily_training_volume' as table_name, 'region' as column_name, cast(region as varchar) as value, count(*) as n_rows from daily_training_volume where region is not null and region not in ('arms', 'legs', 'trunk') group by region
union all
select 'region_dim' as table_name, 'region' as column_name, cast(region as varchar) as value, count(*) as n_rows from region_dim where region is not null and region not in ('arms', 'legs', 'trunk') group by region
union all
select 'exercise_dim' as table_name, 'region' as column_name, cast(region as varchar) as value, count(*) as n_rows from exercise_dim where region is not null and region not in ('arms', 'legs', 'trunk') group by region
union all
select 'bodyfat_percentile_dim' as table_name, 'sex' as column_name, cast(sex as varchar) as value, count(*) as n_rows from bodyfat_percentile_dim where sex is not null and sex not in ('male', 'female') group by sex

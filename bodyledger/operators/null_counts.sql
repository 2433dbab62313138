-- NULL counts of the 22 required columns.
select 'scan_table' as table_name, 'scan_date' as column_name, count(*) filter (where scan_date is null) as n_failures from scan_table
union all
select 'scan_table' as table_name, 'region' as column_name, count(*) filter (where region is null) as n_failures from scan_table
union all
select 'daily_energy' as table_name, 'day' as column_name, count(*) filter (where day is null) as n_failures from daily_energy
union all
select 'daily_energy' as table_name, 'tdee_kcal' as column_name, count(*) filter (where tdee_kcal is null) as n_failures from daily_energy
union all
select 'daily_protein' as table_name, 'day' as column_name, count(*) filter (where day is null) as n_failures from daily_protein
union all
select 'daily_protein' as table_name, 'protein_g' as column_name, count(*) filter (where protein_g is null) as n_failures from daily_protein
union all
select 'daily_recovery' as table_name, 'day' as column_name, count(*) filter (where day is null) as n_failures from daily_recovery
union all
select 'calendar_days' as table_name, 'day' as column_name, count(*) filter (where day is null) as n_failures from calendar_days
union all
select 'daily_fact' as table_name, 'day' as column_name, count(*) filter (where day is null) as n_failures from daily_fact
union all
select 'daily_fact' as table_name, 'is_analysis_window' as column_name, count(*) filter (where is_analysis_window is null) as n_failures from daily_fact
union all
select 'daily_fact' as table_name, 'total_working_sets' as column_name, count(*) filter (where total_working_sets is null) as n_failures from daily_fact
union all
select 'scan_change' as table_name, 'region' as column_name, count(*) filter (where region is null) as n_failures from scan_change
union all
select 'scan_change' as table_name, 'lean_delta' as column_name, count(*) filter (where lean_delta is null) as n_failures from scan_change
union all
select 'scan_change' as table_name, 'fat_delta' as column_name, count(*) filter (where fat_delta is null) as n_failures from scan_change
union all
select 'energy_reconciliation' as table_name, 'cumulative_net_kcal' as column_name, count(*) filter (where cumulative_net_kcal is null) as n_failures from energy_reconciliation
union all
select 'energy_reconciliation' as table_name, 'implied_fat_change_lbs' as column_name, count(*) filter (where implied_fat_change_lbs is null) as n_failures from energy_reconciliation
union all
select 'region_dim' as table_name, 'region' as column_name, count(*) filter (where region is null) as n_failures from region_dim
union all
select 'exercise_dim' as table_name, 'exercise_name' as column_name, count(*) filter (where exercise_name is null) as n_failures from exercise_dim
union all
select 'exercise_dim' as table_name, 'region' as column_name, count(*) filter (where region is null) as n_failures from exercise_dim
union all
select 'exercise_dim' as table_name, 'muscle_group' as column_name, count(*) filter (where muscle_group is null) as n_failures from exercise_dim
union all
select 'bodyfat_percentile_dim' as table_name, 'sex' as column_name, count(*) filter (where sex is null) as n_failures from bodyfat_percentile_dim
union all
select 'bodyfat_percentile_dim' as table_name, 'pct20_bf' as column_name, count(*) filter (where pct20_bf is null) as n_failures from bodyfat_percentile_dim

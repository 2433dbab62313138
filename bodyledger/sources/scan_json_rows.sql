-- Regional scan rows in lb from landed API results.
with limbs as (
    select c.result_id, s.subject_id, s.start_time, c.region, c.fat_pct, c.total_mass_kg,
           c.fat_mass_kg, c.lean_mass_kg, c.bone_mass_kg
    from combine_limbs c join scan_compositions s on c.result_id = s.result_id
), rows as (
    select * from limbs
    union all
    select result_id, subject_id, start_time, 'trunk' as region,
           cast(json_extract(composition, '$.regions.trunk.region_fat_pct') as double) as fat_pct,
           cast(json_extract(composition, '$.regions.trunk.total_mass_kg') as double) as total_mass_kg,
           cast(json_extract(composition, '$.regions.trunk.fat_mass_kg') as double) as fat_mass_kg,
           cast(json_extract(composition, '$.regions.trunk.lean_mass_kg') as double) as lean_mass_kg,
           cast(json_extract(composition, '$.regions.trunk.bone_mass_kg') as double) as bone_mass_kg
    from scan_compositions
    where json_extract(composition, '$.regions.trunk') is not null
    union all
    select result_id, subject_id, start_time, 'android' as region,
           cast(json_extract(composition, '$.regions.android.region_fat_pct') as double) as fat_pct,
           cast(json_extract(composition, '$.regions.android.total_mass_kg') as double) as total_mass_kg,
           cast(json_extract(composition, '$.regions.android.fat_mass_kg') as double) as fat_mass_kg,
           cast(json_extract(composition, '$.regions.android.lean_mass_kg') as double) as lean_mass_kg,
           cast(json_extract(composition, '$.regions.android.bone_mass_kg') as double) as bone_mass_kg
    from scan_compositions
    where json_extract(composition, '$.regions.android') is not null
    union all
    select result_id, subject_id, start_time, 'gynoid' as region,
           cast(json_extract(composition, '$.regions.gynoid.region_fat_pct') as double) as fat_pct,
           cast(json_extract(composition, '$.regions.gynoid.total_mass_kg') as double) as total_mass_kg,
           cast(json_extract(composition, '$.regions.gynoid.fat_mass_kg') as double) as fat_mass_kg,
           cast(json_extract(composition, '$.regions.gynoid.lean_mass_kg') as double) as lean_mass_kg,
           cast(json_extract(composition, '$.regions.gynoid.bone_mass_kg') as double) as bone_mass_kg
    from scan_compositions
    where json_extract(composition, '$.regions.gynoid') is not null
    union all
    select result_id, subject_id, start_time, 'total' as region,
           cast(json_extract(composition, '$.total.region_fat_pct') as double) as fat_pct,
           cast(json_extract(composition, '$.total.total_mass_kg') as double) as total_mass_kg,
           cast(json_extract(composition, '$.total.fat_mass_kg') as double) as fat_mass_kg,
           cast(json_extract(composition, '$.total.lean_mass_kg') as double) as lean_mass_kg,
           cast(json_extract(composition, '$.total.bone_mass_kg') as double) as bone_mass_kg
    from scan_compositions
    where len(json_keys(json_extract(composition, '$.total'))) > 0
)
select result_id as source_id, subject_id,
       cast(case when regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})') then timezone('UTC', try_cast(start_time as timestamptz)) end as date) as scan_date,
       lower(region) as region, fat_pct,
       round(coalesce(total_mass_kg, 0.0) * 2.20462, 2) as total_mass_lbs,
       round(coalesce(fat_mass_kg, 0.0) * 2.20462, 2) as fat_mass_lbs,
       round(coalesce(lean_mass_kg, 0.0) * 2.20462, 2) as lean_mass_lbs,
       round(coalesce(bone_mass_kg, 0.0) * 2.20462, 2) as bmc_lbs
from rows

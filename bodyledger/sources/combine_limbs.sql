-- Left plus right limb masses (kg) when both sides exist.
select result_id, region, fat_mass_kg, lean_mass_kg, bone_mass_kg, total_mass_kg,
       round(100.0 * fat_mass_kg / case when total_mass_kg = 0 then 1.0 else total_mass_kg end, 2) as fat_pct
from (
    select result_id, subject_id, start_time, 'arms' as region,
           coalesce(cast(json_extract(composition, '$.regions.left_arm.fat_mass_kg') as double), 0.0) + coalesce(cast(json_extract(composition, '$.regions.right_arm.fat_mass_kg') as double), 0.0) as fat_mass_kg,
           coalesce(cast(json_extract(composition, '$.regions.left_arm.lean_mass_kg') as double), 0.0) + coalesce(cast(json_extract(composition, '$.regions.right_arm.lean_mass_kg') as double), 0.0) as lean_mass_kg,
           coalesce(cast(json_extract(composition, '$.regions.left_arm.bone_mass_kg') as double), 0.0) + coalesce(cast(json_extract(composition, '$.regions.right_arm.bone_mass_kg') as double), 0.0) as bone_mass_kg,
           coalesce(cast(json_extract(composition, '$.regions.left_arm.total_mass_kg') as double), 0.0) + coalesce(cast(json_extract(composition, '$.regions.right_arm.total_mass_kg') as double), 0.0) as total_mass_kg
    from scan_compositions
    where json_extract(composition, '$.regions.left_arm') is not null
      and json_extract(composition, '$.regions.right_arm') is not null
    union all
    select result_id, subject_id, start_time, 'legs' as region,
           coalesce(cast(json_extract(composition, '$.regions.left_leg.fat_mass_kg') as double), 0.0) + coalesce(cast(json_extract(composition, '$.regions.right_leg.fat_mass_kg') as double), 0.0) as fat_mass_kg,
           coalesce(cast(json_extract(composition, '$.regions.left_leg.lean_mass_kg') as double), 0.0) + coalesce(cast(json_extract(composition, '$.regions.right_leg.lean_mass_kg') as double), 0.0) as lean_mass_kg,
           coalesce(cast(json_extract(composition, '$.regions.left_leg.bone_mass_kg') as double), 0.0) + coalesce(cast(json_extract(composition, '$.regions.right_leg.bone_mass_kg') as double), 0.0) as bone_mass_kg,
           coalesce(cast(json_extract(composition, '$.regions.left_leg.total_mass_kg') as double), 0.0) + coalesce(cast(json_extract(composition, '$.regions.right_leg.total_mass_kg') as double), 0.0) as total_mass_kg
    from scan_compositions
    where json_extract(composition, '$.regions.left_leg') is not null
      and json_extract(composition, '$.regions.right_leg') is not null
) l

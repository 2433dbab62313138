-- The daily fact table.
select c.subject_id, c.day, c.is_analysis_window,
       e.active_kcal, e.basal_kcal, e.tdee_kcal, e.intake_kcal, e.net_balance_kcal,
       p.protein_g, p.protein_g_per_kg, p.weight_lbs,
       r.resting_hr_bpm, r.hrv_sdnn_ms, r.sleep_hours,
       v.arms_volume_lbs, v.legs_volume_lbs, v.trunk_volume_lbs, v.total_volume_lbs,
       cast(coalesce(v.total_working_sets, 0) as bigint) as total_working_sets
from calendar_days c
left join daily_energy e on c.subject_id = e.subject_id and c.day = e.day
left join daily_protein p on c.subject_id = p.subject_id and c.day = p.day
left join daily_recovery r on c.subject_id = r.subject_id and c.day = r.day
left join volume_pivot v on c.subject_id = v.subject_id and c.day = v.day

-- One overview row per reconciled subject.
with t as (
    select subject_id, lean_delta, lean_is_resolvable, fat_delta from scan_change where region = 'total'
), lb as (
    select subject_id, band from bodyfat_band
    qualify row_number() over (partition by subject_id order by scan_date desc, fat_pct desc nulls last) = 1
)
select r.subject_id, t.lean_delta as lean_delta_lbs, t.lean_is_resolvable, t.fat_delta as fat_delta_lbs,
       r.implied_fat_change_lbs, r.fat_reconciliation_gap_lbs, r.mean_protein_g_per_kg,
       s.water_pct, a.in_range as protein_in_range, lb.band as latest_band
from energy_reconciliation r
left join t on r.subject_id = t.subject_id
left join lean_decomposition_summary s on r.subject_id = s.subject_id
left join protein_adherence a on r.subject_id = a.subject_id
left join lb on r.subject_id = lb.subject_id

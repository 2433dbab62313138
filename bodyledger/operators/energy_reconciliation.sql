-- Cumulative energy balance over the window against the measured fat change.
with a as (
    select subject_id,
           count(*) filter (where intake_kcal is not null) as n,
           sum(net_balance_kcal) filter (where intake_kcal is not null) as s,
           avg(protein_g_per_kg) filter (where protein_g is not null) as ppk
    from daily_fact where is_analysis_window group by subject_id
), t as (
    select subject_id, lean_delta, fat_delta from scan_change where region = 'total'
)
select t.subject_id, cast(coalesce(a.n, 0) as bigint) as days_with_intake,
       round(a.s, 0) as cumulative_net_kcal,
       round(a.s / 3500.0, 2) as implied_fat_change_lbs,
       t.fat_delta as observed_fat_delta_lbs,
       round(t.fat_delta - a.s / 3500.0, 2) as fat_reconciliation_gap_lbs,
       t.lean_delta as lean_change_unexplained_by_energy_lbs,
       round(a.ppk, 2) as mean_protein_g_per_kg
from t left join a on t.subject_id = a.subject_id

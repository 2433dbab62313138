-- Implied and observed fat change as two rows.
select subject_id, 'implied' as basis, implied_fat_change_lbs as lbs from energy_reconciliation
union all
select subject_id, 'observed', observed_fat_delta_lbs from energy_reconciliation

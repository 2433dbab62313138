-- The served lean split as muscle and water rows.
select subject_id, 'lean_change' as bar, 'muscle' as component, real_muscle_lbs as lbs
from lean_decomposition_summary
union all
select subject_id, 'lean_change', 'water', water_lbs from lean_decomposition_summary

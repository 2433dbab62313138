-- Whole-body scan history in date order.
select subject_id, scan_date, fat_pct, lean_mass_lbs, fat_mass_lbs, total_mass_lbs
from scan_table where region = 'total'
order by subject_id, scan_date

-- Both scan sources in one table with lower-case regions.
select subject_id, scan_date, lower(region) as region, fat_pct, total_mass_lbs, fat_mass_lbs,
       lean_mass_lbs, bmc_lbs
from scan_report_rows
union all
select subject_id, scan_date, lower(region), fat_pct, total_mass_lbs, fat_mass_lbs,
       lean_mass_lbs, bmc_lbs
from scan_json_rows

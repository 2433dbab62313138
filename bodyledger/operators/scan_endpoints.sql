-- First and last scan masses per region measured at both ends.
with s as (
    select *, min(scan_date) over (partition by subject_id) as t0,
              max(scan_date) over (partition by subject_id) as t1
    from scan_table
), e0 as (
    select subject_id, region, t0, t1, lean_mass_lbs, fat_mass_lbs from s where scan_date = t0
    qualify row_number() over (partition by subject_id, region
                               order by lean_mass_lbs desc nulls last, fat_mass_lbs desc nulls last) = 1
), e1 as (
    select subject_id, region, lean_mass_lbs, fat_mass_lbs from s where scan_date = t1
    qualify row_number() over (partition by subject_id, region
                               order by lean_mass_lbs desc nulls last, fat_mass_lbs desc nulls last) = 1
)
select e0.subject_id, e0.region, e0.t0, e0.t1, e0.lean_mass_lbs as lean_t0, e1.lean_mass_lbs as lean_t1,
       e0.fat_mass_lbs as fat_t0, e1.fat_mass_lbs as fat_t1
from e0 join e1 on e0.subject_id = e1.subject_id and e0.region = e1.region

-- Scan change with unrounded intermediates.
with b as (
    select e.*, lean_t1 - lean_t0 as raw_lean_delta, fat_t1 - fat_t0 as raw_fat_delta,
           p.lean_band as raw_lean_band, p.fat_band as raw_fat_band
    from scan_endpoints e join precision_band p on e.subject_id = p.subject_id and e.region = p.region
)
select subject_id, region, lean_t0, lean_t1, fat_t0, fat_t1, raw_lean_delta, raw_fat_delta,
       raw_lean_band, raw_fat_band,
       round(raw_lean_delta, 2) as lean_delta,
       round(raw_lean_band, 2) as lean_delta_band95,
       abs(raw_lean_delta) > raw_lean_band as lean_is_resolvable,
       round(raw_fat_delta, 2) as fat_delta,
       round(raw_fat_band, 2) as fat_delta_band95,
       abs(raw_fat_delta) > raw_fat_band as fat_is_resolvable,
       100.0 * raw_lean_delta / nullif(lean_t0, 0) as raw_lean_pct_change,
       round(100.0 * raw_lean_delta / nullif(lean_t0, 0), 2) as lean_pct_change,
       round(100.0 * raw_lean_band / nullif(lean_t0, 0), 2) as lean_pct_band95,
       round(100.0 * raw_fat_delta / nullif(fat_t0, 0), 2) as fat_pct_change
from b

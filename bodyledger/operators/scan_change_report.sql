-- Scan change without its percent columns.
select subject_id, region, lean_t0, lean_t1, lean_delta, lean_delta_band95, lean_is_resolvable,
       fat_t0, fat_t1, fat_delta, fat_delta_band95, fat_is_resolvable
from scan_change

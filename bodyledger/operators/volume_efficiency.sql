-- Lean gain per 1000 lb of in-window volume.
select subject_id, region, lean_delta_lbs, window_volume_lbs,
       round(1000.0 * lean_delta_lbs / nullif(raw_volume, 0), 3) as lean_lb_per_1000lb_volume
from regional_growth_full

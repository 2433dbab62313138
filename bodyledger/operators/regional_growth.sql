-- Regional lean change beside in-window volume.
select subject_id, region, lean_pct_change, lean_pct_band95, lean_delta_lbs, window_volume_lbs
from regional_growth_full

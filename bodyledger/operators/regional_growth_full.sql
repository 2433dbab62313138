-- Trainable-region lean change beside window volume, unrounded values kept.
select c.subject_id, c.region, c.lean_pct_change, c.lean_pct_band95, c.lean_delta as lean_delta_lbs,
       round(coalesce(v.volume_lbs, 0.0), 0) as window_volume_lbs,
       c.raw_lean_pct_change, c.raw_lean_delta, coalesce(v.volume_lbs, 0.0) as raw_volume
from scan_change_full c
left join window_volume v on c.subject_id = v.subject_id and c.region = v.region
where c.region in ('arms', 'legs', 'trunk')

-- Whole-body lean change split into plausible muscle and water.
with b as (
    select c.subject_id, c.lean_delta as d, c.lean_delta_band95 as b, 1.0 * w.window_days / 7.0 as cap
    from scan_change c left join analysis_windows w on c.subject_id = w.subject_id
    where c.region = 'total'
), m as (
    select *, least(d, cap) as muscle, greatest(d - least(d, cap), 0.0) as water from b
)
select subject_id, round(d, 2) as lean_delta_lbs, round(b, 2) as precision_band95_lbs,
       round(cap, 2) as max_plausible_newbie_muscle_lbs, round(muscle, 2) as attributed_real_muscle_lbs,
       round(water, 2) as attributed_water_lbs, round(water / 7.4, 2) as water_as_gallons,
       round(d / 7.4, 2) as whole_delta_as_gallons,
       round(100.0 * water / nullif(d, 0), 1) as share_explained_by_water_pct,
       abs(d) > b as clears_noise_floor
from m

-- The served lean split with the cap rounded first.
with b as (
    select c.subject_id, c.lean_delta, c.lean_delta_band95,
           least(c.lean_delta, round(1.0 * w.window_days / 7.0, 2)) as muscle
    from scan_change c left join analysis_windows w on c.subject_id = w.subject_id
    where c.region = 'total'
)
select subject_id, lean_delta, lean_delta_band95, muscle as real_muscle_lbs,
       round(lean_delta - muscle, 2) as water_lbs,
       round((lean_delta - muscle) / 7.4, 2) as water_gallons,
       round(100.0 * (lean_delta - muscle) / nullif(lean_delta, 0), 0) as water_pct
from b

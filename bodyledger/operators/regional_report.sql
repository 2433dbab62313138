-- In-window training totals beside regional lean change, trained regions only.
select v.subject_id, v.region, v.volume_lbs, v.working_sets, c.lean_delta as lean_delta_lbs,
       c.lean_delta_band95, c.lean_pct_change, c.lean_pct_band95
from (
    select t.subject_id, t.region, sum(t.volume_lbs) as volume_lbs,
           cast(sum(t.working_sets) as bigint) as working_sets
    from daily_training_volume t join analysis_windows w on t.subject_id = w.subject_id
    where t.region is not null and t.workout_date between w.window_start and w.window_end
    group by t.subject_id, t.region
) v join scan_change c on v.subject_id = c.subject_id and v.region = c.region
order by v.subject_id, c.lean_pct_change desc

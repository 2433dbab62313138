-- In-window volume per trainable region, 0 when untrained.
with r as (select * from (values ('arms'), ('legs'), ('trunk')) as t(region)),
v as (
    select t.subject_id, t.region, sum(t.volume_lbs) as volume_lbs
    from daily_training_volume t join analysis_windows w on t.subject_id = w.subject_id
    where t.workout_date between w.window_start and w.window_end
      and t.region in ('arms', 'legs', 'trunk')
    group by t.subject_id, t.region
)
select w.subject_id, r.region, coalesce(v.volume_lbs, 0.0) as volume_lbs
from analysis_windows w cross join r
left join v on w.subject_id = v.subject_id and r.region = v.region

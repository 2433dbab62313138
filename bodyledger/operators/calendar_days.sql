-- Gap-free calendar over each subject's energy days.
with span as (
    select subject_id, min(day) as d0, max(day) as d1 from daily_energy group by subject_id
), d as (
    select subject_id, cast(unnest(generate_series(d0, d1, interval 1 day)) as date) as day from span
)
select d.subject_id, d.day, cast(year(d.day) as integer) as year, cast(month(d.day) as integer) as month,
       dayname(d.day) as day_of_week,
       coalesce(d.day between w.window_start and w.window_end, false) as is_analysis_window
from d left join analysis_windows w on d.subject_id = w.subject_id

-- Device protein against the food log on window days with both.
with a as (
    select p.subject_id, count(*) as n, avg(p.protein_g) as l, avg(p.ah_protein_g) as dv
    from daily_protein p join analysis_windows w on p.subject_id = w.subject_id
    where p.day between w.window_start and w.window_end
      and p.protein_g is not null and p.ah_protein_g is not null
    group by p.subject_id
)
select w.subject_id, cast(coalesce(a.n, 0) as bigint) as n_days, round(a.l, 2) as mean_log_g,
       round(a.dv, 2) as mean_device_g, round(a.dv / nullif(a.l, 0), 2) as ratio
from analysis_windows w left join a on w.subject_id = a.subject_id

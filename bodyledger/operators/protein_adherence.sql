-- Mean protein per kg over the window against the hypertrophy range.
with a as (
    select subject_id, count(*) as n, avg(protein_g_per_kg) as m,
           count(*) filter (where protein_g_per_kg between 1.6 and 2.2) as within
    from daily_fact where is_analysis_window and protein_g is not null group by subject_id
)
select w.subject_id, round(a.m, 2) as mean_protein_g_per_kg, 1.6 as low, 2.2 as high,
       case when a.m is not null then a.m between 1.6 and 2.2 end as in_range,
       cast(coalesce(a.within, 0) as bigint) as days_within_range,
       cast(coalesce(a.n, 0) as bigint) as days_logged
from analysis_windows w left join a on w.subject_id = a.subject_id

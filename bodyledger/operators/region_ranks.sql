-- Mean-tie ranks of each subject's regions.
select subject_id, region,
       cast(case when raw_lean_pct_change is not null then rank() over (partition by subject_id order by raw_lean_pct_change) + (count(*) over (partition by subject_id, raw_lean_pct_change) - 1) / 2.0 end as double) as rank_pct,
       cast(case when raw_lean_delta is not null then rank() over (partition by subject_id order by raw_lean_delta) + (count(*) over (partition by subject_id, raw_lean_delta) - 1) / 2.0 end as double) as rank_abs,
       cast(case when raw_volume is not null then rank() over (partition by subject_id order by raw_volume) + (count(*) over (partition by subject_id, raw_volume) - 1) / 2.0 end as double) as rank_volume
from regional_growth_full

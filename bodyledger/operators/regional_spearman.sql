-- Spearman correlation of regional volume with lean change.
select subject_id,
       case when count(*) filter (where rank_volume is not null and rank_pct is not null) >= 3 and min(rank_volume) filter (where rank_volume is not null and rank_pct is not null) < max(rank_volume) filter (where rank_volume is not null and rank_pct is not null) and min(rank_pct) filter (where rank_volume is not null and rank_pct is not null) < max(rank_pct) filter (where rank_volume is not null and rank_pct is not null) then round(corr(rank_pct, rank_volume) filter (where rank_volume is not null and rank_pct is not null), 3) end as rho_pct,
       case when count(*) filter (where rank_volume is not null and rank_abs is not null) >= 3 and min(rank_volume) filter (where rank_volume is not null and rank_abs is not null) < max(rank_volume) filter (where rank_volume is not null and rank_abs is not null) and min(rank_abs) filter (where rank_volume is not null and rank_abs is not null) < max(rank_abs) filter (where rank_volume is not null and rank_abs is not null) then round(corr(rank_abs, rank_volume) filter (where rank_volume is not null and rank_abs is not null), 3) end as rho_abs
from region_ranks group by subject_id

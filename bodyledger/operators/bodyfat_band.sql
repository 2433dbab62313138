-- Population band of each whole-body scan's fat %.
select t.subject_id, t.scan_date, t.fat_pct,
       case when t.fat_pct is null or c.pct20_bf is null then null
            when t.fat_pct <= c.pct20_bf then 'below_p20'
            when t.fat_pct <= c.pct40_bf then 'p20_p40'
            when t.fat_pct <= c.pct60_bf then 'p40_p60'
            when t.fat_pct <= c.pct80_bf then 'p60_p80'
            else 'above_p80' end as band
from scan_totals t left join percentile_cuts c on t.subject_id = c.subject_id

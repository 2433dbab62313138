-- Chart cut points for each subject's sex and age band.
with p as (
    select subject_id,
           case when lower(trim(sex)) in ('male', 'm') then 'male'
                when lower(trim(sex)) in ('female', 'f') then 'female' end as sex,
           age_years
    from subjects
)
select p.subject_id, c.pct20_bf, c.pct40_bf, c.pct60_bf, c.pct80_bf
from p join bodyfat_percentile_dim c on p.sex = c.sex and p.age_years between c.age_min and c.age_max
qualify row_number() over (partition by p.subject_id order by c.age_min) = 1

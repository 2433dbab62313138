-- Weigh-ins not marked deleted, with a usable date and weight.
select subject_id, log_date, weight_lbs
from (
    select subject_id,
           case when regexp_full_match(trim(entry_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then cast(try_strptime(trim(entry_date), '%m/%d/%Y') as date) end as log_date,
           case when regexp_full_match(weight, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then cast(weight as double) end as weight_lbs
    from weigh_ins
    where deleted is null or lower(deleted) <> 'true'
) w
where log_date is not null and weight_lbs is not null

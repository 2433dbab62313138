-- Kept, dated food-log lines with typed calories and protein.
select subject_id, log_date, cal, protein
from (
    select subject_id,
           case when regexp_full_match(trim(entry_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then cast(try_strptime(trim(entry_date), '%m/%d/%Y') as date) end as log_date,
           case when regexp_full_match(calories, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then cast(calories as double) end as cal,
           case when regexp_full_match(protein_g, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then cast(protein_g as double) end as protein
    from food_log
    where deleted is null
       or regexp_full_match(trim(deleted), '[+-]?0+')
       or lower(trim(deleted)) = 'false'
) f
where log_date is not null

-- Every distinct record value split into number or text.
select value, case when regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then cast(value as double) end as value_num,
       case when case when regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') then cast(value as double) end is null then value end as value_str
from (select distinct value from health_records) v

-- Every distinct time text of the four source formats, parsed.
select 'offset' as kind, text, case when regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') then timezone('UTC', try_strptime(text, '%Y-%m-%d %H:%M:%S %z')) end as as_instant, null::timestamp as as_wall_clock,
       null::date as as_date,
       case when case when regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') then timezone('UTC', try_strptime(text, '%Y-%m-%d %H:%M:%S %z')) end is not null then cast(substr(text, 1, 10) as date) end as local_date
from (select distinct start_date as text from health_records where start_date is not null) o
union all
select 'mdy', text, null::timestamp, null::timestamp, case when regexp_full_match(trim(text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') then cast(try_strptime(trim(text), '%m/%d/%Y') as date) end, null::date
from (select distinct entry_date as text from food_log where entry_date is not null) m
union all
select 'naive', text, null::timestamp, case when regexp_full_match(trim(text), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') then try_cast(trim(text) as timestamp) end, null::date, null::date
from (select distinct performed_at as text from lift_sets where performed_at is not null) n
union all
select 'iso', text, case when regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})') then timezone('UTC', try_cast(text as timestamptz)) end, null::timestamp, null::date, cast(case when regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})') then timezone('UTC', try_cast(text as timestamptz)) end as date)
from (select distinct start_time as text from scan_results where start_time is not null) i

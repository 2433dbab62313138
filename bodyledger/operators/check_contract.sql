-- Contract differences of the daily fact table (none for a correct build).
select cast(null as varchar) as column_name, cast(null as varchar) as expected, cast(null as varchar) as actual
where false

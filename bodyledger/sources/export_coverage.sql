-- Exports per subject, the current one, and what became of its rows.
with per_export as (
    select subject_id, export_id, max(exported_at) as exported_at, count(*) as n
    from health_records group by subject_id, export_id
), newest as (
    select * from per_export
    qualify row_number() over (partition by subject_id order by exported_at desc, export_id desc) = 1
), a as (
    select subject_id, count(*) as n_exports, sum(n) as total_rows from per_export group by subject_id
), k as (
    select subject_id, count(*) as kept_rows, count(*) filter (where start_ts is null) as unparsed_start_rows
    from health_records_typed group by subject_id
)
select a.subject_id, a.n_exports, n.export_id as current_export_id,
       n.exported_at as current_exported_at, n.n as current_rows,
       cast(a.total_rows - n.n as bigint) as superseded_rows,
       coalesce(k.kept_rows, 0) as kept_rows, coalesce(k.unparsed_start_rows, 0) as unparsed_start_rows
from a join newest n on a.subject_id = n.subject_id
left join k on a.subject_id = k.subject_id

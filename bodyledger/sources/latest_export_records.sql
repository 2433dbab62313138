-- Rows of each subject's newest export: greatest exported_at, ties to the greater export_id.
with exports as (
    select subject_id, export_id, max(exported_at) as exported_at
    from health_records group by subject_id, export_id
), newest as (
    select subject_id, export_id from exports
    qualify row_number() over (partition by subject_id order by exported_at desc, export_id desc) = 1
)
select h.subject_id, h.export_id, h.exported_at, h.type, h.source_name, h.source_version,
       h.device, h.unit, h.creation_date, h.start_date, h.end_date, h.value
from health_records h
join newest n on h.subject_id = n.subject_id and h.export_id = n.export_id

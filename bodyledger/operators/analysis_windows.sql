-- Override window when both ends are set, else first to last scan date.
with span as (
    select subject_id, min(scan_date) as first_scan, max(scan_date) as last_scan
    from scan_table group by subject_id
), ov as (
    select subject_id, window_start, window_end from subjects
    where window_start is not null and window_end is not null
), w as (
    select coalesce(ov.subject_id, span.subject_id) as subject_id,
           case when ov.window_start is not null then ov.window_start else span.first_scan end as window_start,
           case when ov.window_start is not null then ov.window_end else span.last_scan end as window_end
    from ov full join span on ov.subject_id = span.subject_id
)
select subject_id, window_start, window_end,
       cast(date_diff('day', window_start, window_end) as integer) as window_days
from w

-- Scan date of each report from its first qualifying line (page, then line order).
with lines as (
    select report_id, subject_id, page_no,
           unnest(string_split(text, chr(10))) as line,
           generate_subscripts(string_split(text, chr(10)), 1) as pos
    from scan_pages
), first_line as (
    select l.report_id, l.subject_id, regexp_extract(l.line, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\s*$', 1) as date_text
    from lines l left join subjects s on l.subject_id = s.subject_id
    where (starts_with(l.line, s.report_label) or contains(l.line, 'Measured Date'))
      and regexp_matches(l.line, '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\s*$')
    qualify row_number() over (partition by l.report_id order by l.page_no, l.pos) = 1
)
select report_id, subject_id, cast(try_strptime(date_text, '%m/%d/%Y') as date) as scan_date
from first_line
where try_strptime(date_text, '%m/%d/%Y') is not null

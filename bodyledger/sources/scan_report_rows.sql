-- Regional composition lines of every dated report.
with lines as (
    select report_id,
           regexp_replace(unnest(string_split(text, chr(10))), '^\s+|\s+$', '', 'g') as line
    from scan_pages
)
select l.report_id, d.subject_id, d.scan_date,
       regexp_extract(line, '^(Arms|Legs|Trunk|Android|Gynoid|Total)\s+([0-9]+(?:\.[0-9]+)?)%\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)$', 1) as region,
       cast(regexp_extract(line, '^(Arms|Legs|Trunk|Android|Gynoid|Total)\s+([0-9]+(?:\.[0-9]+)?)%\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)$', 2) as double) as fat_pct,
       cast(regexp_extract(line, '^(Arms|Legs|Trunk|Android|Gynoid|Total)\s+([0-9]+(?:\.[0-9]+)?)%\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)$', 3) as double) as total_mass_lbs,
       cast(regexp_extract(line, '^(Arms|Legs|Trunk|Android|Gynoid|Total)\s+([0-9]+(?:\.[0-9]+)?)%\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)$', 4) as double) as fat_mass_lbs,
       cast(regexp_extract(line, '^(Arms|Legs|Trunk|Android|Gynoid|Total)\s+([0-9]+(?:\.[0-9]+)?)%\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)$', 5) as double) as lean_mass_lbs,
       cast(regexp_extract(line, '^(Arms|Legs|Trunk|Android|Gynoid|Total)\s+([0-9]+(?:\.[0-9]+)?)%\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)$', 6) as double) as bmc_lbs
from lines l join scan_report_dates d on l.report_id = d.report_id
where regexp_matches(line, '^(Arms|Legs|Trunk|Android|Gynoid|Total)\s+([0-9]+(?:\.[0-9]+)?)%\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)\s+([0-9]+(?:\.[0-9]+)?)$')

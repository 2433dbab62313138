-- Fact days inside the subject's window.
select f.subject_id, f.day
from daily_fact f join analysis_windows w on f.subject_id = w.subject_id
where f.day between w.window_start and w.window_end

-- Survey respondents with demographics and a whole-body scan.
select p.respondent_id,
       case when p.sex_code = 1 then 'male' when p.sex_code = 2 then 'female' end as sex,
       p.age_years, d.total_body_fat_pct, d.total_lean_g, d.total_fat_g
from survey_people p join survey_dxa d on p.respondent_id = d.respondent_id

-- The three trainable regions with the muscle groups that the exercise lookup trains in them.
select region, string_agg(distinct muscle_group, ', ' order by muscle_group) as description
from (values ('arms'), ('legs'), ('trunk')) as regions(region) left join exercise_map using (region)
group by region

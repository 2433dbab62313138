-- Unrounded 95% bands of each endpoint pair.
select subject_id, region,
       1.96 * sqrt(pow(0.01 * lean_t0, 2) + pow(0.01 * lean_t1, 2)) as lean_band,
       1.96 * sqrt(pow(0.015 * fat_t0, 2) + pow(0.015 * fat_t1, 2)) as fat_band
from scan_endpoints

-- The percentile chart, unchanged.
select sex, age_min, age_max, pct20_bf, pct40_bf, pct60_bf, pct80_bf, source from bodyfat_chart

"""Declared schemas of the raw tables and of the daily fact contract.

Raw tables are always read with these schemas, never inferred, so a changed
export layout fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
DATE, TS, TS_NTZ = T.DateType(), T.TimestampType(), T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW = {
    "subjects": struct(
        ("subject_id", L), ("sex", S), ("age_years", I), ("height_in", D), ("report_label", S),
        ("window_start", DATE), ("window_end", DATE), ("enrolled_at", TS)),
    "health_records": struct(
        ("subject_id", L), ("export_id", L), ("exported_at", TS), ("type", S), ("source_name", S),
        ("source_version", S), ("device", S), ("unit", S), ("creation_date", S), ("start_date", S),
        ("end_date", S), ("value", S)),
    "food_log": struct(
        ("subject_id", L), ("entry_date", S), ("meal", S), ("food_name", S), ("quantity", S),
        ("units", S), ("calories", S), ("fat_g", S), ("protein_g", S), ("carbs_g", S),
        ("deleted", S)),
    "calorie_summary": struct(
        ("subject_id", L), ("summary_date", S), ("food_cals", S), ("exercise_cals", S),
        ("budget_cals", S)),
    "weigh_ins": struct(("subject_id", L), ("entry_date", S), ("weight", S), ("deleted", S)),
    "lift_sets": struct(
        ("subject_id", L), ("performed_at", S), ("workout_name", S), ("duration", S),
        ("exercise_name", S), ("set_order", S), ("weight", S), ("reps", S), ("distance", S),
        ("seconds", S), ("notes", S), ("rpe", S)),
    "scan_pages": struct(("report_id", S), ("subject_id", L), ("page_no", I), ("text", S)),
    "scan_results": struct(
        ("result_id", S), ("subject_id", L), ("start_time", S), ("location", S),
        ("fetched_at", TS), ("composition", S)),
    "exercise_map": struct(("exercise_name", S), ("region", S), ("muscle_group", S)),
    "bodyfat_chart": struct(
        ("sex", S), ("age_min", I), ("age_max", I), ("pct20_bf", I), ("pct40_bf", I),
        ("pct60_bf", I), ("pct80_bf", I), ("source", S)),
    "survey_people": struct(
        ("respondent_id", L), ("sex_code", D), ("age_years", D), ("survey_wave", S),
        ("exam_weight", D)),
    "survey_dxa": struct(
        ("respondent_id", L), ("total_body_fat_pct", D), ("total_fat_g", D), ("total_lean_g", D),
        ("trunk_fat_g", D), ("trunk_lean_g", D)),
}

# Typed wearable records (one row per kept <Record>).
HEALTH_RECORDS_TYPED = struct(
    ("subject_id", L), ("metric", S), ("source_name", S), ("unit", S), ("start_ts", TS),
    ("end_ts", TS), ("local_date", DATE), ("value_num", D), ("value_str", S))

# The enforced column contract of the daily fact table.
DAILY_FACT = struct(
    ("subject_id", L), ("day", DATE), ("is_analysis_window", B), ("active_kcal", D),
    ("basal_kcal", D), ("tdee_kcal", D), ("intake_kcal", D), ("net_balance_kcal", D),
    ("protein_g", D), ("protein_g_per_kg", D), ("weight_lbs", D), ("resting_hr_bpm", D),
    ("hrv_sdnn_ms", D), ("sleep_hours", D), ("arms_volume_lbs", D), ("legs_volume_lbs", D),
    ("trunk_volume_lbs", D), ("total_volume_lbs", D), ("total_working_sets", L))

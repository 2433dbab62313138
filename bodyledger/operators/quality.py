"""Data-quality checks. Each check returns its violations as a DataFrame; empty passes.

Checks over one table share a single aggregation pass; the gate unions every
check into one report of exactly one row per check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bodyledger.schemas import DAILY_FACT


@dataclass(frozen=True)
class Checks:
    """Which columns each warehouse table must fill, its grain, and its accepted values."""

    not_null: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("scan_table", ("scan_date", "region")),
        ("daily_energy", ("day", "tdee_kcal")),
        ("daily_protein", ("day", "protein_g")),
        ("daily_recovery", ("day",)),
        ("calendar_days", ("day",)),
        ("daily_fact", ("day", "is_analysis_window", "total_working_sets")),
        ("scan_change", ("region", "lean_delta", "fat_delta")),
        ("energy_reconciliation", ("cumulative_net_kcal", "implied_fat_change_lbs")),
        ("region_dim", ("region",)),
        ("exercise_dim", ("exercise_name", "region", "muscle_group")),
        ("bodyfat_percentile_dim", ("sex", "pct20_bf")),
    )
    unique: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("scan_table", ("subject_id", "scan_date", "region")),
        ("daily_energy", ("subject_id", "day")),
        ("daily_protein", ("subject_id", "day")),
        ("daily_recovery", ("subject_id", "day")),
        ("calendar_days", ("subject_id", "day")),
        ("daily_fact", ("subject_id", "day")),
        ("scan_change", ("subject_id", "region")),
        ("daily_training_volume", ("subject_id", "workout_date", "region")),
        ("region_dim", ("region",)),
        ("exercise_dim", ("exercise_name",)),
    )
    accepted: tuple[tuple[str, str, tuple[str, ...]], ...] = (
        ("scan_table", "region", ("arms", "legs", "trunk", "android", "gynoid", "total")),
        ("daily_training_volume", "region", ("arms", "legs", "trunk")),
        ("region_dim", "region", ("arms", "legs", "trunk")),
        ("exercise_dim", "region", ("arms", "legs", "trunk")),
        ("bodyfat_percentile_dim", "sex", ("male", "female")),
    )


CHECKS = Checks()


def null_counts(tables: dict[str, DataFrame], checks: Checks = CHECKS) -> DataFrame:
    """(table_name, column_name, n_failures) for every required column, failures or not."""
    parts = []
    for table, cols in checks.not_null:
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_failures")) for c in cols]))
        parts.append(counts.select(F.lit(table).alias("table_name"), stack.alias("r"))
                     .select("table_name", "r.column_name", "r.n_failures"))
    return _union(parts)


def check_not_null(tables: dict[str, DataFrame], checks: Checks = CHECKS) -> DataFrame:
    return null_counts(tables, checks).filter(F.col("n_failures") > 0)


def _key_text(cols: tuple[str, ...]) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def check_unique(tables: dict[str, DataFrame], checks: Checks = CHECKS) -> DataFrame:
    """Key values occurring more than once; single-column keys skip NULL."""
    parts = []
    for table, cols in checks.unique:
        df = tables[table]
        if len(cols) == 1:
            df = df.filter(F.col(cols[0]).isNotNull())
        dup = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        parts.append(dup.select(F.lit(table).alias("table_name"), _key_text(cols).alias("key_text"),
                                "n"))
    return _union(parts)


def check_accepted_values(tables: dict[str, DataFrame], checks: Checks = CHECKS) -> DataFrame:
    """Non-NULL values outside their accepted set, exact comparison, with row counts."""
    parts = []
    for table, col, values in checks.accepted:
        bad = tables[table].filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        parts.append(bad.groupBy(F.col(col).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             "value", "n_rows"))
    return _union(parts)


def check_exercises_mapped(sets: DataFrame, exercise_dim: DataFrame) -> DataFrame:
    """Distinct logged exercise names (warm-ups included) with no region; NULL once."""
    mapped = exercise_dim.filter(F.col("region").isNotNull()).select("exercise_name")
    return sets.select("exercise_name").join(mapped, "exercise_name", "left_anti").distinct()


def contract_mismatches(schema: T.StructType, contract: T.StructType = DAILY_FACT) -> list[tuple]:
    """(column, expected type, actual type) for every difference, names compared exactly."""
    expected = {f.name: f.dataType.simpleString() for f in contract.fields}
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = []
    for name in sorted(set(expected) | set(actual)):
        e, a = expected.get(name), actual.get(name)
        if e != a:
            rows.append((name, e, a))
    return rows


def check_contract(spark: SparkSession, df: DataFrame, contract: T.StructType = DAILY_FACT) -> DataFrame:
    """Differences between a table's columns and its declared contract (schema metadata only)."""
    return spark.createDataFrame(contract_mismatches(df.schema, contract),
                                 "column_name string, expected string, actual string")


class ContractViolation(ValueError):
    pass


def enforce_contract(df: DataFrame, contract: T.StructType = DAILY_FACT) -> DataFrame:
    """The table itself if it matches its contract exactly; raises otherwise."""
    bad = contract_mismatches(df.schema, contract)
    if bad:
        raise ContractViolation(f"columns differ from the contract: {bad}")
    return df


def _table_report(table: str, df: DataFrame, checks: Checks) -> DataFrame | None:
    """All gate checks of one table from a single pass over it.

    The table is grouped once by its grain key with every NULL and accepted-value
    count as partial aggregates; a second, tiny aggregation turns the groups into
    the duplicate-key count. Tables without a grain key are aggregated directly.
    """
    nn = next((cols for t, cols in checks.not_null if t == table), ())
    key = next((cols for t, cols in checks.unique if t == table), ())
    acc = [(c, v) for t, c, v in checks.accepted if t == table]
    if not (nn or key or acc):
        return None
    measures = {f"nn_{c}": F.count_if(F.col(c).isNull()) for c in nn}
    measures.update({f"av_{c}": F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(v)))
                     for c, v in acc})
    rows = []
    if key:
        grouped = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                       *[m.alias(k) for k, m in measures.items()])
        skip_null_key = F.col(key[0]).isNotNull() if len(key) == 1 else F.lit(True)
        totals = grouped.agg(
            F.count_if((F.col("_n") > 1) & skip_null_key).alias("uq"),
            *[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in measures])
        rows.append(("unique", ",".join(key), F.col("uq")))
    else:
        totals = df.agg(*[m.alias(k) for k, m in measures.items()])
    rows += [("not_null", c, F.col(f"nn_{c}")) for c in nn]
    rows += [("accepted_values", c, F.col(f"av_{c}")) for c, _ in acc]
    stack = F.explode(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(col).alias("column_name"),
                 value.cast("bigint").alias("n_failures")) for check, col, value in rows]))
    return totals.select(F.lit(table).alias("table_name"), stack.alias("r")).select(
        "table_name", "r.*")


def quality_gate(tables: dict[str, DataFrame], sets: DataFrame,
                 checks: Checks = CHECKS) -> DataFrame:
    """Every check as one row: (table_name, check_name, column_name, n_failures, passed).

    Each table is read by exactly one aggregation, whatever the number of its checks.
    """
    names = []
    for group in (checks.not_null, checks.unique, checks.accepted):
        for item in group:
            if item[0] not in names:
                names.append(item[0])
    parts = [r for r in (_table_report(t, tables[t], checks) for t in names) if r is not None]
    em = check_exercises_mapped(sets, tables["exercise_dim"]).agg(
        F.count(F.lit(1)).alias("n_failures")).select(
        F.lit("workout_sets").alias("table_name"), F.lit("exercises_mapped").alias("check_name"),
        F.lit("exercise_name").alias("column_name"), "n_failures")
    report = _union([*parts, em])
    return report.select("table_name", "check_name", "column_name",
                         F.col("n_failures").cast("bigint").alias("n_failures"),
                         (F.col("n_failures") == 0).alias("passed"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

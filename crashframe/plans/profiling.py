"""Data-quality profiling of flat tables.

Each profile works on any flat DataFrame and reads its table once however
wide it is: column-wise counts are computed as one aggregate row and only
then turned into one row per column, and value-level profiles unpivot the
columns to ``(column_name, value)`` pairs and let partial aggregation
de-duplicate them on each task before the shuffle.

Report builders for the six crash tables sit at the end of the module.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from crashframe.functions.expressions import is_null_or_empty, whole_number_text
from crashframe.operators.relational import key_fanout, null_safe_join, repeated_keys, shuffled
from crashframe.schema import GRAINS, type_name


def _tag(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(F.lit(table_name).alias("table_name"), *df.columns)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _columns_to_rows(one_row: DataFrame, names: Sequence[str], value_name: str) -> DataFrame:
    """Turns a one-row frame with one column per name into (column_name, value) rows."""
    return one_row.unpivot([], list(names), "column_name", value_name)


def distinct_with_multiplicity(df: DataFrame, count_name: str = "_rows") -> DataFrame:
    """Distinct whole rows (NULL equal to NULL) with how often each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


# --- single-table profiles ----------------------------------------------------


def duplicate_audit(df: DataFrame) -> DataFrame:
    """One row: total_rows, distinct_rows, duplicate_rows (exact whole-row repeats)."""
    d = distinct_with_multiplicity(df)
    return d.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NULL count of every column: one row per column, zero counts included."""
    cols = list(cols or df.columns)
    one_row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return _columns_to_rows(one_row, cols, "null_count")


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Columns holding NULLs with their NULL counts (repeats included)."""
    return null_counts(df, cols).where(F.col("null_count") > 0)


def missing_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column, the number of distinct rows whose value is NULL or ''.

    A single space is not empty, and integer columns are never empty.
    """
    cols = list(cols or df.columns)
    one_row = df.distinct().agg(*[F.count_if(is_null_or_empty(c)).alias(c) for c in cols])
    return _columns_to_rows(one_row, cols, "missing_rows")


def _as_text_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return text.unpivot([], list(cols), "column_name", "column_value")


def value_domains(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values (as text, NULL included) of each column: column_name, column_value."""
    return _as_text_pairs(df, cols).distinct()


def column_cardinality(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct values per column with NULL counted as one value.

    ``count_distinct`` would skip NULL; grouping on the value keeps it.
    """
    cols = list(cols or df.columns)
    return (
        value_domains(df, cols)
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("cardinality"))
    )


def type_audit(df: DataFrame) -> DataFrame:
    """Stored type of each column and how many values look like whole numbers."""
    cols = df.columns
    parts = []
    for c in cols:
        # Every value of an integer column is a whole number; only text
        # columns need the pattern test.
        integral = isinstance(df.schema[c].dataType, IntegralType)
        whole = F.count(F.col(c)) if integral else F.count_if(whole_number_text(c))
        parts.append(whole.alias(f"{c}__int"))
        parts.append(F.count(F.col(c)).alias(f"{c}__all"))
    one_row = df.agg(*parts)
    packed = one_row.select(
        *[
            F.struct(
                F.lit(type_name(df.schema[c].dataType)).alias("data_type"),
                F.col(f"{c}__int").alias("integer_values"),
                (F.col(f"{c}__all") - F.col(f"{c}__int")).alias("other_values"),
            ).alias(c)
            for c in cols
        ]
    )
    return _columns_to_rows(packed, cols, "audit").select("column_name", "audit.*")


def grain_violations(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Grain keys found on more than one distinct row, with that number of rows."""
    return repeated_keys(df.distinct(), grain, 1)


def table_quality(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """One row: total_rows, duplicate_rows, grain_violations, null_columns.

    One shuffle de-duplicates whole rows (keeping multiplicities and NULL
    flags), a second groups the distinct rows by grain when the grain is
    narrower than the row; everything else is folded into those aggregates.
    """
    cols = df.columns
    flags = {c: f"_null_{i}" for i, c in enumerate(cols)}
    d = distinct_with_multiplicity(df).select(
        "_rows", *[F.col(c).isNull().alias(flags[c]) for c in cols], *cols
    )
    if list(grain) != list(cols):
        d = d.groupBy(*grain).agg(
            F.sum("_rows").alias("_rows"),
            F.count(F.lit(1)).alias("_distinct"),
            *[F.max(flags[c]).alias(flags[c]) for c in cols],
        )
    else:
        d = d.withColumn("_distinct", F.lit(1).cast("bigint"))
    summary = d.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("_distinct_rows"),
        F.count_if(F.col("_distinct") > 1).alias("grain_violations"),
        *[F.coalesce(F.max(flags[c]), F.lit(False)).alias(flags[c]) for c in cols],
    )
    return summary.select(
        "total_rows",
        (F.col("total_rows") - F.col("_distinct_rows")).alias("duplicate_rows"),
        "grain_violations",
        F.array_compact(F.array(*[F.when(F.col(flags[c]), F.lit(c)) for c in cols])).alias(
            "null_columns"
        ),
    )


def charge_repeat_rows(charges: DataFrame, more_than: int = 2) -> DataFrame:
    """Distinct charges rows whose (person, charge) key has more than ``more_than`` rows.

    Suspect keys come from an aggregate with map-side combining; the
    distinct rows are then semi-joined to them with NULL-safe key equality
    (a NULL charge is a key of its own).  A key holding a large share of the
    rows is split across tasks by adaptive skew-join handling rather than
    gathered into one window partition.
    """
    key = ["crash_id", "unit_nbr", "prsn_nbr", "charge"]
    suspects = repeated_keys(charges, key, more_than).select(*key)
    return drill_down(charges, suspects, key, distinct=True)


def drill_down(
    df: DataFrame, suspect_keys: DataFrame, keys: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Full rows of ``df`` behind a table of suspect keys (NULL keys match NULL).

    ``suspect_keys`` is typically the output of a repeated-key or fan-out
    profile; ``distinct`` collapses exact repeats of the rows.
    """
    rows = df.distinct() if distinct else df
    return null_safe_join(rows, suspect_keys.select(*keys), keys, "left_semi")


# --- reports over the six crash tables --------------------------------------


def duplicate_audit_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: table_name, total_rows, distinct_rows, duplicate_rows."""
    return _union([_tag(duplicate_audit(df), name) for name, df in tables.items()])


def null_profile_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column holding NULLs: table_name, column_name, null_count."""
    return _union([_tag(null_profile(df), name) for name, df in tables.items()])


def column_cardinality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: table_name, column_name, cardinality (NULL counts as one)."""
    return _union([_tag(column_cardinality(df), name) for name, df in tables.items()])


def type_audit_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: table_name, column_name, data_type, integer_values, other_values."""
    return _union([_tag(type_audit(df), name) for name, df in tables.items()])


def label_columns(df: DataFrame) -> list[str]:
    """Label and flag columns: names ending in '_id' or '_fl', except crash_id."""
    return [c for c in df.columns if (c.endswith("_id") or c.endswith("_fl")) and c != "crash_id"]


def value_domains_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct values of each label and flag column: table_name, column_name, column_value."""
    return _union(
        [_tag(value_domains(df, label_columns(df)), name) for name, df in tables.items()]
    )


def quality_report(
    tables: Mapping[str, DataFrame], grains: Mapping[str, Sequence[str]] = GRAINS
) -> DataFrame:
    """One row per table: duplicates, grain violations and columns holding NULLs."""
    return _union([_tag(table_quality(df, grains[name]), name) for name, df in tables.items()])


def charge_repeats(charges: DataFrame) -> DataFrame:
    """Charges filed more than twice for one person and exact charge text."""
    return repeated_keys(charges, ["crash_id", "unit_nbr", "prsn_nbr", "charge"], 2)


def damage_repeats(damages: DataFrame) -> DataFrame:
    """Crashes with more than three property-damage rows."""
    return repeated_keys(damages, ["crash_id"], 3)


def endorsement_repeats(endorsements: DataFrame) -> DataFrame:
    """Units with more than three licence-endorsement rows."""
    return repeated_keys(endorsements, ["crash_id", "unit_nbr"], 3)


def charged_units_per_crash(charges: DataFrame) -> DataFrame:
    """Crashes whose charges name more than two distinct units."""
    return key_fanout(charges, ["crash_id"], "unit_nbr", 2)


def charged_persons_per_crash(charges: DataFrame) -> DataFrame:
    """Crashes whose charges name more than two distinct person numbers."""
    return key_fanout(charges, ["crash_id"], "prsn_nbr", 2)


def charges_per_person(charges: DataFrame) -> DataFrame:
    """Persons charged with more than one distinct (exact) charge text."""
    return key_fanout(charges, ["crash_id", "unit_nbr", "prsn_nbr"], "charge", 1)


def restrictions_per_unit(restrictions: DataFrame) -> DataFrame:
    """Units whose driver has more than one distinct licence restriction."""
    return key_fanout(restrictions, ["crash_id", "unit_nbr"], "drvr_lic_restric_id", 1)


def persons_per_unit(persons: DataFrame) -> DataFrame:
    """Units holding more than one person number in the primary-person table."""
    return key_fanout(persons, ["crash_id", "unit_nbr"], "prsn_nbr", 1)


def unit_grain_check(units: DataFrame) -> DataFrame:
    """Unit keys found on more than one distinct units row."""
    return grain_violations(units, ["crash_id", "unit_nbr"])


def unit_grain_ignoring_damage_areas(units: DataFrame) -> DataFrame:
    """Unit keys still repeated once the two damage-area columns are dropped."""
    return grain_violations(
        units.drop("veh_dmag_area_1_id", "veh_dmag_area_2_id"), ["crash_id", "unit_nbr"]
    )



# --- referential integrity ------------------------------------------------------

#: Each child table, its parent table and the key that links them.
PARENTS: dict[str, tuple[str, tuple[str, ...]]] = {
    "persons": ("units", ("crash_id", "unit_nbr")),
    "charges": ("persons", ("crash_id", "unit_nbr", "prsn_nbr")),
    "endorsements": ("units", ("crash_id", "unit_nbr")),
    "restrictions": ("units", ("crash_id", "unit_nbr")),
    "damages": ("units", ("crash_id",)),
}


def orphan_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per child table, its rows (repeats included) whose parent key is missing.

    The parent side is reduced to distinct keys, one row per key, before the
    anti-join; adaptive execution splits a child partition made large by a
    bulk crash.
    """
    result = {}
    for child, (parent, key) in PARENTS.items():
        parent_keys = tables[parent].select(*key).distinct()
        result[child] = tables[child].join(shuffled(parent_keys), list(key), "left_anti")
    return result


def orphan_rows_report(
    tables: Mapping[str, DataFrame], orphans: Mapping[str, DataFrame]
) -> DataFrame:
    """table_name, total_rows, orphan_rows for each child table.

    ``orphans`` are the orphan rows per child, typically as written aside
    for review and read back, so the anti-joins are not run twice.
    """
    zero = F.lit(0).cast("bigint")
    parts = []
    for child in PARENTS:
        parts.append(
            tables[child].agg(F.count(F.lit(1)).alias("total_rows")).select(
                F.lit(child).alias("table_name"), "total_rows", zero.alias("orphan_rows")
            )
        )
        parts.append(
            orphans[child].agg(F.count(F.lit(1)).alias("orphan_rows")).select(
                F.lit(child).alias("table_name"), zero.alias("total_rows"), "orphan_rows"
            )
        )
    return (
        _union(parts)
        .groupBy("table_name")
        .agg(
            F.sum("total_rows").cast("bigint").alias("total_rows"),
            F.sum("orphan_rows").cast("bigint").alias("orphan_rows"),
        )
    )


def charge_fanout_rows(charges: DataFrame) -> DataFrame:
    """Every charges row, repeats included, of crashes in one of the two charge fan-out reports."""
    suspects = charged_units_per_crash(charges).select("crash_id").union(
        charged_persons_per_crash(charges).select("crash_id")
    )
    return drill_down(charges, suspects, ["crash_id"])

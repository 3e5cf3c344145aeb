"""One record per unit, merged from its repeated reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.schema import UNIT_KEY

DAMAGE_AREAS = ("veh_dmag_area_1_id", "veh_dmag_area_2_id")
NO_AREA = ("", "NA")


def unit_master_records(units: DataFrame) -> DataFrame:
    """Each unit once: one of its reports, with the damage areas of all and the columns in which they disagree.

    The report kept is the one that comes last when rows are sorted by their columns, so neither repeats nor
    row order change it.  ``conflicts`` lists columns in table order; NULL beside a value is a
    disagreement too.  All aggregates combine before the shuffle, so a unit reported very often costs no more.
    """
    kept = [c for c in units.columns if c not in (*UNIT_KEY, *DAMAGE_AREAS)]
    # In a struct, NULL is a value like any other.
    differs = {c: F.min(F.struct(c)) != F.max(F.struct(c)) for c in kept}
    areas = F.array_distinct(F.flatten(F.collect_set(F.array(*DAMAGE_AREAS))))
    return (
        units.groupBy(*UNIT_KEY)
        .agg(
            F.max(F.struct(*kept)).alias("report"),
            F.array_sort(F.filter(areas, lambda area: area.isNotNull() & ~area.isin(*NO_AREA))).alias("damage_areas"),
            F.array_compact(F.array(*[F.when(test, F.lit(c)) for c, test in differs.items()])).alias("conflicts"),
        )
        .select(*UNIT_KEY, "report.*", "damage_areas", "conflicts")
    )

"""Tables and derived results exposed as session views for ad hoc SQL.

Analysts query the six tables and the ten analysis results by name with
``spark.sql``; each view is a lazy plan, so a query over a view is optimised
together with the view's own plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crashframe.plans.batch import ANALYSES


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> list[str]:
    """Registers each table and each analysis result as a temporary view; returns the names."""
    names = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, build in ANALYSES.items():
        build(tables).createOrReplaceTempView(name)
        names.append(name)
    return names


#: An analyst's first look: how many rows each registered view holds.
VIEW_ROW_COUNTS_SQL = """
SELECT 'units' AS view_name, count(*) AS row_count FROM units
UNION ALL SELECT 'persons', count(*) FROM persons
UNION ALL SELECT 'charges', count(*) FROM charges
UNION ALL SELECT 'damages', count(*) FROM damages
UNION ALL SELECT 'endorsements', count(*) FROM endorsements
UNION ALL SELECT 'restrictions', count(*) FROM restrictions
UNION ALL SELECT 'male_fatality_crashes', count(*) FROM male_fatality_crashes
UNION ALL SELECT 'two_wheeler_units', count(*) FROM two_wheeler_units
UNION ALL SELECT 'top_makes_fatal_no_airbag', count(*) FROM top_makes_fatal_no_airbag
UNION ALL SELECT 'licensed_hit_and_run', count(*) FROM licensed_hit_and_run
UNION ALL SELECT 'top_state_no_female', count(*) FROM top_state_no_female
UNION ALL SELECT 'makes_by_casualty_rank', count(*) FROM makes_by_casualty_rank
UNION ALL SELECT 'top_ethnicity_by_body_style', count(*) FROM top_ethnicity_by_body_style
UNION ALL SELECT 'top_alcohol_zips', count(*) FROM top_alcohol_zips
UNION ALL SELECT 'insured_severe_no_property', count(*) FROM insured_severe_no_property
UNION ALL SELECT 'top_speeding_makes', count(*) FROM top_speeding_makes
"""

"""The batch job: load the tables, run the ten analyses, store each result.

The six tables are parsed from CSV once and kept as Parquet for the ten
analyses.  Each result is computed once, written into its own folder (replacing the
folder whole, so a rerun after a stop leaves the same rows) and counted by
reading the written folder back, which costs a metadata scan instead of a
second run of the analysis.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.plans import analyses
from crashframe.sources.config import ANALYSIS_NAMES, environment
from crashframe.sources.loader import load_environment_tables
from crashframe.sources.sinks import read_result, write_result

Tables = Mapping[str, DataFrame]

#: How each analysis is computed from the loaded tables.
ANALYSES: dict[str, Callable[[Tables], DataFrame]] = {
    "male_fatality_crashes": lambda t: analyses.male_fatality_crashes(t["persons"]),
    "two_wheeler_units": lambda t: analyses.two_wheeler_units(t["units"]),
    "top_makes_fatal_no_airbag": lambda t: analyses.top_makes_fatal_no_airbag(t["units"], t["persons"]),
    "licensed_hit_and_run": lambda t: analyses.licensed_hit_and_run(t["units"], t["persons"]),
    "top_state_no_female": lambda t: analyses.top_state_no_female(t["persons"]),
    "makes_by_casualty_rank": lambda t: analyses.makes_by_casualty_rank(t["units"]),
    "top_ethnicity_by_body_style": lambda t: analyses.top_ethnicity_by_body_style(t["units"], t["persons"]),
    "top_alcohol_zips": lambda t: analyses.top_alcohol_zips(t["units"], t["persons"]),
    "insured_severe_no_property": lambda t: analyses.insured_severe_no_property(t["units"], t["damages"]),
    "top_speeding_makes": lambda t: analyses.top_speeding_makes(t["units"], t["persons"], t["charges"]),
}

assert tuple(ANALYSES) == ANALYSIS_NAMES


def run_analyses(
    spark: SparkSession, tables: Tables, outputs: Mapping[str, str], fmt: str
) -> DataFrame:
    """Writes every analysis into ``outputs[name]``; returns analysis, rows_written."""

    def store(name: str) -> None:
        write_result(ANALYSES[name](tables), outputs[name], fmt)

    # The ten results are independent jobs; submitted from threads they share
    # the executors instead of waiting for each other's last tasks.
    with ThreadPoolExecutor(max_workers=len(ANALYSIS_NAMES)) as pool:
        for future in [pool.submit(store, name) for name in ANALYSIS_NAMES]:
            future.result()
    counts = []
    for name in ANALYSIS_NAMES:
        written = read_result(spark, outputs[name], fmt)
        counts.append(
            written.agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(name).alias("analysis"), "rows_written"
            )
        )
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def run_all(spark: SparkSession, config: Mapping | str, env: str) -> DataFrame:
    """Validates the configuration, loads the six tables and stores all ten results.

    The loaded tables are stored, so the CSV files are parsed once for the ten
    analyses and for later runs of the same application over unchanged files.
    """
    settings = environment(spark, config, env, need_outputs=True)
    tables = load_environment_tables(spark, settings)
    return run_analyses(spark, tables, settings.outputs, settings.file_format)

"""Environment configuration of the batch job.

A configuration maps environment names to the six input paths, one output
folder per analysis and an output format::

    dev:
      input:   {units: ..., persons: ..., charges: ..., damages: ...,
                endorsements: ..., restrictions: ...}
      output:  {male_fatality_crashes: ..., ...}
      file_format: {format: csv}

It may be given as a mapping or as a path to a YAML or JSON file.  Every
check runs before any data is read.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from crashframe.schema import TABLE_NAMES
from crashframe.sources.sinks import output_format

#: The ten analyses the batch job runs, in order.
ANALYSIS_NAMES = (
    "male_fatality_crashes",
    "two_wheeler_units",
    "top_makes_fatal_no_airbag",
    "licensed_hit_and_run",
    "top_state_no_female",
    "makes_by_casualty_rank",
    "top_ethnicity_by_body_style",
    "top_alcohol_zips",
    "insured_severe_no_property",
    "top_speeding_makes",
)


class ConfigError(ValueError):
    """The configuration names an unknown environment, misses a path or a setting."""


@dataclass(frozen=True)
class Environment:
    name: str
    inputs: dict[str, str]
    outputs: dict[str, str] = field(default_factory=dict)
    file_format: str = "csv"


def _load_mapping(config: Mapping | str) -> Mapping:
    if isinstance(config, Mapping):
        return config
    with open(config, encoding="utf-8") as handle:
        text = handle.read()
    if str(config).endswith(".json"):
        return json.loads(text)
    try:
        import yaml
    except ImportError as exc:
        raise ConfigError("reading a YAML configuration needs the yaml package") from exc
    return yaml.safe_load(text) or {}


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store).

    A glob pattern exists when it matches at least one file or folder.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in path for ch in "*?[{"):
        matches = fs.globStatus(hadoop_path)
        return matches is not None and len(matches) > 0
    return bool(fs.exists(hadoop_path))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def environment(
    spark: SparkSession,
    config: Mapping | str,
    env: str,
    need_outputs: bool = False,
) -> Environment:
    """Validated settings of environment ``env``.

    Raises :class:`ConfigError` naming an unknown environment, a missing
    input or output entry, an input path that does not exist, or an unknown
    output format.
    """
    data = _load_mapping(config)
    if env not in data or not isinstance(data[env], Mapping):
        known = ", ".join(sorted(str(k) for k in data)) or "none"
        raise ConfigError(f"unknown environment {env!r}; configured: {known}")
    section = data[env]
    inputs = dict(section.get("input") or {})
    lacking = [t for t in TABLE_NAMES if not inputs.get(t)]
    if lacking:
        raise ConfigError(f"environment {env!r} has no input path for: {', '.join(lacking)}")
    absent = [f"{t} ({inputs[t]})" for t in TABLE_NAMES if not path_exists(spark, inputs[t])]
    if absent:
        raise ConfigError(f"environment {env!r}: input paths do not exist: {', '.join(absent)}")
    outputs = dict(section.get("output") or {})
    if need_outputs:
        lacking = [a for a in ANALYSIS_NAMES if not outputs.get(a)]
        if lacking:
            raise ConfigError(f"environment {env!r} has no output folder for: {', '.join(lacking)}")
    fmt_section = section.get("file_format")
    fmt_value = fmt_section.get("format") if isinstance(fmt_section, Mapping) else fmt_section
    try:
        fmt = output_format(fmt_value)
    except ValueError as exc:
        raise ConfigError(f"environment {env!r}: {exc}") from exc
    return Environment(env, {t: inputs[t] for t in TABLE_NAMES}, outputs, fmt)

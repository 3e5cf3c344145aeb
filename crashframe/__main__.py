"""Command line: run the batch job for one environment.

    spark-submit --py-files crashframe.zip crashframe/__main__.py dev configs/env.yaml

or, with a local session, ``python -m crashframe dev configs/env.yaml``.
Validates the configuration, loads the six CSV tables, writes the ten
analysis results to their folders and prints how many rows each holds.
"""

from __future__ import annotations

import argparse
import sys

from crashframe.plans.batch import run_all
from crashframe.session import build_session
from crashframe.sources.config import ConfigError


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashframe", description=__doc__.splitlines()[0])
    parser.add_argument("env", help="environment name in the configuration")
    parser.add_argument("config", help="YAML or JSON configuration file")
    parser.add_argument("--master", default=None, help="Spark master; default: the submitting cluster")
    args = parser.parse_args(argv)
    spark = build_session("crashframe-batch", master=args.master)
    try:
        counts = run_all(spark, args.config, args.env)
    except ConfigError as exc:
        print(f"configuration error: {exc}", file=sys.stderr)
        return 2
    for row in counts.collect():
        print(f"{row.analysis}\t{row.rows_written}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

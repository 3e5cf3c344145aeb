"""crashframe: Spark analytics over road-crash records.

Loads six related tables (units, persons, charges, damages, endorsements,
restrictions), profiles them for duplicates, key violations, missing values
and mistyped columns, answers safety questions as lazy DataFrames and
writes results in CSV or Parquet.
"""

__version__ = "0.1.0"

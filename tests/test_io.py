"""CSV reading and writing, result sinks, configuration and the batch job."""

from __future__ import annotations

import json
import os

import pytest
from builders import unit, units
from duckdb_compare import assert_same_rows, duckdb_result
from pyspark.sql.types import StructType

from crashframe.plans import reference_sql
from crashframe.plans.batch import run_all
from crashframe.schema import TABLE_NAMES
from crashframe.sources import csv as csv_io
from crashframe.sources.config import ANALYSIS_NAMES, ConfigError, environment
from crashframe.sources.loader import load_crash_tables, load_report
from crashframe.sources.sinks import output_format, read_result, write_result
from crashframe.sources.tables import read_table


def test_bom_and_quoted_comma(spark, scratch):
    path = os.path.join(scratch, "bom.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('﻿crash_id,charge,citation_nbr\n14000000001,"SPEEDING, 10 OVER",C1\n99999999999,"",\n')
    df = csv_io.read_csv(spark, path)
    assert df.columns == ["crash_id", "charge", "citation_nbr"]
    assert dict(df.dtypes) == {"crash_id": "bigint", "charge": "string", "citation_nbr": "string"}
    assert [tuple(r) for r in df.orderBy("crash_id").collect()] == [
        (14000000001, "SPEEDING, 10 OVER", "C1"),
        (99999999999, "", None),
    ]


def test_round_trip_keeps_odd_text_and_empty_result_keeps_header(spark, scratch):
    # Made-up body styles with commas, quotes, line breaks and outer spaces.
    odd = [" lead space", "trail\t", 'say "hi", ok', "two\nlines", "", None]
    u = units(spark, [unit(1, i, veh_body_styl_id=v) for i, v in enumerate(odd)])
    result = u.select("crash_id", "unit_nbr", "veh_body_styl_id")
    target = os.path.join(scratch, "out")
    write_result(result, target, "csv")
    back = read_result(spark, target, "csv", result.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, result.collect()), key=str)
    write_result(result.limit(0), target, "csv")
    files = [f for f in os.listdir(target) if f.startswith("part-")]
    assert files and all(
        open(os.path.join(target, f), encoding="utf-8").read() == "crash_id,unit_nbr,veh_body_styl_id\n"
        for f in files
    )
    assert read_result(spark, target, "csv", result.schema).count() == 0


def test_parquet_format_and_unknown_format(spark, scratch):
    assert output_format(None) == "csv" and output_format("Parquet") == "parquet"
    with pytest.raises(ValueError):
        output_format("xlsx")
    df = units(spark, [unit(1, 1, veh_make_id="FORD")]).select("crash_id", "veh_make_id")
    write_result(df, os.path.join(scratch, "p"), "parquet")
    assert read_result(spark, os.path.join(scratch, "p"), "parquet").collect() == df.collect()


def _write_inputs(spark, sf_dir, folder, shuffle_columns=False):
    paths = {}
    for name in TABLE_NAMES:
        df = read_table(spark, sf_dir, name)
        if shuffle_columns:
            df = df.select(*[c.upper() for c in reversed(df.columns)])
        paths[name] = os.path.join(folder, name)
        csv_io.write_csv(df, paths[name])
    return paths


def test_loader_matches_columns_by_name_regardless_of_case_and_order(spark, sf0001, scratch):
    paths = _write_inputs(spark, sf0001, scratch, shuffle_columns=True)
    tables = load_crash_tables(spark, {"dev": {"input": paths}}, "dev")
    for name in TABLE_NAMES:
        original = read_table(spark, sf0001, name)
        assert tables[name].schema == original.schema
        assert tables[name].exceptAll(original).count() == 0
        assert original.exceptAll(tables[name]).count() == 0
    report = {r.table_name: (r.row_count, r.column_count) for r in load_report(tables).collect()}
    assert report["units"][1] == 37 and report["persons"][1] == 32


def test_configuration_errors_come_before_any_read(spark, scratch):
    with pytest.raises(ConfigError, match="unknown environment 'prod'"):
        environment(spark, {"dev": {"input": {}}}, "prod")
    inputs = {name: os.path.join(scratch, "missing", name) for name in TABLE_NAMES}
    with pytest.raises(ConfigError, match="do not exist"):
        environment(spark, {"dev": {"input": inputs}}, "dev")
    with pytest.raises(ConfigError, match="no input path"):
        environment(spark, {"dev": {"input": {"units": scratch}}}, "dev")
    config_file = os.path.join(scratch, "env.json")
    with open(config_file, "w") as f:
        json.dump({"dev": {"input": {n: scratch for n in TABLE_NAMES}, "file_format": {"format": "xml"}}}, f)
    with pytest.raises(ConfigError, match="unknown output format"):
        environment(spark, config_file, "dev")


def test_batch_job_writes_every_analysis_and_reruns_cleanly(spark, sf0001, scratch):
    inputs = _write_inputs(spark, sf0001, os.path.join(scratch, "in"))
    outputs = {name: os.path.join(scratch, "out", name) for name in ANALYSIS_NAMES}
    config_file = os.path.join(scratch, "env.yaml")
    import yaml

    with open(config_file, "w") as f:
        yaml.safe_dump({"dev": {"input": inputs, "output": outputs}}, f)
    first = {r.analysis: r.rows_written for r in run_all(spark, config_file, "dev").collect()}
    second = {r.analysis: r.rows_written for r in run_all(spark, config_file, "dev").collect()}
    assert first == second and set(first) == set(ANALYSIS_NAMES)
    for name in ANALYSIS_NAMES:
        expected = duckdb_result(reference_sql(name), sf0001)
        assert first[name] == len(expected), name
    got = read_result(spark, outputs["top_speeding_makes"], "csv").toPandas()
    assert list(got.columns) == ["veh_make_id", "offence_count"]


def test_command_line_reports_configuration_errors(spark, scratch, capsys):
    from crashframe.__main__ import main

    config_file = os.path.join(scratch, "env.json")
    with open(config_file, "w") as f:
        json.dump({"dev": {"input": {}}}, f)
    assert main(["prod", config_file]) == 2
    assert "unknown environment 'prod'" in capsys.readouterr().err


def test_example_configuration_is_complete(spark):
    import yaml

    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    with open(os.path.join(here, "configs", "env.yaml")) as f:
        dev = yaml.safe_load(f)["dev"]
    assert set(dev["input"]) == set(TABLE_NAMES)
    assert set(dev["output"]) == set(ANALYSIS_NAMES)


def test_input_paths_may_be_globs(spark, sf0001, scratch):
    from crashframe.sources.config import path_exists

    folder = os.path.join(scratch, "in")
    paths = _write_inputs(spark, sf0001, folder)
    assert path_exists(spark, os.path.join(folder, "un*"))
    assert not path_exists(spark, os.path.join(folder, "nothing*"))
    globbed = {name: os.path.join(paths[name], "part-*") for name in TABLE_NAMES}
    tables = load_crash_tables(spark, {"dev": {"input": globbed}}, "dev")
    assert tables["units"].count() == read_table(spark, sf0001, "units").count()


def test_lone_null_column_keeps_its_rows(spark, scratch):
    csv_io.write_csv(spark.createDataFrame([(None,), ("Texas",)], "state string"), f"{scratch}/states")
    assert sorted(r.state for r in csv_io.read_csv(spark, f"{scratch}/states").collect()) == ["", "Texas"]


def test_columns_in_different_orders_are_an_error(spark, scratch):
    spark.createDataFrame([(1, 2)], "crash_id int, unit_nbr int").write.option("header", True).csv(f"{scratch}/mixed")
    spark.createDataFrame([(2, 1)], "unit_nbr int, crash_id int").write.mode("append").option("header", True).csv(f"{scratch}/mixed")
    schema = StructType.fromDDL("crash_id int, unit_nbr int")
    with pytest.raises(Exception, match="(?i)header"):
        csv_io.read_csv_typed(spark, f"{scratch}/mixed", schema).collect()


def test_files_are_split_unless_a_field_spans_lines(spark, scratch):
    # Made-up charges; the second set has a line break within quotes.
    header = "﻿crash_id,charge\n"
    plain = "".join(f'{n},"SPEEDING, ""{n}"" OVER"\n' for n in range(2000))
    for name, text in (("plain", plain), ("spanning", plain + '2000,"TWO\nLINES"\n')):
        os.mkdir(os.path.join(scratch, name))
        for part in "ab":
            with open(os.path.join(scratch, name, f"{part}.csv"), "w", encoding="utf-8", newline="") as f:
                f.write(header + text)
    parts = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        plain, spanning = (csv_io.read_csv(spark, os.path.join(scratch, name)) for name in ("plain", "spanning"))
        assert plain.rdd.getNumPartitions() > 4 and spanning.rdd.getNumPartitions() == 2
        for df, rows in ((plain, 4000), (spanning, 4002)):
            assert df.columns == ["crash_id", "charge"] and df.count() == rows
            assert df.where("crash_id = 7").first().charge == 'SPEEDING, "7" OVER'
        assert {r.charge for r in spanning.where("crash_id = 2000").collect()} == {"TWO\nLINES"}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", parts)


def test_loaded_tables_are_stored_once_until_the_files_change(spark, sf0001, scratch, monkeypatch):
    from crashframe.sources import loader

    parsed = []
    read = loader.read_csv_typed
    monkeypatch.setattr(loader, "read_csv_typed", lambda s, path, schema: parsed.append(path) or read(s, path, schema))
    config = {"dev": {"input": _write_inputs(spark, sf0001, scratch)}}
    first, second = (load_crash_tables(spark, config, "dev") for _ in range(2))
    assert len(parsed) == 6
    assert all(first[n].inputFiles() == second[n].inputFiles() for n in TABLE_NAMES)
    csv_io.write_csv(read_table(spark, sf0001, "damages").limit(3), config["dev"]["input"]["damages"])
    assert load_crash_tables(spark, config, "dev")["damages"].count() == 3 and len(parsed) == 7
    assert first["damages"].count() > 3


def test_views_hold_the_tables_and_the_analyses(spark, sf0001):
    from crashframe.plans.batch import ANALYSES
    from crashframe.plans.views import VIEW_ROW_COUNTS_SQL, register_views

    tables = {name: read_table(spark, sf0001, name) for name in TABLE_NAMES}
    names = register_views(spark, tables)
    assert names == [*TABLE_NAMES, *ANALYSIS_NAMES]
    for name in names:
        view, source = spark.sql(f"SELECT * FROM {name}"), tables[name] if name in tables else ANALYSES[name](tables)
        assert view.schema == source.schema
        assert view.exceptAll(source).isEmpty() and source.exceptAll(view).isEmpty(), name
    for name in ANALYSIS_NAMES:
        assert_same_rows(spark.table(name).toPandas(), duckdb_result(reference_sql(name), sf0001))
    counts = {r.view_name: r.row_count for r in spark.sql(VIEW_ROW_COUNTS_SQL).collect()}
    assert counts == {name: spark.table(name).count() for name in names}

"""Refreshes that fail change nothing, and null names stop only the build that needs them."""

from __future__ import annotations

import datetime as dt

import pytest

from sheetmart.plans import benefits, jobs, runs


def test_failed_procedure_refresh_keeps_every_table(spark, data_dir, tmp_path):
    folder, root = f"{data_dir}/sf0.001", str(tmp_path)
    sheets = {f"{n}_sheet": spark.read.parquet(f"{folder}/{n}_sheet.parquet") for n in benefits.SPECS}
    load_time = dt.datetime(2025, 1, 1)
    before = {r[0]: r[1] for r in jobs.full_refresh(spark, sheets, "failing_refresh", root, load_time).collect()}
    assert before["plan_benefit"] > 0
    nameless = sheets["procedure_sheet"].selectExpr("cdt_code", "cast(null as string) procedure_name", "service_type")
    rows = benefits.build_one({**sheets, "procedure_sheet": nameless}, "procedure", load_time, root)
    with pytest.raises(Exception, match="procedure name is null"):
        jobs.refresh_one(spark, "procedure", rows, "failing_refresh", root)
    assert {r[0]: r[1] for r in jobs.row_count_report(spark, "failing_refresh").collect()} == before


def test_conflicts_are_skipped_also_with_null_names(spark):
    service = spark.createDataFrame([(1, "Basic")], "service_type_id long, type string")
    rows = [("D1", None, "Basic"), ("D1", "b", "Basic"), ("D1", " a ", "Basic"), ("D2", None, "Basic"), ("D3", "x", "Other")]
    sheet = spark.createDataFrame(rows, "cdt_code string, procedure_name string, service_type string")
    kept = benefits.keep_first_procedure(benefits.procedure_candidates(sheet, service))
    assert sorted((r["cdt_code"], r["name"]) for r in kept.collect()) == [("D1", "a"), ("D2", None)]
    with pytest.raises(Exception, match="procedure name is null"):
        benefits.build_procedure(sheet, service).collect()


def test_conflict_jobs_run_on_tables_with_null_names(spark, data_dir):
    assert runs.ignore_conflicts(spark, f"{data_dir}/odd").count() > 0
    runs.procedure_conflicts(spark, f"{data_dir}/odd").collect()

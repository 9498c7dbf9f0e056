"""Exported workbooks, loaded again, give the same plans and benefits."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetmart.plans import benefits as model
from sheetmart.plans import comparisons, exports, jobs, runs
from sheetmart.sources import workbook as wb
from sheetmart.sources.tables import read_sheets
from tests.conftest import rows_of


def content(tables):
    """All plans and all different benefits by label."""
    plans = comparisons._labelled_plans(tables).select("plan_code", "values.*")
    return rows_of(plans.collect()), rows_of(comparisons.benefits_by_label(tables).distinct().collect())


def test_loading_the_workbooks_gives_the_same_model(spark, data_dir):
    namespace, root = runs.workspace(spark, "export")
    sheets = read_sheets(spark, f"{data_dir}/sf0.001", model.SHEETS.values())
    # A made-up procedure name with all that XML must escape.
    odd = "A & <b> \x0b_x0041_ \r\n \"Zürich\""
    sheets["procedure_sheet"] = sheets["procedure_sheet"].withColumn("procedure_name", F.when(F.trim("cdt_code") == "D00000012", odd).otherwise(F.col("procedure_name")))
    built = runs.staged_model(spark, sheets, root)
    report = {(r.carrier_name, r.sheet_name): r.row_count for r in exports.export_carrier_workbooks(built, f"{root}/files", root, max_rows=500).collect()}

    cells = wb.scan_workbooks(spark, f"{root}/files").cache()
    assert cells.agg(F.max("row_index")).first()[0] == 501
    assert cells.select("workbook_id").distinct().count() > len({carrier for carrier, _ in report})
    rows = cells.where("row_index > 1").select("workbook_id", "sheet_name", "row_index").distinct().groupBy("sheet_name").count().collect()
    totals = {sheet: sum(n for (_, s), n in report.items() if s == sheet) for sheet in model.SHEET_HEADERS}
    assert {r["sheet_name"]: r["count"] for r in rows} == totals
    assert {n for (_, sheet), n in report.items() if sheet == "Carrier"} == {1}

    jobs.refresh_from_workbooks(spark, f"{root}/files", namespace, f"{root}/again", runs.RUN_LOAD_TIME)
    again = jobs.model_tables(spark, namespace)
    assert content(again) == content(built)
    assert again["procedure"].where(F.col("name") == odd).count() == 1


def test_a_carrier_without_benefits_gets_empty_sheets(spark):
    from tests.test_comparisons import small_sheets

    _, root = runs.workspace(spark, "export-small")
    built = runs.staged_model(spark, small_sheets(spark, [("P1", "Gold", None)], []), root)
    report = exports.export_carrier_workbooks(built, f"{root}/files", root)
    counts = {r["sheet_name"]: r["row_count"] for r in report.collect()}
    assert counts == {s: int(s in ("Carrier", "Plan", "Plan Type", "Plan Category")) for s in model.SHEET_HEADERS}
    # Rows of the benefit sheet differ already, so they are not merged again with those of the other sheets.
    assert exports.carrier_rows(built)._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
    listed = wb.list_sheets(wb.scan_workbooks(spark, f"{root}/files"))
    assert {r["sheet_name"] for r in listed.collect()} == set(model.SHEET_HEADERS)

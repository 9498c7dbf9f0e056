"""Landing of workbooks as people make them, uploads that replace earlier ones, and rejects traced to their rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from sheetmart.plans import traces
from sheetmart.sources import tables, uploads, workbook, xlsx_writer
from sheetmart.streaming.cells import BUCKETS, decode_touched, read_decoded
from sheetmart.streaming.landing import landed_report, start_workbook_landing

LOAD_TIME = dt.datetime(2026, 1, 1)
CELLS = "workbook_id long, uses_1904_dates boolean, sheet_name string, sheet_index int, row_index int, column_index int, cell_kind string, cell_text string, number_format string"


def cells_of(spark, books):
    """Cells of workbooks made up as ``{id: {sheet: rows}}``; numbers are number cells, None a styled empty one."""
    out = []
    for book, sheets in books.items():
        for index, (sheet, rows) in enumerate(sheets.items()):
            for i, row in enumerate(rows, 1):
                for j, value in enumerate(row, 1):
                    kind = "s" if isinstance(value, str) else "n"
                    out.append((book, False, sheet, index, i, j, kind, None if value is None else str(value), None))
    return spark.createDataFrame(out, CELLS)


@pytest.fixture
def space(spark):
    return f"land_{uuid.uuid4().hex[:8]}", tables.new_run_folder(spark, "land")


def test_headers_sheets_and_names_of_real_workbooks(spark, space):
    books = {
        1: {"Société": [["Copay", "copay", "Copay (2)"], [1, 2, 3]], "Blank": [[None, None]], "007": [["a"], ["x"], [None], ["y"], [None]], "Yes No": [["v"], ["n"]]},
        2: {"Société": [["COPAY"], [4]], "Only headers": [["h"]]},
    }
    report = workbook.land_workbooks(spark, cells_of(spark, books), *space, LOAD_TIME).collect()
    assert sorted(map(tuple, report)) == [
        ("007", "007", 3, ["a"]),
        ("blank", "Blank", 0, []),
        ("load_timestamp", None, 1, ["load_time"]),
        ("only_headers", "Only headers", 0, ["h"]),
        ("société", "Société", 2, ["COPAY", "Copay", "Copay (2)", "copay"]),
    ]
    headers = {"copay": "low", "Copay": "title", "COPAY": "upper", "Copay (2)": "second"}
    landed = workbook.read_landed_sheet(spark, space[0], "Société", headers)
    assert sorted(map(tuple, landed.collect()), key=repr) == [(2, 1, None, 3), (None, None, 4, None)]
    with pytest.raises(workbook.LandingError, match="lacks headers"):
        workbook.read_landed_sheet(spark, space[0], "Société", {"COpay": "c"})


def test_column_names_are_found_once_for_all_tables(spark, space):
    cells = cells_of(spark, {1: {"A": [["h", "h"], [1, "x"]], "B": [["h"], [3]]}})
    found = workbook.sheet_tables(spark, cells, f"{space[1]}/scratch")
    assert [(table, headers, [tuple(r) for r in frame.collect()]) for table, _, frame, headers in found] == [("a", ["h", "h.1"], [(1, "x")]), ("b", ["h"], [(3,)])]
    assert all(any("/scratch/names/" in f for f in frame.inputFiles()) for _, _, frame, _ in found)


def test_a_failed_landing_keeps_the_earlier_tables(spark, space):
    workbook.land_workbooks(spark, cells_of(spark, {1: {"Plan": [["a"], [1]]}}), *space, LOAD_TIME)
    with pytest.raises(workbook.LandingError, match="same table name"):
        workbook.land_workbooks(spark, cells_of(spark, {1: {"Plan": [["b"], [2]], "PLAN": [["b"], [2]]}}), *space, LOAD_TIME)
    fails = F.udf(lambda text: 1 // 0 if text == "2" else text, "string")
    broken = cells_of(spark, {1: {"Plan": [["b"], [2]]}}).withColumn("cell_text", fails("cell_text"))
    with pytest.raises(Exception, match="ZeroDivisionError"):
        workbook.land_workbooks(spark, broken, *space, LOAD_TIME)
    assert [tuple(r) for r in spark.table(f"{space[0]}.plan").collect()] == [(1,)]


@pytest.mark.parametrize("runs", [[[1, 2, 3, 4]], [[2], [3, 1], [4], [4]]])
def test_uploads_replace_earlier_ones_however_they_are_split(spark, space, runs):
    books = {
        1: {"Plan": [["code"], ["old"], ["older"]], "Gone": [["x"], ["1"]]},
        2: {"Plan": [["code"], ["other"]], "Both": [["n"], [1]]},
        3: {"Plan": [["code", "name"], ["new", "N"]], "Both": [["n"], ["text"]]},
        4: {"Plan": [["Code"]]},
    }
    files = spark.createDataFrame([(1, "/a", 1), (2, "/b", 2), (3, "/a", 3), (4, "/A", 3)], "workbook_id long, path string, modified_at int")
    for run in runs:
        part = cells_of(spark, {i: books[i] for i in run})
        uploads.land_uploads(spark, part, files.where(F.col("workbook_id").isin(run)), *space, LOAD_TIME)
    assert sorted(map(tuple, uploads.uploaded_rows(spark, space[1]).collect())) == [("/A", "plan", 4, 0), ("/a", "both", 3, 1), ("/a", "plan", 3, 1), ("/b", "both", 2, 1), ("/b", "plan", 2, 1)]
    assert sorted(t.name for t in spark.catalog.listTables(space[0])) == ["both", "load_timestamp", "plan"]
    # Values are stored with the upload, so that later landings don't work them out again.
    assert "value_kind" in spark.read.parquet(f"{space[1]}/cells").columns
    plans = workbook.read_landed_sheet(spark, space[0], "Plan", {"code": "code", "name": "name"})
    assert sorted(map(tuple, plans.collect()), key=repr) == [("new", "N"), ("other", None)]
    assert sorted(r[0] for r in spark.table(f"{space[0]}.both").collect()) == ["1", "text"]


def test_rejects_are_found_at_their_place(spark):
    plan = ["Carrier Name", "Plan Name", "Plan Code", "Plan Type", "Plan Category", "Plan Cost"]
    benefit = ["Carrier Name", "Plan Code", "Plan Name", "CDT Code", "Service Type", "Network Type"]
    first = {
        "Carrier": [["Carrier Name"], ["Acme "]], "Plan Type": [["Plan Type"], ["PPO"]], "Plan Category": [["Plan Category"], ["Family"]],
        "Service Type": [["Service Type"], ["Basic"]], "Network Type": [["Network Type"], ["In"], [7]],
        "Procedure": [["CDT Code", "Procedure Name", "Service Type"], [1, "Exam", "Basic"], [" 2", "Crown", "Basic"], [None, "No code", "Basic"], ["3", None, "Rare"], [None, None, None], [2, "Crown ", "Basic"]],
        "Plan": [plan, ["Acme", "Gold", "P1", "PPO", "Family", 1e12], ["acme", "Tin", "P2", "PPO", "Family", 1], ["Acme", "Tin", None, "PPO", "Family", 1]],
    }
    second = {
        "Procedure": [["Service Type", "CDT Code", "Procedure Name"], ["Basic", "1", None], ["Rare", "2", "Other"]],
        "Plan Benefit": [benefit, ["A", "P1", "Gold", 1, "Basic", "7"], ["A", "P1", "Gold ", "9", "Basic", "In"], ["A", "P2", "Tin", 1, "Basic", "In"], ["A", None, "Gold", 1, "Basic", "In"], ["A", "P1", "Gold", 1, "Basic", "in"], ["A", "P1", "Gold", 1, None, "In"]],
        "plan": [plan, [None, None, None, None, None, 5]],
    }
    files = spark.createDataFrame([(1, "/one"), (2, "/two")], "workbook_id long, path string")
    found = traces.trace_rejects(cells_of(spark, {1: first, 2: second}), files)
    assert sorted(map(tuple, found.collect())) == [
        (1, "/one", "Plan", 3, "unknown_carrier"),
        (1, "/one", "Plan", 4, "missing_code"),
        (1, "/one", "Procedure", 2, "conflicting_code"),
        (1, "/one", "Procedure", 4, "missing_code"),
        (1, "/one", "Procedure", 5, "unknown_service_type"),
        (2, "/two", "Plan Benefit", 3, "unknown_procedure"),
        (2, "/two", "Plan Benefit", 4, "unknown_plan_name"),
        (2, "/two", "Plan Benefit", 5, "missing_required"),
        (2, "/two", "Plan Benefit", 6, "unknown_network_type"),
        (2, "/two", "Plan Benefit", 7, "unknown_service_type"),
        (2, "/two", "Procedure", 2, "conflicting_code"),
        (2, "/two", "Procedure", 3, "unknown_service_type"),
    ]


@pytest.fixture
def books(spark, space):
    """A folder with three workbooks, each with one plan."""
    folder = f"{space[1]}/books"
    rows = spark.createDataFrame([(f"{i}.xlsx", 0, 2, [f"P{i}"]) for i in (7, 8, 9)], "file_name string, sheet int, row int, values array<string>")
    xlsx_writer.write_workbooks(rows, [("Plan", ["code"], [False])], folder)
    return folder


def test_workbooks_are_decoded_once_and_keep_their_ids(spark, books):
    found = workbook.read_sheet(workbook.scan_workbooks(spark, books))
    assert not [f for f in found.inputFiles() if f.endswith(".xlsx")]
    assert sorted(map(tuple, found.collect())) == [(i, "Plan", 1, "code", f"P{i}") for i in (7, 8, 9)]


def test_waiting_workbooks_land_together(spark, space, books):
    landing = start_workbook_landing(spark, books, f"{space[1]}/landed", f"{space[1]}/checkpoint")
    landing.awaitTermination()
    assert [p.batchId for p in landing.recentProgress if p.numInputRows] == [0]
    assert sorted(map(tuple, landed_report(spark, f"{space[1]}/landed").collect())) == [("load_timestamp", 1), ("plan", 3)]


def test_files_of_streamed_cells_do_not_follow_the_number_of_workbooks(spark, space):
    store, out = f"{space[1]}/store", f"{space[1]}/out"
    late = {i: {"S": [["h"]]} for i in range(3 * BUCKETS)}
    decode_touched(spark, cells_of(spark, {i: {"S": [[None], [i]]} for i in late}).where("row_index = 2"), 0, store, out)
    decode_touched(spark, cells_of(spark, {5: late[5]}), 1, store, out)
    assert len(spark.read.parquet(store).where("batch = 0").inputFiles()) <= BUCKETS + 1
    named = {5: "h"}
    assert sorted(map(tuple, read_decoded(spark, out).collect())) == [(i, "S", 1, named.get(i, "Unnamed: 0"), str(i)) for i in late]

"""Cell values and header names as text, against values written by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetmart.sources import workbook


def test_numbers_are_plain_shortest_text(spark):
    expected = {
        25.0: "25", -3.0: "-3", 0.0: "0", 0.5: "0.5", 0.0005: "0.0005", -0.0005: "-0.0005", 12345678.5: "12345678.5", 0.1: "0.1",
        1234567890123456.0: "1234567890123456", 1e15: "1000000000000000", 1e20: "100000000000000000000", 1e-7: "0.0000001", 100.25: "100.25",
    }
    rows = spark.createDataFrame([(x,) for x in expected], "x double").select("x", workbook.number_text(F.col("x")).alias("text"))
    assert {r["x"]: r["text"] for r in rows.collect()} == expected


def test_repeated_and_blank_headers_get_free_names(spark):
    names = ["X", "X", "X.1", None, "X", "Unnamed: 3", "X.1"]
    headers = spark.createDataFrame([(1, "s", 0, i + 1, n) for i, n in enumerate(names)], "workbook_id long, sheet_name string, sheet_index int, column_index int, header string")
    widths = spark.createDataFrame([(1, "s", 0, 8)], "workbook_id long, sheet_name string, sheet_index int, width int")
    found = workbook.name_headers(headers, widths).orderBy("column_index").collect()
    assert [r["column_name"] for r in found] == ["X", "X.2", "X.1", "Unnamed: 3", "X.3", "Unnamed: 3.1", "X.1.1", "Unnamed: 7"]

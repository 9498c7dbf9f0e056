"""Workbooks that are uploaded again: each upload's rows replace those of the earlier one.

The values of all uploads are kept by landing run and sheet, next to a list of the
uploads, so each upload is decoded once.  A landing adds its own and then rebuilds only the raw tables whose
sheets the new workbooks have or their earlier uploads had, from the latest upload
of every path.  The tables so depend on which uploads have been landed, not on how
they were split into runs.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.sources.tables import drop_table, ensure_namespace, write_load_marker
from sheetmart.sources.workbook import (
    SKIPPED_SHEETS,
    catalog_name,
    put_raw_table,
    sheet_shapes,
    table_name_of,
    value_tables,
    write_raw_tables,
    write_values,
)

#: Stored values; the names of sheets and runs are those of folders, and text even if they look like numbers.
STORED_DDL = (
    "workbook_id long, sheet_index int, row_index int, column_index int, uses_1904_dates boolean, cell_kind string, "
    "cell_text string, number_format string, value string, value_kind string, run string, sheet_name string"
)


def latest_uploads(spark: SparkSession, root: str) -> DataFrame:
    """``path, workbook_id, run`` of the latest upload of each path, by upload time and then id."""
    every = spark.read.parquet(f"{root}/uploads")
    latest = F.max(F.struct("modified_at", "workbook_id", "run")).alias("_last")
    return every.groupBy("path").agg(latest).select("path", "_last.workbook_id", "_last.run")


def _latest_cells(spark: SparkSession, root: str) -> DataFrame:
    return _stored_values(spark, root).join(latest_uploads(spark, root), ["workbook_id", "run"]).drop("run")


def _stored_values(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STORED_DDL).parquet(f"{root}/cells")


def land_uploads(spark: SparkSession, cells: DataFrame, uploads: DataFrame, namespace: str, root: str, load_time: _dt.datetime) -> list[str]:
    """Land uploads so that only the latest one of each path has rows in the raw tables.

    ``uploads`` has ``workbook_id, path, modified_at``; ``cells`` holds the decoded cells of these
    workbooks (:func:`sheetmart.sources.workbook.scan_workbooks`).  An upload that is older than one
    landed before changes nothing, and neither does landing one again.  ``root`` keeps the uploads of
    this namespace.  Returns the names of the tables that were rebuilt or dropped.
    """
    run = f"r{uuid.uuid4().hex[:12]}"
    own = uploads.select("workbook_id", "path", "modified_at")
    kept = cells.where(~F.col("sheet_name").isin(*SKIPPED_SHEETS)).join(own.select("workbook_id"), "workbook_id", "left_semi")
    write_values(kept, f"{root}/cells/run={run}")
    # The list comes last: cells that it doesn't name belong to a landing that was stopped.
    own.write.mode("errorifexists").parquet(f"{root}/uploads/run={run}")

    same_path = spark.read.parquet(f"{root}/uploads").join(own.select("path").distinct(), "path", "left_semi")
    stored = _stored_values(spark, root)
    touched = stored.join(same_path.select("workbook_id", "run"), ["workbook_id", "run"], "left_semi").select("sheet_name").distinct()
    sheets = sorted(r["sheet_name"] for r in touched.collect())
    current = _latest_cells(spark, root).where(F.col("sheet_name").isin(sheets))
    tables = value_tables(spark, current.drop("path"), f"{root}/columns/{run}")
    written = write_raw_tables(tables, f"{root}/tables")
    ensure_namespace(spark, namespace)
    for table, sheet, frame, path, _ in written:
        put_raw_table(namespace, table, sheet, frame, path)
    names = {table_name_of(sheet) for sheet in sheets}
    for gone in names - {table for table, *_ in written}:
        drop_table(spark, namespace, catalog_name(gone))
    write_load_marker(spark, namespace, load_time, f"{root}/tables")
    return sorted(names)


def uploaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """``path, table_name, workbook_id, row_count`` for each sheet of each path's latest upload."""
    cells = _latest_cells(spark, root)
    rows = sheet_shapes(cells).select("workbook_id", "sheet_name", (F.col("last_row") - 1).alias("_rows"))
    sheets = cells.select("path", "workbook_id", "sheet_name").distinct().join(rows, ["workbook_id", "sheet_name"], "left")
    names = {r["sheet_name"]: table_name_of(r["sheet_name"]) for r in cells.select("sheet_name").distinct().collect()}
    named = spark.createDataFrame(list(names.items()), "sheet_name string, table_name string")
    counted = sheets.join(named, "sheet_name")
    return counted.select("path", "table_name", "workbook_id", F.greatest(F.coalesce("_rows", F.lit(0)), F.lit(0)).cast("long").alias("row_count"))

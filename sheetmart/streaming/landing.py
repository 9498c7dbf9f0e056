"""Land each workbook file dropped into a folder exactly once, appending its sheets.

A ``binaryFile`` stream watches the folder; its checkpoint records which files
were offered to which micro-batch, so each file is landed once across restarts.
Each micro-batch decodes its files on executors and writes, under ``root``:

- ``cells/batch_id=N``: the batch's included cells;
- ``raw/<table>/batch_id=N``: the batch's rows of each sheet, columns by header;
- ``landed_files/batch_id=N``: the paths and workbook ids landed by the batch;
- ``load_timestamp``: one row, the time the latest batch was landed.

Every write replaces only its own ``batch_id`` folder, so a batch replayed after
a stop rewrites the same files and nothing is doubled.  Column types are not
known until every file has arrived, so appended columns are text; a raw table is
read as the union of its batches' columns (:func:`read_raw_table`).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetmart.sources.workbook import SKIPPED_SHEETS, decode_files, sheet_tables

TABLE_LOG = "landed_tables"
# The fixed schema of Spark's binaryFile source; a file stream must be given it.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def land_batch(
    spark: SparkSession,
    files: DataFrame,
    batch_id: int,
    root: str,
    skip: Sequence[str],
    clock=lambda: _dt.datetime.now(_dt.timezone.utc),
) -> None:
    """Land one micro-batch of workbook files; rerunning it gives the same files."""
    part = f"batch_id={batch_id}"
    cells = decode_files(files)
    included = cells.where(~F.col("sheet_name").isin(*skip)) if skip else cells
    included.write.mode("overwrite").parquet(f"{root}/cells/{part}")
    fixed = spark.read.parquet(f"{root}/cells/{part}")
    landed = []
    scratch = f"{root}/values/{part}-{uuid.uuid4().hex[:12]}"
    for table, _sheet, frame, _cols in sheet_tables(spark, fixed, scratch, as_text=True):
        frame.write.mode("overwrite").parquet(f"{root}/raw/{table}/{part}")
        landed.append((table,))
    spark.createDataFrame(landed, "table_name string").write.mode("overwrite").parquet(f"{root}/{TABLE_LOG}/{part}")
    files.select("path").withColumn("workbook_id", F.regexp_extract("path", r"([^/]+)\.xlsx$", 1)).write.mode(
        "overwrite"
    ).parquet(f"{root}/landed_files/{part}")
    spark.range(1).select(F.lit(clock()).cast("timestamp").alias("load_time")).write.mode("overwrite").parquet(
        f"{root}/load_timestamp"
    )


def start_workbook_landing(
    spark: SparkSession,
    watch: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    skip: Sequence[str] = SKIPPED_SHEETS,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``watch`` for ``.xlsx`` files and land each one once under ``root``.

    Every batch writes all its sheets' tables, which costs about the same for one file as for
    hundreds, so a batch takes up to ``files_per_batch`` of the files that wait.
    """
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xlsx")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(watch)
    )
    writer = files.writeStream.foreachBatch(lambda df, batch_id: land_batch(spark, df, batch_id, root, skip)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed raw table: every batch's rows, columns merged by header name."""
    return spark.read.option("mergeSchema", "true").parquet(f"{root}/raw/{table}").drop("batch_id")


def landed_report(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, row_count`` of every raw table landed so far, plus the marker row."""
    names = sorted({r.table_name for r in spark.read.parquet(f"{root}/{TABLE_LOG}").select("table_name").distinct().collect()})
    parts = [
        read_raw_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in names
    ]
    parts.append(
        spark.read.parquet(f"{root}/load_timestamp").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("load_timestamp").alias("table_name"), "row_count"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Workbook cells decoded into header-named values as the cells arrive.

A value's column name depends on its sheet's whole header row (blank headers
become ``Unnamed: n``, repeats ``X.1``), and cells of one sheet may arrive in
different micro-batches, headers after data.  So each micro-batch

1. adds its cells to a cell store, in a folder of its own and there in at most
   ``BUCKETS`` parts by workbook, so the number of files doesn't follow the
   number of workbooks, and a replayed batch rewrites exactly its own files;
2. re-decodes only the workbooks the batch touched, from all their stored cells
   (only the parts that can hold them are read);
3. writes their values to the batch's own folder of the output, and then the list
   of these workbooks.  Of each workbook, the latest batch's values count.

After any batch the output equals the batch decoding of all cells seen so far,
and after the last one it equals the decoding of the whole stream.  A batch
reads the parts of the store that can hold its workbooks and decodes only these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetmart.sources.workbook import cells_from_tables, read_sheet

BUCKETS = 64


def decode_touched(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, out: str) -> None:
    """One micro-batch: store its cells, then re-decode the workbooks it touched."""
    placed = batch.withColumn("bucket", F.pmod(F.xxhash64("workbook_id"), F.lit(BUCKETS)).cast("int"))
    placed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/batch={batch_id}")
    every = spark.read.schema(placed.withColumn("batch", F.lit(0)).schema).parquet(store)
    touched = every.where(F.col("batch") == batch_id).select("workbook_id", "bucket").distinct()
    buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
    cells = every.where(F.col("bucket").isin(buckets) & (F.col("batch") <= batch_id)).join(touched.select("workbook_id"), "workbook_id", "left_semi")
    read_sheet(cells, stored=True).write.mode("overwrite").parquet(f"{out}/values/batch={batch_id}")
    touched.select("workbook_id").write.mode("overwrite").parquet(f"{out}/workbooks/batch={batch_id}")


def start_cell_decoding(
    spark: SparkSession,
    cells: DataFrame,
    files: DataFrame,
    store: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Decode a streaming frame of workbook cells into the folder ``out``.

    ``files`` is the static workbook file table (for each workbook's date system).
    Read the result with :func:`read_decoded`.
    """
    shaped = cells_from_tables(cells, files)
    writer = (
        shaped.writeStream.foreachBatch(lambda df, batch_id: decode_touched(spark, df, batch_id, store, out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_decoded(spark: SparkSession, out: str) -> DataFrame:
    """The decoded values: ``workbook_id, sheet_name, row_number, column_name, value``."""
    latest = spark.read.parquet(f"{out}/workbooks").groupBy("workbook_id").agg(F.max("batch").alias("batch"))
    values = spark.read.parquet(f"{out}/values").join(latest, ["workbook_id", "batch"], "left_semi")
    return values.select("workbook_id", "sheet_name", "row_number", "column_name", "value")

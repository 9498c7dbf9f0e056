"""All eight model tables kept current from a stream of sheet rows.

Rows of all sheets come as one stream, in any order: a benefit may arrive before
its plan, and a plan before its carrier.  Each micro-batch stores its rows and
then refreshes the model from everything received so far, so a row that had no
match at first is loaded once its label has come.  The refresh checks all tables
and publishes them with one switch, so readers never see two publications mixed,
and rows that would fail a refresh stop the stream and leave the tables published
last.  A batch that is replayed after a stop writes the same files again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetmart.plans.jobs import full_refresh


def one_stream(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of all sheets in one frame: ``sheet`` names a row's sheet, whose column holds the row."""
    kinds = {name: F.lit(None).cast(df.select(F.struct("*")).schema[0].dataType) for name, df in sheets.items()}
    out = None
    for name, df in sheets.items():
        row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
        part = df.select(F.lit(name).alias("sheet"), *[(row if n == name else none).alias(n) for n, none in kinds.items()])
        out = part if out is None else out.unionByName(part)
    return out


def refresh_with(spark: SparkSession, batch: DataFrame, batch_id: int, names: list[str], namespace: str, root: str, load_time: _dt.datetime | None) -> None:
    """Store one micro-batch, then rebuild and publish the model from all rows received."""
    batch.write.mode("overwrite").partitionBy("sheet").parquet(f"{root}/received/batch={batch_id}")
    received = spark.read.schema(batch.schema).parquet(f"{root}/received")
    sheets = {name: received.where(F.col("sheet") == name).select(f"{name}.*") for name in names}
    full_refresh(spark, sheets, namespace, f"{root}/model", load_time or _dt.datetime.now(_dt.timezone.utc))


def start_model_stream(
    spark: SparkSession,
    sheets: Mapping[str, DataFrame],
    namespace: str,
    root: str,
    checkpoint: str,
    load_time: _dt.datetime | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the model tables of ``namespace`` equal to a full refresh over all rows streamed so far.

    ``sheets`` maps the eight sheet table names to streaming frames.  Received rows and versions of
    the tables are stored under ``root``.  Every publication rebuilds all tables, so choose batches
    that are worth it.  ``load_time`` is stamped on plans and benefits, by default the time of each
    publication.
    """
    work = lambda batch, batch_id: refresh_with(spark, batch, batch_id, list(sheets), namespace, root, load_time)
    writer = one_stream(sheets).writeStream.foreachBatch(work).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.start()

"""Benefit rows built continuously as benefit sheet files arrive.

The stream applies exactly the batch build's steps to each arriving row: the
required-column filter, the projection, stripping, the distinct over the
projected columns (notes included), the semi-join on the procedure code, the
fan-out to every plan of the name, the label joins and the casts.  Dimensions are
static DataFrames fixed for the run, so every join is a stream-static join and
needs no state.

The distinct is a streaming ``dropDuplicates`` over all projected columns.  Its
state holds one key per distinct benefit row, partitioned by key over
``spark.sql.shuffle.partitions`` tasks; with no event-time bound (late rows count
like any other) the state is never evicted, so large streams should run with the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``), which
keeps it on local disk and checkpoints it incrementally.

The sink is a Parquet folder in append mode.  Its commit log makes each batch's
files visible exactly once, so a batch replayed after a restart is not doubled.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType

from sheetmart.functions.text import strip_strings
from sheetmart.operators.clean import filter_required, q
from sheetmart.plans import benefits as model

# The benefit columns the stream writes: the fact without its generated id.
STREAM_COLUMNS = [c for c in model.PLAN_BENEFIT.columns if c != "plan_benefit_id"]


def benefit_rows_stream(rows: DataFrame) -> DataFrame:
    """Required, projected, stripped benefit rows; a row equal to an earlier one is dropped."""
    kept = filter_required(rows, model.BENEFIT_REQUIRED).select(
        *[
            q(c).cast(StringType()).alias(c) if c in model.BENEFIT_TEXT else q(c).cast(DoubleType()).alias(c)
            for c in model.BENEFIT_PROJECTED
        ]
    )
    return strip_strings(kept).dropDuplicates()


def plan_benefit_stream(rows: DataFrame, dims: Mapping[str, DataFrame], load_time: _dt.datetime) -> DataFrame:
    """The benefit fact, without ids, for a streaming frame of benefit sheet rows.

    ``dims`` holds the static ``procedure``, ``plan``, ``network_type`` and
    ``service_type`` tables.  Invalid flag text on a kept row fails the stream.
    """
    matched = model.match_benefits(
        benefit_rows_stream(rows), dims["procedure"], dims["plan"], dims["network_type"], dims["service_type"]
    )
    return model.type_benefits(matched, load_time).select(*STREAM_COLUMNS)


def start_plan_benefit_stream(
    spark: SparkSession,
    source: str,
    dims: Mapping[str, DataFrame],
    load_time: _dt.datetime,
    sink: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the build over Parquet files arriving in ``source``; append to ``sink``.

    With ``available_now`` the query consumes what is present, ``files_per_batch``
    files per micro-batch, and stops; otherwise it keeps watching the folder.
    Restarting with the same ``checkpoint`` resumes after the last committed batch.
    """
    schema = spark.read.parquet(source).schema
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = (
        plan_benefit_stream(rows, dims, load_time)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()

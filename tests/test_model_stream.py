"""The model kept current from a stream: late labels count, and rows that would fail a refresh publish nothing."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from sheetmart.plans import comparisons, jobs
from sheetmart.sources.tables import new_run_folder
from sheetmart.streaming.model import start_model_stream
from tests.test_comparisons import small_sheets


def test_stream_equals_a_full_refresh_over_all_rows(spark):
    root, namespace = new_run_folder(spark, "stream"), f"stream_{uuid.uuid4().hex[:8]}"
    benefits = [("Gold", "D1", "In", 5.0, "yes", None), ("Gold", "D1", "In", 5.0, "yes", "x"), ("Tin", "D2", "Out", None, None, None)]
    early = small_sheets(spark, [("P2", "Tin", 1.0)], benefits)
    late = small_sheets(spark, [("P1", "Gold", 2.0)], [benefits[0]])
    faulty = small_sheets(spark, [("P1", "Gold", 9.0)], [])

    def arrive(sheets, leave_out=()):
        for name, rows in sheets.items():
            (rows.limit(0) if name in leave_out else rows).coalesce(1).write.mode("append").parquet(f"{root}/arrivals/{name}")
        streams = {name: spark.readStream.schema(rows.schema).parquet(f"{root}/arrivals/{name}") for name, rows in sheets.items()}
        start_model_stream(spark, streams, namespace, f"{root}/state", f"{root}/checkpoint", dt.datetime(2026, 1, 1)).awaitTermination()

    seen = lambda: sorted(tuple(r)[1:8] for r in comparisons.benefits_by_label(jobs.model_tables(spark, namespace)).collect())
    tin = ("P2", "PPO", "Family", "D2", "Out", "Basic", None)
    arrive(early, leave_out=("network_type_sheet",))
    assert seen() == []  # no benefit has a known network yet
    arrive(late)
    both = seen()
    assert [r[0] for r in both] == ["P1", "P1", "P2"] and both[2] == tin
    with pytest.raises(Exception, match="plan code repeats"):
        arrive(faulty)
    assert seen() == both

"""Publishing: full refresh, restart after a stop, and a failed refresh that changes nothing."""

from __future__ import annotations

import datetime as _dt
import uuid

import pytest
from pyspark.sql import functions as F

from sheetmart.operators.integrity import ValidationError
from sheetmart.plans import benefits as model
from sheetmart.plans import jobs
from sheetmart.plans.model_sql import MODEL_SQL
from sheetmart.sources import tables as tbl
from tests.conftest import duck, rows_of

LOAD_TIME = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
SHEETS = sorted(set(model.SHEETS.values()))


def _space(spark, label):
    root = tbl.new_run_folder(spark, label)
    namespace = f"t_{uuid.uuid4().hex[:10]}"
    tbl.ensure_namespace(spark, namespace, f"{root}/warehouse")
    return namespace, root


@pytest.fixture(scope="module")
def sheets(spark, data_dir):
    return tbl.read_sheets(spark, f"{data_dir}/sf0.001", SHEETS)


def _snapshot(spark, namespace):
    return {n: rows_of(df.collect()) for n, df in jobs.model_tables(spark, namespace).items()}


def test_full_refresh_publishes_all_eight(spark, data_dir, sheets):
    namespace, root = _space(spark, "refresh")
    report = {r.table_name: r.row_count for r in jobs.full_refresh(spark, sheets, namespace, root, LOAD_TIME).collect()}
    con = duck(f"{data_dir}/sf0.001", SHEETS)
    for table, sql in MODEL_SQL.items():
        assert report[table] == con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        assert spark.table(f"{namespace}.{table}").count() == report[table]


def test_restart_after_stop_equals_one_run(spark, sheets):
    ns_once, root_once = _space(spark, "once")
    jobs.full_refresh(spark, sheets, ns_once, root_once, LOAD_TIME)
    ns, root = _space(spark, "stopped")

    def stop(step):
        if step == "publish:procedure":
            raise jobs.RefreshStopped(step)

    with pytest.raises(jobs.RefreshStopped):
        jobs.full_refresh(spark, sheets, ns, root, LOAD_TIME, stop=stop)
    jobs.full_refresh(spark, sheets, ns, root, LOAD_TIME)
    assert _snapshot(spark, ns) == _snapshot(spark, ns_once)


def test_failed_refresh_keeps_published_tables(spark, sheets):
    namespace, root = _space(spark, "keep")
    jobs.full_refresh(spark, sheets, namespace, root, LOAD_TIME)
    before = _snapshot(spark, namespace)
    # A plan row repeated under the same code with another name: the plan load must refuse it.
    plan = sheets["plan_sheet"]
    first = plan.where(F.col("plan_code").isNotNull() & F.col("plan_name").isNotNull()).orderBy("plan_code").limit(1)
    clash = first.withColumn("plan_name", F.concat(F.col("plan_name"), F.lit(" (copy)")))
    bad = dict(sheets, plan_sheet=plan.unionByName(clash))
    with pytest.raises(ValidationError):
        jobs.full_refresh(spark, bad, namespace, root, LOAD_TIME + _dt.timedelta(days=1))
    assert _snapshot(spark, namespace) == before


def test_truncate_cascade_empties_dependents(spark, sheets):
    namespace, root = _space(spark, "cascade")
    jobs.full_refresh(spark, sheets, namespace, root, LOAD_TIME)
    carrier = model.build_lookup_table(sheets["carrier_sheet"], "carrier", root)
    jobs.refresh_one(spark, "carrier", carrier, namespace, root)
    counts = {n: df.count() for n, df in jobs.model_tables(spark, namespace).items()}
    assert counts["plan"] == 0 and counts["plan_benefit"] == 0
    assert counts["carrier"] > 0 and counts["procedure"] > 0


def test_export_round_trips_through_an_in_process_database(spark, data_dir):
    from sheetmart.plans import runs

    report = {r.table_name: r.row_count for r in runs.export_model_database(spark, f"{data_dir}/sf0.001").collect()}
    refreshed = {r.table_name: r.row_count for r in runs.full_refresh(spark, f"{data_dir}/sf0.001").collect()}
    assert list(report) == list(model.SPECS) and report == refreshed


def test_create_tables_gives_empty_typed_tables(spark, sheets):
    namespace, root = _space(spark, "create")
    jobs.full_refresh(spark, sheets, namespace, root, LOAD_TIME)
    assert tbl.create_tables(spark, model.MODEL, namespace, root) == list(model.SPECS)
    for name, spec in model.SPECS.items():
        table = spark.table(f"{namespace}.{name}")
        assert table.schema.simpleString() == spec.schema.simpleString()
        assert table.count() == 0

"""One switch for all tables, and the sweep of what it leaves behind."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from sheetmart.plans import benefits, jobs, runs
from sheetmart.sources import tables, versions

FIRST, SECOND = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


@pytest.fixture(scope="module")
def sheets(spark, data_dir):
    return tables.read_sheets(spark, f"{data_dir}/sf0.001", benefits.SHEETS.values())


def seen(spark, namespace):
    """What readers find, by name and through one snapshot: rows and load times of each table."""
    by_name = {n: spark.table(f"{namespace}.{n}") for n in benefits.SPECS}
    found = []
    for shown in (by_name, jobs.model_tables(spark, namespace)):
        times = {r[0] for n in ("plan", "plan_benefit") for r in shown[n].select("load_timestamp").distinct().collect()}
        found.append(({n: df.count() for n, df in shown.items()}, times))
    assert found[0] == found[1]
    return found[0]


def test_readers_see_all_old_or_all_new_tables(spark, sheets):
    root, namespace = tables.new_run_folder(spark, "switch"), f"switch_{uuid.uuid4().hex[:8]}"
    jobs.full_refresh(spark, sheets, namespace, root, FIRST)
    old = seen(spark, namespace)
    fewer = {**sheets, "carrier_sheet": sheets["carrier_sheet"].where("carrier_name not like '%Bluefin%'")}
    steps = []
    for last in ["staged:plan", "publish:plan_benefit", "switch"]:

        def stop(step, last=last):
            steps.append(step)
            if step == last:
                raise jobs.RefreshStopped(step)

        with pytest.raises(jobs.RefreshStopped):
            jobs.full_refresh(spark, fewer, namespace, root, SECOND, stop=stop)
        assert seen(spark, namespace) == old
    assert steps[-1] == "switch"
    snapshot = jobs.model_tables(spark, namespace)
    jobs.full_refresh(spark, fewer, namespace, root, SECOND)
    new = seen(spark, namespace)
    assert new[0]["plan"] < old[0]["plan"] and new[0]["carrier"] < old[0]["carrier"] and new[1] != old[1]
    assert {n: df.count() for n, df in snapshot.items()} == old[0]  # a reader that began earlier goes on with the old tables


def test_only_published_rows_stay_in_storage(spark, data_dir):
    report = runs.remove_superseded_versions(spark, f"{data_dir}/sf0.001").collect()
    refreshed = {r.table_name: r.row_count for r in runs.full_refresh(spark, f"{data_dir}/sf0.001").collect()}
    assert {r.table_name: (r.row_count, r.stored_rows) for r in report} == {n: (c, c) for n, c in refreshed.items()}


def test_first_publication_and_the_sweep_leave_the_rest_alone(spark, sheets):
    root, namespace = tables.new_run_folder(spark, "others"), f"others_{uuid.uuid4().hex[:8]}"

    def stop(step):
        if step == "switch":
            raise jobs.RefreshStopped(step)

    with pytest.raises(jobs.RefreshStopped):
        jobs.full_refresh(spark, sheets, namespace, root, FIRST, stop=stop)
    assert all(spark.table(f"{namespace}.{n}").count() == 0 for n in benefits.SPECS)
    jobs.full_refresh(spark, sheets, namespace, root, SECOND)
    spark.range(3).write.parquet(f"{root}/plan_notes")
    spark.table(f"{namespace}.plan").write.parquet(f"{root}/plan/version=other")
    assert versions.remove_superseded(spark, namespace, root) > 0
    assert versions.remove_superseded(spark, namespace, root) == 0
    local = root.removeprefix("file:")
    assert os.path.isdir(f"{local}/plan_notes") and os.path.isdir(f"{local}/plan/version=other")
    assert seen(spark, namespace)[1] == {SECOND}

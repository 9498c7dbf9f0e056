"""The eight model builds against reference SQL in DuckDB over the same sheet tables."""

from __future__ import annotations

import datetime as _dt

import pytest

from sheetmart.plans import benefits as model
from sheetmart.plans.model_sql import MODEL_SQL
from sheetmart.sources import tables as tbl
from tests.conftest import duck, rows_of

LOAD_TIME = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
SHEETS = sorted(set(model.SHEETS.values()))


# Conditions under which a build must fail instead of publishing, as SQL over the
# reference statements: a null name among joined procedure rows; a repeated code
# or null name among joined plan rows; flag text that is not a flag on a kept
# benefit row (the flag cast raises inside the statement itself).
FAILS_WHEN = {
    "procedure": "SELECT count(*) FROM ({candidates}) WHERE name IS NULL",
    "plan": "SELECT (SELECT count(*) FROM ({plans}) WHERE name IS NULL)"
    " + (SELECT count(*) FROM (SELECT code FROM ({plans}) GROUP BY code HAVING count(*) > 1))",
}


def _must_fail(con, table: str) -> bool:
    from sheetmart.plans import model_sql as m

    checks = {"procedure": ["procedure"], "plan": ["plan"], "plan_benefit": ["procedure", "plan"]}.get(table, [])
    for check in checks:
        sql = FAILS_WHEN[check].format(candidates=m.PROCEDURE_CANDIDATES_SQL, plans=m.PLAN_RESOLVED_SQL)
        if con.execute(sql).fetchone()[0] > 0:
            return True
    if table == "plan_benefit":
        try:
            con.execute(MODEL_SQL[table]).fetchall()
        except Exception:
            return True
    return False


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", list(MODEL_SQL))
def test_build_matches_reference_sql(spark, data_dir, scale, table):
    folder = f"{data_dir}/{scale}"
    con = duck(folder, SHEETS)
    sheets = tbl.read_sheets(spark, folder, SHEETS)
    run = tbl.new_run_folder(spark, f"model-{table}")
    if _must_fail(con, table):
        # Dense ids are written while the plan is built, so the failure may come from either step.
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            model.build_one(sheets, table, LOAD_TIME, run).collect()
        return
    built = model.build_one(sheets, table, LOAD_TIME, run)
    got = built.collect()
    assert built.columns == model.SPECS[table].columns
    assert rows_of(got) == rows_of(con.execute(MODEL_SQL[table]).fetchall())
    spec = model.SPECS[table]
    if spec.id_col is not None:
        ids = sorted(r[spec.id_col] for r in got)
        assert ids == list(range(1, len(ids) + 1))


def test_rebuild_is_identical_under_other_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    sheets = tbl.read_sheets(spark, folder, SHEETS)
    shuffled = {n: df.repartition(5) for n, df in sheets.items()}
    run_a = tbl.new_run_folder(spark, "rerun-a")
    run_b = tbl.new_run_folder(spark, "rerun-b")
    a = model.build_one(sheets, "plan_benefit", LOAD_TIME, run_a)
    b = model.build_one(shuffled, "plan_benefit", LOAD_TIME, run_b)
    assert rows_of(a.collect()) == rows_of(b.collect())


def test_merge_new_procedures_matches_reference_sql(spark, data_dir):
    from sheetmart.plans import runs
    from sheetmart.plans.model_sql import MERGE_NEW_PROCEDURES_SQL

    folder = f"{data_dir}/sf0.001"
    got = runs.merge_new_procedures(spark, folder)
    expected = duck(folder, SHEETS + ["workbook_cell"]).execute(MERGE_NEW_PROCEDURES_SQL).fetchall()
    assert rows_of(got.collect()) == rows_of(expected)
    assert got.where("source = 'new'").count() > 0

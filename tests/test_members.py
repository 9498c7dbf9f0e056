"""Plan ids in outside tables follow a refresh: all at once, once for each refresh."""

from __future__ import annotations

import pytest

from sheetmart.plans import members, runs
from sheetmart.sources.tables import quote, replace_table

PLAN = "plan_id long, code string"


def test_ids_follow_the_code_once_for_each_refresh(spark):
    namespace, root = runs.workspace(spark, "repoint")
    old = spark.createDataFrame([(1, "A"), (2, "B"), (3, "b ")], PLAN)
    new = spark.createDataFrame([(1, "B"), (2, "A"), (3, "b")], PLAN)
    rows = [("ann", 1, "x"), ("bob", 2, "y"), ("bob", 2, "y"), ("cyd", 3, None), ("dan", None, "z")]
    replace_table(spark.createDataFrame(rows, "member string, plan_id int, _new string"), namespace, "members", root)
    table = f"{quote(namespace)}.{quote('members')}"
    read = lambda: sorted(map(tuple, spark.table(table).collect()), key=repr)

    with pytest.raises(Exception, match="no plan has the id"):
        members.repoint_plan_ids(spark, table, old.where("plan_id > 1"), new, "failed", root)
    assert read() == sorted(rows, key=repr)

    moved = sorted([("ann", 2, "x"), ("bob", 1, "y"), ("bob", 1, "y"), ("cyd", None, None), ("dan", None, "z")], key=repr)
    assert members.repoint_plan_ids(spark, table, old, new, "first", root)
    assert read() == moved
    assert not members.repoint_plan_ids(spark, table, old, new, "first", root)
    assert read() == moved
    assert members.repoint_plan_ids(spark, table, new, old, "second", root)
    assert read() == sorted([r if r[0] != "cyd" else ("cyd", None, None) for r in rows], key=repr)

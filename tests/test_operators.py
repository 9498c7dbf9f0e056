"""Generic operators on small made-up rows, including nulls, repeats and a hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetmart.operators import clean, integrity, keys
from sheetmart.sources import tables as tbl
from tests.conftest import rows_of


def test_assign_ids_matches_a_global_row_number(spark):
    # Made up for the test: repeated rows, nulls in the order column and one hot value.
    rows = [(i % 7 if i % 5 else None, f"x{i % 3}") for i in range(400)] + [(3, "hot")] * 300
    df = spark.createDataFrame(rows, "k int, v string").repartition(6)
    got = keys.assign_ids(df, "rid", ["k"], tbl.new_run_folder(spark, "ids"), ranges=5)
    order = Window.orderBy(F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last())
    want = df.select(F.row_number().over(order).cast("long").alias("rid"), "k", "v")
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.count() == len(rows)


def test_assign_ids_spreads_a_hot_row(spark, monkeypatch):
    monkeypatch.setattr(keys, "_CHUNK", 40)
    rows = [(3, "hot")] * 300 + [(i, "x") for i in range(50)]
    df = spark.createDataFrame(rows, "k int, v string")
    got = keys.assign_ids(df, "rid", ["k"], tbl.new_run_folder(spark, "ids-hot"), ranges=4)
    order = Window.orderBy(F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last())
    want = df.select(F.row_number().over(order).cast("long").alias("rid"), "k", "v")
    assert sorted(got.collect()) == sorted(want.collect())


def test_assign_ids_shuffles_rows_once_and_splits_the_copies_of_a_row(spark, monkeypatch):
    monkeypatch.setattr(keys, "_BLOCK_BITS", 4)
    df = spark.range(0, 4000, 1, 4).select(F.lit("hot").alias("v"))
    folder = tbl.new_run_folder(spark, "ids-once")
    got = keys.assign_ids(df, "rid", None, folder, ranges=4)
    # Numbered rows are only read: finding the ids takes no further shuffle.
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.agg(F.count_distinct("rid"), F.min("rid"), F.max("rid")).first() == (4000, 1, 4000)
    largest = spark.read.parquet(f"{folder}/ranges").groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest < 2000


def test_assign_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert keys.assign_ids(df, "rid", ["k"], tbl.new_run_folder(spark, "ids-empty")).count() == 0


def test_expand_counts_splits_large_counts(spark, monkeypatch):
    monkeypatch.setattr(keys, "_CHUNK", 10)
    df = spark.createDataFrame([("a", 35), ("b", 3)], "k string, _count long")
    out = keys.expand_counts(df, copy_col="n")
    got = sorted((r.k, r.n) for r in out.collect())
    assert got == sorted([("a", i) for i in range(1, 36)] + [("b", i) for i in range(1, 4)])


def test_ignore_conflicts_keeps_first_by_order(spark):
    df = spark.createDataFrame(
        [("D1", "b", 2), ("D1", "a", 5), ("D1", None, 1), ("D2", None, 3), ("D3", "z", None)],
        "code string, name string, st long",
    )
    out = clean.ignore_conflicts(df, ["code"], ["name", "st"])
    assert sorted(out.collect()) == [("D1", "a", 5), ("D2", None, 3), ("D3", "z", None)]
    existing = spark.createDataFrame([("D2",)], "code string")
    skipped = clean.ignore_conflicts(df, ["code"], ["name", "st"], existing=existing)
    assert sorted(r.code for r in skipped.collect()) == ["D1", "D3"]


def test_filters_and_dedupe(spark):
    df = spark.createDataFrame(
        [(" A ", 1.0), ("A", 1.0), ("　", 2.0), (None, 3.0), ("a", float("nan")), ("a", float("nan"))],
        "label string, x double",
    )
    assert clean.filter_required(df, ["label"]).count() == 5
    assert clean.distinct_rows(df).count() == 5
    assert rows_of(clean.dedupe_clean(df).collect()) == rows_of(
        [("A", 1.0), ("", 2.0), (None, 3.0), ("a", float("nan"))]
    )
    labels = clean.filter_nonblank(clean.dedupe_clean(df.select("label")), "label")
    assert sorted(r[0] for r in labels.collect() if r[0] is not None) == ["A", "a"]


def test_select_as_and_drop_columns(spark):
    df = spark.createDataFrame([("c", "n", 1)], "`Carrier Name` string, plan string, x int")
    out = clean.select_as(df, {"Carrier Name": "carrier_name", "x": "cost"})
    assert out.columns == ["carrier_name", "cost"]
    assert clean.drop_columns(df, ["plan", "x"]).columns == ["Carrier Name"]


def test_resolve_key_fanout_and_semi_join(spark):
    facts = spark.createDataFrame([("p1", "D1"), ("p2", "D9"), (None, "D1"), ("shared", "D1")], "plan string, code string")
    plans = spark.createDataFrame([(1, "p1"), (2, "shared"), (3, "shared")], "plan_id long, name string")
    procs = spark.createDataFrame([("D1",)], "cdt_code string")
    resolved = keys.resolve_key(facts, plans, "plan", "name", "plan_id")
    assert sorted(r.plan_id for r in resolved.collect()) == [1, 2, 3]
    fanned = keys.resolve_fanout(facts, plans, "plan", "name", "plan_id")
    assert fanned.count() == 3
    kept = keys.keep_existing(facts, F.col("code"), procs, "cdt_code")
    assert kept.columns == facts.columns and kept.count() == 3


def test_integrity_checks_find_planted_violations(spark):
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, None)], "id long, label string")
    child = spark.createDataFrame([(10, 1), (11, 4), (12, None), (13, 4)], "cid long, parent_id long")
    nulls = {r.column_name: r.null_count for r in integrity.check_not_null(parent, ["id", "label"]).collect()}
    assert nulls == {"id": 0, "label": 1}
    assert [(r.id, r.row_count) for r in integrity.check_unique(parent, "id").collect()] == [(2, 2)]
    orphans = integrity.check_foreign_key(child, parent, "parent_id", "id").collect()
    assert [(r.parent_id, r.row_count) for r in orphans] == [(4, 2)]
    spec_p = integrity.TableSpec("p", parent.schema, id_col="id", not_null=("id", "label"))
    spec_c = integrity.TableSpec(
        "c", child.schema, id_col="cid", references=(integrity.Reference("parent_id", "p", "id"),)
    )
    tables = {"p": parent, "c": child}
    found = {(r.table_name, r.check, r.column_name): r.violations for r in integrity.audit(tables, [spec_p, spec_c]).collect()}
    assert found[("p", "unique", "id")] == 2
    assert found[("p", "not_null", "label")] == 1
    assert found[("c", "foreign_key", "parent_id")] == 2
    assert found[("c", "unique", "cid")] == 0
    with pytest.raises(integrity.ValidationError):
        integrity.validate(tables, [spec_p, spec_c])
    assert integrity.dependents([spec_p, spec_c], "p") == ["c"]


def test_approximate_profile_counts_nan_once_and_stays_close(spark, data_dir):
    from sheetmart.plans import diagnostics as diag

    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (None,), (1.5,)], "x double")
    row = diag.profile_columns(df, "t", approx=True).first()
    assert (row.row_count, row.null_count, row.approx_distinct) == (6, 1, 3)
    sheet = spark.read.parquet(f"{data_dir}/sf0.01/plan_benefit_sheet.parquet")
    exact = {r.column_name: r.distinct_count for r in diag.profile_columns(sheet, "b").collect()}
    for r in diag.profile_columns(sheet, "b", approx=True).collect():
        assert abs(r.approx_distinct - exact[r.column_name]) <= 0.05 * exact[r.column_name]


def test_exact_profile_keeps_the_values_of_one_column_in_a_task(spark, capsys):
    from sheetmart.plans import diagnostics as diag

    nan = float("nan")
    df = spark.createDataFrame([(nan, "a "), (nan, "a"), (0.0, "\u00a0"), (-0.0, ""), (None, None), (1.5, "A")], "`x.y` double, value string")
    expected = [("t", "x.y", 6, 1, 3, None), ("t", "value", 6, 1, 5, 3)]
    found = diag.profile_columns(df, "t")
    assert [tuple(r) for r in found.collect()] == expected
    assert [tuple(r)[2:] for r in diag.profile_columns(df.limit(0), "t").collect()] == [(0, 0, 0, None), (0, 0, 0, 0)]
    found.explain()
    # An Expand node copies each row for every column and sums up all copies in one table.
    assert "Expand" not in capsys.readouterr().out


def test_same_rows_counts_copies_and_takes_nulls_as_equal(spark):
    frame = lambda *rows: spark.createDataFrame(rows, "`a.b` int, c string")
    left = frame((1, None), (1, None), (2, "x"))
    assert integrity.same_rows(left, frame((2, "x"), (1, None), (1, None)))
    assert not integrity.same_rows(left, frame((2, "x"), (2, "x"), (1, None)))
    assert not integrity.same_rows(left, frame((1, None), (2, "x")))
    assert integrity.same_rows(left.limit(0), frame())

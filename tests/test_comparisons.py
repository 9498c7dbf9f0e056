"""Reports that compare plans and versions, against reference SQL and rows written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import StructField, StructType, TimestampType

from sheetmart.operators.integrity import ValidationError
from sheetmart.plans import benefits as model
from sheetmart.plans import comparisons, jobs, runs
from sheetmart.plans.comparison_sql import BENEFIT_CONFLICTS_SQL, BENEFIT_TERMS_HISTORY_SQL, COMPARE_PLANS_SQL, REFRESH_BLOCKERS_SQL
from tests.conftest import duck, rows_of

SHEETS = sorted(set(model.SHEETS.values()))


@pytest.mark.parametrize(
    ("job", "sql", "tables"),
    [
        (runs.benefit_conflicts, BENEFIT_CONFLICTS_SQL, "sf0.001"),
        (runs.benefit_terms_history, BENEFIT_TERMS_HISTORY_SQL, "sf0.001"),
        (runs.compare_plans, COMPARE_PLANS_SQL, "sf0.001"),
        (runs.refresh_blockers, REFRESH_BLOCKERS_SQL, "sf0.001"),
        (runs.refresh_blockers, REFRESH_BLOCKERS_SQL, "odd"),
    ],
)
def test_report_matches_reference_sql(spark, data_dir, job, sql, tables):
    found = rows_of(job(spark, f"{data_dir}/{tables}").collect())
    assert found == rows_of(duck(f"{data_dir}/{tables}", SHEETS).execute(sql).fetchall())
    assert (len(found) > 0) == (job is not runs.refresh_blockers or tables == "odd")


def small_sheets(spark, plans, benefits, procedures=(("D1", "Exam", "Basic"), ("D2", "Crown", "Major"))):
    """Sheets made up for these tests: one or two labels in each lookup."""
    one = lambda column, *labels: spark.createDataFrame([(x,) for x in labels], f"{column} string")
    return {
        "carrier_sheet": one("carrier_name", "Acme"),
        "network_type_sheet": one("network_type", "In", "Out"),
        "plan_category_sheet": one("plan_category", "Family"),
        "plan_type_sheet": one("plan_type", "PPO"),
        "service_type_sheet": one("service_type", "Basic", "Major"),
        "procedure_sheet": spark.createDataFrame(list(procedures), "cdt_code string, procedure_name string, service_type string"),
        "plan_sheet": spark.createDataFrame(
            [("Acme", name, code, "PPO", "Family", cost) for code, name, cost in plans],
            "carrier_name string, plan_name string, plan_code string, plan_type string, plan_category string, plan_cost double",
        ),
        "plan_benefit_sheet": spark.createDataFrame(
            [("Acme", "any", name, code, "Basic", net, copay, None, flag, None, None, notes) for name, code, net, copay, flag, notes in benefits],
            "carrier_name string, plan_code string, plan_name string, cdt_code string, service_type string, network_type string, copay double, "
            "coinsurance double, annual_max_applies string, subject_to_deductible string, discount_percent double, notes string",
        ),
    }


def test_blockers_leave_out_sound_benefits_before_any_shuffle(spark):
    report = comparisons.refresh_blockers(small_sheets(spark, [("P1", "Gold", 5.0)], [("Gold", "D1", "In", 1.0, "yes", None)]))
    steps = report._jdf.queryExecution().optimizedPlan().toString().split("+- ")
    sheet = next(i for i, step in enumerate(steps) if step.startswith("LogicalRDD") and "copay#" in step)
    assert steps[sheet - 1].startswith("Filter") and "Infinity" in steps[sheet - 1]


def test_blockers_tell_whether_a_refresh_fails(spark):
    plans = [("P1", "Gold", 1e9), ("P2", None, 5.0), ("P3", "Silver", 1.0), ("P3", "Silver", 2.0), (" P3 ", "Silver", 2.0), ("P4", "Gold", float("nan"))]
    benefits = [("Gold", "D1", "In", 1e8, "maybe", None), ("Gold", "D1", "In", 1e8, "maybe", "x"), ("Gold", "D9", "In", 1e8, "maybe", None), ("Lost", "D1", "In", 1e8, "yes", None)]
    procedures = [("D1", None, "Basic"), ("D1", "Exam", "Basic"), ("D2", None, "Unlisted")]
    bad = small_sheets(spark, plans, benefits, procedures)
    assert sorted(map(tuple, comparisons.refresh_blockers(bad).collect())) == [
        ("plan", "P1", "cost", "overflow", 1),
        ("plan", "P2", "name", "null_name", 1),
        ("plan", "P3", "code", "repeated_code", 2),
        ("plan_benefit", "D1", "annual_max_applies", "invalid_flag", 2),
        ("plan_benefit", "D1", "copay", "overflow", 2),
        ("procedure", "D1", "name", "null_name", 1),
    ]
    _, root = runs.workspace(spark, "blocked")
    good = small_sheets(spark, [("P1", "Gold", 99999999.99)], [("Gold", "D1", "In", 1.0, "yes", None), ("Lost", "D1", "In", 1e9, "maybe", None)])
    assert comparisons.refresh_blockers(good).count() == 0
    jobs.full_refresh(spark, good, "blocked_good", root, dt.datetime(2026, 1, 1))
    for table in ("plan_sheet", "procedure_sheet", "plan_benefit_sheet"):
        broken = {**good, table: bad[table]}
        assert comparisons.refresh_blockers(broken).count() > 0
        with pytest.raises(ValidationError):
            jobs.full_refresh(spark, broken, "blocked_good", root, dt.datetime(2026, 1, 1))


def test_changes_between_two_versions(spark):
    _, root = runs.workspace(spark, "changes")
    row = ("Gold", "D1", "In", 5.0, "yes", None)
    old = small_sheets(spark, [("P1", "Gold", 1.0), ("P2", "Silver", 2.0), ("P3", "Bronze", 3.0), ("P4", "Iron", None)], [row, (*row[:5], "x"), ("Silver", *row[1:]), ("Iron", *row[1:])])
    new = small_sheets(spark, [("P0", "Clay", 9.0), ("P1", "Gold", 1.0), ("P3", "Bronze", 3.5), ("P4", "Iron", None)], [row, ("Gold", "D2", "Out", 5.0, None, None), ("Clay", *row[1:]), ("Iron", *row[1:])])
    built = [runs.staged_model(spark, sheets, root) for sheets in (old, new)]
    expected = [
        ("P0", "added", None, Decimal("9.00"), 1, 0),
        ("P1", "changed", Decimal("1.00"), Decimal("1.00"), 1, 1),
        ("P2", "removed", Decimal("2.00"), None, 0, 1),
        ("P3", "changed", Decimal("3.00"), Decimal("3.50"), 0, 0),
    ]
    assert sorted(map(tuple, comparisons.refresh_changes(*built).collect())) == expected
    other_way = {"added": "removed", "removed": "added", "changed": "changed"}
    swapped = sorted((p, other_way[c], b, a, n, m) for p, c, a, b, m, n in expected)
    assert sorted(map(tuple, comparisons.refresh_changes(*reversed(built)).collect())) == swapped
    assert comparisons.refresh_changes(built[0], built[0]).count() == 0


def test_rows_that_agree_in_all_terms_are_no_conflict(spark):
    terms = "copay double, coinsurance double, annual_max_applies boolean, subject_to_deductible boolean, discount_percent double"
    rows = [(1, "D1", 1, 5.0, None, True, None, None)] * 3 + [(1, "D1", 1, None, None, True, None, None), (2, "D1", 1, None, None, None, None, None), (2, "D1", 1, None, None, None, None, None), (2, "D1", 2, 1.0, None, None, None, None)]
    benefits = spark.createDataFrame(rows, f"plan_id long, cdt_code string, network_type_id long, {terms}")
    plan = spark.createDataFrame([(1, "P1"), (2, "P2")], "plan_id long, code string")
    network = spark.createDataFrame([(1, "In"), (2, "Out")], "network_type_id long, name string")
    assert [tuple(r) for r in comparisons.benefit_conflicts(benefits, plan, network).collect()] == [("P1", "D1", "In", 4, 2)]


def test_terms_history_merges_no_rows_after_its_windows(spark, data_dir, capsys):
    runs.benefit_terms_history(spark, f"{data_dir}/sf0.001").explain()
    plan = capsys.readouterr().out
    # The plan is printed from its last step to its first.  A task would hold its sorted rows and their groups at once.
    assert "Aggregate" not in plan[: plan.rindex("Window")]


def test_terms_end_when_others_are_stated_and_can_return(spark):
    _, root = runs.workspace(spark, "history")
    day = lambda n: dt.datetime(2026, 1, n)
    # Plan, copay and day of each benefit row; both plans named Gold get all of Gold's terms.
    stated = [("Gold", 5.0, 1), ("Gold", 5.0, 2), ("Gold", 5.001, 2), ("Gold", 7.0, 3), ("Gold", 8.0, 3), ("Gold", 8.0, 4), ("Gold", 5.0, 6), ("Gold", 9.0, None), ("Silver", None, 2)]
    benefits = [(name, "D1", "In", copay, "yes", f"row {i % 2}") for i, (name, copay, _) in enumerate(stated)]
    sheets = small_sheets(spark, [("P1", "Gold", 1.0), ("P2", "Gold", 1.0), ("P3", "Silver", None)], [])
    columns = sheets["plan_benefit_sheet"].schema
    rows = [("Acme", "any", n, c, "Basic", net, copay, None, flag, None, None, notes, at and day(at)) for (n, c, net, copay, flag, notes), (_, _, at) in zip(benefits, stated, strict=True)]
    sheet = lambda rows: spark.createDataFrame(rows, StructType([*columns, StructField("updated_at", TimestampType())]))
    tables = runs.staged_dimensions(spark, sheets, root)
    found = comparisons.benefit_terms_history(sheet(rows + rows[:3]), tables).select("plan_code", "copay", "valid_from", "valid_to")
    gold = [("5.00", 1, 3), ("7.00", 3, 4), ("8.00", 3, 6), ("5.00", 6, None)]
    expected = [(p, Decimal(c), day(a), b and day(b)) for p in ("P1", "P2") for c, a, b in gold] + [("P3", None, day(2), None)]
    assert rows_of(found.collect()) == rows_of(expected)
    # Made-up flag text that no load accepts fails the job, also on a row without a time.
    bad = [(*rows[7][:8], "maybe", *rows[7][9:])]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        comparisons.benefit_terms_history(sheet(rows + bad), tables).collect()

"""What a refresh would stumble over, what it changed, and how plans compare.

These reports work on sheets or built tables and compare by labels and codes, as
every refresh renews the ids.  Rows are counted or summed up before they are
joined, so plans that share a name, or one procedure with a large share of all
benefits, do not multiply the work.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.functions.text import is_valid_flag, overflows_decimal
from sheetmart.operators.clean import q
from sheetmart.operators.keys import keep_existing, lookup_labels, resolve_keys
from sheetmart.plans import benefits as model

TERMS = ("copay", "coinsurance", "annual_max_applies", "subject_to_deductible", "discount_percent")


# --------------------------------------------------------------------------- before a refresh


def refresh_blockers(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Everything in the sheets that would make a full refresh fail: no rows means that it succeeds.

    Returns ``table_name, code, column_name, reason, row_count``.  ``null_name`` is a procedure or
    plan without a name, ``repeated_code`` a plan code of several plans, ``overflow`` an amount that
    does not fit its column, ``invalid_flag`` text that is no flag.  Only rows that the load would
    use count, each distinct row once; the report itself never fails on such values.
    """
    labels = {t: lookup_labels(sheets[model.SHEETS[t]], column, "label") for t, column in model.LOOKUP_SOURCE.items()}
    known = lambda rows, column, table: keep_existing(rows, q(column), labels[table], "label")
    procedures = known(model.procedure_rows(sheets["procedure_sheet"]), "service_type", "service_type")
    plans = model.plan_rows(sheets["plan_sheet"])
    for column, table in (("carrier_name", "carrier"), ("plan_type", "plan_type"), ("plan_category", "plan_category")):
        plans = known(plans, column, table)
    checks = [(c, "overflow", overflows_decimal(c)) for c in model.BENEFIT_NUMBERS]
    checks += [(c, "invalid_flag", ~is_valid_flag(c)) for c in ("annual_max_applies", "subject_to_deductible")]
    # Benefits are many and nothing refers to them, so only those that fail a check are merged and matched.
    benefits = model.benefit_rows(sheets["plan_benefit_sheet"]).where(reduce(or_, [bad for _, _, bad in checks]))
    benefits = keep_existing(benefits, q("cdt_code"), procedures, "cdt_code")
    benefits = keep_existing(benefits, q("plan_name"), plans, "plan_name")
    benefits = known(known(benefits, "network_type", "network_type"), "service_type", "service_type")

    repeated = plans.groupBy(q("plan_code").alias("code")).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    repeated = repeated.select(F.lit("plan").alias("table_name"), "code", F.lit("code").alias("column_name"), F.lit("repeated_code").alias("reason"), "row_count")
    found = [
        _faults("procedure", procedures, "cdt_code", [("name", "null_name", q("name").isNull())]),
        _faults("plan", plans, "plan_code", [("name", "null_name", q("plan_name").isNull()), ("cost", "overflow", overflows_decimal("plan_cost"))]),
        repeated,
        _faults("plan_benefit", benefits, "cdt_code", checks),
    ]
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def _faults(table: str, rows: DataFrame, code: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Rows that fail a check, counted per code, column and reason in one pass."""
    every = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("reason"), bad.alias("bad")) for c, r, bad in checks])
    failed = rows.select(q(code).alias("code"), F.explode(F.filter(every, lambda check: check["bad"])).alias("check"))
    counted = failed.groupBy("code", "check.column_name", "check.reason").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.lit(table).alias("table_name"), "code", "column_name", "reason", "row_count")


# --------------------------------------------------------------------------- after a refresh


def _labelled_benefits(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Benefit rows by codes and labels, without ids; ``rows`` is 1 in each."""
    rows = tables["plan_benefit"].withColumn("rows", F.lit(1).cast("long"))
    network = tables["network_type"].select("network_type_id", F.col("name").alias("network_type"))
    service = tables["service_type"].select("service_type_id", F.col("type").alias("service_type"))
    plans = tables["plan"].select("plan_id", F.col("code").alias("plan_code"))
    named = rows.join(plans, "plan_id").join(network, "network_type_id").join(service, "service_type_id")
    return named.select("plan_code", "cdt_code", "network_type", "service_type", *TERMS, "rows")


def _labelled_plans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per plan code: its cost, and a struct of all its values by label."""
    carrier = tables["carrier"].select("carrier_id", F.col("name").alias("carrier"))
    kind = tables["plan_type"].select("plan_type_id", F.col("name").alias("type"))
    category = tables["plan_category"].select("plan_category_id", "category")
    joined = tables["plan"].join(carrier, "carrier_id").join(kind, "plan_type_id").join(category, "plan_category_id")
    return joined.select(F.col("code").alias("plan_code"), "cost", F.struct("name", "carrier", "type", "category", "cost").alias("values"))


def refresh_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Plans that differ between two versions of the model tables, whatever their ids are.

    Returns ``plan_code, change, old_cost, new_cost, benefits_added, benefits_removed``.  ``change``
    is ``added``, ``removed`` or ``changed``; the last also where only benefits differ.  Benefits
    are compared as often as they occur, so one copy more is one benefit added.
    """
    signed = _labelled_benefits(new).unionByName(_labelled_benefits(old).withColumn("rows", -F.col("rows")))
    keys = [c for c in signed.columns if c != "rows"]
    beyond = signed.groupBy(*keys).agg(F.sum("rows").alias("rows")).where("rows <> 0")
    moved = beyond.groupBy("plan_code").agg(
        F.sum(F.greatest("rows", F.lit(0))).alias("benefits_added"), F.sum(F.greatest(-F.col("rows"), F.lit(0))).alias("benefits_removed")
    )
    side = lambda tables, name: _labelled_plans(tables).select("plan_code", F.col("cost").alias(f"{name}_cost"), F.col("values").alias(name))
    both = side(old, "old").join(side(new, "new"), "plan_code", "full_outer").join(moved, "plan_code", "left")
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")) | F.col("benefits_added").isNotNull(), "changed")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("benefits_added", "benefits_removed")]
    return both.select("plan_code", change.alias("change"), "old_cost", "new_cost", *counts).where("change is not null")


# --------------------------------------------------------------------------- among plans


def benefits_by_label(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every published benefit row with codes and labels in place of ids, equal rows kept."""
    label = lambda table, name: tables[table].select(f"{table}_id", F.col(model.SPECS[table].columns[1]).alias(name))
    plans = tables["plan"].join(label("carrier", "carrier_name"), "carrier_id").join(label("plan_type", "plan_type"), "plan_type_id")
    plans = plans.join(label("plan_category", "plan_category"), "plan_category_id")
    plans = plans.select("plan_id", "carrier_name", F.col("code").alias("plan_code"), "plan_type", "plan_category")
    named = tables["plan_benefit"].join(plans, "plan_id").join(label("network_type", "network_type"), "network_type_id")
    return named.join(label("service_type", "service_type"), "service_type_id").select(
        "carrier_name", "plan_code", "plan_type", "plan_category", "cdt_code", "network_type", "service_type", *TERMS
    )


def benefit_conflicts(plan_benefit: DataFrame, plan: DataFrame, network_type: DataFrame) -> DataFrame:
    """Plans that state several combinations of terms for one procedure and network.

    Returns ``plan_code, cdt_code, network_type, benefit_rows, variants``.  Null terms equal null
    and differ from every value.  Service types and notes are no terms.
    """
    key = ["plan_id", "cdt_code", "network_type_id"]
    each = plan_benefit.groupBy(*key, *TERMS).agg(F.count(F.lit(1)).alias("rows"))
    found = each.groupBy(*key).agg(F.sum("rows").cast("long").alias("benefit_rows"), F.count(F.lit(1)).alias("variants")).where("variants > 1")
    network = network_type.select("network_type_id", F.col("name").alias("network_type"))
    named = found.join(plan.select("plan_id", F.col("code").alias("plan_code")), "plan_id").join(network, "network_type_id")
    return named.select("plan_code", "cdt_code", "network_type", "benefit_rows", "variants")


def _benefits_by_plan_name(rows: DataFrame, tables: Mapping[str, DataFrame], also: Sequence[str]) -> DataFrame:
    """The benefit rows that the load keeps, cast as stored, once for all plans of a name.

    They have ``plan_name`` and ``network_type`` and the columns in ``also`` besides the stored ones.
    """
    rows = keep_existing(rows, q("cdt_code"), tables["procedure"], "cdt_code")
    rows = keep_existing(rows, q("plan_name"), tables["plan"], "name")
    lookups = [("network_type", tables["network_type"], "name", "network_type_id"), ("service_type", tables["service_type"], "type", "service_type_id")]
    labelled = resolve_keys(rows, lookups, keep_labels=True).withColumn("plan_id", F.lit(0))
    return model.type_benefits(labelled, None, also=["plan_name", "network_type", *also])


def compare_plans(plan_benefit_sheet: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """What each plan covers per network and service type: procedures, copays and coinsurance.

    ``tables`` holds the seven built tables that benefits refer to.  Benefits are summed up by plan
    name first and then joined to the plans of that name, so shared names cost nothing.  Amounts are
    compared as stored; a plan may state coinsurance as a fraction, another as a percent.
    """
    typed = _benefits_by_plan_name(model.benefit_rows(plan_benefit_sheet), tables, ["service_type"])
    extremes = [f(c).alias(f"{name}_{c}") for c in ("copay", "coinsurance") for name, f in (("min", F.min), ("max", F.max))]
    summed = typed.groupBy("plan_name", "network_type", "service_type").agg(F.count_distinct("cdt_code").alias("procedures"), *extremes)
    carrier = tables["carrier"].select("carrier_id", F.col("name").alias("carrier_name"))
    plans = tables["plan"].join(carrier, "carrier_id").select(F.col("code").alias("plan_code"), F.col("name").alias("plan_name"), "carrier_name", "cost")
    return summed.join(plans, "plan_name").select(
        "plan_code", "plan_name", "carrier_name", "cost", "network_type", "service_type", "procedures",
        "min_copay", "max_copay", "min_coinsurance", "max_coinsurance",
    )


def benefit_terms_history(plan_benefit_sheet: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Which terms each plan gave for a procedure and network, and from when until when.

    At every instant at which the sheet's ``updated_at`` states terms for a plan, procedure and
    network, these come into force and all others end.  Returns one row for each longest unbroken
    period of the same terms: ``plan_code, cdt_code, network_type``, the terms, ``valid_from`` and
    ``valid_to``, which is null while they are in force.  Different terms of one instant hold side
    by side.  Rows without ``updated_at`` state nothing, but still fail the job if the load would
    fail on them.  Periods are found by plan name and then joined to the plans of that name.
    """
    # Notes are no terms: without them fewer rows are distinct, and the scan skips the column.
    sheet = plan_benefit_sheet.withColumn("notes", F.lit(None).cast("string"))
    typed = _benefits_by_plan_name(model.benefit_rows(sheet, ["updated_at"]), tables, ["updated_at"])
    key = ["plan_name", "cdt_code", "network_type"]
    stated = typed.select(*key, *TERMS, "updated_at")

    # All windows share the partitioning of the first, and repeated rows share their steps, so rows are
    # sorted twice and never merged.  Steps count back from the latest instant.  Rows without an instant
    # go only after the first window: dropped earlier, they would not be checked.
    latest_first = Window.partitionBy(*key).orderBy(F.unix_micros("updated_at").desc_nulls_last())
    later = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    stated = stated.withColumns({"step": F.dense_rank().over(latest_first), "until": F.min("updated_at").over(later)}).where("updated_at is not null")
    same = Window.partitionBy(*key, *TERMS).orderBy("step")
    stated = stated.withColumns({"newer": F.lag("step").over(same), "older": F.lead("step").over(same)})
    # The newest row of a period tells its end, its oldest row the start.
    ends = F.when(F.col("newer").isNull() | (F.col("newer") < F.col("step") - 1), F.struct("until"))
    stated = stated.withColumn("end", F.last(ends, ignorenulls=True).over(same))
    found = stated.where("older is null or older > step + 1").select(*key, *TERMS, F.col("updated_at").alias("valid_from"), F.col("end.until").alias("valid_to"))

    plans = tables["plan"].select(F.col("code").alias("plan_code"), F.col("name").alias("plan_name"))
    return found.join(plans, "plan_name").select("plan_code", "cdt_code", "network_type", *TERMS, "valid_from", "valid_to")

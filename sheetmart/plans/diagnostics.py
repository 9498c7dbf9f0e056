"""Reports that explain a load: rejected rows with reasons, conflicts, fan-out, profiles.

Each report is one lazy DataFrame over the sheets and the built tables.
Per-label counts are aggregated before they are joined, so a label held by a
large share of the rows is one record by the time it crosses a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from sheetmart.functions.text import flag_value, strip_text
from sheetmart.operators.clean import q
from sheetmart.plans.benefits import BENEFIT_REQUIRED, LOOKUP_SOURCE, SHEETS, SPECS, procedure_candidates


def _in_dim(df: DataFrame, key: Column, dim_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` occurs among the single column of ``dim_keys``."""
    keys = dim_keys.distinct().select(F.col(dim_keys.columns[0]).alias(f"_{flag}_k"), F.lit(True).alias(flag))
    joined = df.join(keys, key == F.col(f"_{flag}_k"), "left")
    return joined.drop(f"_{flag}_k").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _first_reason(pairs: Sequence[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in pairs:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _label(c: str) -> Column:
    return strip_text(q(c).cast(StringType()))


# --------------------------------------------------------------------------- rejects


def plan_rejects(plan_sheet: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Plan sheet rows the plan load drops, unchanged, with their first reason."""
    cols = plan_sheet.columns
    df = _in_dim(plan_sheet, _label("carrier_name"), lookups["carrier"].select("name"), "_carrier")
    df = _in_dim(df, _label("plan_type"), lookups["plan_type"].select("name"), "_type")
    df = _in_dim(df, _label("plan_category"), lookups["plan_category"].select("category"), "_category")
    reason = _first_reason(
        [
            (q("plan_code").isNull(), "missing_code"),
            (~F.col("_carrier"), "unknown_carrier"),
            (~F.col("_type"), "unknown_plan_type"),
            (~F.col("_category"), "unknown_plan_category"),
        ]
    )
    return df.select(*[q(c) for c in cols], reason.alias("reason")).where(F.col("reason").isNotNull())


def procedure_rejects(procedure_sheet: DataFrame, service_type: DataFrame, procedure: DataFrame) -> DataFrame:
    """Procedure sheet rows that do not become a procedure row, with their first reason.

    ``lost_conflict`` marks a row whose code is kept with another name or
    service type; rows equal to the kept row after stripping are not rejects.
    """
    cols = procedure_sheet.columns
    types = service_type.select(F.col("type").alias("_st_label"), F.col("service_type_id").alias("_st_id"))
    df = procedure_sheet.join(types, _label("service_type") == F.col("_st_label"), "left")
    kept = procedure.select(
        F.col("cdt_code").alias("_k_code"), F.col("name").alias("_k_name"), F.col("service_type_id").alias("_k_st")
    )
    df = df.join(kept, _label("cdt_code") == F.col("_k_code"), "left")
    same = _label("procedure_name").eqNullSafe(F.col("_k_name")) & F.col("_st_id").eqNullSafe(F.col("_k_st"))
    reason = _first_reason(
        [
            (q("cdt_code").isNull(), "missing_code"),
            (F.col("_st_id").isNull(), "unknown_service_type"),
            (F.col("_k_code").isNotNull() & ~same, "lost_conflict"),
        ]
    )
    return df.select(*[q(c) for c in cols], reason.alias("reason")).where(F.col("reason").isNotNull())


def benefit_rejects(
    plan_benefit_sheet: DataFrame,
    procedure: DataFrame,
    plan: DataFrame,
    network_type: DataFrame,
    service_type: DataFrame,
) -> DataFrame:
    """Benefit sheet rows that reach no benefit row, unchanged, with their first reason."""
    cols = plan_benefit_sheet.columns
    df = _in_dim(plan_benefit_sheet, _label("cdt_code"), procedure.select("cdt_code"), "_proc")
    df = _in_dim(df, _label("plan_name"), plan.select("name"), "_plan")
    df = _in_dim(df, _label("network_type"), network_type.select("name"), "_net")
    df = _in_dim(df, _label("service_type"), service_type.select("type"), "_svc")
    missing = None
    for c in BENEFIT_REQUIRED:
        term = q(c).isNull()
        missing = term if missing is None else missing | term
    reason = _first_reason(
        [
            (missing, "missing_required"),
            (~F.col("_proc"), "unknown_procedure"),
            (~F.col("_plan"), "unknown_plan_name"),
            (~F.col("_net"), "unknown_network_type"),
            (~F.col("_svc"), "unknown_service_type"),
        ]
    )
    return df.select(*[q(c) for c in cols], reason.alias("reason")).where(F.col("reason").isNotNull())


def lookup_rejects(sheet: DataFrame, column: str) -> DataFrame:
    """Lookup sheet rows dropped for a null label or a label blank after stripping."""
    reason = F.when(q(column).isNull(), F.lit("null_label")).when(_label(column) == F.lit(""), F.lit("blank_label"))
    return sheet.select(*[q(c) for c in sheet.columns], reason.alias("reason")).where(F.col("reason").isNotNull())


def load_reject_summary(sheets: Mapping[str, DataFrame], built: Mapping[str, DataFrame]) -> DataFrame:
    """Rows dropped per sheet and reason: ``table_name, reason, row_count``."""
    parts = [
        ("procedure_sheet", procedure_rejects(sheets["procedure_sheet"], built["service_type"], built["procedure"])),
        ("plan_sheet", plan_rejects(sheets["plan_sheet"], built)),
        (
            "plan_benefit_sheet",
            benefit_rejects(
                sheets["plan_benefit_sheet"], built["procedure"], built["plan"], built["network_type"], built["service_type"]
            ),
        ),
    ]
    parts += [(SHEETS[t], lookup_rejects(sheets[SHEETS[t]], LOOKUP_SOURCE[t])) for t in LOOKUP_SOURCE]
    out = None
    for name, rej in parts:
        counted = rej.groupBy("reason").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "reason", "row_count"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


# --------------------------------------------------------------------------- explanations


def procedure_conflicts(procedure_sheet: DataFrame, service_type: DataFrame) -> DataFrame:
    """Codes with two or more candidate rows, their count, and the candidate kept."""
    cand = procedure_candidates(procedure_sheet, service_type)
    first = F.min(
        F.struct(
            q("name").isNull().alias("_n0"),
            q("name").alias("_o0"),
            q("service_type").isNull().alias("_n1"),
            q("service_type").alias("_o1"),
            q("service_type_id").alias("_id"),
        )
    )
    return (
        cand.groupBy("cdt_code")
        .agg(F.count(F.lit(1)).alias("candidates"), first.alias("_k"))
        .where(F.col("candidates") >= 2)
        .select("cdt_code", "candidates", F.col("_k._o0").alias("kept_name"), F.col("_k._id").alias("kept_service_type_id"))
    )


def plan_name_fanout(plan: DataFrame, plan_benefit: DataFrame) -> DataFrame:
    """Names shared by several plans, how many, and the benefit rows of those plans."""
    per_plan = plan_benefit.groupBy("plan_id").agg(F.count(F.lit(1)).alias("_rows"))
    shared = plan.groupBy("name").agg(F.count(F.lit(1)).alias("plan_count")).where(F.col("plan_count") >= 2)
    plans = plan.join(shared.select("name"), "name", "left_semi").join(per_plan, "plan_id", "left")
    rows = plans.groupBy("name").agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("benefit_rows"))
    return shared.join(rows, "name").select("name", "plan_count", "benefit_rows")


def service_type_mismatch(plan_benefit: DataFrame, procedure: DataFrame) -> DataFrame:
    """Benefit rows whose service type differs from their procedure's, per pair of ids."""
    per_pair = plan_benefit.groupBy("cdt_code", "service_type_id").agg(F.count(F.lit(1)).alias("_rows"))
    proc = procedure.select("cdt_code", F.col("service_type_id").alias("procedure_service_type_id"))
    joined = per_pair.join(proc, "cdt_code").where(F.col("procedure_service_type_id") != F.col("service_type_id"))
    return joined.groupBy("procedure_service_type_id", F.col("service_type_id").alias("benefit_service_type_id")).agg(
        F.sum("_rows").cast("long").alias("benefit_rows")
    )


def coinsurance_scale(plan_benefit_sheet: DataFrame) -> DataFrame:
    """How each carrier states coinsurance on its benefit rows: as fractions or as percents.

    A value above 1 reads as a percent (``20`` for 20%), one in ``(0, 1]`` as a
    fraction (``0.2``); zero and negative values are stated but read as neither,
    and null and NaN are not stated.  ``scale`` is ``percent`` or ``fraction``
    when a carrier uses only that form, ``mixed`` when it uses both and
    ``unknown`` when it uses neither, so carriers that need their values rescaled
    stand next to those that do not.  Carriers are those that the rows name;
    rows that name none count under a null name.
    """
    name = F.nullif(_label("carrier_name"), F.lit(""))
    c = F.nanvl(q("coinsurance").cast("double"), F.lit(None).cast("double"))
    counts = plan_benefit_sheet.groupBy(name.alias("carrier_name")).agg(
        F.count(F.lit(1)).alias("benefit_rows"),
        F.count(c).alias("stated_rows"),
        F.count_if((c > 0) & (c <= 1)).alias("fraction_rows"),
        F.count_if(c > 1).alias("percent_rows"),
        F.count_if(c == 0).alias("zero_rows"),
        F.count_if(c < 0).alias("negative_rows"),
        F.max(c).alias("max_coinsurance"),
    )
    fraction, percent = F.col("fraction_rows") > 0, F.col("percent_rows") > 0
    scale = F.when(fraction & percent, "mixed").when(percent, "percent").when(fraction, "fraction").otherwise("unknown")
    return counts.withColumn("scale", scale)


def benefit_plan_code_mismatch(plan_benefit_sheet: DataFrame, plan: DataFrame) -> DataFrame:
    """Matches by plan name whose plan code differs from the benefit row's code."""
    rows = plan_benefit_sheet
    for c in BENEFIT_REQUIRED:
        rows = rows.where(q(c).isNotNull())
    per_pair = rows.groupBy(_label("plan_name").alias("_name"), _label("plan_code").alias("benefit_plan_code")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    plans = plan.select(F.col("name").alias("_name"), F.col("code").alias("matched_plan_code"))
    joined = per_pair.join(plans, "_name").where(F.col("benefit_plan_code") != F.col("matched_plan_code"))
    return joined.groupBy("benefit_plan_code", "matched_plan_code").agg(F.sum("_rows").cast("long").alias("row_count"))


def unmatched_labels(sheets: Mapping[str, DataFrame], built: Mapping[str, DataFrame]) -> DataFrame:
    """Stripped labels that match no lookup or dimension row, with their source row counts."""
    checks = [
        ("plan_sheet", "carrier_name", built["carrier"].select("name")),
        ("plan_sheet", "plan_type", built["plan_type"].select("name")),
        ("plan_sheet", "plan_category", built["plan_category"].select("category")),
        ("procedure_sheet", "service_type", built["service_type"].select("type")),
        ("plan_benefit_sheet", "cdt_code", built["procedure"].select("cdt_code")),
        ("plan_benefit_sheet", "plan_name", built["plan"].select("name")),
        ("plan_benefit_sheet", "network_type", built["network_type"].select("name")),
        ("plan_benefit_sheet", "service_type", built["service_type"].select("type")),
    ]
    out = None
    for table, column, dim in checks:
        labels = (
            sheets[table]
            .where(q(column).isNotNull())
            .groupBy(_label(column).alias("label"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        keys = dim.select(F.col(dim.columns[0]).alias("_k")).distinct()
        orphans = labels.join(keys, F.col("label") == F.col("_k"), "left_anti").select(
            F.lit(table).alias("source_table"), F.lit(column).alias("source_column"), "label", "row_count"
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def label_variants(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Lookup labels that differ only in letter case, grouped by their lower-case form."""
    out = None
    for table, column in LOOKUP_SOURCE.items():
        sheet = SHEETS[table]
        labels = (
            sheets[sheet]
            .where(q(column).isNotNull())
            .select(_label(column).alias("label"))
            .where(F.col("label") != F.lit(""))
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("_rows"))
        )
        groups = (
            labels.groupBy(F.lower("label").alias("folded"))
            .agg(
                F.array_sort(F.collect_list("label")).alias("variants"),
                F.sum("_rows").cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("_n"),
            )
            .where(F.col("_n") >= 2)
            .select(F.lit(sheet).alias("source_table"), "folded", "variants", "row_count")
        )
        out = groups if out is None else out.unionByName(groups)
    return out


def flag_table(plan_benefit_sheet: DataFrame, columns: Sequence[str] = ("annual_max_applies", "subject_to_deductible")) -> DataFrame:
    """Each distinct non-null flag text as found, its boolean value and whether it is valid."""
    texts = None
    for c in columns:
        part = plan_benefit_sheet.select(q(c).cast(StringType()).alias("flag_text"))
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.where(F.col("flag_text").isNotNull()).distinct()
    value = flag_value("flag_text")
    return texts.select("flag_text", value.alias("value"), value.isNotNull().alias("valid"))


# --------------------------------------------------------------------------- profiles


def _exact_profile(df: DataFrame, table_name: str, field: StructField) -> DataFrame:
    """The profile of one column, from its distinct values and how often each occurs."""
    values = df.select(q(field.name).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    stripped = F.count_distinct(strip_text("value")) if isinstance(field.dataType, StringType) else F.lit(None)
    return values.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("value").cast("long").alias("distinct_count"),
        stripped.cast("long").alias("distinct_stripped"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"), "*")


def profile_columns(df: DataFrame, table_name: str, approx: bool = False, rsd: float = 0.015) -> DataFrame:
    """One row per column: rows, nulls and distinct non-null values (stripped too for text).

    The exact profile reads each column by itself, so that a task holds the values of one column
    and not of all; the approximate one uses HyperLogLog sketches, one pass with no shuffle of values.
    ``rsd`` 0.015 gives 8,192 registers per column, a standard error near 1.2%, so
    a 5% error is more than four standard errors away; smaller values make every
    sketch, and the job, much larger.
    """
    fields = df.schema.fields
    if not approx:
        return reduce(DataFrame.unionByName, [_exact_profile(df, table_name, f) for f in fields])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = q(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, (DoubleType, FloatType)):
            # The sketch hashes raw bits: make every NaN, and -0.0, one value as exact counts do.
            c = F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
        aggs.append(F.approx_count_distinct(c, rsd).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        parts = [
            F.lit(table_name).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.col("_rows").cast("long").alias("row_count"),
            F.col(f"_null{i}").cast("long").alias("null_count"),
            F.col(f"_d{i}").cast("long").alias("approx_distinct"),
        ]
        rows.append(F.struct(*parts))
    return stats.select(F.explode(F.array(*rows)).alias("_p")).select("_p.*")


def profile_sheets(sheets: Mapping[str, DataFrame], names: Sequence[str], approx: bool = False) -> DataFrame:
    out = None
    for n in names:
        p = profile_columns(sheets[n], n, approx=approx)
        out = p if out is None else out.unionByName(p)
    return out


def load_report(spark, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, column_names`` for each stored table."""
    rows = [(n, df.count(), list(df.columns)) for n, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_names array<string>")

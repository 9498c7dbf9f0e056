"""The dental benefits model: eight related tables built from eight sheets.

Lookups (carrier, network type, plan category, plan type, service type) are
distinct stripped labels with dense ids.  ``procedure`` keeps one row per CDT
code with a known service type, ``plan`` resolves three lookups per plan code,
and ``plan_benefit`` matches each benefit row to its procedure, to *every* plan
sharing its plan name, and to its network and service type.

Every builder is a lazy ``DataFrame -> DataFrame`` plan.  Conditions that must
fail a load (a null name, a repeated plan code, an amount that overflows, flag
text that is not a flag) are ``raise_error`` expressions inside that plan, so
they cost no extra pass over the data and fire only for rows that survive the
filters and joins before them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sheetmart.functions.text import MONEY, strip_strings, strip_text, to_boolean, to_decimal
from sheetmart.operators.clean import filter_required, ignore_conflicts, labels_as_text, q
from sheetmart.operators.integrity import Reference, TableSpec
from sheetmart.operators.keys import assign_ids, build_lookup, keep_existing, resolve_fanout, resolve_keys


def _fields(*pairs: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t) for n, t in pairs])


def _lookup_spec(name: str, id_col: str, label: str) -> TableSpec:
    return TableSpec(name, _fields((id_col, LongType()), (label, StringType())), id_col, (label,), (), (id_col, label))


CARRIER = _lookup_spec("carrier", "carrier_id", "name")
PLAN_TYPE = _lookup_spec("plan_type", "plan_type_id", "name")
NETWORK_TYPE = _lookup_spec("network_type", "network_type_id", "name")
SERVICE_TYPE = _lookup_spec("service_type", "service_type_id", "type")
PLAN_CATEGORY = _lookup_spec("plan_category", "plan_category_id", "category")

PROCEDURE = TableSpec(
    "procedure",
    _fields(("cdt_code", StringType()), ("name", StringType()), ("service_type_id", LongType())),
    None,
    ("cdt_code",),
    (Reference("service_type_id", "service_type", "service_type_id"),),
    ("cdt_code", "name", "service_type_id"),
)

PLAN = TableSpec(
    "plan",
    _fields(
        ("plan_id", LongType()),
        ("carrier_id", LongType()),
        ("plan_type_id", LongType()),
        ("plan_category_id", LongType()),
        ("code", StringType()),
        ("name", StringType()),
        ("cost", MONEY),
        ("load_timestamp", TimestampType()),
    ),
    "plan_id",
    ("code",),
    (
        Reference("carrier_id", "carrier", "carrier_id"),
        Reference("plan_type_id", "plan_type", "plan_type_id"),
        Reference("plan_category_id", "plan_category", "plan_category_id"),
    ),
    ("plan_id", "carrier_id", "plan_type_id", "plan_category_id", "code", "name"),
)

PLAN_BENEFIT = TableSpec(
    "plan_benefit",
    _fields(
        ("plan_benefit_id", LongType()),
        ("plan_id", LongType()),
        ("cdt_code", StringType()),
        ("network_type_id", LongType()),
        ("service_type_id", LongType()),
        ("copay", MONEY),
        ("coinsurance", MONEY),
        ("annual_max_applies", BooleanType()),
        ("subject_to_deductible", BooleanType()),
        ("discount_percent", MONEY),
        ("load_timestamp", TimestampType()),
    ),
    "plan_benefit_id",
    (),
    (
        Reference("plan_id", "plan", "plan_id", on_delete_cascade=True),
        Reference("cdt_code", "procedure", "cdt_code"),
        Reference("network_type_id", "network_type", "network_type_id"),
        Reference("service_type_id", "service_type", "service_type_id"),
    ),
    ("plan_benefit_id", "plan_id", "cdt_code", "network_type_id", "service_type_id"),
)

# Parents before children: the order in which tables are built and published.
MODEL: tuple[TableSpec, ...] = (
    CARRIER,
    NETWORK_TYPE,
    PLAN_CATEGORY,
    PLAN_TYPE,
    SERVICE_TYPE,
    PROCEDURE,
    PLAN,
    PLAN_BENEFIT,
)
SPECS: dict[str, TableSpec] = {s.name: s for s in MODEL}

# Sheet of each model table, and for lookups the sheet column holding the label.
SHEETS = {
    "carrier": "carrier_sheet",
    "network_type": "network_type_sheet",
    "plan_category": "plan_category_sheet",
    "plan_type": "plan_type_sheet",
    "service_type": "service_type_sheet",
    "procedure": "procedure_sheet",
    "plan": "plan_sheet",
    "plan_benefit": "plan_benefit_sheet",
}
LOOKUP_SOURCE = {
    "carrier": "carrier_name",
    "network_type": "network_type",
    "plan_category": "plan_category",
    "plan_type": "plan_type",
    "service_type": "service_type",
}
LOOKUPS = tuple(LOOKUP_SOURCE)

# Display headers of each workbook sheet and the sheet columns they land in.
SHEET_HEADERS: dict[str, dict[str, str]] = {
    "Carrier": {"Carrier Name": "carrier_name"},
    "Network Type": {"Network Type": "network_type"},
    "Plan Category": {"Plan Category": "plan_category"},
    "Plan Type": {"Plan Type": "plan_type"},
    "Service Type": {"Service Type": "service_type"},
    "Procedure": {"CDT Code": "cdt_code", "Procedure Name": "procedure_name", "Service Type": "service_type"},
    "Plan": {
        "Carrier Name": "carrier_name",
        "Plan Name": "plan_name",
        "Plan Code": "plan_code",
        "Plan Type": "plan_type",
        "Plan Category": "plan_category",
        "Plan Cost": "plan_cost",
    },
    "Plan Benefit": {
        "Carrier Name": "carrier_name",
        "Plan Code": "plan_code",
        "Plan Name": "plan_name",
        "CDT Code": "cdt_code",
        "Service Type": "service_type",
        "Network Type": "network_type",
        "Copay": "copay",
        "Coinsurance": "coinsurance",
        "Annual Max Applies": "annual_max_applies",
        "Subject To Deductible": "subject_to_deductible",
        "Discount Percent": "discount_percent",
        "Notes": "notes",
    },
}
SHEET_OF_TABLE = {
    "carrier": "Carrier",
    "network_type": "Network Type",
    "plan_category": "Plan Category",
    "plan_type": "Plan Type",
    "service_type": "Service Type",
    "procedure": "Procedure",
    "plan": "Plan",
    "plan_benefit": "Plan Benefit",
}

PLAN_TEXT = ("carrier_name", "plan_name", "plan_code", "plan_type", "plan_category")
BENEFIT_REQUIRED = ("carrier_name", "plan_code", "plan_name", "cdt_code")
BENEFIT_PROJECTED = (
    "plan_name",
    "cdt_code",
    "service_type",
    "network_type",
    "copay",
    "coinsurance",
    "annual_max_applies",
    "subject_to_deductible",
    "discount_percent",
    "notes",
)
BENEFIT_TEXT = ("plan_name", "cdt_code", "service_type", "network_type", "annual_max_applies", "subject_to_deductible", "notes")
BENEFIT_NUMBERS = ("copay", "coinsurance", "discount_percent")


def _fail_if(cond, message) -> F.Column:
    return F.when(cond, F.raise_error(message))


# --------------------------------------------------------------------------- lookups


def _ids_folder(scratch: str, table: str) -> str:
    return f"{scratch}/ids/{table}-{uuid.uuid4().hex[:12]}"


def build_lookup_table(sheet: DataFrame, table: str, scratch: str) -> DataFrame:
    """One lookup table (carrier, network type, plan category, plan type or service type).

    Ids are 1..N in label order.
    """
    spec = SPECS[table]
    return build_lookup(sheet, LOOKUP_SOURCE[table], spec.columns[1], spec.id_col, _ids_folder(scratch, table))


# --------------------------------------------------------------------------- procedure


def procedure_rows(procedure_sheet: DataFrame) -> DataFrame:
    """Procedure sheet rows with a code: ``cdt_code, name, service_type``, stripped, distinct."""
    rows = procedure_sheet.where(q("cdt_code").isNotNull()).select(
        q("cdt_code").alias("cdt_code"), q("procedure_name").alias("name"), q("service_type").alias("service_type")
    )
    return strip_strings(labels_as_text(rows, ["cdt_code", "name", "service_type"])).distinct()


def procedure_candidates(procedure_sheet: DataFrame, service_type: DataFrame) -> DataFrame:
    """Distinct stripped procedure rows joined to the service type lookup.

    Columns ``cdt_code, name, service_type, service_type_id``; the name may be null.
    """
    joined = resolve_keys(
        procedure_rows(procedure_sheet),
        [("service_type", service_type, "type", "service_type_id")],
        keep_labels=True,
    )
    return joined.select("cdt_code", "name", "service_type", "service_type_id")


def keep_first_procedure(candidates: DataFrame) -> DataFrame:
    """Per code, the candidate first by name then service type label (ascending, nulls last)."""
    return ignore_conflicts(candidates, ["cdt_code"], ["name", "service_type"])


def build_procedure(procedure_sheet: DataFrame, service_type: DataFrame) -> DataFrame:
    """One row per stripped CDT code that has a known service type.

    A candidate with a null name fails the query when evaluated, also where another is kept.
    """
    missing = _fail_if(q("name").isNull(), F.concat(F.lit("procedure name is null for code "), q("cdt_code")))
    candidates = procedure_candidates(procedure_sheet, service_type)
    kept = keep_first_procedure(candidates.withColumn("name", F.coalesce(q("name"), missing)))
    return kept.select(*PROCEDURE.columns)


# --------------------------------------------------------------------------- plan


def plan_rows(plan_sheet: DataFrame) -> DataFrame:
    """Plan sheet rows with a code, stripped and distinct over the six loaded columns."""
    rows = plan_sheet.where(q("plan_code").isNotNull()).select(*[q(c) for c in PLAN_TEXT], q("plan_cost").cast(DoubleType()).alias("plan_cost"))
    return strip_strings(labels_as_text(rows, PLAN_TEXT)).distinct()


def resolve_plan_labels(rows: DataFrame, carrier: DataFrame, plan_type: DataFrame, plan_category: DataFrame) -> DataFrame:
    """Swap carrier, plan type and category labels for ids: ``carrier_id, plan_type_id,
    plan_category_id, code, name, plan_cost``; rows with an unknown label drop."""
    joined = resolve_keys(
        rows,
        [
            ("carrier_name", carrier, "name", "carrier_id"),
            ("plan_type", plan_type, "name", "plan_type_id"),
            ("plan_category", plan_category, "category", "plan_category_id"),
        ],
    )
    return joined.select(
        q("carrier_id").cast(LongType()).alias("carrier_id"),
        q("plan_type_id").cast(LongType()).alias("plan_type_id"),
        q("plan_category_id").cast(LongType()).alias("plan_category_id"),
        q("plan_code").alias("code"),
        q("plan_name").alias("name"),
        "plan_cost",
    )


def build_plan(
    plan_sheet: DataFrame,
    carrier: DataFrame,
    plan_type: DataFrame,
    plan_category: DataFrame,
    load_time: _dt.datetime,
    scratch: str,
) -> DataFrame:
    """Plans with resolved carrier, type and category ids, a rounded cost and a load time.

    A code held by two resolved rows, a null name or a cost that overflows
    ``decimal(10,2)`` fails the query.
    """
    resolved = resolve_plan_labels(plan_rows(plan_sheet), carrier, plan_type, plan_category)
    rest = ["carrier_id", "plan_type_id", "plan_category_id", "name", "plan_cost"]
    # One aggregate per code both detects repeats and keeps the row; it is
    # pre-aggregated on the map side, so a hot code costs no single large task.
    per_code = resolved.groupBy("code").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(F.struct(*[q(c) for c in rest])).alias("_r")
    )
    checked = per_code.select(
        F.coalesce(
            _fail_if(F.col("_rows") > 1, F.concat(F.lit("plan code repeats: "), q("code"))).cast(StringType()),
            q("code"),
        ).alias("code"),
        *[F.col(f"_r.{c}").alias(c) for c in rest],
    )
    typed = checked.select(
        "carrier_id",
        "plan_type_id",
        "plan_category_id",
        "code",
        F.coalesce(q("name"), _fail_if(q("name").isNull(), F.concat(F.lit("plan name is null for code "), q("code")))).alias("name"),
        to_decimal("plan_cost").alias("cost"),
    )
    numbered = assign_ids(typed, "plan_id", ["code"], _ids_folder(scratch, "plan"))
    return numbered.withColumn("load_timestamp", F.lit(load_time).cast(TimestampType())).select(*PLAN.columns)


# --------------------------------------------------------------------------- plan benefit


def benefit_rows(plan_benefit_sheet: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Benefit rows with all four required columns, projected, stripped and distinct.

    Columns in ``also`` are kept as they are; rows that differ in them stay apart.
    """
    rows = filter_required(plan_benefit_sheet, BENEFIT_REQUIRED).select(
        *[q(c).cast(StringType()).alias(c) if c in BENEFIT_TEXT else q(c).cast(DoubleType()).alias(c) for c in BENEFIT_PROJECTED],
        *[q(c) for c in also],
    )
    return strip_strings(rows).distinct()


def match_benefits(
    rows: DataFrame,
    procedure: DataFrame,
    plan: DataFrame,
    network_type: DataFrame,
    service_type: DataFrame,
) -> DataFrame:
    """Semi-join on the procedure code, fan out to every plan of the name, resolve labels."""
    known = keep_existing(rows, q("cdt_code"), procedure, "cdt_code")
    fanned = resolve_fanout(known, plan, "plan_name", "name", "plan_id")
    return resolve_keys(
        fanned,
        [
            ("network_type", network_type, "name", "network_type_id"),
            ("service_type", service_type, "type", "service_type_id"),
        ],
    )


def type_benefits(matched: DataFrame, load_time: _dt.datetime | None, also: Sequence[str] = ()) -> DataFrame:
    """Cast amounts to ``decimal(10,2)`` and flags to booleans; drop notes, keep the columns in ``also``."""
    cols = [
        q("plan_id").cast(LongType()).alias("plan_id"),
        q("cdt_code"),
        q("network_type_id").cast(LongType()).alias("network_type_id"),
        q("service_type_id").cast(LongType()).alias("service_type_id"),
        to_decimal("copay").alias("copay"),
        to_decimal("coinsurance").alias("coinsurance"),
        to_boolean("annual_max_applies").alias("annual_max_applies"),
        to_boolean("subject_to_deductible").alias("subject_to_deductible"),
        to_decimal("discount_percent").alias("discount_percent"),
    ]
    if load_time is not None:
        cols.append(F.lit(load_time).cast(TimestampType()).alias("load_timestamp"))
    return matched.select(*cols, *[q(c) for c in also])


def build_plan_benefit(
    plan_benefit_sheet: DataFrame,
    procedure: DataFrame,
    plan: DataFrame,
    network_type: DataFrame,
    service_type: DataFrame,
    load_time: _dt.datetime,
    scratch: str,
) -> DataFrame:
    """The benefit fact; rows equal apart from notes stay repeated.

    Ids follow the nine stored data columns in table order, ascending, nulls last.
    """
    matched = match_benefits(benefit_rows(plan_benefit_sheet), procedure, plan, network_type, service_type)
    typed = type_benefits(matched, None)
    numbered = assign_ids(typed, "plan_benefit_id", None, _ids_folder(scratch, "plan_benefit"))
    return numbered.withColumn("load_timestamp", F.lit(load_time).cast(TimestampType())).select(*PLAN_BENEFIT.columns)


# --------------------------------------------------------------------------- whole model


def build_model(
    sheets: Mapping[str, DataFrame],
    load_time: _dt.datetime,
    scratch: str,
    materialize=None,
) -> dict[str, DataFrame]:
    """Build all eight tables, parents first.

    ``sheets`` maps sheet table names (``carrier_sheet`` ...) to frames.  Each
    built table is passed through ``materialize`` (for example a staging write)
    before its children read it, so each dimension is computed once.
    """
    done = materialize or (lambda name, df: df)
    out = build_dimensions(sheets, load_time, scratch, materialize)
    out["plan_benefit"] = done(
        "plan_benefit",
        build_plan_benefit(
            sheets["plan_benefit_sheet"],
            out["procedure"],
            out["plan"],
            out["network_type"],
            out["service_type"],
            load_time,
            scratch,
        ),
    )
    return out


def build_dimensions(
    sheets: Mapping[str, DataFrame],
    load_time: _dt.datetime,
    scratch: str,
    materialize=None,
) -> dict[str, DataFrame]:
    """The seven tables that the benefit fact refers to, built like :func:`build_model` does."""
    done = materialize or (lambda name, df: df)
    out: dict[str, DataFrame] = {}
    for t in LOOKUPS:
        out[t] = done(t, build_lookup_table(sheets[SHEETS[t]], t, scratch))
    out["procedure"] = done("procedure", build_procedure(sheets["procedure_sheet"], out["service_type"]))
    out["plan"] = done(
        "plan",
        build_plan(sheets["plan_sheet"], out["carrier"], out["plan_type"], out["plan_category"], load_time, scratch),
    )
    return out


def build_one(sheets: Mapping[str, DataFrame], table: str, load_time: _dt.datetime, scratch: str) -> DataFrame:
    """Build a single model table together with only the parents it needs."""
    if table in LOOKUPS:
        return build_lookup_table(sheets[SHEETS[table]], table, scratch)
    if table == "procedure":
        return build_procedure(sheets["procedure_sheet"], build_lookup_table(sheets["service_type_sheet"], "service_type", scratch))
    plan = build_plan(
        sheets["plan_sheet"],
        build_lookup_table(sheets["carrier_sheet"], "carrier", scratch),
        build_lookup_table(sheets["plan_type_sheet"], "plan_type", scratch),
        build_lookup_table(sheets["plan_category_sheet"], "plan_category", scratch),
        load_time,
        scratch,
    )
    if table == "plan":
        return plan
    service_type = build_lookup_table(sheets["service_type_sheet"], "service_type", scratch)
    procedure = build_procedure(sheets["procedure_sheet"], service_type)
    network_type = build_lookup_table(sheets["network_type_sheet"], "network_type", scratch)
    return build_plan_benefit(
        sheets["plan_benefit_sheet"], procedure, plan, network_type, service_type, load_time, scratch
    )

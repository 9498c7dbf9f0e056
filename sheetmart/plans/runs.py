"""Runnable jobs: each takes a Spark session and the folder holding the sheet tables.

Every function reads the sheet tables it needs from ``folder``
(``{folder}/{name}.parquet``), runs one job of the library over them in full,
and returns its result as a DataFrame.  Jobs that publish tables do so in a
fresh namespace whose files live under the session's shared checkpoint folder
(``spark.checkpoint.dir``), so runs never touch each other's tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.functions.text import cast_keys as cast_key_columns
from sheetmart.functions.text import stamp_load_time as stamp
from sheetmart.functions.text import strip_strings as strip_all
from sheetmart.functions.text import strip_text as strip_col
from sheetmart.functions.text import to_decimal as money
from sheetmart.operators import clean, integrity, keys
from sheetmart.operators.integrity import ValidationError
from sheetmart.plans import benefits as model
from sheetmart.plans import comparisons
from sheetmart.plans import diagnostics as diag
from sheetmart.plans import exports, jobs
from sheetmart.sources import jdbc
from sheetmart.sources import tables as tbl
from sheetmart.sources import versions
from sheetmart.sources import workbook as wb

# The load time every run stamps, so that reruns and comparisons are exact.
RUN_LOAD_TIME = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)


def _sheets(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return tbl.read_sheets(spark, folder, names or model.SHEETS.values())


def workspace(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh ``(namespace, root folder)`` pair for one run."""
    root = tbl.new_run_folder(spark, label)
    namespace = f"sheetmart_{uuid.uuid4().hex[:12]}"
    tbl.ensure_namespace(spark, namespace, f"{root}/warehouse")
    return namespace, root


def staged_model(spark: SparkSession, sheets, root: str, load_time=RUN_LOAD_TIME) -> dict[str, DataFrame]:
    """All eight tables built once into ``root`` and read back (not published)."""
    run = f"{root}/model-{uuid.uuid4().hex[:12]}"

    def stage(name: str, df: DataFrame) -> DataFrame:
        return tbl.stage(tbl.conform(df, model.SPECS[name]), run, name)

    return model.build_model(sheets, load_time, run, materialize=stage)


def staged_dimensions(spark: SparkSession, sheets, root: str) -> dict[str, DataFrame]:
    """The seven tables that benefits refer to, built once into ``root`` and read back."""
    run = f"{root}/dimensions-{uuid.uuid4().hex[:12]}"

    def stage(name: str, df: DataFrame) -> DataFrame:
        return tbl.stage(tbl.conform(df, model.SPECS[name]), run, name)

    return model.build_dimensions(sheets, RUN_LOAD_TIME, run, materialize=stage)


def _lookups(sheets, root: str, names=model.LOOKUPS) -> dict[str, DataFrame]:
    out = {}
    for t in names:
        out[t] = tbl.stage(model.build_lookup_table(sheets[model.SHEETS[t]], t, root), root, f"lookup-{t}-{uuid.uuid4().hex[:8]}")
    return out


# --------------------------------------------------------------------------- column functions


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier names as found and stripped of Unicode white space at both ends."""
    df = _sheets(spark, folder, ["carrier_sheet"])["carrier_sheet"]
    return df.select("carrier_name", strip_col("carrier_name").alias("stripped"))


def strip_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Plan sheet with every text column stripped; numbers and times unchanged."""
    return strip_all(_sheets(spark, folder, ["plan_sheet"])["plan_sheet"])


def to_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Plan costs rounded half away from zero to decimal(10,2)."""
    df = _sheets(spark, folder, ["plan_sheet"])["plan_sheet"]
    return df.select("plan_code", "plan_cost", money("plan_cost").alias("cost"))


def to_boolean(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct flag text of the benefit sheet, its value and validity."""
    return diag.flag_table(_sheets(spark, folder, ["plan_benefit_sheet"])["plan_benefit_sheet"])


def stamp_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Plan codes with one load timestamp for the whole load."""
    df = _sheets(spark, folder, ["plan_sheet"])["plan_sheet"]
    return stamp(df.select("plan_code"), RUN_LOAD_TIME)


def cast_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved plan rows with their three id columns as bigint."""
    return cast_key_columns(resolve_keys(spark, folder), ["carrier_id", "plan_type_id", "plan_category_id"])


# --------------------------------------------------------------------------- row operators


def select_as(spark: SparkSession, folder: str) -> DataFrame:
    """Plan sheet columns under the plan table's names, values unchanged."""
    df = _sheets(spark, folder, ["plan_sheet"])["plan_sheet"]
    return clean.select_as(
        df,
        [
            ("carrier_name", "carrier_name"),
            ("plan_name", "name"),
            ("plan_code", "code"),
            ("plan_type", "plan_type"),
            ("plan_category", "plan_category"),
            ("plan_cost", "cost"),
        ],
    )


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Benefit sheet without the label, notes and update-time columns."""
    df = _sheets(spark, folder, ["plan_benefit_sheet"])["plan_benefit_sheet"]
    return clean.drop_columns(df, ["carrier_name", "plan_name", "service_type", "network_type", "notes", "updated_at"])


def filter_required(spark: SparkSession, folder: str) -> DataFrame:
    """Benefit sheet rows whose four required columns are all present."""
    df = _sheets(spark, folder, ["plan_benefit_sheet"])["plan_benefit_sheet"]
    return clean.filter_required(df, model.BENEFIT_REQUIRED)


def filter_nonblank(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped carrier names, with null and blank ones dropped; repeats stay."""
    df = _sheets(spark, folder, ["carrier_sheet"])["carrier_sheet"]
    stripped = df.where(F.col("carrier_name").isNotNull()).select(strip_col("carrier_name").alias("carrier_name"))
    return clean.filter_nonblank(stripped, "carrier_name")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw benefit rows over the ten projected columns."""
    df = _sheets(spark, folder, ["plan_benefit_sheet"])["plan_benefit_sheet"]
    return clean.distinct_rows(df, model.BENEFIT_PROJECTED)


def dedupe_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Benefit rows projected, stripped and made distinct."""
    df = _sheets(spark, folder, ["plan_benefit_sheet"])["plan_benefit_sheet"]
    return clean.dedupe_clean(df.select(*model.BENEFIT_PROJECTED))


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped distinct benefit rows numbered 1..N in column order."""
    _, root = workspace(spark, "assign-ids")
    rows = dedupe_clean(spark, folder)
    return keys.assign_ids(rows, "row_id", list(model.BENEFIT_PROJECTED), f"{root}/ids")


def ignore_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """One procedure candidate per code: first by name, then service type label."""
    _, root = workspace(spark, "ignore-conflicts")
    sheets = _sheets(spark, folder, ["procedure_sheet", "service_type_sheet"])
    service_type = _lookups(sheets, root, ["service_type"])["service_type"]
    cand = model.procedure_candidates(sheets["procedure_sheet"], service_type)
    return clean.ignore_conflicts(cand, ["cdt_code"], ["name", "service_type"]).select(
        "cdt_code", "name", "service_type_id"
    )


def resolve_key(spark: SparkSession, folder: str) -> DataFrame:
    """Every procedure row with its service type label swapped for the lookup id."""
    _, root = workspace(spark, "resolve-key")
    sheets = _sheets(spark, folder, ["procedure_sheet", "service_type_sheet"])
    service_type = _lookups(sheets, root, ["service_type"])["service_type"]
    rows = clean.strip_columns(
        sheets["procedure_sheet"].select(
            F.col("cdt_code").cast("string").alias("cdt_code"),
            F.col("procedure_name").cast("string").alias("name"),
            F.col("service_type").cast("string").alias("service_type"),
        ),
        ["cdt_code", "name", "service_type"],
    )
    return keys.resolve_key(rows, service_type, "service_type", "type", "service_type_id")


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every plan row with carrier, type and category swapped for their ids."""
    _, root = workspace(spark, "resolve-keys")
    sheets = _sheets(spark, folder, ["plan_sheet", "carrier_sheet", "plan_type_sheet", "plan_category_sheet"])
    lk = _lookups(sheets, root, ["carrier", "plan_type", "plan_category"])
    rows = clean.strip_columns(
        sheets["plan_sheet"].select(*[F.col(c).cast("string").alias(c) for c in model.PLAN_TEXT], "plan_cost"),
        model.PLAN_TEXT,
    )
    return model.resolve_plan_labels(rows, lk["carrier"], lk["plan_type"], lk["plan_category"])


def keep_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Benefit sheet rows, unchanged, whose stripped code is a built procedure code."""
    _, root = workspace(spark, "keep-existing")
    sheets = _sheets(spark, folder, ["plan_benefit_sheet", "procedure_sheet", "service_type_sheet"])
    service_type = _lookups(sheets, root, ["service_type"])["service_type"]
    procedure = model.build_procedure(sheets["procedure_sheet"], service_type)
    return keys.keep_existing(sheets["plan_benefit_sheet"], strip_col("cdt_code"), procedure, "cdt_code")


def resolve_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Benefit rows matched by stripped plan name to every built plan of that name."""
    _, root = workspace(spark, "resolve-fanout")
    sheets = _sheets(spark, folder)
    plan = tbl.stage(model.build_one(sheets, "plan", RUN_LOAD_TIME, root), root, "plan")
    rows = sheets["plan_benefit_sheet"].select(
        "plan_code", strip_col("plan_name").alias("plan_name"), "cdt_code", "network_type"
    )
    return keys.resolve_fanout(rows, plan, "plan_name", "name", "plan_id")


# --------------------------------------------------------------------------- checks


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the plan table's required columns over the resolved plan rows."""
    return integrity.check_not_null(
        resolve_keys(spark, folder), ["carrier_id", "plan_type_id", "plan_category_id", "code", "name"]
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped plan codes held by more than one plan sheet row."""
    df = _sheets(spark, folder, ["plan_sheet"])["plan_sheet"]
    return integrity.check_unique(df.select(strip_col("plan_code").alias("plan_code")), "plan_code")


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped benefit procedure codes that are not built procedure codes."""
    _, root = workspace(spark, "check-fk")
    sheets = _sheets(spark, folder, ["plan_benefit_sheet", "procedure_sheet", "service_type_sheet"])
    service_type = _lookups(sheets, root, ["service_type"])["service_type"]
    procedure = model.build_procedure(sheets["procedure_sheet"], service_type)
    refs = sheets["plan_benefit_sheet"].select(strip_col("cdt_code").alias("cdt_code"))
    return integrity.check_foreign_key(refs, procedure, "cdt_code").select("cdt_code", "row_count")


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of every declared constraint over the eight built tables."""
    _, root = workspace(spark, "audit")
    built = staged_model(spark, _sheets(spark, folder), root)
    return integrity.audit(built, model.MODEL)


# --------------------------------------------------------------------------- builds that publish


def _publish_single(spark: SparkSession, folder: str, table: str) -> DataFrame:
    namespace, root = workspace(spark, f"build-{table}")
    sheets = _sheets(spark, folder)
    df = model.build_one(sheets, table, RUN_LOAD_TIME, root)
    return jobs.refresh_one(spark, table, df, namespace, root)


def build_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the carrier lookup; plans and benefits, which refer to it, are emptied."""
    return _publish_single(spark, folder, "carrier")


def build_network_type(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the network type lookup; benefits are emptied."""
    return _publish_single(spark, folder, "network_type")


def build_plan_category(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the plan category lookup; plans and benefits are emptied."""
    return _publish_single(spark, folder, "plan_category")


def build_plan_type(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the plan type lookup; plans and benefits are emptied."""
    return _publish_single(spark, folder, "plan_type")


def build_service_type(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the service type lookup; procedures and benefits are emptied."""
    return _publish_single(spark, folder, "service_type")


def build_procedure(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the procedure dimension; fails on a null name among joined rows."""
    return _publish_single(spark, folder, "procedure")


def build_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the plan dimension; fails on a repeated code, null name or overflow."""
    return _publish_single(spark, folder, "plan")


def build_plan_benefit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the benefit fact; fails on invalid flag text or overflow among kept rows."""
    return _publish_single(spark, folder, "plan_benefit")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and publish all eight tables in one run; rows published per table."""
    namespace, root = workspace(spark, "full-refresh")
    return jobs.full_refresh(spark, _sheets(spark, folder), namespace, root, RUN_LOAD_TIME)


def refresh_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A full refresh stopped after staging some tables, then run again to the end."""
    namespace, root = workspace(spark, "refresh-restart")
    sheets = _sheets(spark, folder)

    def stop(step: str) -> None:
        if step == "staged:plan":
            raise jobs.RefreshStopped(step)

    try:
        jobs.full_refresh(spark, sheets, namespace, root, RUN_LOAD_TIME, stop=stop)
    except jobs.RefreshStopped:
        pass
    jobs.full_refresh(spark, sheets, namespace, root, RUN_LOAD_TIME)
    return jobs.row_count_report(spark, namespace)


def remove_superseded_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that readers see and rows left in storage, after three refreshes, a stopped one and a sweep."""
    namespace, root = workspace(spark, "sweep")
    sheets = _sheets(spark, folder)
    for day in range(3):
        jobs.full_refresh(spark, sheets, namespace, root, RUN_LOAD_TIME + _dt.timedelta(days=day))

    def stop(step: str) -> None:
        if step == "staged:plan":
            raise jobs.RefreshStopped(step)

    try:
        jobs.full_refresh(spark, sheets, namespace, root, RUN_LOAD_TIME + _dt.timedelta(days=3), stop=stop)
    except jobs.RefreshStopped:
        pass
    versions.remove_superseded(spark, namespace, root)
    return jobs.row_count_report(spark, namespace).join(versions.stored_rows(spark, model.MODEL, root), "table_name", "left").select(
        "table_name", "row_count", F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows")
    )


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows stored and columns of each table after a full refresh."""
    namespace, root = workspace(spark, "load-report")
    jobs.full_refresh(spark, _sheets(spark, folder), namespace, root, RUN_LOAD_TIME)
    return diag.load_report(spark, jobs.model_tables(spark, namespace))


def truncate_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh carrier alone after a full refresh: plans and benefits are emptied."""
    namespace, root = workspace(spark, "truncate-cascade")
    sheets = _sheets(spark, folder)
    jobs.full_refresh(spark, sheets, namespace, root, RUN_LOAD_TIME)
    jobs.refresh_one(spark, "carrier", model.build_one(sheets, "carrier", RUN_LOAD_TIME, root), namespace, root)
    return jobs.row_count_report(spark, namespace)


def delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete plans without a cost (their benefits go too); a used carrier's delete is refused."""
    namespace, root = workspace(spark, "delete-cascade")
    jobs.full_refresh(spark, _sheets(spark, folder), namespace, root, RUN_LOAD_TIME)
    jobs.delete_cascade(spark, namespace, root, "plan", F.col("cost").isNull())
    used = spark.table(f"{tbl.quote(namespace)}.{tbl.quote('plan')}").agg(F.min("carrier_id")).collect()[0][0]
    if used is not None:
        try:
            jobs.delete_cascade(spark, namespace, root, "carrier", F.col("carrier_id") == F.lit(used))
        except ValidationError:
            pass
        else:
            raise AssertionError("deleting a referenced carrier was not refused")
    return jobs.row_count_report(spark, namespace)


def merge_new_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier table merged with new labels from the plan sheet; a second merge adds nothing."""
    namespace, root = workspace(spark, "merge-carriers")
    sheets = _sheets(spark, folder, ["carrier_sheet", "plan_sheet"])
    jobs.refresh_one(spark, "carrier", model.build_lookup_table(sheets["carrier_sheet"], "carrier", root), namespace, root)
    merged = jobs.merge_new_carriers(spark, sheets["plan_sheet"], namespace, root)
    again = jobs.merge_new_carriers(spark, sheets["plan_sheet"], namespace, root)
    if again.where(F.col("source") == "new").limit(1).count():
        raise AssertionError("repeating the carrier merge added rows")
    return merged


def merge_new_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure table merged with new codes from uploaded workbooks' 'Procedure' sheets.

    The procedure table is first published from the procedure sheet; then the
    workbooks' rows (columns 1-3: code, name, service type) are merged twice, the
    second time adding nothing.
    """
    namespace, root = workspace(spark, "merge-procedures")
    sheets = _sheets(spark, folder, ["procedure_sheet", "service_type_sheet"])
    service_type = _lookups(sheets, root, ["service_type"])["service_type"]
    jobs.refresh_one(spark, "procedure", model.build_procedure(sheets["procedure_sheet"], service_type), namespace, root)
    cells = spark.read.parquet(f"{folder}/workbook_cell.parquet")
    uploaded = wb.sheet_columns(cells, "Procedure", {1: "cdt_code", 2: "procedure_name", 3: "service_type"})
    merged = jobs.merge_new_procedures(spark, uploaded, service_type, namespace, root)
    again = jobs.merge_new_procedures(spark, uploaded, service_type, namespace, root)
    if again.where(F.col("source") == "new").limit(1).count():
        raise AssertionError("repeating the procedure merge added rows")
    return merged


def export_model_database(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Full refresh, then the eight tables exported to a database and read back.

    ``url`` names the target database.  Without one, an in-memory Derby database
    inside this JVM is created; only a local session can use it, since executors
    in other processes would not see it.
    """
    namespace, root = workspace(spark, "export")
    jobs.full_refresh(spark, _sheets(spark, folder), namespace, root, RUN_LOAD_TIME)
    target = url or f"jdbc:derby:memory:{namespace};create=true"
    options = {} if url else {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    return jdbc.export_tables(spark, jobs.model_tables(spark, namespace), model.MODEL, target, options)


def refresh_table(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the published procedure table: invalid rows are refused, valid rows replace it."""
    namespace, root = workspace(spark, "refresh-table")
    sheets = _sheets(spark, folder, ["procedure_sheet", "service_type_sheet"])
    service_type = _lookups(sheets, root, ["service_type"])["service_type"]
    new_rows = tbl.stage(model.build_procedure(sheets["procedure_sheet"], service_type), root, "procedure-new")
    spec = model.SPECS["procedure"]
    # Earlier rows: the procedures of one service type, published first.
    tbl.refresh_table(new_rows.where(F.col("service_type_id") == 1), spec, namespace, root)
    try:
        tbl.refresh_table(new_rows.unionByName(new_rows), spec, namespace, root)
    except ValidationError:
        pass
    return tbl.refresh_table(new_rows, spec, namespace, root)


def insert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Built plans appended by column name to an empty plan table; extra columns ignored."""
    namespace, root = workspace(spark, "insert-rows")
    sheets = _sheets(spark, folder)
    spec = model.SPECS["plan"]
    tbl.refresh_table(spark.createDataFrame([], spec.schema), spec, namespace, root)
    plans = model.build_one(sheets, "plan", RUN_LOAD_TIME, root)
    shuffled = plans.select(*reversed(plans.columns), F.lit("extra").alias("carrier_name"))
    tbl.insert_rows(shuffled, namespace, "plan")
    return spark.table(f"{tbl.quote(namespace)}.{tbl.quote('plan')}")


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """The plan sheet written as ``raw.plan`` over an earlier table of another schema."""
    namespace, root = workspace(spark, "replace-table")
    df = _sheets(spark, folder, ["plan_sheet"])["plan_sheet"]
    tbl.replace_table(df.select("plan_code", F.lit(1).alias("other")), namespace, "plan", root)
    return tbl.replace_table(df, namespace, "plan", root)


def drop_schema_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Namespace listing after dropping its tables: only the temporary view is left."""
    namespace, root = workspace(spark, "drop-tables")
    sheets = _sheets(spark, folder, ["carrier_sheet", "plan_sheet", "plan_benefit_sheet"])
    for name, sheet in [("Carrier_Sheet", "carrier_sheet"), ("PlanSheet", "plan_sheet"), ("plan_benefit", "plan_benefit_sheet")]:
        tbl.replace_table(sheets[sheet], namespace, name, root)
    view = f"plan_view_{uuid.uuid4().hex[:8]}"
    sheets["plan_sheet"].createOrReplaceTempView(view)
    tbl.drop_schema_tables(spark, namespace)
    listing = [(t.name, bool(t.isTemporary)) for t in spark.catalog.listTables(namespace) if not t.isTemporary or t.name == view]
    return spark.createDataFrame(listing, "name string, is_temporary boolean")


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Benefit rows with the four required columns, read by table name plus filter and by query."""
    namespace, root = workspace(spark, "read-table")
    df = _sheets(spark, folder, ["plan_benefit_sheet"])["plan_benefit_sheet"]
    tbl.replace_table(df, namespace, "plan_benefit_sheet", root)
    name = f"{tbl.quote(namespace)}.{tbl.quote('plan_benefit_sheet')}"
    cond = "plan_code IS NOT NULL AND plan_name IS NOT NULL AND cdt_code IS NOT NULL AND carrier_name IS NOT NULL"
    by_table = tbl.read_table(spark, table=name, where=cond)
    by_query = tbl.read_table(spark, query=f"SELECT * FROM {name} WHERE {cond}")
    if not integrity.same_rows(by_table, by_query):
        raise AssertionError("table and query reads differ")
    return by_query


# --------------------------------------------------------------------------- diagnostics


def procedure_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure codes with several candidates and the one kept."""
    _, root = workspace(spark, "procedure-conflicts")
    sheets = _sheets(spark, folder, ["procedure_sheet", "service_type_sheet"])
    service_type = _lookups(sheets, root, ["service_type"])["service_type"]
    return diag.procedure_conflicts(sheets["procedure_sheet"], service_type)


def plan_name_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Plan names shared by several plans and the benefit rows they multiply."""
    _, root = workspace(spark, "fanout")
    built = staged_model(spark, _sheets(spark, folder), root)
    return diag.plan_name_fanout(built["plan"], built["plan_benefit"])


def service_type_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Benefit rows whose service type differs from their procedure's."""
    _, root = workspace(spark, "mismatch")
    built = staged_model(spark, _sheets(spark, folder), root)
    return diag.service_type_mismatch(built["plan_benefit"], built["procedure"])


def unmatched_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels that loaders drop silently because nothing matches them."""
    _, root = workspace(spark, "unmatched")
    sheets = _sheets(spark, folder)
    built = staged_dimensions(spark, sheets, root)
    return diag.unmatched_labels(sheets, built)


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup labels that differ only in letter case."""
    return diag.label_variants(_sheets(spark, folder))


def benefit_plan_code_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Name matches between benefits and plans whose plan codes differ."""
    _, root = workspace(spark, "code-mismatch")
    sheets = _sheets(spark, folder)
    plan = tbl.stage(model.build_one(sheets, "plan", RUN_LOAD_TIME, root), root, "plan")
    return diag.benefit_plan_code_mismatch(sheets["plan_benefit_sheet"], plan)


def benefit_coinsurance_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier, whether its benefit rows state coinsurance as fractions or as percents."""
    return diag.coinsurance_scale(_sheets(spark, folder, ["plan_benefit_sheet"])["plan_benefit_sheet"])


def refresh_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Everything in the sheets that would make a full refresh fail."""
    return comparisons.refresh_blockers(_sheets(spark, folder))


def benefit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Plans that contradict themselves on a procedure and network."""
    _, root = workspace(spark, "benefit-conflicts")
    sheets = _sheets(spark, folder)
    b = staged_dimensions(spark, sheets, root)
    rows = model.benefit_rows(sheets["plan_benefit_sheet"])
    typed = model.type_benefits(model.match_benefits(rows, b["procedure"], b["plan"], b["network_type"], b["service_type"]), None)
    return comparisons.benefit_conflicts(typed, b["plan"], b["network_type"])


def compare_plans(spark: SparkSession, folder: str) -> DataFrame:
    """What each plan covers, per network and service type."""
    _, root = workspace(spark, "compare-plans")
    sheets = _sheets(spark, folder)
    return comparisons.compare_plans(sheets["plan_benefit_sheet"], staged_dimensions(spark, sheets, root))


def benefit_terms_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which terms each plan gave for a procedure and network, and when."""
    _, root = workspace(spark, "terms-history")
    sheets = _sheets(spark, folder)
    return comparisons.benefit_terms_history(sheets["plan_benefit_sheet"], staged_dimensions(spark, sheets, root))


def export_carrier_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in each sheet of the workbooks that are written for each carrier."""
    _, root = workspace(spark, "carrier-workbooks")
    return exports.export_carrier_workbooks(staged_model(spark, _sheets(spark, folder), root), f"{root}/workbooks", root)


def _quarantine(spark: SparkSession, rejects: DataFrame, namespace: str, root: str, name: str) -> DataFrame:
    return tbl.replace_table(rejects, namespace, name, root)


def benefit_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Benefit sheet rows the benefit load drops, with reasons, in a quarantine table."""
    namespace, root = workspace(spark, "benefit-rejects")
    sheets = _sheets(spark, folder)
    b = staged_dimensions(spark, sheets, root)
    rej = diag.benefit_rejects(sheets["plan_benefit_sheet"], b["procedure"], b["plan"], b["network_type"], b["service_type"])
    return _quarantine(spark, rej, namespace, root, "plan_benefit_rejects")


def plan_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Plan sheet rows the plan load drops, with reasons, in a quarantine table."""
    namespace, root = workspace(spark, "plan-rejects")
    sheets = _sheets(spark, folder, ["plan_sheet", "carrier_sheet", "plan_type_sheet", "plan_category_sheet"])
    lk = _lookups(sheets, root, ["carrier", "plan_type", "plan_category"])
    return _quarantine(spark, diag.plan_rejects(sheets["plan_sheet"], lk), namespace, root, "plan_rejects")


def procedure_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure sheet rows the procedure load drops, with reasons, in a quarantine table."""
    namespace, root = workspace(spark, "procedure-rejects")
    sheets = _sheets(spark, folder, ["procedure_sheet", "service_type_sheet"])
    service_type = _lookups(sheets, root, ["service_type"])["service_type"]
    procedure = tbl.stage(model.build_procedure(sheets["procedure_sheet"], service_type), root, "procedure")
    rej = diag.procedure_rejects(sheets["procedure_sheet"], service_type, procedure)
    return _quarantine(spark, rej, namespace, root, "procedure_rejects")


def load_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dropped per sheet and reason."""
    _, root = workspace(spark, "reject-summary")
    sheets = _sheets(spark, folder)
    return diag.load_reject_summary(sheets, staged_dimensions(spark, sheets, root))


def profile_raw_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-column profile of the procedure, plan and benefit sheets."""
    names = ["procedure_sheet", "plan_sheet", "plan_benefit_sheet"]
    return diag.profile_sheets(_sheets(spark, folder, names), names)


def approx_profile_raw_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column profile with sketch-based distinct counts."""
    names = ["procedure_sheet", "plan_sheet", "plan_benefit_sheet"]
    return diag.profile_sheets(_sheets(spark, folder, names), names, approx=True)

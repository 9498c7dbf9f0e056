"""Jobs over the benefits model: full refresh, single-table refresh, deletes and merges.

A full refresh writes all eight tables as new versions (each table is written
once and its children read it back), checks every declared constraint on the
written rows, and only then publishes all of them with one switch
(:mod:`sheetmart.sources.versions`).  A build or check failure publishes nothing,
and neither does a stopped run; rerunning with the same sheets and load time
writes identical tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.operators.clean import q
from sheetmart.operators.integrity import ValidationError, dependents, validate
from sheetmart.operators.keys import assign_ids, lookup_labels
from sheetmart.plans.benefits import MODEL, SHEET_HEADERS, SHEET_OF_TABLE, SHEETS, SPECS, build_model, build_procedure
from sheetmart.sources import versions
from sheetmart.sources.tables import conform, fixed_report, quote, validate_alone
from sheetmart.sources.workbook import land_workbooks, read_landed_sheet, scan_workbooks


def _raised_message(err: Exception) -> str:
    text = str(err)
    start = text.find("[USER_RAISED_EXCEPTION]")
    return text[start + len("[USER_RAISED_EXCEPTION]"):].split("SQLSTATE")[0].strip() if start >= 0 else text


class RefreshStopped(Exception):
    """Raised by a ``stop`` hook to interrupt a refresh part way (used to test restarts)."""


def model_tables(spark: SparkSession, namespace: str, names=None) -> dict[str, DataFrame]:
    """The published model tables of ``namespace``, all from the same publication."""
    published = versions.read_published(spark, MODEL, namespace)
    return {n: published[n] if n in published else spark.table(f"{quote(namespace)}.{quote(n)}") for n in (names or SPECS)}


def full_refresh(
    spark: SparkSession,
    sheets: Mapping[str, DataFrame],
    namespace: str,
    root: str,
    load_time: _dt.datetime,
    stop: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rebuild, check and publish all eight model tables; report rows per table.

    ``sheets`` maps sheet table names to frames.  ``root`` is a folder shared by
    all executors that holds the stored versions of this namespace.  ``stop`` is
    called with a step name after each staged table, before each step of the
    publication and before its switch.
    """
    scratch = versions.new_folder(root, "scratch", uuid.uuid4().hex[:12])
    halt = stop or (lambda step: None)
    staged: dict[str, str] = {}

    def stage(name: str, df: DataFrame) -> DataFrame:
        staged[name] = versions.stage_version(df, SPECS[name], root)
        halt(f"staged:{name}")
        return versions.read_version(spark, SPECS[name], root, staged[name])

    try:
        built = build_model(sheets, load_time, scratch, materialize=stage)
    except Exception as err:
        if "USER_RAISED_EXCEPTION" in str(err):
            raise ValidationError(_raised_message(err)) from err
        raise
    validate(built, MODEL)
    counts = _counts(built)
    versions.publish_together(spark, MODEL, namespace, root, staged, halt)
    return fixed_report(spark, list(counts.items()))


def landed_sheets(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """The eight model sheets, read from landed raw tables by their headers."""
    return {SHEETS[t]: read_landed_sheet(spark, namespace, sheet, SHEET_HEADERS[sheet]) for t, sheet in SHEET_OF_TABLE.items()}


def refresh_from_workbooks(
    spark: SparkSession, workbooks: str, namespace: str, root: str, load_time: _dt.datetime, raw_namespace: str | None = None
) -> DataFrame:
    """The whole job: land the ``.xlsx`` files in a folder, then rebuild and publish the eight tables.

    Raw tables go to ``raw_namespace``, by default ``{namespace}_raw``.  A missing sheet
    or header, or rows that fail the refresh, leave the published tables as they were.
    """
    raw = raw_namespace or f"{namespace}_raw"
    land_workbooks(spark, scan_workbooks(spark, workbooks), raw, root, load_time)
    return full_refresh(spark, landed_sheets(spark, raw), namespace, root, load_time)


def refresh_one(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    namespace: str,
    root: str,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Refresh one model table alone and empty the tables that refer to it, with one switch.

    Rows that can't be built or aren't valid fail the refresh before any table changes.
    """
    staged = {table: versions.stage_version(df, SPECS[table], root)}
    validate_alone(versions.read_version(spark, SPECS[table], root, staged[table]), SPECS[table], parents)
    for name in dependents(MODEL, table):
        staged[name] = versions.stage_version(spark.createDataFrame([], SPECS[name].schema), SPECS[name], root)
    versions.publish_together(spark, MODEL, namespace, root, staged)
    return model_tables(spark, namespace, [table])[table]


def row_count_report(spark: SparkSession, namespace: str) -> DataFrame:
    """``table_name, row_count`` of the eight published tables (values computed now)."""
    return fixed_report(spark, list(_counts(model_tables(spark, namespace)).items()))


def _counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Rows of each model table, counted in one job."""
    parts = [tables[n].select(F.lit(n).alias("name")) for n in SPECS]
    found = {r["name"]: r["count"] for r in reduce(DataFrame.unionByName, parts).groupBy("name").count().collect()}
    return {n: found.get(n, 0) for n in SPECS}


def delete_cascade(
    spark: SparkSession,
    namespace: str,
    root: str,
    table: str,
    predicate,
) -> dict[str, int]:
    """Delete rows of ``table`` matching ``predicate``, cascading where declared.

    Children whose reference is declared ``on delete cascade`` lose the rows that
    refer to deleted keys (transitively); any other reference to a deleted key
    refuses the whole delete with :class:`ValidationError` and changes nothing.
    Surviving rows keep their ids.  Returns the number of rows deleted per table.
    """
    tables = model_tables(spark, namespace)
    spec = SPECS[table]
    key = spec.id_col or spec.unique[0]
    pending: dict[str, DataFrame] = {table: tables[table].where(predicate).select(key)}
    remaining = {table: tables[table].where(~predicate | predicate.isNull())}
    queue = [table]
    while queue:
        parent = queue.pop(0)
        pkey = SPECS[parent].id_col or SPECS[parent].unique[0]
        for child in MODEL:
            for ref in child.references:
                if ref.parent != parent or ref.parent_column != pkey:
                    continue
                gone = pending[parent].select(q(pkey).alias("_gone"))
                hits = tables[child.name].join(gone, q(ref.column) == F.col("_gone"), "left_semi")
                if not ref.on_delete_cascade:
                    if hits.limit(1).count():
                        raise ValidationError(
                            f"delete from {table} refused: {child.name}.{ref.column} still refers to deleted rows"
                        )
                    continue
                ckey = child.id_col or child.unique[0]
                pending[child.name] = hits.select(ckey)
                remaining[child.name] = tables[child.name].join(gone, q(ref.column) == F.col("_gone"), "left_anti")
                queue.append(child.name)
    deleted = {n: pending[n].count() for n in pending}
    staged = {n: versions.stage_version(df, SPECS[n], root) for n, df in remaining.items() if deleted.get(n)}
    versions.publish_together(spark, MODEL, namespace, root, staged)
    return deleted


def merge_new_labels(existing: DataFrame, labels: DataFrame, id_col: str, label_col: str, scratch: str) -> DataFrame:
    """Add labels missing from a lookup; existing rows keep their ids.

    New labels get ids above the current maximum, in label order.  The result
    carries ``source`` = ``existing`` or ``new``.  Only the maximum id (one number)
    reaches the driver.
    """
    new = labels.join(existing.select(q(label_col).alias(label_col)), label_col, "left_anti")
    top = existing.agg(F.max(q(id_col))).collect()[0][0] or 0
    numbered = assign_ids(new.select(label_col), id_col, [label_col], scratch)
    numbered = numbered.select((F.col(id_col) + F.lit(top)).alias(id_col), label_col)
    return existing.select(id_col, label_col, F.lit("existing").alias("source")).unionByName(
        numbered.select(id_col, label_col, F.lit("new").alias("source"))
    )


def merge_new_carriers(
    spark: SparkSession,
    plan_sheet: DataFrame,
    namespace: str,
    root: str,
) -> DataFrame:
    """Add carrier labels seen on plan rows to the published carrier table.

    Labels are stripped and blanks dropped; a label equal to an existing name is
    skipped.  The merged table is published (dependents are untouched, since no
    id changes) and returned with a ``source`` column.
    """
    current = model_tables(spark, namespace, ["carrier"])["carrier"]
    labels = lookup_labels(plan_sheet, "carrier_name", "name")
    merged = merge_new_labels(current, labels, "carrier_id", "name", versions.new_folder(root, "scratch", f"carrier-{uuid.uuid4().hex[:12]}"))
    path = versions.new_folder(root, "scratch", f"merge-{uuid.uuid4().hex[:12]}", "carrier")
    merged.write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    validate({"carrier": conform(staged, SPECS["carrier"])}, [SPECS["carrier"]])
    final = versions.stage_version(staged, SPECS["carrier"], root)
    versions.publish_together(spark, MODEL, namespace, root, {"carrier": final})
    return staged


def merge_new_procedures(
    spark: SparkSession,
    new_rows: DataFrame,
    service_type: DataFrame,
    namespace: str,
    root: str,
) -> DataFrame:
    """Add procedures whose codes the published procedure table lacks.

    ``new_rows`` has the procedure sheet's columns (``cdt_code, procedure_name,
    service_type``) and is built exactly as the procedure load builds rows, with
    the given service type lookup.  A code already present is skipped even if its
    name differs, and existing rows never change.  The merged table is written
    to a new folder, checked and then published, so a repeat adds nothing.
    Returns the merged rows with ``source`` = ``existing`` or ``new``.
    """
    current = model_tables(spark, namespace, ["procedure"])["procedure"]
    new = build_procedure(new_rows, service_type).join(current.select("cdt_code"), "cdt_code", "left_anti")
    merged = current.select(*SPECS["procedure"].columns, F.lit("existing").alias("source")).unionByName(
        new.select(*SPECS["procedure"].columns, F.lit("new").alias("source"))
    )
    path = versions.new_folder(root, "scratch", f"merge-{uuid.uuid4().hex[:12]}", "procedure")
    merged.write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    validate({"procedure": conform(staged, SPECS["procedure"]), "service_type": service_type}, [SPECS["procedure"]])
    final = versions.stage_version(staged, SPECS["procedure"], root)
    versions.publish_together(spark, MODEL, namespace, root, {"procedure": final})
    return staged

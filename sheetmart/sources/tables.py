"""Table sources and sinks in the Spark catalog, with a safe full-refresh publish.

A published model table is an external Parquet table whose location is a
version folder.  A refresh writes the new rows into a fresh folder, checks them,
and only then points the table at that folder.  A failed or stopped refresh
therefore never leaves a table empty or half written: readers keep seeing the
previous version until the switch.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sheetmart.operators.clean import q
from sheetmart.operators.integrity import TableSpec, validate


#: The table that names the published version of tables that are published together.
POINTER = "published_versions"


def quote(*parts: str) -> str:
    """Backtick-quote a (possibly qualified) identifier."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    All staged and published files live under it, so every executor can reach
    them.  When the setting is absent in a local session (as in tests) a fresh
    local folder is created and set; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile

    root = tempfile.mkdtemp(prefix="sheetmart-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`scratch_root` for one run."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def read_sheets(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read ``{folder}/{name}.parquet`` for each name."""
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{quote(namespace)}.{quote(name)}")


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{loc}")


def read_table(
    spark: SparkSession,
    table: str | None = None,
    query: str | None = None,
    where: str | None = None,
    jdbc: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a catalog table (optionally filtered) or the result of a SQL query.

    With ``jdbc`` (``url`` plus driver options) the table or query is read from an
    outside database instead; filters on the result are pushed into its SQL.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    if jdbc is not None:
        reader = spark.read.format("jdbc").options(**jdbc)
        reader = reader.option("dbtable", table) if table else reader.option("query", query)
        df = reader.load()
    else:
        df = spark.table(table) if table else spark.sql(query)
    return df.where(where) if where else df


def drop_table(spark: SparkSession, namespace: str, name: str) -> None:
    """Drop a table, or the view under its name, if there is one; stored rows stay."""
    if spark.catalog.tableExists(quote(namespace, name)):
        kind = "VIEW" if spark.catalog.getTable(quote(namespace, name)).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {quote(namespace)}.{quote(name)}")


def replace_table(df: DataFrame, namespace: str, name: str, root: str) -> DataFrame:
    """Create or replace ``namespace.name`` with exactly ``df``'s rows and schema.

    The rows go to a new folder first; only then is the old definition dropped
    and the table re-created over the new folder, so a failed write leaves the
    earlier table intact.  No index column is added.
    """
    spark = df.sparkSession
    path = f"{root}/{name}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    full = f"{quote(namespace)}.{quote(name)}"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.catalog.createTable(quote(namespace, name), path=path, source="parquet", schema=df.schema)
    return spark.table(full)


def drop_schema_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Drop every table of ``namespace``; keep the namespace and temporary views.

    Returns the dropped names.  External tables lose only their definition.
    """
    dropped = []
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary or t.tableType == "TEMPORARY":
            continue
        drop_table(spark, namespace, t.name)
        dropped.append(t.name)
    return dropped


def stage(df: DataFrame, staging: str, name: str) -> DataFrame:
    """Write ``df`` once under the staging folder and return the written rows.

    The write both materializes the result (cutting its lineage) and gives the
    validated bytes that a later publish points the table at.
    """
    path = f"{staging}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, spec: TableSpec, namespace: str, path: str) -> None:
    """Point the published table at the folder ``path`` (create it on first use)."""
    full = f"{quote(namespace)}.{quote(spec.name)}"
    if spark.catalog.tableExists(quote(namespace, spec.name)):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {full}")
    else:
        spark.catalog.createTable(quote(namespace, spec.name), path=path, source="parquet", schema=spec.schema)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns by name, in table order, cast to the declared types."""
    return df.select(*[q(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def validate_alone(rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None) -> None:
    """Raise :class:`ValidationError` for nulls in required columns, repeated keys and, where
    ``parents`` has the table referred to, orphan references."""
    known = tuple(r for r in spec.references if parents and r.parent in parents)
    checked = TableSpec(spec.name, spec.schema, spec.id_col, spec.unique, known, spec.not_null)
    validate({spec.name: rows, **(parents or {})}, [checked])


def refresh_table(
    df: DataFrame,
    spec: TableSpec,
    namespace: str,
    root: str,
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Replace all rows of a published table at once, only if :func:`validate_alone` finds them valid.

    A failure leaves the table as it was; an empty input publishes an empty
    table with the declared schema.
    """
    path = f"{root}/{spec.name}/v-{uuid.uuid4().hex[:12]}"
    conform(df, spec).write.mode("errorifexists").parquet(path)
    validate_alone(df.sparkSession.read.schema(spec.schema).parquet(path), spec, parents)
    publish(df.sparkSession, spec, namespace, path)
    return df.sparkSession.table(f"{quote(namespace)}.{quote(spec.name)}")


def insert_rows(df: DataFrame, namespace: str, table: str) -> None:
    """Append ``df`` to an existing table, matching columns by name; extra columns are ignored."""
    spark = df.sparkSession
    target = spark.table(f"{quote(namespace)}.{quote(table)}")
    df.select(*[q(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields]).write.insertInto(
        f"{quote(namespace)}.{quote(table)}"
    )


def create_tables(spark: SparkSession, specs: Sequence[TableSpec], namespace: str, root: str) -> list[str]:
    """Drop and recreate the tables of ``specs`` in ``namespace``, empty, with their declared schemas.

    Each table is an external Parquet table over a fresh empty folder under
    ``root``, so later refreshes can switch it to new folders.  Returns the names,
    parents first as ``specs`` lists them.
    """
    ensure_namespace(spark, namespace)
    drop_table(spark, namespace, POINTER)
    for spec in reversed(list(specs)):
        drop_table(spark, namespace, spec.name)
    created = []
    for spec in specs:
        path = f"{root}/{spec.name}/v-{uuid.uuid4().hex[:12]}"
        spark.createDataFrame([], spec.schema).write.mode("errorifexists").parquet(path)
        spark.catalog.createTable(quote(namespace, spec.name), path=path, source="parquet", schema=spec.schema)
        created.append(spec.name)
    return created


LOAD_MARKER = StructType([StructField("load_time", TimestampType())])


def write_load_marker(spark: SparkSession, namespace: str, load_time: _dt.datetime, root: str) -> DataFrame:
    """Replace the one-row ``load_timestamp`` table with the time landing finished."""
    df = spark.range(1).select(F.lit(load_time).cast("timestamp").alias("load_time"))
    return replace_table(df, namespace, "load_timestamp", root)


REPORT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def fixed_report(spark: SparkSession, rows: Sequence[tuple[str, int]]) -> DataFrame:
    """A small report frame from values already computed by the job."""
    return spark.createDataFrame([(n, int(c)) for n, c in rows], REPORT_SCHEMA)

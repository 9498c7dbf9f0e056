"""Tables that are published together: one switch moves readers of all of them to new rows.

The rows of each published version of a table lie in a folder of their own,
``{root}/{table}/version=...``.  A small pointer table names the current version
of every table, and each table's name is a view of the version that the pointer
names.  A publication writes all new versions, then a new pointer, and at last
moves the pointer table to it.  That one change of the catalog is the switch:
whoever reads before it sees all old tables, whoever reads after it all new ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.operators.integrity import TableSpec
from sheetmart.sources.tables import POINTER, conform, ensure_namespace, quote

POINTER_DDL = "table_name string, version string, path string"

#: Folders that this process has made for versions, pointers and intermediate rows.
_made: set[str] = set()


def new_folder(root: str, *parts: str) -> str:
    """A path for a new folder below ``root``, remembered as one that a later sweep may remove."""
    path = "/".join([root, *parts])
    _made.add(path)
    return path


def stage_version(df: DataFrame, spec: TableSpec, root: str) -> str:
    """Write rows as a new version of a table, which no reader sees yet; returns the version."""
    version = f"v{uuid.uuid4().hex[:12]}"
    conform(df, spec).write.mode("errorifexists").parquet(new_folder(root, spec.name, f"version={version}"))
    return version


def read_version(spark: SparkSession, spec: TableSpec, root: str, version: str) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(f"{root}/{spec.name}/version={version}")


def current_versions(spark: SparkSession, namespace: str) -> dict[str, str]:
    """Where the published version of each table of ``namespace`` lies; empty before the first publication."""
    if not spark.catalog.tableExists(quote(namespace, POINTER)):
        return {}
    return {r["table_name"]: r["path"] for r in spark.table(f"{quote(namespace)}.{POINTER}").collect()}


def read_published(spark: SparkSession, specs: Iterable[TableSpec], namespace: str) -> dict[str, DataFrame]:
    """The tables as one publication left them, also if another one follows while they are read."""
    paths = current_versions(spark, namespace)
    return {s.name: spark.read.schema(s.schema).parquet(paths[s.name]) for s in specs if s.name in paths}


def publish_together(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    namespace: str,
    root: str,
    versions: Mapping[str, str],
    halt: Callable[[str], None] = lambda step: None,
) -> None:
    """Make the staged ``versions`` the published ones, all at once; other tables stay as they are.

    ``halt`` is called before each step.  A stop before the last step changes nothing for readers:
    before a first publication they find no table or empty ones.
    """
    ensure_namespace(spark, namespace)
    paths = current_versions(spark, namespace)
    if any(not path.startswith(f"{root}/") for path in paths.values()):
        raise ValueError(f"the tables of {namespace} are stored in another folder than {root}")
    pointer = f"{quote(namespace)}.{POINTER}"
    if not spark.catalog.tableExists(quote(namespace, POINTER)):
        spark.catalog.createTable(quote(namespace, POINTER), path=_write_pointer(spark, root, {}), source="parquet", schema=_pointer(spark, {}).schema)
    for spec in specs:
        if spec.name not in versions:
            continue
        halt(f"publish:{spec.name}")
        paths[spec.name] = f"{root}/{spec.name}/version={versions[spec.name]}"
        _ensure_view(spark, spec, namespace, root)
    location = _write_pointer(spark, root, paths)
    halt("switch")
    spark.sql(f"ALTER TABLE {pointer} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {pointer}")


def _pointer(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    return spark.createDataFrame([(n, p.rsplit("=", 1)[1], p) for n, p in paths.items()], POINTER_DDL)


def _write_pointer(spark: SparkSession, root: str, paths: Mapping[str, str]) -> str:
    location = new_folder(root, POINTER, uuid.uuid4().hex[:12])
    _pointer(spark, paths).coalesce(1).write.mode("errorifexists").parquet(location)
    return location


def _ensure_view(spark: SparkSession, spec: TableSpec, namespace: str, root: str) -> None:
    """The view under a table's name; it replaces a plain table, which has no versions."""
    full = f"{quote(namespace)}.{quote(spec.name)}"
    if spark.catalog.tableExists(quote(namespace, spec.name)):
        if spark.catalog.getTable(quote(namespace, spec.name)).tableType == "VIEW":
            return
        spark.sql(f"DROP TABLE {full}")
    columns = ", ".join(f"CAST({quote(f.name)} AS {f.dataType.simpleString()}) AS {quote(f.name)}" for f in spec.schema)
    current = f"SELECT version FROM {quote(namespace)}.{POINTER} WHERE table_name = '{spec.name}'"
    spark.sql(f"CREATE VIEW {full} AS SELECT {columns} FROM parquet.{quote(f'{root}/{spec.name}')} WHERE version = ({current})")


# --------------------------------------------------------------------------- sweep


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def remove_superseded(spark: SparkSession, namespace: str, root: str) -> int:
    """Remove stored versions and intermediate rows that no published table of ``namespace`` uses.

    These are superseded versions, what stopped runs left, and scratch copies.  Only folders that
    this process made itself go; run it where the refreshes run, and while none is under way.  The
    published tables stay readable throughout.  Returns the number of folders removed: a stopped
    removal can be run again, and after a complete one there is nothing left to remove.
    """
    used = set(current_versions(spark, namespace).values())
    pointer = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(namespace)}.{POINTER}").where("col_name = 'Location'").first()
    removed = 0
    for path in sorted(_made):
        if not path.startswith(f"{root}/") or path in used or (pointer and pointer["data_type"].rstrip("/").endswith(path.split(":", 1)[-1])):
            continue
        files, folder = _file_system(spark, path)
        if files.exists(folder):
            files.delete(folder, True)
            removed += 1
        _made.discard(path)
    return removed


def stored_rows(spark: SparkSession, specs: Sequence[TableSpec], root: str) -> DataFrame:
    """``table_name, stored_rows``: rows in all Parquet files below ``root``, whichever run wrote them.

    A file belongs to the table whose name a folder on its path has, alone or before a dash.
    """
    names = "|".join(s.name for s in specs)
    files = spark.read.schema("none boolean").option("recursiveFileLookup", True).parquet(root)
    table = F.regexp_extract(F.col("_metadata.file_path"), rf"/({names})(?:-[0-9a-f]+)?/(?:version=[^/]+/)?[^/]+$", 1)
    return files.groupBy(table.alias("table_name")).agg(F.count(F.lit(1)).alias("stored_rows")).where("table_name <> ''")

"""Tables outside the model that refer to plans, kept right when a refresh renews the plan ids."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.sources.tables import quote


def plan_id_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``old_plan_id, plan_code, new_plan_id``: the id of each old plan's code in the new plan table, null if it has none."""
    renewed = new.select(F.col("code").alias("plan_code"), F.col("plan_id").alias("new_plan_id"))
    return old.select(F.col("plan_id").alias("old_plan_id"), F.col("code").alias("plan_code")).join(renewed, "plan_code", "left")


def repoint_plan_ids(spark: SparkSession, table: str, old: DataFrame, new: DataFrame, refresh: str, root: str, column: str = "plan_id") -> bool:
    """Replace the old plan ids in a table by the new ids of the same plan codes, all at once.

    ``table`` names a Parquet table with a location of its own, ``old`` and ``new`` are the plan
    tables before and after a refresh, and ``refresh`` names that refresh.  The changed rows are
    written to a new folder below ``root``, and one change of the catalog moves the table there:
    a run that fails or stops before leaves the table as it was.  The folder carries the name of
    the refresh, so a repeated run finds its work done, changes nothing and returns ``False``.
    Ids of plans that are gone become null, null ids stay, and an id that ``old`` lacks fails the job.
    """
    if not refresh or "/" in refresh:
        raise ValueError(f"not a name for a refresh: {refresh!r}")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    if described["data_type"].rstrip("/").split("/")[-2:-1] == [f"refresh={refresh}"]:
        return False
    rows = spark.table(table)
    held = F.col(f"row.{quote(column)}")
    joined = rows.select(F.struct("*").alias("row")).join(plan_id_changes(old, new), held == F.col("old_plan_id"), "left")
    unknown = F.raise_error(F.concat(F.lit("no plan has the id "), held.cast("string"))).cast("long")
    renewed = F.when(held.isNotNull() & F.col("old_plan_id").isNull(), unknown).otherwise(F.col("new_plan_id"))
    columns = [(renewed.cast(f.dataType) if f.name == column else F.col(f"row.{quote(f.name)}")).alias(f.name) for f in rows.schema]
    location = f"{root}/refresh={refresh}/{uuid.uuid4().hex[:12]}"
    joined.select(*columns).write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {table}")
    return True

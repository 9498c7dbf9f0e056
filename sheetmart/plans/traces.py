"""Which rows of the uploaded workbooks the model load drops or finds contradictory, and where they stand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.text import strip_text
from sheetmart.operators.clean import q
from sheetmart.operators.keys import keep_existing, lookup_labels
from sheetmart.plans import benefits as model
from sheetmart.plans.diagnostics import benefit_rejects, plan_rejects
from sheetmart.sources.tables import new_run_folder
from sheetmart.sources.workbook import read_sheet

PLACE = ("workbook_id", "sheet_name", "row_number")


def sheet_rows(values: DataFrame, sheet: str) -> DataFrame:
    """Data rows of all sheets named exactly ``sheet``: where they stand, and the model's columns as text.

    ``values`` comes from :func:`sheetmart.sources.workbook.read_sheet`.  Rows without any value are
    left out; a header that a workbook lacks gives null.
    """
    of_header = lambda header: F.max(F.when(F.col("column_name") == F.lit(header), F.col("value")))
    columns = [of_header(header).alias(column) for header, column in model.SHEET_HEADERS[sheet].items()]
    return values.where(F.col("sheet_name") == F.lit(sheet)).groupBy(*PLACE).agg(*columns)


def procedure_faults(rows: DataFrame, service_types: DataFrame) -> DataFrame:
    """Procedure rows without a code or a known service type, and all rows of codes that mean several things.

    Unlike the load, which keeps one row of such a code, this marks every one of them.
    """
    stripped = rows.withColumn("_code", strip_text("cdt_code")).withColumn("_name", strip_text("procedure_name")).withColumn("_type", strip_text("service_type"))
    known = keep_existing(stripped, q("_type"), service_types, "type")
    meanings = known.where("_code is not null").groupBy("_code", "_name", "_type").count().groupBy("_code").count()
    several = meanings.where("count > 1").select(F.col("_code").alias("_several"))
    types = service_types.select(F.col("type").alias("_known"))
    marked = stripped.join(types, q("_type") == q("_known"), "left").join(several, q("_code") == q("_several"), "left")
    reason = F.when(q("cdt_code").isNull(), "missing_code").when(q("_known").isNull(), "unknown_service_type").when(q("_several").isNotNull(), "conflicting_code")
    return marked.withColumn("reason", reason).where("reason is not null")


def trace_rejects(cells: DataFrame, files: DataFrame) -> DataFrame:
    """``workbook_id, path, sheet_name, row_index, reason`` of each row that uploaders should look at.

    ``cells`` are decoded workbook cells, ``files`` gives each ``workbook_id`` its ``path``.  Rows are
    judged as in one load of all workbooks, and also where that load would fail a check: by codes and
    labels alone.  ``row_index`` is the row's number in the sheet, whose headers are row 1.
    """
    spark = cells.sparkSession
    scratch = new_run_folder(spark, "trace")
    read_sheet(cells.where(F.col("sheet_name").isin(*model.SHEET_HEADERS))).write.parquet(scratch)
    values = spark.read.parquet(scratch)
    sheets = {sheet: sheet_rows(values, sheet) for sheet in model.SHEET_HEADERS}
    built = {
        table: lookup_labels(sheets[model.SHEET_OF_TABLE[table]], column, model.SPECS[table].columns[1])
        for table, column in model.LOOKUP_SOURCE.items()
    }
    procedures, plans, benefits = sheets["Procedure"], sheets["Plan"], sheets["Plan Benefit"]
    codes = keep_existing(model.procedure_rows(procedures), q("service_type"), built["service_type"], "type").select("cdt_code").distinct()
    names = model.plan_rows(plans.withColumn("plan_cost", F.lit(None).cast("double")))
    for column, table in (("carrier_name", "carrier"), ("plan_type", "plan_type"), ("plan_category", "plan_category")):
        names = keep_existing(names, q(column), built[table], model.SPECS[table].columns[1])
    found = [
        procedure_faults(procedures, built["service_type"]),
        plan_rejects(plans, built),
        benefit_rejects(benefits, codes, names.select(F.col("plan_name").alias("name")), built["network_type"], built["service_type"]),
    ]
    out = None
    for part in found:
        part = part.select(*PLACE, "reason")
        out = part if out is None else out.unionByName(part)
    row = (F.col("row_number") + 1).cast("int").alias("row_index")
    return out.join(files.select("workbook_id", "path"), "workbook_id", "left").select("workbook_id", "path", "sheet_name", row, "reason")

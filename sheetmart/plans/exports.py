"""Give each carrier its published plans and benefits back as workbooks in the upload layout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.operators.keys import assign_ids
from sheetmart.plans.benefits import BENEFIT_NUMBERS, SHEET_HEADERS
from sheetmart.plans.comparisons import TERMS
from sheetmart.sources.tables import stage
from sheetmart.sources.xlsx_writer import MAX_SHEET_ROWS, write_workbooks

SHEET_NAMES = list(SHEET_HEADERS)
NUMBERS = ("plan_cost", *BENEFIT_NUMBERS)


def _sheet_row(sheet: str, **columns: Column | str) -> Column:
    """A row of one sheet from the columns of the same names, or those given in their place."""
    values = [F.col(c) if isinstance(c, str) else c for c in (columns.get(c, c) for c in SHEET_HEADERS[sheet].values())]
    return F.struct(F.lit(SHEET_NAMES.index(sheet)).alias("sheet"), F.array(*[v.cast("string") for v in values]).alias("values"))


def carrier_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``carrier_id, carrier_name, sheet, values``: each different row of each carrier's eight sheets.

    Each plan and each benefit brings the rows of all sheets that it needs, and equal ones are merged
    before they are shuffled.  Benefits are merged by their ids, which takes less than by their labels.
    """
    label = lambda table, column, name: tables[table].select(f"{table}_id", F.col(column).alias(name))
    plans = tables["plan"].join(label("carrier", "name", "carrier_name"), "carrier_id")
    plans = plans.withColumnsRenamed({"code": "plan_code", "name": "plan_name", "cost": "plan_cost"})
    named = plans.join(label("plan_type", "name", "plan_type"), "plan_type_id").join(label("plan_category", "category", "plan_category"), "plan_category_id")
    of_plans = F.array(*[_sheet_row(s) for s in ("Carrier", "Plan Type", "Plan Category", "Plan")])

    service = label("service_type", "type", "service_type")
    own = service.withColumnsRenamed({"service_type_id": "own_id", "service_type": "own_type"})
    procedures = tables["procedure"].select("cdt_code", F.col("name").alias("procedure_name"), F.col("service_type_id").alias("own_id")).join(own, "own_id")
    stated = tables["plan_benefit"].select("plan_id", "cdt_code", "network_type_id", "service_type_id", *TERMS).distinct()
    benefits = stated.join(plans.select("plan_id", "carrier_id", "carrier_name", "plan_code", "plan_name"), "plan_id").join(procedures, "cdt_code")
    benefits = benefits.join(label("network_type", "name", "network_type"), "network_type_id").join(service, "service_type_id")
    flags = {c: F.when(F.col(c), "Yes").when(~F.col(c), "No") for c in ("annual_max_applies", "subject_to_deductible")}
    own_rows = F.array(_sheet_row("Plan Benefit", notes=F.lit(None), **flags))
    of_benefits = F.array(
        _sheet_row("Network Type"),
        _sheet_row("Service Type"),
        _sheet_row("Service Type", service_type="own_type"),
        _sheet_row("Procedure", service_type="own_type"),
    )
    rows = [df.select("carrier_id", "carrier_name", F.inline(r)) for df, r in ((named, of_plans), (benefits, of_benefits), (benefits, own_rows))]
    return rows[0].unionByName(rows[1]).distinct().unionByName(rows[2])


def export_carrier_workbooks(tables: Mapping[str, DataFrame], folder: str, scratch: str, max_rows: int = 100_000) -> DataFrame:
    """Write every carrier's workbooks into ``folder``; return ``carrier_name, sheet_name, row_count``.

    Landing all files and loading them gives the same plans and benefits again, apart from ids,
    load times and repeated rows.  A sheet of more than ``max_rows`` rows goes on in a further
    workbook of the carrier, so no task holds more than that of any sheet, however large a carrier is.
    Files are named ``carrier-{carrier_id}-{number}.xlsx``.  Carriers without a plan get none.
    """
    if not 0 < max_rows < MAX_SHEET_ROWS:
        raise ValueError(f"a sheet holds up to {MAX_SHEET_ROWS - 1} rows below its headers, not {max_rows}")
    # One dense numbering over all carriers and sheets: a row's place in its sheet is its distance from the first.
    rows = assign_ids(carrier_rows(tables), "row", ["carrier_id", "sheet"], f"{scratch}/rows")
    sizes = rows.groupBy("carrier_id", "carrier_name", "sheet").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("row_count"))
    # Once written, the sizes are known to be few, so that all rows needn't be shuffled to meet them.
    sizes = stage(sizes, scratch, "sizes")
    placed = rows.join(sizes.select("carrier_id", "sheet", "first"), ["carrier_id", "sheet"])
    number = F.floor((F.col("row") - F.col("first")) / max_rows) + 1
    name = F.format_string("carrier-%d-%d.xlsx", "carrier_id", number)
    sheets = [(s, list(headers), [c in NUMBERS for c in headers.values()]) for s, headers in SHEET_HEADERS.items()]
    write_workbooks(placed.select(name.alias("file_name"), "sheet", "row", "values"), sheets, folder)

    counted = sizes.groupBy("carrier_name").agg(F.map_from_entries(F.collect_list(F.struct("sheet", "row_count"))).alias("counts"))
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("sheet_name"), F.lit(i).alias("sheet")) for i, s in enumerate(SHEET_NAMES)]))
    listed = counted.select("carrier_name", "counts", each.alias("each"))
    count = F.coalesce(F.try_element_at("counts", "each.sheet"), F.lit(0)).cast("long")
    return listed.select("carrier_name", "each.sheet_name", count.alias("row_count"))

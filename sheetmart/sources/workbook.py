"""Workbooks as a Spark source: list sheets, decode values, infer types, land raw tables.

The unit of parallelism is the file: a ``binaryFile`` scan hands each ``.xlsx`` to
one task, which unzips it and emits its stored cells (:mod:`sheetmart.sources.xlsx`).
Everything after that is DataFrame work over a cell table with the columns

    workbook_id, uses_1904_dates, sheet_name, sheet_index, row_index,
    column_index, cell_kind, cell_text, number_format

so the same functions also serve cells that arrive already decoded, for
example from a stream.  Row 1 of a sheet holds the headers: a blank header
becomes ``Unnamed: n`` (``n`` the zero-based position) and a repeat of ``X``
becomes ``X.1``.  Null tokens, empty text and error cells read as null; numbers
read as their shortest decimal text; date-formatted numbers as timestamps in the
workbook's date system.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import unicodedata
import uuid
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sheetmart.operators.clean import q
from sheetmart.sources.tables import drop_schema_tables, drop_table, ensure_namespace, new_run_folder, quote, stage, write_load_marker
from sheetmart.sources import xlsx
from sheetmart.sources.xlsx import CELL_DDL, decode_batches

# Cell text read as a missing value, as spreadsheet readers conventionally do.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Sheets the loader never lands; the match is exact and case-sensitive.
SKIPPED_SHEETS = ("Yes No",)

CELL_KEY = ["workbook_id", "sheet_index", "row_index", "column_index"]

COLUMN_KEY = ["workbook_id", "sheet_name", "sheet_index", "column_index"]

# What values are read from; paths and formulas aren't carried through the shuffles.
CELL_COLUMNS = [*CELL_KEY, "uses_1904_dates", "sheet_name", "cell_kind", "cell_text", "number_format"]


# --------------------------------------------------------------------------- scan


def scan_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Stored cells of every ``.xlsx`` file under ``path`` (a folder or glob).

    ``workbook_id`` is the file's name when it is a number (``700000011.xlsx``),
    otherwise a hash of its path, so a file uploaded twice under two names is two
    workbooks.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return decode_files(files)


def decode_files(files: DataFrame) -> DataFrame:
    """Stored cells of the ``.xlsx`` files in a ``binaryFile`` frame (``path``, ``content``), one task per batch of files."""
    # Ship the decoder to Python workers by value, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(xlsx)
    # The id is found once for a file, as its cells are many.
    stem = F.regexp_extract("path", r"([^/]+)\.xlsx$", 1)
    wid = F.when(stem.rlike(r"^[0-9]{1,18}$"), stem.cast("long")).otherwise(F.xxhash64("path"))
    return files.select("path", wid.alias("workbook_id"), "content").mapInArrow(decode_batches, CELL_DDL)


def cells_from_tables(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Stored cells in the decoder's shape, from a cell table and a file table.

    ``cells`` has ``workbook_id, sheet_name, sheet_index, row_index, column_index,
    cell_kind, cell_text, number_format``; ``files`` gives each workbook's
    ``uses_1904_dates``.  Works on streaming cells too (a stream-static join).
    """
    dates = files.select("workbook_id", "uses_1904_dates")
    return cells.join(dates, "workbook_id", "left").select(
        "workbook_id",
        "uses_1904_dates",
        "sheet_name",
        "sheet_index",
        "row_index",
        "column_index",
        "cell_kind",
        "cell_text",
        "number_format",
    )


def list_sheets(cells: DataFrame, skip: Sequence[str] = SKIPPED_SHEETS) -> DataFrame:
    """``workbook_id, sheet_name, sheet_index`` of every sheet except the skipped names."""
    sheets = cells.select("workbook_id", "sheet_name", "sheet_index").distinct()
    return sheets.where(~F.col("sheet_name").isin(*skip)) if skip else sheets


# --------------------------------------------------------------------------- values


def _is_date_format(fmt: Column) -> Column:
    """True for number formats that show a date or time."""
    letters = "[yYdDhHsSmM]"
    bare = F.regexp_replace(fmt, r'"[^"]*"|\[[^\]]*\]|\\.', "")
    # Most formats have none of the letters, also before quoted text is taken out.
    return fmt.isNotNull() & fmt.rlike(letters) & bare.rlike(letters)


def _serial_to_timestamp(serial: Column, uses_1904: Column) -> Column:
    """Spreadsheet date serial to ``timestamp_ntz`` in the workbook's date system.

    The 1900 system counts from 1899-12-30 and (like the program that made it)
    has a phantom 1900-02-29, so serials below 60 are shifted by a day.
    """
    days = F.when(~uses_1904 & (serial > 0) & (serial < 60), serial + 1).otherwise(serial)
    epoch = F.when(uses_1904, F.lit("1904-01-01 00:00:00")).otherwise(F.lit("1899-12-30 00:00:00"))
    seconds = F.round(days * F.lit(86400.0)).cast("long")
    base = F.to_timestamp_ntz(epoch)
    return F.timestamp_add("SECOND", seconds, base)


def number_text(x: Column) -> Column:
    """Shortest decimal text of a double, without an exponent; whole numbers without a fraction (``25``).

    Numbers from 1e38 up, and digits past the 37th decimal place, are beyond that form.
    """
    size = F.abs(x)
    whole = F.when(size < 1e15, x.cast("long").cast("string")).otherwise(x.try_cast("decimal(38,0)").cast("string"))
    parts = (
        F.when((size >= 1e-3) & (size < 1e7), x.cast("string"))  # has no exponent there
        .when(size < 10, x.try_cast("decimal(38,37)").cast("string"))
        .otherwise(x.try_cast("decimal(38,18)").cast("string"))
    )
    plain = F.when(x == F.rint(x), whole).otherwise(F.rtrim(F.rtrim(parts, F.lit("0")), F.lit(".")))
    return F.coalesce(plain, x.cast("string"))


def cell_values(cells: DataFrame) -> DataFrame:
    """Add ``value`` (text or null) and ``value_kind`` to every stored cell.

    ``value_kind`` is ``int``, ``float``, ``bool``, ``date`` or ``text`` and drives
    type inference; copies of a cell are removed first.
    """
    kind = F.col("cell_kind")
    text = F.col("cell_text")
    num = text.try_cast("double")
    is_text = kind.isin("s", "inlineStr", "str")
    is_num = kind == F.lit("n")
    is_date = is_num & _is_date_format(F.col("number_format"))
    stamp = _serial_to_timestamp(num, F.coalesce(F.col("uses_1904_dates"), F.lit(False)))
    value = (
        F.when(text.isNull(), F.lit(None).cast(StringType()))
        .when(is_text, F.when(text.isin(*NULL_TOKENS), F.lit(None)).otherwise(text))
        .when(kind == F.lit("e"), F.lit(None))
        .when(kind == F.lit("b"), F.when(text.isin("1", "true", "TRUE"), F.lit("true")).otherwise(F.lit("false")))
        .when(is_date & num.isNotNull(), F.date_format(stamp, "yyyy-MM-dd HH:mm:ss"))
        .when(is_num & num.isNotNull(), number_text(num))
        .otherwise(F.when(text.isin(*NULL_TOKENS), F.lit(None)).otherwise(text))
    )
    value_kind = (
        F.when(is_text, F.lit("text"))
        .when(kind == F.lit("b"), F.lit("bool"))
        .when(is_date & num.isNotNull(), F.lit("date"))
        .when(is_num & num.isNotNull() & (num == F.floor(num)), F.lit("int"))
        .when(is_num & num.isNotNull(), F.lit("float"))
        .otherwise(F.lit("text"))
    )
    # With a workbook's cells together first, they are sorted once to find copies and not on both sides of a shuffle.
    single = cells.repartition("workbook_id").dropDuplicates(CELL_KEY)
    return single.withColumn("value", value).withColumn("value_kind", value_kind)


def _header_text(valued: DataFrame) -> DataFrame:
    """Row-1 cells as header text (null when blank)."""
    head = valued.where(F.col("row_index") == 1)
    text = F.when(F.col("cell_kind").isin("s", "inlineStr", "str"), F.col("cell_text")).otherwise(F.col("value"))
    return head.select(
        "workbook_id", "sheet_name", "sheet_index", "column_index",
        F.when(text == F.lit(""), F.lit(None)).otherwise(text).alias("header"),
    )


def name_headers(headers: DataFrame, widths: DataFrame) -> DataFrame:
    """Column names of every sheet: ``workbook_id, sheet_name, column_index, column_name``.

    ``headers`` holds row-1 text per column (null when blank), ``widths`` the
    number of columns of each sheet.  Blank headers become ``Unnamed: n`` and the
    k-th repeat of a name gets the k-th suffix ``.1``, ``.2`` ... that no header has.
    """
    slots = widths.select(
        "workbook_id", "sheet_name", "sheet_index",
        F.explode(F.sequence(F.lit(1), F.col("width"))).alias("column_index"),
    )
    named = slots.join(
        headers.select("workbook_id", "sheet_name", "sheet_index", "column_index", "header"),
        ["workbook_id", "sheet_name", "sheet_index", "column_index"],
        "left",
    )
    base = F.coalesce(F.col("header"), F.concat(F.lit("Unnamed: "), (F.col("column_index") - 1).cast("string")))
    named = named.withColumn("_base", base)
    # The sheet's name is among the keys so that names of one sheet are found without reading the others.
    sheet = ["workbook_id", "sheet_name", "sheet_index"]
    rank = F.row_number().over(Window.partitionBy(*sheet, "_base").orderBy("column_index")) - 1
    taken = F.collect_set("_base").over(Window.partitionBy(*sheet))
    named = named.withColumn("_rank", rank).withColumn("_taken", taken)
    suffixed = F.transform(F.sequence(F.lit(1), F.size("_taken") + F.col("_rank")), lambda k: F.concat("_base", F.lit("."), k.cast("string")))
    free = F.filter(suffixed, lambda n: ~F.array_contains("_taken", n))
    name = F.when(F.col("_rank") == 0, F.col("_base")).otherwise(F.get(free, F.col("_rank") - 1))
    return named.select("workbook_id", "sheet_name", "sheet_index", "column_index", name.alias("column_name"))


def sheet_shapes(valued: DataFrame) -> DataFrame:
    """Per sheet: ``width`` (last column with a value, header row included) and
    ``last_row`` (last row holding a value; trailing empty rows are dropped)."""
    filled = valued.where(F.col("cell_text").isNotNull() & (F.col("cell_text") != F.lit("")))
    return filled.groupBy("workbook_id", "sheet_name", "sheet_index").agg(
        F.max("column_index").alias("width"), F.max("row_index").alias("last_row")
    )


def decode_values(valued: DataFrame) -> DataFrame:
    """Header-named data values: ``workbook_id, sheet_name, sheet_index, row_number,
    column_index, column_name, value, value_kind``, one row per non-null value.

    ``valued`` comes from :func:`cell_values` or :func:`stored_values`; it is read three times.
    """
    return _named_values(valued, name_headers(_header_text(valued), sheet_shapes(valued)))


def stored_values(cells: DataFrame) -> DataFrame:
    """:func:`cell_values`, written once, so that workbooks aren't decoded again for headers, widths and values."""
    spark = cells.sparkSession
    valued = cell_values(cells.select(*CELL_COLUMNS))
    path = new_run_folder(spark, "cell-values")
    valued.write.mode("errorifexists").parquet(path)
    return spark.read.schema(valued.schema).parquet(path)


def _data_values(valued: DataFrame) -> DataFrame:
    return valued.where((F.col("row_index") >= 2) & F.col("value").isNotNull())


def _named_values(valued: DataFrame, names: DataFrame) -> DataFrame:
    # Cells compress so well that the size of their files would make Spark broadcast millions of them, or of names.
    return _data_values(valued).join(names.hint("shuffle_hash"), COLUMN_KEY).select(
        "workbook_id",
        "sheet_name",
        "sheet_index",
        (F.col("row_index") - 1).alias("row_number"),
        "column_index",
        "column_name",
        "value",
        "value_kind",
    )


def read_sheet(cells: DataFrame, stored: bool = False) -> DataFrame:
    """``workbook_id, sheet_name, row_number, column_name, value`` for every non-null value.

    With ``stored``, ``cells`` are read from storage and can be read again; otherwise they are decoded and written first.
    """
    valued = cell_values(cells.select(*CELL_COLUMNS)) if stored else stored_values(cells)
    return decode_values(valued).select("workbook_id", "sheet_name", "row_number", "column_name", "value")


# --------------------------------------------------------------------------- types


def infer_types(cells: DataFrame) -> DataFrame:
    """One type per ``(sheet_name, column_name)`` over all workbooks.

    bigint if every value is a whole number, double if every value is a number,
    boolean if every value is a boolean cell, timestamp_ntz if every value is a
    date, otherwise (text, mixes, or no value at all) string.
    """
    valued = stored_values(cells)
    names = name_headers(_header_text(valued), sheet_shapes(valued))
    return _column_types(names, valued)


def _column_types(names: DataFrame, valued: DataFrame) -> DataFrame:
    """Types by column name; each column of a workbook is summed up before it gets its name."""
    each = _data_values(valued).groupBy(*COLUMN_KEY).agg(
        F.bool_and(F.col("value_kind") == "int").alias("_int"),
        F.bool_and(F.col("value_kind").isin("int", "float")).alias("_num"),
        F.bool_and(F.col("value_kind") == "bool").alias("_bool"),
        F.bool_and(F.col("value_kind") == "date").alias("_date"),
    )
    flags = ("_int", "_num", "_bool", "_date")
    named = names.join(each.hint("shuffle_hash"), COLUMN_KEY, "left")
    typed = named.groupBy("sheet_name", "column_name").agg(*[F.bool_and(f).alias(f) for f in flags])
    data_type = (
        F.when(F.col("_int"), F.lit("bigint"))
        .when(F.col("_num"), F.lit("double"))
        .when(F.col("_bool"), F.lit("boolean"))
        .when(F.col("_date"), F.lit("timestamp_ntz"))
        .otherwise(F.lit("string"))
    )
    return typed.select("sheet_name", "column_name", data_type.alias("data_type"))


# --------------------------------------------------------------------------- landing


def cell_text_value(cells: DataFrame) -> Column:
    """A cell's stored text as a value: null for error cells, cells without text and null tokens."""
    text = F.col("cell_text")
    return F.when((F.col("cell_kind") == F.lit("e")) | text.isNull() | text.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(text)


def sheet_columns(cells: DataFrame, sheet: str, columns: dict[int, str], first_row: int = 2) -> DataFrame:
    """Rows of every sheet named exactly ``sheet``, with the given column numbers as named text columns.

    One output row per ``(workbook_id, sheet_index, row_index)`` from ``first_row``
    on that has a cell in any of the columns.  Copies of a cell are equal, so a
    ``max`` per column picks its value.  Values are the stored text, as
    :func:`cell_text_value` reads it.
    """
    picked = cells.where((F.col("sheet_name") == F.lit(sheet)) & (F.col("row_index") >= first_row)).where(
        F.col("column_index").isin(*columns)
    )
    value = cell_text_value(picked)
    return picked.groupBy("workbook_id", "sheet_index", "row_index").agg(
        *[F.max(F.when(F.col("column_index") == F.lit(i), value)).alias(name) for i, name in columns.items()]
    )


def table_name_of(sheet: str) -> str:
    """Sheet name to table name: lower case, each run of non-alphanumerics as ``_``."""
    return re.sub(r"[\W_]+", "_", sheet).lower()


def catalog_name(table: str) -> str:
    """The name a raw table has in the catalog, which takes only ASCII letters, digits and ``_``.

    Other letters lose their accents or drop, and a short digest keeps such names apart:
    ``société`` becomes ``societe_`` and eight hex digits.
    """
    if table.isascii():
        return table
    plain = unicodedata.normalize("NFKD", table).encode("ascii", "ignore").decode()
    return f"{plain}_{hashlib.md5(table.encode()).hexdigest()[:8]}"


def stored_names(headers: Sequence[str]) -> list[str]:
    """Column names for headers in order: the header itself, or with a number where only case tells it from another."""
    taken = {h.lower() for h in headers}
    used, out = set(), []
    for header in headers:
        name, n = header, 2
        while name.lower() in used or (name != header and name.lower() in taken):
            name, n = f"{header} ({n})", n + 1
        used.add(name.lower())
        out.append(name)
    return out


class LandingError(Exception):
    """Raised when sheets cannot be landed as distinct raw tables."""


def sheet_table(cells_values: DataFrame, sheet: str, columns: list[tuple[str, str]], rows: DataFrame) -> DataFrame:
    """One landed sheet as a wide frame: one row per data row of every workbook.

    ``rows`` lists ``(workbook_id, row_number)`` of all data rows, empty inner
    rows included; ``columns`` is ``[(header, type)]`` in table order.  A column's
    comment is its header, as the column names of a table must differ in more than
    case.  A sheet without any header gives the one column ``no_columns``.
    """
    if not columns:
        return rows.select(F.lit(None).cast("string").alias("no_columns"))
    values = cells_values.where(F.col("sheet_name") == F.lit(sheet))
    wide = values.groupBy("workbook_id", "row_number").agg(
        *[F.max(F.when(F.col("column_name") == F.lit(n), F.col("value"))).alias(f"_c{i}") for i, (n, _) in enumerate(columns)]
    )
    full = rows.join(wide, ["workbook_id", "row_number"], "left")
    names = stored_names([n for n, _ in columns])
    return full.select(*[F.col(f"_c{i}").cast(t).alias(names[i], metadata={"comment": n}) for i, (n, t) in enumerate(columns)])


def sheet_tables(
    spark: SparkSession, cells: DataFrame, scratch: str, as_text: bool = False
) -> list[tuple[str, str, DataFrame, list[str]]]:
    """One raw table frame per sheet name: ``(table_name, sheet_name, frame, headers)``.

    Columns are the union of the sheet's headers over all workbooks, in header
    order, typed as :func:`infer_types` does (or all text with ``as_text``).  Every
    row from 2 to a sheet's last used row is a table row, empty inner rows
    included.  Decoded values are written once to ``scratch``, by sheet.  Only sheet
    names, headers and types reach the driver.  Raises :class:`LandingError` when
    two sheets map to the same table name.
    """
    return value_tables(spark, write_values(cells, f"{scratch}/values"), scratch, as_text)


def write_values(cells: DataFrame, path: str) -> DataFrame:
    """:func:`cell_values`, written once, in a folder for each sheet name."""
    valued = cell_values(cells.select(*CELL_COLUMNS))
    valued.write.partitionBy("sheet_name").mode("errorifexists").parquet(path)
    return cells.sparkSession.read.schema(valued.schema).parquet(path)


def value_tables(spark: SparkSession, valued: DataFrame, scratch: str, as_text: bool = False) -> list[tuple[str, str, DataFrame, list[str]]]:
    """:func:`sheet_tables` from values that are stored already; ``scratch`` gets the sheets' sizes and column names."""
    shapes = stage(sheet_shapes(valued), scratch, "shapes")
    names = stage(name_headers(_header_text(valued), shapes), scratch, "names")
    values = _named_values(valued, names)
    types = {} if as_text else {(r.sheet_name, r.column_name): r.data_type for r in _column_types(names, valued).collect()}
    order = (
        names.groupBy("sheet_name", "column_name").agg(F.min("column_index").alias("_pos"))
        .orderBy("sheet_name", "_pos", "column_name").collect()
    )
    sheets = sorted(r.sheet_name for r in valued.select("sheet_name").distinct().collect())
    by_table: dict[str, list[str]] = {}
    for s in sheets:
        by_table.setdefault(table_name_of(s), []).append(s)
    clashes = {t: s for t, s in by_table.items() if len(s) > 1 or t == "load_timestamp"}
    if clashes:
        raise LandingError(f"sheets map to the same table name: {clashes}")
    rows_all = shapes.where(F.col("last_row") >= 2).select(
        "workbook_id", "sheet_name", F.explode(F.sequence(F.lit(1), F.col("last_row") - 1)).alias("row_number")
    )
    out = []
    for t, (s,) in sorted(by_table.items()):
        cols = [(r.column_name, types.get((s, r.column_name), "string")) for r in order if r.sheet_name == s]
        rows = rows_all.where(F.col("sheet_name") == F.lit(s)).select("workbook_id", "row_number")
        out.append((t, s, sheet_table(values, s, cols, rows), [n for n, _ in cols]))
    return out


def write_raw_tables(tables: Sequence[tuple[str, str, DataFrame, list[str]]], root: str) -> list[tuple[str, str, DataFrame, str, int]]:
    """Write the frames of :func:`sheet_tables`, so that the raw tables can be put in place without a failure.

    Returns ``(table_name, sheet_name, frame, folder, rows)`` for each.
    """
    written = []
    for table, sheet, frame, _ in tables:
        path = f"{root}/{catalog_name(table)}-{uuid.uuid4().hex[:12]}"
        frame.write.mode("errorifexists").parquet(path)
        rows = frame.sparkSession.read.schema(frame.schema).parquet(path).count()
        written.append((table, sheet, frame, path, rows))
    return written


def put_raw_table(namespace: str, table: str, sheet: str, frame: DataFrame, path: str) -> None:
    """Make a written sheet the raw table of its name; the sheet's name is the table's comment."""
    spark = frame.sparkSession
    drop_table(spark, namespace, catalog_name(table))
    spark.catalog.createTable(quote(namespace, catalog_name(table)), path=path, source="parquet", schema=frame.schema, description=sheet)


def land_workbooks(
    spark: SparkSession,
    cells: DataFrame,
    namespace: str,
    root: str,
    load_time: _dt.datetime,
    skip: Sequence[str] = SKIPPED_SHEETS,
    stop: Callable[[str], None] | None = None,
) -> DataFrame:
    """Land every included sheet of every workbook as one raw table, then the marker.

    All tables are written first.  Only then is the raw namespace wiped and the new
    tables put in place, so a landing that fails leaves the earlier tables.  Each
    table holds the union of its sheet's headers with inferred types, and the
    one-row ``load_timestamp`` marker comes last.  Returns one row per table:
    ``table_name, sheet_name, row_count, column_names`` (the headers, sorted).
    Only sheet names, headers and types (small) reach the driver.
    """
    halt = stop or (lambda step: None)
    run = f"{root}/landing-{uuid.uuid4().hex[:12]}"
    included = cells.where(~F.col("sheet_name").isin(*skip)) if skip else cells
    tables = sheet_tables(spark, included, f"{run}/values")
    written = write_raw_tables(tables, f"{run}/tables")
    ensure_namespace(spark, namespace)
    drop_schema_tables(spark, namespace)
    halt("wiped")
    for table, sheet, frame, path, _ in written:
        put_raw_table(namespace, table, sheet, frame, path)
        halt(f"landed:{table}")
    write_load_marker(spark, namespace, load_time, f"{run}/tables")
    report = [(t, s, rows, sorted(cols)) for (t, s, _, _, rows), (_, _, _, cols) in zip(written, tables, strict=True)]
    report.append(("load_timestamp", None, 1, ["load_time"]))
    return spark.createDataFrame(
        report, "table_name string, sheet_name string, row_count bigint, column_names array<string>"
    )


def read_landed_sheet(spark: SparkSession, namespace: str, sheet: str, headers: dict[str, str]) -> DataFrame:
    """A landed sheet's columns under model names; fails if the sheet or a header is missing."""
    table = catalog_name(table_name_of(sheet))
    full = f"{quote(namespace)}.{quote(table)}"
    if not spark.catalog.tableExists(quote(namespace, table)):
        raise LandingError(f"sheet {sheet!r} was not landed")
    df = spark.table(full)
    stored = {f.metadata.get("comment", f.name): f.name for f in df.schema.fields}
    missing = [h for h in headers if h not in stored]
    if missing:
        raise LandingError(f"sheet {sheet!r} lacks headers {missing}")
    return df.select(*[q(stored[h]).alias(c) for h, c in headers.items()])

"""Parse the CSV text of workbook sheets into typed rows.

Spark's CSV reader tolerates malformed quoting and loosely formatted dates and numbers, and does not
report source line numbers. Owners need to know exactly which line to fix and why, so this module
splits and validates lines using built-in expressions driven by `SHEET_SCHEMAS`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType

from tallyworth.functions.columns import case_when
from tallyworth.functions.dates import parse_workbook_date
from tallyworth.schemas import QUANTITY, SHEET_SCHEMAS, schema_of

SHEETS = tuple(SHEET_SCHEMAS)
LINE_KEY = ("portfolio_id", "export_id", "sheet", "line_no")
TEXT_CELLS = (
    "name",
    "code",
    "exchange",
    "category",
    "account_class",
    "unit_type",
    "transaction_type",
)
OK = "ok"

# The header of each sheet as it appears in workbooks. Cells are read by position.
HEADERS = {
    "asset_info": ["Name", "Code", "Exchange", "Category"],
    "ledger_entries": [
        "Date",
        "Name",
        "AccountClass",
        "UnitType",
        "TransactionType",
        "Qty",
    ],
    "asset_values": ["Date", "Name", "UnitPrice($AU)"],
    "cash_accounts": ["Date", "Name", "Amount($AU)"],
    "liabilities": ["Date", "Amount($AU)"],
}

# Matches one cell: either quoted with inner quotes doubled, or containing no quotes or commas.
# Possessive quantifiers prevent backtracking regardless of cell length.
_CELL_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def sheet_texts(exports: DataFrame, sheets: Iterable[str] = SHEETS) -> DataFrame:
    """Unpivot to one row per export and `sheet`. `text` is null if the sheet is missing."""
    passthrough_cols = [name for name in exports.columns if not name.endswith("_csv")]
    sheet_structs = [
        F.struct(F.lit(sheet).alias("sheet"), F.col(f"{sheet}_csv").alias("text"))
        for sheet in sheets
    ]
    return exports.select(*passthrough_cols, F.inline(F.array(*sheet_structs)))


def split_lines(texts: DataFrame) -> DataFrame:
    """Explode `text` into rows of `line` and `line_no`, skipping the header and empty lines."""
    return (
        texts.select(
            "*", F.posexplode(F.split("text", r"\r?\n")).alias("index", "line")
        )
        .filter((F.col("index") > 0) & (F.col("line") != ""))
        .withColumn("line_no", F.col("index").cast("long") + 1)
        .drop("text", "index")
    )


def header_cells(text: Column) -> Column:
    """Split a sheet's first line into cells. Return null if it is empty or incorrectly quoted."""
    line = F.split(text, r"\r?\n", 2)[0]
    return F.when(line != "", _split_cells(line))


def read_sheets(exports: DataFrame, sheets: Iterable[str] = SHEETS) -> DataFrame:
    """Parse the exports' sheets into one row per line, with its cells and a validation `status`.

    The status is `bad_shape` (wrong cell count or malformed quoting), `bad_date`, `bad_number` or
    `ok`. Valid lines populate `date`, the text cells and `value` (the sheet's only numeric column).
    Invalid lines populate only the raw `line`. Other columns of `exports` are passed through.
    """
    lines = split_lines(sheet_texts(exports, sheets))
    passthrough_cols = [name for name in lines.columns if name != "line"]
    tokenized = lines.withColumn("cells", _split_cells(F.col("line")))
    expected_cell_count = case_when(
        "sheet", {sheet: F.lit(len(schema)) for sheet, schema in SHEET_SCHEMAS.items()}
    )
    extracted = tokenized.select(
        *passthrough_cols,
        "line",
        F.array_size("cells").eqNullSafe(expected_cell_count).alias("well_shaped"),
        *[_cell(name).alias(name) for name in ("date", *TEXT_CELLS, "value")],
    )
    parsed = extracted.withColumns(
        {
            "day": parse_workbook_date(F.col("date")),
            "number": _parse_number(F.col("value")),
        }
    )
    status = (
        F.when(~F.col("well_shaped"), "bad_shape")
        .when(F.isnotnull("date") & F.isnull("day"), "bad_date")
        .when(F.isnotnull("value") & F.isnull("number"), "bad_number")
        .otherwise(OK)
    )
    is_valid = F.col("status") == OK
    return parsed.withColumn("status", status).select(
        *passthrough_cols,
        "status",
        F.when(is_valid, F.col("day")).alias("date"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in TEXT_CELLS],
        F.when(is_valid, F.col("number")).alias("value"),
        F.when(~is_valid, F.col("line")).alias("line"),
    )


def sheet_table(lines: DataFrame, sheet: str) -> DataFrame:
    """Return a sheet's valid lines, with the columns and types of the table of the same name."""
    columns = [
        F.col(line_column(field)).cast(field.dataType).alias(field.name)
        for field in SHEET_SCHEMAS[sheet]
    ]
    valid_lines = lines.filter((F.col("sheet") == sheet) & (F.col("status") == OK))
    return valid_lines.select("portfolio_id", *columns, "export_id", "line_no")


def sheet_table_schema(sheet: str) -> StructType:
    """Return the output schema of `sheet_table`."""
    portfolio_fields = schema_of(portfolio_id=LongType())
    lineage_fields = schema_of(export_id=LongType(), line_no=LongType())
    return StructType([*portfolio_fields, *SHEET_SCHEMAS[sheet], *lineage_fields])


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw text and the `reason`."""
    invalid_lines = lines.filter(F.col("status") != OK)
    return invalid_lines.select(*LINE_KEY, F.col("status").alias("reason"), "line")


def line_column(cell: StructField) -> str:
    """Map a sheet's schema field to its column name in the `read_sheets` output."""
    return "value" if isinstance(cell.dataType, DecimalType) else cell.name


def _split_cells(line: Column) -> Column:
    """Split a line into unquoted cells. Return null if its quoting is malformed."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CELL_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"),
        F.transform(raw_cells, _unquote),
    )


def _unquote(cell: Column) -> Column:
    inner = F.regexp_replace(cell, r'\A"|"\z', "")
    return F.replace(inner, F.lit('""'), F.lit('"'))


def _cell(name: str) -> Column:
    """Extract the named cell by its position in the sheet's schema; null if empty or absent."""
    index_by_sheet = {
        sheet: F.lit(index)
        for sheet, schema in SHEET_SCHEMAS.items()
        for index, field in enumerate(schema)
        if line_column(field) == name
    }
    return F.nullif(F.get("cells", case_when("sheet", index_by_sheet)), F.lit(""))


def _parse_number(text: Column) -> Column:
    """Parse a plain decimal that fits the sheet's precision and scale; otherwise return null."""
    is_valid_by_sheet = {
        sheet: text.rlike(_number_pattern(field.dataType))
        for sheet, schema in SHEET_SCHEMAS.items()
        for field in schema
        if isinstance(field.dataType, DecimalType)
    }
    return F.when(case_when("sheet", is_valid_by_sheet), text.try_cast(QUANTITY))


def _number_pattern(decimal_type: DecimalType) -> str:
    return rf"\A-?\d{{1,{decimal_type.precision - decimal_type.scale}}}(?:\.\d{{1,{decimal_type.scale}}})?\z"

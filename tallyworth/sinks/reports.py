"""Writers for dashboard CSV reports and for plain Parquet tables used by all other outputs.

A CSV report is fully materialized before its directory is overwritten, so a failure during
computation leaves the previous files intact. A failure during the write leaves the directory
without a `_SUCCESS` file until the job is rerun. Only directories created by an earlier run are
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tallyworth.functions.columns import all_not_null
from tallyworth.functions.dates import WORKBOOK_DATE_FORMAT
from tallyworth.operators.holdings import sort_holdings
from tallyworth.sinks.small_files import SmallFileStore
from tallyworth.workspace import materialize, materialize_with_row_ids, run_concurrently

_ISO_DATE_FORMAT = "yyyy-MM-dd"
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". Spark's reader distinguishes them only
# if `nullValue` is a sentinel that never occurs in the data, such as this Unicode noncharacter.
_SENTINEL_CHAR = chr(0xFDD0)


def write_holdings(
    holdings: DataFrame, output_dir: str, name: str = "holdings"
) -> DataFrame:
    """Publish holdings, sorted largest first within each portfolio, and return them.

    A large portfolio can span multiple part files, so read them in file name order.
    Holdings whose amount overflows its decimal type are also written to `<name>_overflows`.
    """
    indexed_df = materialize_with_row_ids(holdings, "row")
    holdings = indexed_df.drop("row")
    overflows = holdings.filter(all_not_null("qty", "unit_price") & F.isnull("amount"))
    run_concurrently(
        holdings.sparkSession,
        lambda: write_csv(
            sort_holdings(indexed_df, "row").drop("row"), output_dir, name
        ),
        lambda: write_table(overflows, output_dir, f"{name}_overflows"),
    )
    return holdings


def write_history(
    history: DataFrame, output_dir: str, name: str = "history"
) -> DataFrame:
    """Publish history, clustered by portfolio and sorted by date, and return it.

    The optional `overflow` column is omitted from the CSV. Rows with a non-null overflow reason
    are also written to `<name>_overflows`.
    """
    sorted_df = history.repartition("portfolio_id").sortWithinPartitions(
        "portfolio_id", "date"
    )
    materialized_df = materialize(sorted_df)
    write_tasks = [
        lambda: write_csv(materialized_df.drop("overflow"), output_dir, name)
    ]
    if "overflow" in materialized_df.columns:
        overflows = materialized_df.filter(F.isnotnull("overflow"))
        write_tasks.append(
            lambda: write_table(overflows, output_dir, f"{name}_overflows")
        )
    run_concurrently(history.sparkSession, *write_tasks)
    return materialized_df.drop("overflow")


def write_price_list(
    prices: DataFrame, output_dir: str, name: str = "price_list"
) -> DataFrame:
    """Publish a price list using the workbook date format (e.g. 31-Dec-2020) and return it."""
    prices = materialize(prices)
    write_csv(prices, output_dir, name, WORKBOOK_DATE_FORMAT)
    return prices


def write_csv(
    rows: DataFrame, output_dir: str, name: str, date_format: str = _ISO_DATE_FORMAT
) -> None:
    """Overwrite the CSV directory `name` in `output_dir`. Each part file has a header."""
    formatted_df = rows.selectExpr(*map(_csv_format_expr, rows.schema))
    path = _claim_output_path(rows.sparkSession, output_dir, name)
    formatted_df.write.csv(
        path, mode="overwrite", dateFormat=date_format, **_CSV_DIALECT
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_format: str = _ISO_DATE_FORMAT,
) -> DataFrame:
    """Read the output of `write_csv` losslessly."""
    reader = spark.read.options(
        multiLine=True, nullValue=_SENTINEL_CHAR, mode="FAILFAST"
    )
    return reader.csv(path, schema, dateFormat=date_format, **_CSV_DIALECT)


def write_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the table `<name>.parquet` in `output_dir` and return its contents."""
    path = _claim_output_path(rows.sparkSession, output_dir, f"{name}.parquet")
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def truncate_table(spark: SparkSession, output_dir: str, name: str) -> None:
    """Truncate a table written by `write_table`. No-op if it has no `_SUCCESS` file."""
    path = f"{output_dir}/{name}.parquet"
    if SmallFileStore(spark, path).exists("_SUCCESS"):
        write_table(
            spark.createDataFrame([], spark.read.parquet(path).schema), output_dir, name
        )


def _claim_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the output path, adding a hidden ownership marker so later runs can overwrite it."""
    files = SmallFileStore(spark, output_dir)
    marker = f"_{name}.tallyworth"
    if not files.exists(marker):
        if files.exists(name):
            raise FileExistsError(
                f"{output_dir}/{name} was not written by this library."
            )
        files.publish(marker, "")
    return f"{output_dir}/{name}"


def _csv_format_expr(field: StructField) -> str:
    """Return a SQL expression that formats decimal fields without scientific notation.

    Spark otherwise writes decimals below 1e-6 in magnitude, including zero, in the form 0E-8.
    """
    name = f"`{field.name}`"
    if not isinstance(field.dataType, DecimalType):
        return name
    scale = field.dataType.scale
    return f"""
        CASE WHEN {name} = 0 THEN '{0:.{scale}f}'
             WHEN abs({name}) < 0.000001 THEN format_number({name}, {scale})
             ELSE string({name}) END AS {name}"""

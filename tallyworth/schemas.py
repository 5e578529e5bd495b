"""Input table schemas, shared numeric types and key columns."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Use decimals for monetary values so that sums do not depend on partitioning.
QUANTITY = DecimalType(20, 8)
PRICE = DecimalType(17, 8)
AMOUNT = DecimalType(28, 8)

ASSET_KEY = ("portfolio_id", "name")
POSITION_KEY = ("portfolio_id", "name", "account_class", "unit_type")
PORTFOLIO_DAY_KEY = ("portfolio_id", "date")
PRICE_KEY = ("portfolio_id", "date", "name")
LISTING_KEY = ("feed", "code")


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "ledger_entries": schema_of(
        entry_id=LongType(),
        portfolio_id=LongType(),
        date=DateType(),
        name=StringType(),
        account_class=StringType(),
        unit_type=StringType(),
        transaction_type=StringType(),
        qty=QUANTITY,
        entered_at=TimestampType(),
    ),
    "asset_values": schema_of(
        portfolio_id=LongType(),
        date=DateType(),
        name=StringType(),
        unit_price=PRICE,
        entered_at=TimestampType(),
    ),
    "cash_accounts": schema_of(
        portfolio_id=LongType(),
        date=DateType(),
        name=StringType(),
        amount=QUANTITY,
        entered_at=TimestampType(),
    ),
    "liabilities": schema_of(
        portfolio_id=LongType(),
        date=DateType(),
        amount=QUANTITY,
        entered_at=TimestampType(),
    ),
    "asset_info": schema_of(
        portfolio_id=LongType(),
        name=StringType(),
        code=StringType(),
        exchange=StringType(),
        category=StringType(),
    ),
    "portfolio_params": schema_of(
        portfolio_id=LongType(),
        curve_principal=QUANTITY,
        monthly_target=QUANTITY,
        opening_savings=QUANTITY,
        loan_principal=QUANTITY,
        loan_start=DateType(),
    ),
    "quote_payloads": schema_of(
        payload_id=LongType(),
        feed=StringType(),
        code=StringType(),
        fetched_at=TimestampType(),
        body=StringType(),
    ),
    "workbook_exports": schema_of(
        export_id=LongType(),
        portfolio_id=LongType(),
        file_name=StringType(),
        modified_at=TimestampType(),
        asset_info_csv=StringType(),
        ledger_entries_csv=StringType(),
        asset_values_csv=StringType(),
        cash_accounts_csv=StringType(),
        liabilities_csv=StringType(),
    ),
}

_SYSTEM_COLUMNS = ("entry_id", "portfolio_id", "entered_at")

# Each workbook sheet has the user-entered columns of the table of the same name, in order.
SHEET_SCHEMAS = {
    sheet: StructType(
        [field for field in TABLE_SCHEMAS[sheet] if field.name not in _SYSTEM_COLUMNS]
    )
    for sheet in (
        "asset_info",
        "ledger_entries",
        "asset_values",
        "cash_accounts",
        "liabilities",
    )
}

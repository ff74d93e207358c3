"""Column names and schemas shared by all layers."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The headers of an invoice export, in their usual order.
SOURCE_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

# Placeholder stored in the fact table for string values missing from the source.
MISSING_TEXT = "nan"

# Invoice numbers are reused, so the order key also includes the month and customer.
ORDER_KEY = ("invoice_no", "invoice_month", "customer_id")

# A stock code sold under two descriptions counts as two products.
PRODUCT_KEY = ("stock_code", "description")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FACT_SCHEMA = _build_schema(
    invoice_no=StringType(),
    stock_code=StringType(),
    description=StringType(),
    quantity=IntegerType(),
    invoice_timestamp=TimestampNTZType(),
    invoice_month=DateType(),
    unit_price=DoubleType(),
    line_revenue=DoubleType(),
    customer_id=LongType(),
    country=StringType(),
)
FACT_COLUMNS = tuple(FACT_SCHEMA.names)

_TYPED_SOURCE_COLUMNS = {
    "invoiceno": StringType(),
    "stockcode": StringType(),
    "description": StringType(),
    "quantity": DoubleType(),
    "invoicedate": TimestampNTZType(),
    "unitprice": DoubleType(),
    "customerid": LongType(),
    "country": StringType(),
}

EXPORT_SCHEMA = _build_schema(**{name.lower(): StringType() for name in SOURCE_COLUMNS})
FEED_SCHEMA = _build_schema(
    message_id=LongType(), sent_at=TimestampNTZType(), **_TYPED_SOURCE_COLUMNS
)
CORRECTION_SCHEMA = _build_schema(**_TYPED_SOURCE_COLUMNS, issued_at=TimestampNTZType())
DELIVERY_SCHEMA = _build_schema(
    file_id=LongType(),
    file_name=StringType(),
    received_at=TimestampNTZType(),
    file_bytes=BinaryType(),
)
SELECTION_SCHEMA = _build_schema(
    filter_id=LongType(),
    start_date=DateType(),
    end_date=DateType(),
    countries=ArrayType(StringType()),
)

"""Declared schemas, column names and report labels shared by every job."""

from pyspark.sql import types as T

# Positional fields of a delivered sales line, in file order.
SALES_FIELDS = ["sale_date", "distributor_id", "customer_id", "seller_name", "quantity", "amount"]

# Columns of the raw sales feed table; the first six are the positional fields as text.
SALE_FEED_TEXT_FIELDS = [
    "sale_date",
    "distributor_code",
    "customer_code",
    "seller_name",
    "quantity",
    "amount",
]
DELIVERY_FIELDS = ["file_name", "line_no", "received_at"]

# Clean sales fact: one row per distinct six-column tuple.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_date", T.DateType(), True),
        T.StructField("distributor_id", T.IntegerType(), True),
        T.StructField("customer_id", T.IntegerType(), True),
        T.StructField("seller_name", T.StringType(), True),
        T.StructField("quantity", T.DoubleType(), True),
        T.StructField("amount", T.DoubleType(), True),
    ]
)

# Clean distributor dimension: one row per distinct (id, name).
DISTRIBUTORS_SCHEMA = T.StructType(
    [
        T.StructField("distributor_id", T.IntegerType(), True),
        T.StructField("distributor_name", T.StringType(), True),
    ]
)

# Text schemas used when a delimited file is read by position.
SALES_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SALE_FEED_TEXT_FIELDS])
DISTRIBUTOR_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("distributor_code", T.StringType(), True),
        T.StructField("distributor_name", T.StringType(), True),
    ]
)

# Display headers of the selling-days CSV report, in column order.
SELLING_DAYS_CSV_LABELS = {
    "distributor_name": "Distribuidor",
    "year_month": "Ano|Mês",
    "total_days": "Dias Totais",
    "selling_days": "Dias com Venda",
    "idle_days": "Dias sem Venda",
}

SELLING_DAYS_COLUMNS = ["distributor_name", "year_month", "total_days", "selling_days", "idle_days"]

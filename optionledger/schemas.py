"""Schemas of the raw inputs and of every published layer."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)
# Working precision for arithmetic on money: sums and differences of two
# values stay exact at nine decimals before they are widened back to MONEY.
MONEY_WORK = T.DecimalType(28, 9)

SALES_COLUMNS = ["vin", "option_quantities", "option_code", "option_desc", "model_text", "sales_price"]
LANDING_COLUMNS = ["source_file", "extract_date", "ingested_at"]
NET_KEY = ["vin", "option_code", "option_desc", "model", "model_name"]

OPTION_SALES = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("option_quantities", T.LongType()),
    T.StructField("option_code", T.StringType()),
    T.StructField("option_desc", T.StringType()),
    T.StructField("model_text", T.StringType()),
    T.StructField("sales_price", MONEY),
    T.StructField("source_file", T.StringType()),
    T.StructField("extract_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RAW_SALES = T.StructType([f for f in OPTION_SALES.fields if f.name in SALES_COLUMNS])

OPTION_COSTS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("option_code", T.StringType()),
    T.StructField("option_desc", T.StringType()),
    T.StructField("material_cost", T.StringType()),
    T.StructField("overflow", T.StringType()),
])

VEHICLE_LINES = T.StructType([
    T.StructField("nameplate_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("nameplate_display", T.StringType()),
])

CLEAN_SALES = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("option_code", T.StringType()),
    T.StructField("option_desc", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("net_quantity", T.LongType()),
    T.StructField("net_sales_price", MONEY),
    T.StructField("run_date", T.DateType()),
])

CLEAN_OPTIONS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("option_code", T.StringType()),
    T.StructField("option_desc", T.StringType()),
    T.StructField("material_cost", MONEY),
    T.StructField("run_date", T.DateType()),
])

CLEAN_VEHICLE_LINES = T.StructType([
    T.StructField("nameplate_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("nameplate_display", T.StringType()),
    T.StructField("run_date", T.DateType()),
])

ENRICHED = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("nameplate_display", T.StringType()),
    T.StructField("option_code", T.StringType()),
    T.StructField("option_desc", T.StringType()),
    T.StructField("net_quantity", T.LongType()),
    T.StructField("net_sales_price", MONEY),
    T.StructField("production_cost", MONEY),
    T.StructField("run_date", T.DateType()),
])

CURATED = T.StructType(
    ENRICHED.fields[:-1]
    + [T.StructField("profit_per_transaction", MONEY), T.StructField("run_date", T.DateType())]
)


def stored(schema: T.StructType) -> T.StructType:
    """The schema as kept in files: ``run_date`` is the folder's yyyyMMdd text."""
    return T.StructType([
        T.StructField(f.name, T.StringType()) if f.name == "run_date" else f for f in schema.fields
    ])


def conform(df, schema: T.StructType):
    """Select the schema's columns in its order, cast to its types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_raw(df, mapping):
    """Select, rename and cast raw columns: ``mapping`` is ``[(source, name, type), ...]``."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f"`{src}`").cast(kind).alias(name) for src, name, kind in mapping])

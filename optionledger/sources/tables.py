"""Readers of the three input tables kept as Parquet.

Each reader declares the schema, so no inference pass runs and a drifted
file fails loudly instead of changing a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from optionledger import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_option_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sales lines with their landing columns."""
    return spark.read.schema(schemas.OPTION_SALES).parquet(table_path(tables_dir, "option_sales"))


def read_option_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw option cost rows, every field as text."""
    return spark.read.schema(schemas.OPTION_COSTS).parquet(table_path(tables_dir, "option_costs"))


def read_vehicle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw vehicle line mapping rows."""
    return spark.read.schema(schemas.VEHICLE_LINES).parquet(table_path(tables_dir, "vehicle_lines"))


def read_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs of a costing run: sales, costs and vehicle lines."""
    return (
        read_option_sales(spark, tables_dir),
        read_option_costs(spark, tables_dir),
        read_vehicle_lines(spark, tables_dir),
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name, such as one registered over a published layer."""
    return spark.table(name)

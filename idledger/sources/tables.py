"""Reading the input tables of a data folder with their fixed schemas.

Every read names its schema, so a missing or renamed column fails at once
instead of surfacing as NULLs, and Parquet pushdown and pruning apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idledger import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    schema = schemas.INPUTS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)

"""Small books built inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bahi.schemas import SCHEMAS
from bahi.sources.tables import Books


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def books(spark: SparkSession, **tables: list[dict]) -> Books:
    """Books made of the given rows; tables not given are empty."""
    frames = {name: table(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return Books.from_frames(spark, **frames)

"""Typed scans of the book tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bahi.schemas import SCHEMAS
from bahi.sources.store import read_or_empty


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under a books folder (``{root}/{name}.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present with its type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               strict: bool = False, options: dict | None = None) -> DataFrame:
    """Scan one book table with its declared schema.

    With ``strict`` the stored schema is compared with the declared one first and a
    mismatch fails. ``options`` go to the reader (for CSV, say, a ``nullValue`` that
    tells missing values from empty text). Otherwise the declared schema is applied directly, which skips
    schema inference and keeps column pruning and filter pushdown at the scan.
    """
    schema = SCHEMAS[name]
    if strict and fmt != "parquet":
        raise ValueError("the stored schema can only be checked for parquet tables")
    if strict:
        found = spark.read.format(fmt).load(path).schema
        check_schema(found, schema, name)
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        # Pasted addresses and notes hold line breaks inside quoted fields.
        reader = reader.option("header", True).option("multiLine", True)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


class Books:
    """The book tables of one business, read lazily from a folder of parquet tables."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = False,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, table_path(self.root, name), name,
                                            strict=self.strict)
        return self._frames[name]

    def table_or_empty(self, name: str) -> DataFrame:
        """A table that the books may lack."""
        if name in self._frames:
            return self._frames[name]
        return read_or_empty(self.spark, table_path(self.root, name), SCHEMAS[name])

    def replace(self, **frames: DataFrame) -> "Books":
        """A copy of these books with some tables replaced by new versions."""
        merged = dict(self._frames)
        merged.update(frames)
        return Books(self.spark, self.root, self.strict, merged)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Books":
        """Books made of in-memory frames, as tests and streams supply them."""
        return cls(spark, "", overrides=frames)


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, lower_id: int, upper_id: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Scan a book table from a database in ``partitions`` parallel id ranges, cast to its schema."""
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=partitions, properties=properties or {})
    schema = SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None) -> None:
    """Write rows to a database table (one connection per task)."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})

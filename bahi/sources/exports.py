"""CSV and JSON exports of reports and returns.

Exports are folders of part files, as Spark writes them: each part carries the
header, and part order follows the sort order of the frame, so a reader that
concatenates the parts in name order sees one ordered file. Amounts are
written as plain decimals, dates as ``yyyy-MM-dd``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bahi.sources.store import write_table


def plain_text(df: DataFrame, date_format: str = "yyyy-MM-dd",
               timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Every column as text: decimals in plain notation, dates and times formatted."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, date_format)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, timestamp_format)
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


# Text stays as it is: outer spaces are kept, and quotes inside fields are doubled as usual in CSV.
CSV = {"header": "true", "emptyValue": "", "nullValue": "", "quote": '"', "escape": '"', "multiLine": "true",
       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str, headers: dict[str, str] | None = None, **formats) -> DataFrame:
    """Write ``df`` as a new CSV folder with a header row, and return the written rows.

    ``headers`` renames columns for display.
    """
    text = plain_text(df, **formats)
    if headers:
        text = text.select(*[F.col(c).alias(headers.get(c, c)) for c in text.columns])
    return write_table(text, path, fmt="csv", options=CSV)


def export_json(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Write ``df`` as a new folder of JSON records and return them.

    Amounts stay numbers, dates and times become ``yyyy-MM-dd``.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, date_format)
        cols.append(c.alias(f.name))
    return write_table(df.select(*cols), path, fmt="json", options={"ignoreNullFields": "false"})

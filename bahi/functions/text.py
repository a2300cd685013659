"""Free-text keys that compare without case or accents.

Names and categories are typed by hand, so ``Utilities`` and ``utilities`` are
one group while ``Travel `` (trailing space) is another. Grouping uses Spark's
``UNICODE_CI_AI`` collation, and a group is shown under its smallest spelling
in binary order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CI_AI = "UNICODE_CI_AI"


def ci_ai(c: str | Column) -> Column:
    return F.collate(F.col(c) if isinstance(c, str) else c, CI_AI)


def eq_ci(c: str | Column, value: str) -> Column:
    """Case-insensitive equality with a literal (NULL is not equal)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(c) == F.lit(value.lower())


def fold_spellings(df: DataFrame, name: str, by: tuple[str, ...] = (),
                   sums: tuple[str, ...] = (), maxs: tuple[str, ...] = (),
                   mins: tuple[str, ...] = ()) -> DataFrame:
    """Merge rows whose ``name`` values are equal ignoring case and accents.

    ``df`` should already be aggregated on the exact spelling (a cheap hash
    aggregate with map-side combine), so the collated aggregate here only sees
    one row per spelling. ``sums`` are added, ``maxs``/``mins`` combined; the
    group is shown under its smallest spelling in binary order.
    """
    key = "__spelling_key"
    aggs = [F.min(name).alias(name)]
    aggs += [F.sum(c).alias(c) for c in sums]
    aggs += [F.max(c).alias(c) for c in maxs]
    aggs += [F.min(c).alias(c) for c in mins]
    out = df.groupBy(*by, ci_ai(name).alias(key)).agg(*aggs)
    return out.select(*by, name, *sums, *maxs, *mins)

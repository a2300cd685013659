"""Text templates rendered into Spark column expressions.

A template is plain text with ``{name}`` fields; rendering turns it into one
``concat`` of literals and columns, so it stays a JVM-side expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = re.compile(r"\{(\w+)\}")


def render(template: str, **fields: Column) -> Column:
    """``concat`` of the template's text and the given columns (NULL fields render empty)."""
    parts: list[Column] = []
    pos = 0
    for m in _FIELD.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.coalesce(fields[m.group(1)].cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)

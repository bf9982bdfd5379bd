"""Text helpers as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_0x(col: Column) -> Column:
    """Text after one leading '0x' (text without it is unchanged).

    The rest is cut out as bytes: payloads are long, and counting their characters costs more than parsing them.
    """
    rest = F.substring(col.cast("binary"), 3, 2**31 - 1).cast("string")
    return F.when(col.startswith("0x"), rest).otherwise(col)

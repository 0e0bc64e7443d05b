"""Joins that stay balanced when one key holds a large share of the rows.

Spark splits a skewed partition at run time only when both sides of the join
come straight from a shuffle. A side that was just aggregated by the join key
does not, so a hot key would meet in one task. Here the rows of the large side
are dealt over slices by a hash of the row, and the other side gets one row
per key and slice that occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 256
_SLICE = "_slice"


def join_in_slices(rows: DataFrame, lookup: DataFrame, key: str, spread_by: list[str], how: str = "inner",
                   slices: int = SLICES) -> DataFrame:
    """Join ``rows`` with ``lookup``, which has one row per ``key``, on the key and a slice of the row.

    ``spread_by`` names columns of ``rows`` that differ within a key. ``how`` is ``inner`` or ``left``.
    Rows with a null key match nothing.
    """
    dealt = rows.withColumn(_SLICE, F.pmod(F.xxhash64(*spread_by), F.lit(slices)).cast("int"))
    occurring = dealt.where(F.col(key).isNotNull()).select(key, _SLICE).distinct()
    return dealt.join(occurring.join(lookup, key), [key, _SLICE], how).drop(_SLICE)

"""Dense row numbering in a global order.

``row_number()`` over an unpartitioned window runs in one task, and
``monotonically_increasing_id()`` leaves gaps. Instead the rows are
range-partitioned on the order key (Spark samples the key to balance the
ranges), sorted within each range, and numbered locally. The count of each
range is a table with one row per range, so its running total is small and
its size is known; it is broadcast back to turn local numbers into global
ones. The ranged table is written to the shared scratch folder between the
two passes so both see the same ranges, even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclean.session import materialize

_BLOCK = "_index_block"
_LOCAL = "_index_local"
_OFFSET = "_index_offset"


def dense_index(df: DataFrame, order_by: str | list[str], index_col: str = "INDEX") -> DataFrame:
    """Add ``index_col`` numbering the rows 1..N without gaps in ``order_by`` order.

    The order key must be unique (ties would be numbered in an arbitrary
    order). The result is partitioned by ranges of the key, as many as
    ``spark.sql.shuffle.partitions`` says; set it so that a range fits in memory.
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    n_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_blocks, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_BLOCK, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    ranged = materialize(ranged, "dense-index")
    sizes = ranged.groupBy(_BLOCK).agg(F.max(_LOCAL).alias("_last"))
    before = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_BLOCK, F.coalesce(F.sum(F.col("_last") + 1).over(before), F.lit(0)).alias(_OFFSET))
    numbered = ranged.join(F.broadcast(offsets), _BLOCK)
    out_cols = [c for c in df.columns if c != index_col]
    return numbered.select((F.col(_OFFSET) + F.col(_LOCAL) + 1).alias(index_col), *out_cols)


def indexes_where(df: DataFrame, test: Column, order_by: str) -> DataFrame:
    """``INDEX`` of the rows that pass ``test``, in the numbering of all rows by ``order_by``.

    Only the order key and the test's outcome are sorted and written, not whole rows.
    """
    return dense_index(df.select(order_by, test.alias("_passes")), order_by).where("_passes").select("INDEX")

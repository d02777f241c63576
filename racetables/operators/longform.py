"""Long-table forms of two order-dependent rules, for users who start from rows
rather than from page digests.

The race jobs apply these rules inside each page's arrays (no shuffle); these
operators give the same results over exploded rows: a window for the fill-down and
a ``max_by`` aggregate for last-row-wins.  A window partition holds one page's rows,
so it stays small as long as pages are not stored many times over; the aggregate is
two-phase and safe for any group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def fill_down(df: DataFrame, col: str, keys, order: str, out: str | None = None) -> DataFrame:
    """Carry the last non-null ``col`` down the rows of each ``keys`` group in ``order``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out or col, F.last(col, ignorenulls=True).over(w))


def last_per_key(df: DataFrame, keys, pos: str) -> DataFrame:
    """The row with the greatest ``pos`` of each ``keys`` group, taken whole."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), pos).alias("_row"))
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in rest])

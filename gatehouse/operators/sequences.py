"""Ordered computations within a group that stay distributed when one group
is huge: the previous row's values and running aggregates.

A plain window would sort a whole group in one task. Here the ordering column
is cut into ranges `width` wide: windows run per (group, range), and a small
per-range summary, one row per non-empty range, carries values across range
edges. The summary is ordered per group, but it has one row per range, not
one per input row.

That costs a second pass over the input. Where no group is too large for one
task, which `has_large_groups` tells, a width of None gives one plain window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_B = "_range"
# A group of more rows is ordered in ranges.
LARGE_GROUP = 1 << 20
_BUCKETS = 1 << 16


def has_large_groups(df: DataFrame, keys: list[str]) -> bool:
    """Whether a group may have more than LARGE_GROUP rows. Groups are counted
    together by hash, so few counts are shuffled; that never misses a large one."""
    counts = df.groupBy(F.pmod(F.hash(*keys), F.lit(_BUCKETS)).alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.agg(F.max("_n")).first()[0] or 0) > LARGE_GROUP


def _ranged(df: DataFrame, order: list[str], width: int) -> DataFrame:
    return df.withColumn(_B, F.floor(F.col(order[0]) / F.lit(width)).cast("long"))


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str], width: int | None) -> DataFrame:
    """Add `prev_<c>` for each column in `cols`: its value on the previous row
    of the group in `order` (null on the first row)."""
    if width is None:
        whole = Window.partitionBy(*keys).orderBy(*order)
        return df.select("*", *[F.lag(c).over(whole).alias(f"prev_{c}") for c in cols])
    ranged = _ranged(df, order, width)
    in_range = Window.partitionBy(*keys, _B).orderBy(*order)
    ranged = ranged.withColumn("_first", F.lag(F.lit(1)).over(in_range).isNull())
    for c in cols:
        ranged = ranged.withColumn(f"_lag_{c}", F.lag(c).over(in_range))
    ordering = [F.col(o).alias(f"_order{i}") for i, o in enumerate(order)]
    last = ranged.groupBy(*keys, _B).agg(F.max(F.struct(*ordering, *cols)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(*keys, _B, F.lag("_last").over(across).alias("_carry"))
    joined = ranged.join(carry, [*keys, _B])
    out = joined
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")))
    return out.drop(_B, "_first", "_carry", *[f"_lag_{c}" for c in cols])


def with_running(
    df: DataFrame, keys: list[str], order: list[str], value: str, out: str, width: int | None,
    how: str = "sum", inclusive: bool = True,
) -> DataFrame:
    """Add `out`: the running `how` ('sum' or 'max') of `value` over the
    group's rows in `order`, up to and including the row (or only the rows
    before it when `inclusive` is False)."""
    agg = {"sum": F.sum, "max": F.max}[how]
    upto = 0 if inclusive else -1
    if width is None:
        whole = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
        total = agg(value).over(whole)
        return df.withColumn(out, F.coalesce(total, F.lit(0)) if how == "sum" else total)
    ranged = _ranged(df, order, width)
    in_range = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    ranged = ranged.withColumn("_local", agg(value).over(in_range))
    totals = ranged.groupBy(*keys, _B).agg(agg(value).alias("_total"))
    across = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, _B, agg("_total").over(across).alias("_carry"))
    joined = ranged.join(carry, [*keys, _B])
    if how == "sum":
        combined = F.coalesce("_carry", F.lit(0)) + F.coalesce("_local", F.lit(0))
    else:
        combined = F.greatest("_carry", "_local")
    return joined.withColumn(out, combined).drop(_B, "_local", "_carry")

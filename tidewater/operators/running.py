"""Running (prefix) aggregates per key that stay parallel under key skew.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so
one hot sensor or user holding a third of the input would be sorted by a
single core.  ``running`` instead cuts each key's rows into contiguous
*chunks* of the order (for example ``floor(seq / 2**20)``), computes the
aggregate inside each ``(key, chunk)`` in parallel, computes one total per
chunk, carries the totals of earlier chunks forward with a small window over
the chunk totals, and adds that carry back.  This is the classic parallel
prefix sum; it applies to any associative aggregate (sum, count, max, min,
and max/min of structs for "row holding the maximum").
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: output column, kind and value expression.

    ``kind`` is ``sum``, ``count`` (non-null values of ``expr``; use
    ``F.lit(1)`` to count rows), ``max`` or ``min`` (structs allowed).
    """

    name: str
    kind: str
    expr: Column


_AGG = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
# Aggregate applied to per-chunk totals to form the carry.
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "sum":
        return (F.when(carry.isNull(), local)
                .when(local.isNull(), carry)
                .otherwise(carry + local))
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "max":
        return F.greatest(carry, local)
    return F.least(carry, local)


def running(df: DataFrame, keys: list[str], order: list[Column | str],
            specs: list[Prefix], chunk: Column | None = None,
            inclusive: bool = True) -> DataFrame:
    """Add each ``spec`` as the aggregate over the key's earlier rows.

    Rows are taken in ``order`` (which must be unique within a key).  With
    ``inclusive`` the current row is part of its own prefix, otherwise only
    strictly earlier rows are.  ``chunk`` must not decrease along ``order``;
    when it is ``None`` one window per key is used.  Null keys form one key.
    """
    end = Window.currentRow if inclusive else -1
    values = {f"_v{i}": s.expr for i, s in enumerate(specs)}
    base = df.withColumns(values)
    if chunk is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        out = base.withColumns({s.name: _AGG[s.kind](F.col(f"_v{i}")).over(w)
                                for i, s in enumerate(specs)})
        return out.drop(*values)

    # One struct stands for all keys: equal structs may hold nulls, so windows,
    # totals and the join below agree on one partitioning.
    base = base.withColumns({"_key": F.struct(*keys), "_chunk": chunk})
    w_local = (Window.partitionBy("_key", "_chunk").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, end))
    local = base.withColumns({f"_l{i}": _AGG[s.kind](F.col(f"_v{i}")).over(w_local)
                              for i, s in enumerate(specs)})
    totals = base.groupBy("_key", "_chunk").agg(
        *[_AGG[s.kind](F.col(f"_v{i}")).alias(f"_t{i}") for i, s in enumerate(specs)])
    w_chunks = (Window.partitionBy("_key").orderBy("_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(
        "_key", "_chunk", *[_CARRY[s.kind](F.col(f"_t{i}")).over(w_chunks).alias(f"_c{i}")
                            for i, s in enumerate(specs)])
    joined = local.join(carry, ["_key", "_chunk"], "left")
    out = joined.withColumns({s.name: _combine(s.kind, F.col(f"_c{i}"), F.col(f"_l{i}"))
                              for i, s in enumerate(specs)})
    return out.drop("_key", "_chunk", *values, *[f"_{x}{i}" for x in "lc" for i in range(len(specs))])


def with_previous(df: DataFrame, keys: list[str], order_col: str, cols: list[str],
                  chunk: Column | None = None, prefix: str = "prev_") -> DataFrame:
    """Attach the previous row of the same key (in ``order_col``) as ``prev_*``.

    The previous row is the running maximum, by order, over strictly earlier
    rows, which ``running`` carries along whole, so nothing is joined back.  The
    first row of a key gets nulls.
    """
    row = F.struct(F.col(order_col).alias("at"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(cols)])
    marked = running(df, keys, [order_col], [Prefix("_prev", "max", row)], chunk=chunk, inclusive=False)
    return marked.withColumns({prefix + c: F.col(f"_prev.c{i}") for i, c in enumerate(cols)}).drop("_prev")

"""Top-one-per-key selection as a grouped aggregation.

``row_number() == 1`` over a window sorts every row of a key inside one task, so a key
that holds a third of the data becomes one straggler task.  Here the ordering is folded
into a struct whose natural ascending order is the requested order (NULLs last in every
term), and the winner is ``min(struct)`` per key.  ``min`` is an ordinary aggregate:
Spark runs it partially on the map side before the shuffle, so a hot key sends at most
one row per map task across the network, and the same expression works in streaming
aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    """One ordering term: a column name or expression, its direction; NULLs always sort last."""

    term: Column | str
    descending: bool = False

    @property
    def expr(self) -> Column:
        return F.col(self.term) if isinstance(self.term, str) else self.term


def asc(term: Column | str) -> Order:
    return Order(term, False)


def desc(term: Column | str) -> Order:
    return Order(term, True)


def _descending_value(expr: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return -F.unix_date(expr)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(expr.cast("timestamp"))
    if isinstance(dtype, T.BooleanType):
        return ~expr
    if isinstance(dtype, T.NumericType):
        return -expr
    raise TypeError(f"descending order is not supported for {dtype.simpleString()}")


def sort_key(df: DataFrame, order: Sequence[Order]) -> list[Column]:
    """Struct fields whose ascending, field-by-field order equals ``order`` with NULLs last."""
    types = df.select(*[o.expr for o in order]).schema.fields
    fields: list[Column] = []
    for i, (term, field) in enumerate(zip(order, types)):
        value = _descending_value(term.expr, field.dataType) if term.descending else term.expr
        fields.append(term.expr.isNull().alias(f"_n{i}"))
        fields.append(value.alias(f"_k{i}"))
    return fields


def best_struct(df: DataFrame, order: Sequence[Order], payload: Sequence[str]) -> Column:
    """``min`` of the ordering struct followed by the payload columns.

    The payload columns also break remaining ties, in their listed order, so the
    choice is deterministic.
    """
    fields = sort_key(df, order) + [F.col(c).alias(c) for c in payload]
    return F.min(F.struct(*fields))


def top_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys``: the first row under ``order`` (NULLs last).

    Returns the key columns followed by ``payload`` (default: every other column).
    Rows with NULL keys form their own group, as in ``GROUP BY``.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    best = best_struct(df, order, payload).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in payload])

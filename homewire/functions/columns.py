"""Plan-shaping helpers for expressions that must be evaluated once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed once per row, even when later filters test them.

    Catalyst pushes a filter on a derived column below the projection that defines it and
    copies the expression into the filter, so an expensive expression (a JSON parse, a
    VARIANT extraction) would run twice.  Producing the columns from a one-element generator
    keeps the filter above them.
    """
    struct = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select("*", F.inline(F.array(struct)))

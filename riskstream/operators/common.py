"""Plan-shaping helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.functions.json import last_name_wins


def evaluate_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose expressions are expensive (JSON parsing) so that they are evaluated
    exactly once per row.

    A later filter on a plain computed column is pushed by the optimizer below the projection,
    with the expression copied into the filter, so a parse would run twice (and the first time
    before any repartitioning). Columns produced by a generator cannot be pushed through, so
    the row is re-emitted by ``inline`` of a one-element array, which stays inside whole-stage
    code generation. Filters on the input columns should be applied before this step. JSON
    objects that repeat a member name are read with its last value.
    """
    packed = F.struct(*[F.col(c) for c in df.columns], *[e.alias(name) for name, e in exprs.items()])
    with last_name_wins(df.sparkSession):
        return df.select(F.inline(F.array(packed)))

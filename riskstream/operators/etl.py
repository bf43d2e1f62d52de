"""Batch ETL transforms: positional renames, amount filters and repricing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A readable decimal amount: optional sign, digits with an optional fraction, optional exponent,
# surrounded by optional spaces.
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*\z"


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Name the first columns in order; any further columns keep their names."""
    return df.withColumnsRenamed(dict(zip(df.columns, names)))


def decimal_greater_than(text: Column, threshold) -> Column:
    """True where the text is a readable decimal strictly above ``threshold``; false for null,
    unreadable text, 'NaN' or 'Infinity'. Compared exactly as a decimal where it fits."""
    readable = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
    t = F.trim(text)
    exact = t.try_cast("decimal(38,18)") > F.lit(threshold).cast("decimal(38,18)")
    approx = t.try_cast("double") > F.lit(float(threshold))
    return readable & F.coalesce(exact, approx, F.lit(False))


def filter_sales(df: DataFrame, threshold=1000, col: str = "amount") -> DataFrame:
    """Keep rows whose string amount, read as a decimal, is above the threshold; the amount
    column stays a string and rows are neither trimmed nor deduplicated."""
    return df.filter(decimal_greater_than(F.col(col), threshold))


def filter_suspicious(df: DataFrame, threshold=50000, col: str = "amount") -> DataFrame:
    """Keep rows whose numeric amount is strictly above the threshold; nulls never pass."""
    return df.filter(F.col(col) > F.lit(threshold))


def apply_discount(df: DataFrame, col: str = "amount", rate=0.10, out: str = "discounted_amount") -> DataFrame:
    """Reprice as ``amount - amount * rate`` in double arithmetic, unrounded (this form, not
    ``amount * (1 - rate)``, which can differ in the last bit). ``rate`` is a number or a Column."""
    r = rate if isinstance(rate, Column) else F.lit(float(rate))
    return df.withColumn(out, F.col(col) - F.col(col) * r)

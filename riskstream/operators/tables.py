"""Column-level table jobs: computed integer columns with unsigned 64-bit bit operations,
typed casts of loose fields, and calendar shifts. All are native expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 to the 64th: added to a negative 64-bit result to read it as unsigned.
TWO_TO_64 = "18446744073709551616"

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def unsigned_64(c: Column) -> Column:
    """A 64-bit integer read as unsigned, as ``decimal(20,0)`` (-2 becomes 18446744073709551614)."""
    d = c.cast("decimal(20,0)")
    return F.when(c < 0, d + F.lit(TWO_TO_64).cast("decimal(20,0)")).otherwise(d).cast("decimal(20,0)")


def to_unsigned_64(number: Column) -> Column:
    """A double rounded once to an integer, halves away from zero, as an unsigned 64-bit number; null
    for NaN and for integers outside that range."""
    half = float(1 << 63)
    whole = F.round(number, 0)
    upper = (whole - half).try_cast("bigint").cast("decimal(20,0)") + F.lit(str(1 << 63)).cast("decimal(20,0)")
    inside = F.when(whole < half, whole.try_cast("bigint").cast("decimal(20,0)")).otherwise(upper)
    return F.when((whole >= 0) & (whole < 2 * half), inside).cast("decimal(20,0)")


def int_div(a: Column, b) -> Column:
    """Integer division truncated toward zero; null for a null operand, a zero divisor, or the one
    quotient that 64 bits cannot hold (the smallest integer by -1)."""
    divisor = (b if isinstance(b, Column) else F.lit(b)).cast("bigint")
    quotient = F.call_function("div", a, F.when((divisor != 0) & (divisor != -1), divisor))
    return F.when(divisor == -1, F.try_subtract(F.lit(0).cast("bigint"), a)).otherwise(quotient)


def bit_not(c: Column) -> Column:
    return unsigned_64(F.bitwise_not(c))


def shift_left(c: Column, bits: int) -> Column:
    return unsigned_64(F.shiftleft(c, bits))


def shift_right(c: Column, bits: int) -> Column:
    """Unsigned (logical) right shift of the 64-bit pattern."""
    return unsigned_64(F.shiftrightunsigned(c, bits))


def bit_and(a: Column, b: Column) -> Column:
    return unsigned_64(a.bitwiseAND(b))


def bit_or(a: Column, b: Column) -> Column:
    return unsigned_64(a.bitwiseOR(b))


def bit_xor(a: Column, b: Column) -> Column:
    return unsigned_64(a.bitwiseXOR(b))


def sign(c: Column) -> Column:
    return F.signum(c).cast("int")


def derive_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add computed columns (any null operand gives null, as in SQL)."""
    return df.withColumns(exprs)


def to_date_strict(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """A 'yyyy-MM-dd' text naming a real calendar date, else null."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, fmt))


def to_decimal(number: Column, precision: int = 10, scale: int = 2) -> Column:
    """A number as ``decimal(precision, scale)``, rounded half away from zero; null when it
    does not fit."""
    return F.round(number.cast("decimal(38,18)"), scale).try_cast(f"decimal({precision},{scale})")


def cast_columns(df: DataFrame, casts: dict[str, Column]) -> DataFrame:
    """Typed columns from loose fields; a value that does not convert becomes null."""
    return df.withColumns(casts)


def shift_times(c: Column, years: int = 0, months: int = 0, days: int = 0, hours: int = 0,
                minutes: int = 0, seconds: float = 0) -> Column:
    """Add (or, with negative parts, subtract) calendar intervals. Months and years clamp to
    the end of a shorter month (1999-12-31 plus 1 year 2 months is 2001-02-28); days and
    times are exact."""
    out = c
    if years or months:
        out = out + F.make_ym_interval(F.lit(years), F.lit(months))
    if days or hours or minutes or seconds:
        out = out + F.make_dt_interval(F.lit(days), F.lit(hours), F.lit(minutes), F.lit(seconds).cast("decimal(18,6)"))
    return out

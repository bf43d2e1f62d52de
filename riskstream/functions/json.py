"""Typed reads of JSON values.

Documents are parsed once into Spark's ``VARIANT`` type; these helpers read a path with the JSON
type the caller names, so that ``"35"`` is never taken for ``35`` unless the caller asks for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def last_name_wins(spark: SparkSession) -> Iterator[None]:
    """Selections made inside read JSON objects that repeat a member name, and keep its last value.
    Spark takes this setting into an expression when it is selected, so the session's own value comes
    back at once and does not matter when the plan runs."""
    before = spark.conf.get(_REPEATED_NAMES)
    spark.conf.set(_REPEATED_NAMES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REPEATED_NAMES, before)


def read_json(text: Column, allow_nan: bool = False) -> Column:
    """The variant of a text that is exactly one JSON value, with white space around it at most;
    null for any other text: empty, cut off, with single quotes, or with anything after the value.

    Spark's readers stop after the first value. The text is therefore read as the first element of
    an array whose second and last element is the text's hash, which nothing in the text can stand
    in for. With ``allow_nan`` a bare ``NaN`` or ``Infinity`` counts as a number.

    Of members with the same name the last counts, if the column is selected by
    :func:`riskstream.operators.common.evaluate_once` or inside :func:`last_name_wins`. Only a text that
    also has a bare ``NaN`` must not repeat names below its top level.
    """
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))

    def whole(pair: Column) -> Column:
        fits = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, 1), "$", "bigint") == mark)
        return F.when(fits, F.get(pair, 0))

    strict = whole(F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>"))
    if not allow_nan:
        return strict
    options = {"allowSingleQuotes": "false"}
    return F.coalesce(strict, whole(F.from_json(wrapped, "array<variant>", options)), _last_members(text, mark, options))


def _last_members(text: Column, mark: Column, options: dict[str, str]) -> Column:
    """An object text by its members, the last of each name."""
    wrapped = F.concat(F.lit("["), text, F.lit(',{"mark":'), mark.cast("string"), F.lit("}]"))
    pair = F.from_json(wrapped, "array<map<string,variant>>", options)
    members = F.map_entries(F.get(pair, 0))
    last = F.filter(
        members,
        lambda m, i: ~F.exists(F.slice(members, i + 2, F.size(members)), lambda later: later["key"] == m["key"]),
    )
    fits = (F.size(pair) == 2) & (F.try_variant_get(F.try_element_at(F.get(pair, 1), F.lit("mark")), "$", "bigint") == mark)
    return F.when(fits, F.call_function("to_variant_object", F.map_from_entries(last)))


def read_object(text: Column, allow_nan: bool = False) -> Column:
    """As :func:`read_json`, but null for anything other than a JSON object."""
    return F.when(text.rlike(r"^[ \t\n\r]*\{"), read_json(text, allow_nan))


def raw_element_texts(text: Column) -> Column:
    """The elements of a JSON array text as compact JSON texts, with members and numbers as they
    are written."""
    pairs = F.arrays_zip(F.from_json(text, "array<string>").alias("raw"), F.from_json(text, "array<variant>").alias("value"))
    return F.transform(pairs, lambda p: F.when(is_string(p["value"]) | p["raw"].isNull(), F.to_json(p["value"])).otherwise(p["raw"]))


def at(v: Column, path: str) -> Column:
    """The variant at a JSON path ('$.a.b', '$.list[0]'); null where the path is missing."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """Spark's name of the JSON value's type: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, or VOID for JSON null. Null where the value is missing."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    """A JSON number written without fraction or exponent that fits in 64 bits."""
    return F.coalesce(json_type(v) == "BIGINT", F.lit(False))


def is_whole_number(v: Column) -> Column:
    """A JSON number without fraction or exponent, of any length. Spark reads those beyond 64 bits
    as decimals."""
    long = F.coalesce(json_type(v).rlike(r"^DECIMAL\((19|[23][0-9]),0\)$"), F.lit(False))
    return is_integer(v) | long


def is_number(v: Column) -> Column:
    return F.coalesce(json_type(v).rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(json_type(v) == "BOOLEAN", F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(json_type(v) == "VOID", F.lit(False))


def as_string(v: Column) -> Column:
    """The text of a JSON string, else null (numbers are not turned into text)."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_bigint(v: Column) -> Column:
    """A JSON integer as bigint, else null (no strings, no fractions)."""
    return F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))


def as_double(v: Column) -> Column:
    """Any JSON number as double, else null."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_loose_int(v: Column) -> Column:
    """A JSON integer, or a JSON string of an optional sign and ASCII digits, as bigint."""
    s = F.try_variant_get(v, "$", "string")
    from_text = F.when(is_string(v) & s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint"))
    return F.coalesce(as_bigint(v), from_text)


def element_texts(v: Column) -> Column:
    """A JSON array as an array of each element's compact JSON text, in order; else null."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    return F.when(is_array(v), F.transform(arr, lambda e: F.to_json(e)))


def member_names(v: Column) -> Column:
    """Member names of a JSON object (sorted, as the variant stores them); else null."""
    m = F.try_variant_get(v, "$", "map<string,variant>")
    return F.when(is_object(v), F.map_keys(m))


def has_member(v: Column, name: str) -> Column:
    """True where v is an object that has the member (even with a JSON null value)."""
    return F.coalesce(F.array_contains(member_names(v), F.lit(name)), F.lit(False))

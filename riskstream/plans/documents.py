"""Document jobs over ``profile_docs`` (raw JSON bodies as received, with arrival time).

Every job first builds the collection: bodies that are JSON objects with a string ``_id``,
keeping per ``_id`` the latest body (ties: the greatest body). Integers are JSON numbers
without fraction; anything else reads as null unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions.json import (
    as_loose_int,
    is_array,
    is_integer,
    is_number,
    is_object,
    is_string,
    is_whole_number,
    raw_element_texts,
)
from riskstream.operators import documents as D
from riskstream.operators import tables as T
from riskstream.operators.keyed import write_new
from riskstream.session import new_job_dir
from riskstream.sources.tables import read_table, spread


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person collection built from the raw bodies."""
    return D.collection(spread(read_table(spark, data_dir, "profile_docs")))


def ingest_profile_docs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load the raw bodies as a collection keyed by ``_id`` (assigning stable ids where
    missing); the collection and the rejects are written as tables and the collection is
    returned read back."""
    out = output or new_job_dir(spark, "profiles")
    docs, rejects = D.ingest(spread(read_table(spark, data_dir, "profile_docs")))
    table = write_new(docs.select("_id", F.col("body").alias("doc"), "assigned", "received_at"), f"{out}/collection")
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    return table.select("_id", "doc", "assigned")


# The person schema: required members, and the JSON type each member must have when present.
PERSON_RULES = {"name": is_string, "age": is_whole_number, "birthday": is_string, "address": is_object, "list": is_array}
PERSON_REQUIRED = ["name", "age"]


def validate_profile_docs(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Check each document against the person schema; valid and rejected documents are written
    to separate outputs, and each document's verdict is returned."""
    checked = D.validate(profiles(spark, data_dir), PERSON_RULES, PERSON_REQUIRED)
    return _verdicts(checked, output or new_job_dir(spark, "validated"))


def _verdicts(checked: DataFrame, out: str) -> DataFrame:
    """Write valid and rejected documents below ``out``; every document's verdict is returned."""
    result = write_new(checked.select("_id", "body", "violations", "valid"), f"{out}/all")
    result.filter("valid").select("_id", "body").write.parquet(f"{out}/valid")
    result.filter(~F.col("valid")).select("_id", "body", "violations").write.parquet(f"{out}/rejected")
    return result.select("_id", "valid", "violations")


# Where to reach a person: a full address, and whether they want mail.
CONTACT_SCHEMA = {
    "type": "object",
    "required": ["address"],
    "properties": {
        "address": {
            "type": "object",
            "required": ["zip", "city"],
            "properties": {"zip": {"type": "string"}, "city": {"type": "string"}},
        },
        "prefs": {
            "type": "object",
            "properties": {
                "score": {"type": "number"},
                "notify": {
                    "type": "object",
                    "required": ["email"],
                    "properties": {"email": {"type": "boolean"}, "sms": {"type": "boolean"}},
                },
            },
        },
    },
}


def validate_profiles_by_schema(
    spark: SparkSession,
    data_dir: str,
    schema: dict | None = None,
    level: str = "strict",
    output: str | None = None,
) -> DataFrame:
    """Check each document against a nested schema, by default that of the contact details; valid and
    rejected documents are written to separate outputs, and each document's verdict is returned.
    With level ``off`` every document is valid."""
    checked = D.validate_by_schema(profiles(spark, data_dir), schema or CONTACT_SCHEMA, level)
    return _verdicts(checked, output or new_job_dir(spark, "validated"))


def find_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """People aged 30 to 40 (a JSON integer or a string of one) living in Lakeside or Greywater,
    or named 'Ana ...'."""
    docs = profiles(spark, data_dir)
    age = as_loose_int(D.field("$.age")).try_cast("int")
    name = D.text_field("$.name")
    city = D.text_field("$.address.city")
    cond = age.between(30, 40) & (city.isin("Lakeside", "Greywater") | name.like("Ana %"))
    return D.find(docs, cond).select("_id", name.alias("name"), age.alias("age"), city.alias("city"))


def project_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, city, list size and a name/age card per document."""
    docs = profiles(spark, data_dir)
    name = D.text_field("$.name")
    lst = D.field("$.list")
    return D.project(
        docs,
        {
            "name": name,
            "city": D.text_field("$.address.city"),
            "list_size": F.when(is_array(lst), F.size(F.try_variant_get(lst, "$", "array<variant>"))).cast("int"),
            "card": F.struct(name.alias("name"), D.int_field("$.age").try_cast("int").alias("age")),
        },
    )


def extract_profile_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member, index and wildcard paths: city, list[0], list[*], prefs.notify.* and **.score."""
    docs = profiles(spark, data_dir)
    first = D.field("$.list[0]")
    notify = D.field("$.prefs.notify")
    notify_text = F.get_json_object(F.col("body"), "$.prefs.notify")
    paths = docs.select(
        "_id",
        "body",
        D.text_field("$.address.city").alias("city"),
        F.when(is_integer(first), F.try_variant_get(first, "$", "bigint")).alias("first_item"),
        F.when(is_array(D.field("$.list")), raw_element_texts(F.get_json_object("body", "$.list"))).alias("items"),
        F.when(is_object(notify), D.member_values_in_order(notify_text)).alias("notify"),
    )
    return D.with_numbers_named(paths, "body", "score", 5, "scores").drop("body")


def profiles_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags: the list contains the integer 7; the address contains city 'Lakeside'."""
    docs = profiles(spark, data_dir)
    lst = D.field("$.list")
    return docs.select(
        "_id",
        (is_array(lst) & D.contains(lst, "7")).alias("list_has_7"),
        D.contains(D.field("$.address"), '{"city": "Lakeside"}').alias("in_lakeside"),
    )


def profiles_overlapping(spark: SparkSession, data_dir: str, values: str = "[3, 21]") -> DataFrame:
    """Documents whose list shares an element with the given JSON array."""
    docs = profiles(spark, data_dir)
    return D.find(docs, D.overlaps(D.field("$.list"), values)).select("_id")


def derive_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer division, modulo, sign, and unsigned 64-bit NOT, shift and XOR."""
    docs = profiles(spark, data_dir)
    s = D.int_field("$.something")
    a = D.int_field("$.age")
    derived = T.derive_columns(
        docs,
        {
            "age_div_10": T.int_div(a, 10),
            "s_mod_7": s % 7,
            "s_sign": F.when(s > 100, 1).when(s < 100, -1).when(s == 100, 0),
            "not_s": T.bit_not(s),
            "s_shl_2": T.shift_left(s, 2),
            "s_xor_a": T.bit_xor(s, a),
        },
    )
    return derived.select("_id", "age_div_10", "s_mod_7", "s_sign", "not_s", "s_shl_2", "s_xor_a")


def cast_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loosely typed fields with fixed types; values that do not convert become null."""
    docs = profiles(spark, data_dir)
    something = D.field("$.something")
    number = F.when(is_number(something), F.try_variant_get(something, "$", "decimal(38,18)"))
    cast = T.cast_columns(
        docs,
        {
            "age_int": as_loose_int(D.field("$.age")),
            "birthday_date": T.to_date_strict(D.text_field("$.birthday")),
            "something_dec": T.to_decimal(number, 10, 2),
            "name_text": D.text_field("$.name"),
        },
    )
    return cast.select("_id", "age_int", "birthday_date", "something_dec", "name_text")


def shift_profile_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birthdays plus 1 year 2 months (clamped to month end); arrival minus 90 minutes and plus
    1 day 12 hours."""
    docs = profiles(spark, data_dir)
    day = T.to_date_strict(D.text_field("$.birthday"))
    received = F.col("received_at").cast("timestamp_ntz")
    return docs.select(
        "_id",
        T.shift_times(day, years=1, months=2).alias("birthday_shifted"),
        T.shift_times(received, minutes=-90).alias("received_minus_90m"),
        T.shift_times(received, days=1, hours=12).alias("received_plus_1d12h"),
    )


def profile_groups_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by integer age with counts and stats of 'something', for groups of
    more than one document."""
    docs = profiles(spark, data_dir)
    s = D.int_field("$.something")
    return D.group_having(
        docs,
        {"age": D.int_field("$.age")},
        {"docs": F.count(F.lit(1)), "total_something": F.sum(s), "min_something": F.min(s), "max_something": F.max(s)},
        F.col("docs") > 1,
    )


def page_profiles(spark: SparkSession, data_dir: str, offset: int = 10, limit: int = 20) -> DataFrame:
    """Documents 11 to 30 by age (descending, nulls last), then name, then _id."""
    docs = profiles(spark, data_dir).select(
        "_id", D.text_field("$.name").alias("name"), D.int_field("$.age").alias("age")
    )
    order = [F.col("age").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("_id").asc()]
    return D.page(docs, order, limit, offset).select("_id", "name", "age", "position")


def set_profile_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set status 'senior' on people older than 60."""
    docs = D.set_field(profiles(spark, data_dir), D.int_field("$.age") > 60, "status", D.json_value("senior"))
    return docs.select("_id", D.text_field("$.status").alias("status"), "changed")


def change_profile_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace address.city by 'Unknown City' where 'something' is an integer and the city
    member already exists."""
    docs = profiles(spark, data_dir)
    edited = D.change_field(docs, D.int_field("$.something").isNotNull(), "address.city", D.json_value("Unknown City"))
    return edited.select("_id", D.text_field("$.address.city").alias("city"), "changed")


def unset_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove prefs, bio and nickname from people under 18."""
    edited = D.unset_fields(profiles(spark, data_dir), D.int_field("$.age") < 18, ["prefs", "bio", "nickname"])
    return edited.select(
        "_id", D.has_path("$.prefs").alias("has_prefs"), D.has_path("$.bio").alias("has_bio"), F.col("changed").alias("matched")
    )


PROFILE_PATCH = {"address": {"city": None, "country": "XX"}, "list": [0]}


def patch_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge-patch documents whose address is an object."""
    docs = profiles(spark, data_dir)
    edited = D.merge_patch(docs, is_object(D.field("$.address")), PROFILE_PATCH)
    return edited.select(
        "_id",
        D.text_field("$.address.city").alias("city"),
        D.text_field("$.address.country").alias("country"),
        D.text_field("$.address.zip").alias("zip"),
        D.list_texts("$.list").alias("list"),
        F.col("changed").alias("patched"),
    )


def insert_into_profile_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert 99 at index 2 of every list (appending to shorter lists)."""
    edited = D.array_insert(profiles(spark, data_dir), F.lit(True), "list", 2, D.json_value(99))
    return edited.select("_id", D.list_texts("$.list").alias("list"), "changed")


def append_to_profile_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append 100 to the lists of people aged 50 or more."""
    edited = D.array_append(profiles(spark, data_dir), D.int_field("$.age") >= 50, "list", D.json_value(100))
    return edited.select("_id", D.list_texts("$.list").alias("list"), "changed")


def people_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collection as a table of ``_id, name, age``."""
    return profiles(spark, data_dir).select(
        "_id", D.text_field("$.name").alias("name"), D.int_field("$.age").alias("age")
    )


def update_profiles_where(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Add one to the age of the first ``limit`` people named 'A...' (oldest first)."""
    table = people_table(spark, data_dir)
    order = [F.col("age").desc_nulls_last(), F.col("_id").asc()]
    updated, count = D.update_where(table, F.col("name").startswith("A"), {"age": F.try_add(F.col("age"), F.lit(1))}, order, limit)
    print(f"update_profiles_where: {count} rows updated")
    return updated.select("_id", "name", "age", "updated")


def delete_profiles_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete people older than 60; documents without an integer age stay."""
    table = profiles(spark, data_dir).select("_id", D.int_field("$.age").alias("age"))
    remaining, count = D.delete_where(table, F.col("age") > 60)
    print(f"delete_profiles_where: {count} documents deleted")
    return remaining


def edit_first_profiles(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Send the ``limit`` oldest adults to review: set their status, mask an existing city, drop their
    preferences and extend their lists, in one pass; the number edited is printed."""
    age = D.int_field("$.age")
    docs = D.with_first(profiles(spark, data_dir), age >= 18, [age.desc(), F.col("_id")], limit, flag="edited")
    docs = docs.select("_id", "doc", "edited")
    first = F.col("edited")
    docs = D.set_field(docs, first, "status", D.json_value("review"))
    docs = D.change_field(docs, first, "address.city", D.json_value("Unknown City"))
    docs = D.unset_fields(docs, first, ["prefs"])
    docs = D.array_insert(docs, first, "list", 0, D.json_value(7))
    docs = D.array_append(docs, first, "list", D.json_value(100))
    print("edited:", docs.filter("edited").count())
    return docs.select(
        "_id",
        D.text_field("$.status").alias("status"),
        D.text_field("$.address.city").alias("city"),
        D.has_path("$.prefs").alias("has_prefs"),
        D.list_texts("$.list").alias("list"),
        "edited",
    )

"""Document collections: JSON objects keyed by ``_id``, queried and edited in bulk.

A collection is a DataFrame with ``_id string``, ``doc variant`` (the parsed object, Spark's
semi-structured type), ``body string`` (the text as received) and ``received_at``. Conditions
and projections are ordinary Spark ``Column`` expressions over typed reads of JSON paths (see
:mod:`riskstream.functions.json`); edits return a new collection whose ``doc`` is rebuilt with
``to_variant_object``. Everything is native: a job is one scan, one parse per body and one
shuffle to choose one body per ``_id`` (a partial aggregate that a hot id cannot overload),
plus a spreading repartition when the scan itself is too coarse to use the cluster.
"""

from __future__ import annotations

import json as _json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.operators.common import evaluate_once
from riskstream.functions.json import (
    as_bigint,
    as_double,
    as_string,
    at,
    element_texts,
    is_array,
    is_boolean,
    is_number,
    is_object,
    is_string,
    is_whole_number,
    read_object,
)

# A JSON text is an object when, after leading white space, it starts with '{'.
OBJECT_TEXT = r"^[ \t\n\r]*\{"


def parsed(raw: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``doc``: the body parsed as a JSON object (null if it is not valid JSON or not an
    object)."""
    return evaluate_once(raw, doc=read_object(F.col(body)))


def latest_per_id(docs: DataFrame, id_col: str = "_id") -> DataFrame:
    """One row per id: the latest ``received_at``, ties broken by the greatest body (by bytes)."""
    payload = F.struct(*[F.col(c) for c in docs.columns])
    return (
        docs.groupBy(id_col)
        .agg(F.max_by(payload, F.struct("received_at", "body")).alias("_row"))
        .select("_row.*")
    )


def collection(raw: DataFrame) -> DataFrame:
    """The collection from raw ``received_at, body`` rows: bodies that are JSON objects with a
    string ``_id``, the latest body per ``_id`` (ties: greatest body).

    Each body is parsed once. Bodies without a string ``_id`` are not filtered out before the
    aggregate (the optimizer would push such a filter below the parse and parse twice); they
    fall into the null-``_id`` group, which partial aggregation reduces to one row per
    partition, and that group is dropped afterwards by a filter on the aggregated row.
    """
    docs = parsed(raw.select("received_at", "body"))
    keyed = docs.withColumn("_id", as_string(at(F.col("doc"), "$._id")))
    latest = latest_per_id(keyed.select("_id", "doc", "body", "received_at"))
    return latest.filter(F.col("_id").isNotNull())


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load raw JSON texts as a collection; returns ``(collection, rejects)``.

    A body that is a JSON object becomes a document; identical bodies collapse. ``_id`` is the
    body's string ``_id`` member, else it is assigned as the SHA-256 of the body text (stable
    across reruns and retries; different bodies get different ids), and ``assigned`` says
    which. When different bodies share an ``_id`` the latest wins (ties: greatest body). Bodies
    that are not JSON objects and losing bodies are returned as rejects with a reason.
    """
    docs = parsed(raw.select("received_at", "body"))
    ident = at(F.col("doc"), "$._id")
    given = is_string(ident)
    docs = docs.withColumn("assigned", ~given).withColumn(
        "_id", F.when(given, as_string(ident)).otherwise(F.sha2(F.col("body"), 256))
    )
    good = docs.filter(F.col("doc").isNotNull())
    winners = latest_per_id(good.select("_id", "doc", "body", "received_at", "assigned"))
    not_object = docs.filter(F.col("doc").isNull()).select(
        "received_at", "body", F.lit("not_a_json_object").alias("reason")
    )
    # By id and body, so that the different bodies of one id spread over the tasks.
    losers = good.join(winners.select("_id", "body"), ["_id", "body"], "left_anti").select(
        "received_at", "body", F.lit("lost_id_conflict").alias("reason")
    )
    return winners, not_object.unionByName(losers)


# ---------------------------------------------------------------------------------------------
# Typed reads used by conditions and projections.


def field(path: str) -> Column:
    """The JSON value at a path of ``doc`` ('$.address.city'); null where it is missing."""
    return at(F.col("doc"), path)


def int_field(path: str) -> Column:
    """A JSON number without fraction at a path, as bigint; anything else is null."""
    return as_bigint(field(path))


def text_field(path: str) -> Column:
    """A JSON string at a path; anything else is null."""
    return as_string(field(path))


def has_path(path: str) -> Column:
    """True where the path exists, even when its value is JSON null."""
    return field(path).isNotNull()


def list_texts(path: str) -> Column:
    """A JSON array at a path as each element's compact JSON text, in order; else null."""
    return element_texts(field(path))


# ---------------------------------------------------------------------------------------------
# Filters, projections, grouping and paging.


def validate(docs: DataFrame, rules: dict, required: list[str]) -> DataFrame:
    """Strict validation: ``violations`` lists 'missing:<member>' for each absent required
    member and 'type:<member>' for each present member whose JSON type fails its rule (JSON
    null fails every rule), sorted; ``valid`` is true when there are none. ``rules`` maps a
    top-level member to a check such as ``functions.json.is_string``."""
    problems = []
    for member in sorted(set(rules) | set(required)):
        v = field(f"$.{member}")
        if member in required:
            problems.append(F.when(v.isNull(), F.lit(f"missing:{member}")))
        if member in rules:
            problems.append(F.when(v.isNotNull() & ~rules[member](v), F.lit(f"type:{member}")))
    violations = F.array_sort(F.filter(F.array(*problems), lambda p: p.isNotNull()))
    return docs.withColumn("violations", violations).withColumn("valid", F.size("violations") == 0)


#: The types that a schema can ask for.
SCHEMA_TYPES = {
    "object": is_object,
    "array": is_array,
    "string": is_string,
    "number": is_number,
    "integer": is_whole_number,
    "boolean": is_boolean,
}


def validate_by_schema(docs: DataFrame, schema: dict, level: str = "strict") -> DataFrame:
    """Check every ``doc`` against a nested schema; adds ``violations`` and ``valid`` as :func:`validate`.

    A schema has ``type`` (see ``SCHEMA_TYPES``), and for objects ``properties`` (a schema per member)
    and ``required`` (names of members). Violations name the member by its dotted path, sorted:
    ``missing:address.city`` for a required one that is absent, ``type:address.city`` for one of another
    type, JSON null included. The members of an absent or wrongly typed object are not checked, nor
    are members that the schema does not name. Level ``off`` finds every document valid.

    The schema is turned into columns when the plan is built; anything else in it is a ``ValueError``.
    """
    if level not in ("strict", "off"):
        raise ValueError(f"no such level: {level!r}")
    found = _schema_problems(F.col("doc"), schema, [])
    violations = F.array_sort(F.array_compact(F.array(*found))) if level == "strict" and found else F.array()
    return docs.withColumn("violations", violations.cast("array<string>")).withColumn("valid", F.size("violations") == 0)


def _schema_problems(value: Column, schema: dict, names: list[str]) -> list[Column]:
    """One column per check below ``value``: its violation, or null."""
    if unknown := set(schema) - {"type", "properties", "required"}:
        raise ValueError(f"not supported in a schema: {sorted(unknown)}")
    properties, found = schema.get("properties", {}), []
    if "type" in schema:
        if schema["type"] not in SCHEMA_TYPES:
            raise ValueError(f"no such type: {schema['type']!r}")
        found.append(F.when(value.isNotNull() & ~SCHEMA_TYPES[schema["type"]](value), F.lit("type:" + ".".join(names))))
    required = set(schema.get("required", []))
    for name in sorted(required | set(properties)):
        quote = '"' if "'" in name else "'"
        member, path = at(value, f"$[{quote}{name}{quote}]"), [*names, name]
        if name in required:
            found.append(F.when(is_object(value) & member.isNull(), F.lit("missing:" + ".".join(path))))
        found += _schema_problems(member, properties.get(name, {}), path)
    return found


def find(docs: DataFrame, condition: Column) -> DataFrame:
    """Documents whose condition is true (a null condition drops the document)."""
    return docs.filter(condition)


def project(docs: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Reshape documents: one output column per alias (use ``F.struct``/``F.array`` for object
    and array constructors)."""
    return docs.select("_id", *[c.alias(name) for name, c in fields.items()])


def group_having(docs: DataFrame, keys: dict[str, Column], aggs: dict[str, Column], having: Column | None = None) -> DataFrame:
    """Group by columns or paths, aggregate, then keep groups passing ``having``."""
    grouped = docs.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(*[c.alias(k) for k, c in aggs.items()])
    return grouped.filter(having) if having is not None else grouped


def page(docs: DataFrame, order: list[Column], limit: int, offset: int = 0, position: str | None = "position") -> DataFrame:
    """One page under a multi-key sort: skip ``offset`` rows, return the next ``limit``.

    Spark plans this as a top-(offset + limit) per partition and a merge, so only that many rows
    per partition are ever sorted on the driver side; ``position`` (1-based place in the full
    order) is numbered on the page alone.
    """
    rows = docs.orderBy(*order).offset(offset).limit(limit) if offset else docs.orderBy(*order).limit(limit)
    if position:
        rows = rows.withColumn(position, (F.row_number().over(Window.orderBy(*order)) + offset).cast("int"))
    return rows


def contains(value: Column, target_json: str) -> Column:
    """Containment (never null): an array holding an element that contains the target, an
    object holding all target members (recursively), or equal scalars. A scalar member is equal, not
    an array with that element. Numbers compare as numbers; a JSON string never equals a number."""
    target = _json.loads(target_json)
    return F.coalesce(_contains(value, target), F.lit(False))


def _scalar_equals(v: Column, target) -> Column:
    if isinstance(target, bool):
        t = F.schema_of_variant(v)
        return (t == "BOOLEAN") & (F.try_variant_get(v, "$", "boolean") == F.lit(target))
    if isinstance(target, int) and -(1 << 63) <= target < 1 << 63:
        whole = as_bigint(v) == F.lit(target).cast("bigint")
        return F.coalesce(whole, is_number(v) & (F.try_variant_get(v, "$", "decimal(38,10)") == F.lit(target)))
    if isinstance(target, (int, float)):
        return is_number(v) & (as_double(v) == F.lit(float(target)))
    if isinstance(target, str):
        return is_string(v) & (as_string(v) == F.lit(target))
    return F.schema_of_variant(v) == "VOID"


def _contains(v: Column, target) -> Column:
    """Recursion follows the (finite) target, so the expression stays bounded."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    if isinstance(target, dict):
        out = is_object(v)
        for k, t in target.items():
            member = at(v, f"$.{k}") if k.isidentifier() else at(v, f"$['{k}']")
            same = _contains if isinstance(t, (dict, list)) else _scalar_equals
            out = out & F.coalesce(same(member, t), F.lit(False))
        return out
    if isinstance(target, list):
        out = is_array(v)
        for t in target:
            out = out & F.coalesce(F.exists(arr, lambda e, t=t: F.coalesce(_contains(e, t), F.lit(False))), F.lit(False))
        return out
    in_array = F.coalesce(F.exists(arr, lambda e: F.coalesce(_scalar_equals(e, target), F.lit(False))), F.lit(False))
    return F.coalesce(_scalar_equals(v, target), F.lit(False)) | in_array


def overlaps(value: Column, values_json: str) -> Column:
    """True where an array shares at least one element with the given JSON array, compared by
    JSON type and value ('21' is not 21); null elements never match; never null."""
    targets = _json.loads(values_json)
    arr = F.try_variant_get(value, "$", "array<variant>")
    hit = F.exists(arr, lambda e: _any_equal(e, targets))
    return F.coalesce(is_array(value) & hit, F.lit(False))


def _any_equal(e: Column, targets: list) -> Column:
    out = F.lit(False)
    for t in targets:
        out = out | F.coalesce(_scalar_equals(e, t), F.lit(False))
    return out


# ---------------------------------------------------------------------------------------------
# Path extraction with wildcards, in document order.


def member_values_in_order(text: Column) -> Column:
    """The member values of a JSON object text, in document order, as compact JSON texts."""
    m = F.from_json(text, "map<string,variant>")
    return F.transform(F.map_values(m), lambda x: F.to_json(x))


def with_numbers_named(df: DataFrame, text_col: str, name: str, depth: int, out: str) -> DataFrame:
    """Adds ``out``: ``$**.<name>``, the numeric values of every member called ``name`` at most
    ``depth`` levels down, in document order, as doubles (empty if none).

    The document is walked one level per projection. Each node carries its index path (member
    or element positions from the root) and its raw JSON text, which ``from_json`` reads into
    an ordered map (or array) twice: as texts, to go deeper, and as variants, to know each
    value's JSON type. Hits are finally sorted by index path, which is document order (a
    member comes before everything nested in it, and earlier members before later ones).
    """
    node = "struct<path:array<int>,text:string>"
    hit = "struct<path:array<int>,value:double>"
    cur = df.withColumn(
        "_nodes", F.array(F.struct(F.array().cast("array<int>").alias("path"), F.col(text_col).alias("text")))
    ).withColumn("_hits", F.array().cast(f"array<{hit}>"))
    for _ in range(depth):
        cur = cur.withColumn("_children", F.flatten(F.transform("_nodes", _children)))
        cur = cur.withColumn(
            "_hits",
            F.concat(
                "_hits",
                F.transform(
                    F.filter("_children", lambda c: (c["key"] == F.lit(name)) & is_number(c["v"])),
                    lambda c: F.struct(c["path"].alias("path"), as_double(c["v"]).alias("value")),
                ),
            ),
        ).withColumn(
            "_nodes",
            F.transform(
                F.filter("_children", lambda c: is_object(c["v"]) | is_array(c["v"])),
                lambda c: F.struct(c["path"].alias("path"), c["text"].alias("text")),
            ).cast(f"array<{node}>"),
        ).drop("_children")
    return cur.withColumn(out, F.transform(F.array_sort("_hits"), lambda h: h["value"])).drop("_nodes", "_hits")


def _children(n: Column) -> Column:
    """Members (in order, with their keys) or elements of one object or array node."""
    text = n["text"]
    as_text = F.from_json(text, "map<string,string>")
    as_json = F.from_json(text, "map<string,variant>")
    members = F.arrays_zip(
        F.map_keys(as_text).alias("k"), F.map_values(as_text).alias("t"), F.map_values(as_json).alias("v")
    )
    from_members = F.transform(
        members,
        lambda m, i: F.struct(
            F.concat(n["path"], F.array(i)).alias("path"), m["k"].alias("key"), m["t"].alias("text"), m["v"].alias("v")
        ),
    )
    items = F.arrays_zip(
        F.from_json(text, "array<string>").alias("t"), F.from_json(text, "array<variant>").alias("v")
    )
    from_items = F.transform(
        items,
        lambda m, i: F.struct(
            F.concat(n["path"], F.array(i)).alias("path"),
            F.lit(None).cast("string").alias("key"),
            m["t"].alias("text"),
            m["v"].alias("v"),
        ),
    )
    return F.coalesce(F.when(text.rlike(OBJECT_TEXT), from_members).otherwise(from_items), F.array())


# ---------------------------------------------------------------------------------------------
# Edits. Each applies where ``where`` is true (a null condition changes nothing) and returns
# the collection with a rebuilt ``doc`` plus the flag column ``changed``.


def _without(m: Column, key: str) -> Column:
    """A map without one key."""
    return F.map_filter(m, lambda k, x: k != F.lit(key))


def _members(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _to_variant(c: Column) -> Column:
    return F.call_function("to_variant_object", c)


def json_value(value) -> Column:
    """A Python value (dict, list, str, number, bool, None) as a JSON variant literal."""
    return F.parse_json(F.lit(_json.dumps(value)))


def _set_path(v: Column, keys: list[str], value: Column | None, only_existing: bool) -> Column:
    """Rebuild object ``v`` with ``keys`` set to ``value`` (None removes it). With
    ``only_existing`` the last key is only replaced where it already exists."""
    m = _members(v)
    key = keys[0]
    rest = F.map_filter(m, lambda k, x: k != F.lit(key))
    if len(keys) == 1:
        if value is None:
            return _to_variant(rest)
        new_m = F.map_concat(rest, F.create_map(F.lit(key), value))
        if only_existing:
            return F.when(F.map_contains_key(m, F.lit(key)), _to_variant(new_m)).otherwise(v)
        return _to_variant(new_m)
    child = F.element_at(m, F.lit(key))
    if only_existing or value is None:
        # Nothing to change below a missing or non-object member.
        new_child = F.when(is_object(child), _set_path(child, keys[1:], value, only_existing))
        return F.when(new_child.isNull(), v).otherwise(_to_variant(F.map_concat(rest, F.create_map(F.lit(key), new_child))))
    empty = F.parse_json(F.lit("{}"))
    base = F.when(is_object(child), child).otherwise(empty)
    return _to_variant(F.map_concat(rest, F.create_map(F.lit(key), _set_path(base, keys[1:], value, False))))


def _edit(docs: DataFrame, where: Column, new_doc: Column, flag: str = "changed") -> DataFrame:
    hit = F.coalesce(where, F.lit(False))
    return docs.withColumn(flag, hit).withColumn("doc", F.when(F.col(flag), new_doc).otherwise(F.col("doc")))


def set_field(docs: DataFrame, where: Column, path: str, value: Column) -> DataFrame:
    """Create or overwrite a field (a dotted path below ``$``) where the condition holds."""
    return _edit(docs, where, _set_path(F.col("doc"), path.split("."), value, False))


def change_field(docs: DataFrame, where: Column, path: str, value: Column) -> DataFrame:
    """Overwrite a field only where it already exists (even as JSON null); never create it.
    ``changed`` is true exactly where a value was replaced."""
    parent, _, last = path.rpartition(".")
    parent_v = field(f"$.{parent}") if parent else F.col("doc")
    exists = F.coalesce(is_object(parent_v) & F.array_contains(F.map_keys(_members(parent_v)), F.lit(last)), F.lit(False))
    return _edit(docs, where & exists, _set_path(F.col("doc"), path.split("."), value, True))


def unset_fields(docs: DataFrame, where: Column, paths: list[str]) -> DataFrame:
    """Remove fields where the condition holds; an absent field is skipped. ``changed`` marks
    the documents the condition matched."""
    new_doc = F.col("doc")
    for p in paths:
        new_doc = _set_path(new_doc, p.split("."), None, False)
    return _edit(docs, where, new_doc)


def merge_patch(docs: DataFrame, where: Column, patch: dict) -> DataFrame:
    """Apply a JSON merge patch (RFC 7396): objects merge member by member, null deletes a
    member, any other value (arrays too) replaces it whole. The patch is expanded into
    expressions when the plan is built."""
    return _edit(docs, where, _patched(F.col("doc"), patch))


def _patched(v: Column, patch: dict) -> Column:
    target = F.when(is_object(v), v).otherwise(F.parse_json(F.lit("{}")))
    m = _members(target)
    for key, value in patch.items():
        rest = _without(m, key)
        if value is None:
            m = rest
        elif isinstance(value, dict):
            child = F.element_at(m, F.lit(key))
            m = F.map_concat(rest, F.create_map(F.lit(key), _patched(child, value)))
        else:
            m = F.map_concat(rest, F.create_map(F.lit(key), json_value(value)))
    return _to_variant(m)


def array_insert(docs: DataFrame, where: Column, path: str, index: int, value: Column) -> DataFrame:
    """Insert ``value`` at a 0-based index of the array at ``path``; past the end it appends.
    Only documents whose path holds an array (and match ``where``) change."""
    arr_v = field(f"$.{path}")
    arr = F.try_variant_get(arr_v, "$", "array<variant>")
    pos = F.least(F.lit(index), F.size(arr)) + 1
    new_arr = _to_variant(F.array_insert(arr, pos, value))
    return _edit(docs, where & is_array(arr_v), _set_path(F.col("doc"), path.split("."), new_arr, False))


def array_append(docs: DataFrame, where: Column, path: str, value: Column) -> DataFrame:
    """Append one value to the array at ``path`` where it is an array and the condition holds."""
    arr_v = field(f"$.{path}")
    arr = F.try_variant_get(arr_v, "$", "array<variant>")
    new_arr = _to_variant(F.array_append(arr, value))
    return _edit(docs, where & is_array(arr_v), _set_path(F.col("doc"), path.split("."), new_arr, False))


def replace(docs: DataFrame, replacements: DataFrame) -> DataFrame:
    """Replace whole documents by ``_id`` (``replacements``: ``_id, doc``). Ids not in the
    collection are ignored (nothing is inserted) and a replacement never changes an ``_id``.
    Of several replacements for one ``_id`` the one with the greatest JSON text counts. ``replaced``
    marks the rows that changed."""
    r = replacements.groupBy(F.col("_id").alias("_rid")).agg(F.max_by("doc", F.to_json("doc")).alias("_rdoc"))
    joined = docs.join(r, docs["_id"] == r["_rid"], "left")
    fixed_id = _set_path(F.col("_rdoc"), ["_id"], F.col("_id").cast("variant"), False)
    return joined.withColumn("replaced", F.col("_rid").isNotNull()).withColumn(
        "doc", F.when(F.col("replaced"), fixed_id).otherwise(F.col("doc"))
    ).drop("_rid", "_rdoc")


def with_first(
    rows: DataFrame, where: Column, order: list[Column] | None = None, limit: int | None = None,
    key: str = "_id", flag: str = "first",
) -> DataFrame:
    """``rows`` with a column that is true for the matching ones, or for only the first ``limit`` of
    them in ``order`` (by default that of ``key``). Any edit takes it as its condition, so several
    edits can change the same first rows. A null condition does not match."""
    hit = F.coalesce(where, F.lit(False))
    if limit is None:
        return rows.withColumn(flag, hit)
    chosen = rows.filter(hit).orderBy(*(order or [F.col(key)])).limit(limit).select(F.col(key).alias("_chosen"))
    joined = rows.join(chosen, rows[key] == F.col("_chosen"), "left")
    return joined.withColumn(flag, F.col("_chosen").isNotNull()).drop("_chosen")


def update_where(
    rows: DataFrame, where: Column, assignments: dict[str, Column], order: list[Column] | None = None, limit: int | None = None,
    key: str = "_id",
) -> tuple[DataFrame, int]:
    """Update matching rows, or only the first ``limit`` of them in ``order``; returns the new
    rows (with ``updated``) and the number of rows updated."""
    out = with_first(rows, where, order, limit, key, "updated")
    count = out.filter("updated").count()
    for name, value in assignments.items():
        out = out.withColumn(name, F.when(F.col("updated"), value).otherwise(F.col(name)))
    return out, count


def delete_where(rows: DataFrame, where: Column, order: list[Column] | None = None, limit: int | None = None,
                 key: str = "_id") -> tuple[DataFrame, int]:
    """Delete matching rows (a row whose condition is null stays), or only the first ``limit``
    in ``order``; returns the remaining rows and the number deleted."""
    flagged = with_first(rows, where, order, limit, key, "_deleted")
    return flagged.filter("not _deleted").drop("_deleted"), flagged.filter("_deleted").count()

"""Search of JSON values by paths with wildcards, at any depth.

A path is ``$`` and its steps: ``.name`` (or ``."a name"``) takes that member of an object, ``.*`` each
member, ``[*]`` each element of an array, ``[3]`` one of them, and ``**`` any number of members or
elements, none included. All paths together make one small automaton. A value is walked down from its
root with the set of steps that are still open, so what no path can reach is not looked at, and a place
that one path reaches in several ways is found once.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.operators.keyed import write_new
from riskstream.session import new_job_dir

#: Levels walked in one pass over the rows. What lies deeper is taken up by further passes.
LEVELS = 6

_STEP = re.compile(r"""(?P<deep>\*\*)|\.(?P<members>\*)|\[(?P<elements>\*)\]|\[(?P<place>[0-9]+)\]
    |\.(?P<quoted>"(?:[^"\\]|\\.)*")|\.(?P<name>[^.\[*"]+)""", re.VERBOSE)
_ARC = "array<struct<start:int,member:boolean,name:string,place:int,stops:array<int>>>"
_NODE = "array<struct<value:variant,open:array<int>>>"
_HIT = "array<struct<path:string,value:string>>"


def parse_path(path: str) -> list[dict]:
    """The steps of a path, each as what it needs of a child: ``member`` (or else an element), ``name``,
    ``place``; an empty step is ``**``. A malformed path is a ``ValueError``."""
    steps, at = [], 1
    while at < len(path) and (found := _STEP.match(path, at)):
        kind, text = found.lastgroup, found[found.lastgroup]
        if kind == "deep":
            steps.append({})
        elif kind == "place":
            steps.append({"member": False, "place": int(text)})
        elif kind == "elements":
            steps.append({"member": False})
        else:
            name = {"quoted": lambda: json.loads(text), "name": lambda: text, "members": lambda: None}[kind]()
            steps.append({"member": True, "name": name})
        at = found.end()
    if path[:1] != "$" or at < len(path):
        raise ValueError(f"not a path: {path!r}")
    return steps


class _Automaton:
    """The open places of all paths as numbers, with the arcs between them as literal columns."""

    def __init__(self, paths: list[str]):
        arcs, ends, start, self.open, self.depth = [], [], 0, [], 0
        for path in paths:
            steps = parse_path(path)

            def reached(i, steps=steps, start=start):
                """Place ``i`` and, since ``**`` may stand for nothing, those behind it."""
                return [start + i] + (reached(i + 1) if i < len(steps) and not steps[i] else [])

            for i, step in enumerate(steps):
                stops = reached(i + 1) if step else reached(i)
                arcs.append((start + i, step.get("member"), step.get("name"), step.get("place"), stops))
            self.open += reached(0)
            ends.append((start + len(steps), path))
            self.depth = max(self.depth, len(steps)) if all(steps) and self.depth is not None else None
            start += len(steps) + 1
        self.arcs, self.ends = arcs, ends

    def opened(self, node: Column, key: Column, place: Column) -> Column:
        """What is open at the child with this key (null for an element) and place."""
        arcs = F.array(*(F.struct(*(F.array(*map(F.lit, x)) if isinstance(x, list) else F.lit(x) for x in arc)) for arc in self.arcs))
        fits = F.filter(
            arcs.cast(_ARC),
            lambda arc: F.array_contains(node["open"], arc["start"])
            & F.coalesce(arc["member"] == key.isNotNull(), F.lit(True))
            & (arc["name"].isNull() | arc["name"].eqNullSafe(key))
            & (arc["place"].isNull() | (arc["place"] == place)),
        )
        return F.array_distinct(F.flatten(F.transform(fits, lambda arc: arc["stops"])))

    def found(self, nodes: Column) -> Column:
        """The path and the JSON text of every node at which a path ends."""
        ends = F.array(*(F.struct(F.lit(i).alias("place"), F.lit(path).alias("path")) for i, path in self.ends))

        def of(node):
            here = F.filter(ends, lambda end: F.array_contains(node["open"], end["place"]))
            return F.transform(here, lambda end: F.struct(end["path"].alias("path"), F.to_json(node["value"]).alias("value")))

        return F.flatten(F.transform(nodes, of))


def _members(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def _elements(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _children(automaton: _Automaton, node: Column) -> Column:
    """The members or elements of a node at which anything is open."""

    def child(value, key, place):
        return F.struct(value.alias("value"), automaton.opened(node, key, place).alias("open"))

    no_key = F.lit(None).cast("string")
    members = F.transform(F.map_entries(_members(node["value"])), lambda m, i: child(m["value"], m["key"], i))
    elements = F.transform(_elements(node["value"]), lambda x, i: child(x, no_key, i))
    return F.filter(F.coalesce(members, elements, F.array().cast(_NODE)), lambda c: F.size(c["open"]) > 0)


def _walk(rows: DataFrame, automaton: _Automaton, levels: int) -> DataFrame:
    for _ in range(levels):
        rows = rows.withColumn("_nodes", F.flatten(F.transform("_nodes", lambda node: _children(automaton, node))))
        rows = rows.withColumn("_hits", F.concat("_hits", automaton.found(F.col("_nodes"))))
    return rows


def find_values(rows: DataFrame, value: str, paths: list[str]) -> DataFrame:
    """One row for each place in the variant column ``value`` that a path reaches: the other columns
    of ``rows``, the ``path``, and the ``value`` there as JSON text (JSON null is ``null``).

    Paths without ``**`` are walked as deep as they are long, within the plan. Others follow every
    value to its leaves: each pass takes ``LEVELS`` levels and writes what it found to the shared
    folder, and only rows with something deeper go on to the next. The columns ``path``, ``value``,
    ``_nodes`` and ``_hits`` of ``rows`` are replaced.
    """
    automaton = _Automaton(paths)
    kept = [c for c in rows.columns if c not in (value, "path", "value", "_nodes", "_hits")]
    root = F.array(F.struct(F.col(value).alias("value"), F.array(*map(F.lit, automaton.open)).alias("open"))).cast(_NODE)
    rows = rows.filter(F.col(value).isNotNull()).select(*kept, root.alias("_nodes"))
    rows = rows.withColumn("_hits", automaton.found(F.col("_nodes")).cast(_HIT))
    if automaton.depth is not None:
        return _walk(rows, automaton, automaton.depth).select(*kept, F.inline("_hits"))

    folder, found = new_job_dir(rows.sparkSession, "paths"), []
    while True:
        walked = _walk(rows, automaton, LEVELS)
        deeper = F.filter("_nodes", lambda n: _members(n["value"]).isNotNull() | _elements(n["value"]).isNotNull())
        walked = write_new(walked.withColumn("_nodes", deeper), f"{folder}/pass={len(found)}")
        found.append(walked.select(*kept, F.inline("_hits")))
        rows = walked.filter(F.size("_nodes") > 0).withColumn("_hits", F.array().cast(_HIT))
        if rows.isEmpty():
            break
    result = found[0]
    for more in found[1:]:
        result = result.unionAll(more)
    return result

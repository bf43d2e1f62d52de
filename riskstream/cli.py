"""Command line: run a ready-made job over a folder of tables.

    python -m riskstream --list
    python -m riskstream open_fraud_cases /data/tables --show 20
    python -m riskstream corpus_word_count /data/tables --output /data/out/word_counts

Jobs are the functions of ``riskstream.plans`` that take the Spark session and the data
folder (other parameters have defaults) and return a DataFrame. The session is the one ``SparkSession.builder`` gives (configure
it with ``spark-submit`` options); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

import riskstream.plans


def jobs() -> dict[str, Callable]:
    """Every ready-made job, by name."""
    found = {}
    for info in pkgutil.iter_modules(riskstream.plans.__path__):
        module = importlib.import_module(f"riskstream.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "data_dir"]
            defaults_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_folder and defaults_rest and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m riskstream", description="Run a riskstream job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the whole result here as Parquet instead of printing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            first = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {first}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"riskstream-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0

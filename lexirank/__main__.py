"""Run one job over a folder of tables and write its result.

    spark-submit -m lexirank <job> <folder> <out_path> [--format parquet|json|csv|orc]
    python -m lexirank <job> <folder> <out_path>

``<job>`` is the name of a function in :mod:`lexirank.plans.news` or
:mod:`lexirank.plans.collection` taking (spark, folder), for example
``term_list_search``, ``build_search_index`` or ``word_count``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from lexirank.plans import collection, news
from lexirank.sources import write_results


def _job(name: str):
    for module in (news, collection):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lexirank", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"lexirank {args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    result = _job(args.job)(spark, args.folder)
    write_results(result, args.out, args.format)


if __name__ == "__main__":
    main()

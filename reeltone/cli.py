"""Run an end-to-end job on CSV files, or a single query on a directory of Parquet tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltone.jobs import (
    exemplars,
    genre_profile,
    hierarchy,
    load_csv,
    recommender,
    select_k,
    supplied_holdout,
)
from reeltone.operators.cluster.choose_k import CRITERIA
from reeltone.operators.cluster.seeding import TooFewVectorsError
from reeltone.plans import (
    cluster_reports,
    clustering,
    features,
    loading,
    prediction,
    ratings,
    similarity,
    streams,
)
from reeltone.session import get_or_create_session
from reeltone.sources.store import OutputStore

PLAN_MODULES = (
    loading,
    ratings,
    similarity,
    prediction,
    features,
    clustering,
    cluster_reports,
    streams,
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    out_dir: str,
    options: Sequence[tuple] = (),
) -> DataFrame:
    """Run a query, writing its output tables to ``out_dir`` and its return value as ``result``."""
    query = get_queries()[name]
    options = dict(options)
    if "out_dir" in inspect.signature(query).parameters:
        options["out_dir"] = out_dir
    return OutputStore(spark, out_dir).save("result", query(spark, data_dir, **options))


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    handler = options.pop("run")
    spark_ui = options.pop("spark_ui")
    if handler is None:
        for name, query in get_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reeltone").setLevel(logging.INFO)
    try:
        handler(get_or_create_session(spark_ui), **options).show()
    except TooFewVectorsError as error:
        raise SystemExit(f"reeltone: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reeltone", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web interface"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable | None, summary: str, *path_args: str):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser.add_argument

    music_paths = ("tracks_file", "features_file", "out_dir")
    rating_paths = ("catalog_file", "ratings_file", "out_dir")

    add_arg = add_command(
        "evaluate", recommender.run_on_files, recommender.__doc__, *rating_paths
    )
    add_arg(
        "--fit-on-all",
        action="store_true",
        help="let the model see the hidden ratings too",
    )
    add_arg(
        "--lower-ids-only",
        action="store_true",
        help="use only lower-numbered neighbours",
    )
    add_arg(
        "--by-header", action="store_true", help="find the columns by their headings"
    )

    holdout_paths = ("catalog_file", "ratings_file", "holdout_file", "out_dir")
    add_arg = add_command(
        "evaluate-holdout",
        supplied_holdout.run_on_files,
        supplied_holdout.__doc__,
        *holdout_paths,
    )
    add_arg(
        "--holdout-format",
        help="csv (the default), or a format of Spark's such as parquet",
    )
    add_arg(
        "--seal-leaks", action="store_true", help="hide all ratings of a held-out pair"
    )

    add_arg = add_command(
        "load-csv", load_csv.run_on_files, load_csv.__doc__, "csv_files", "out_dir"
    )
    add_arg("--name", help="name of the typed table (records)")
    add_arg(
        "--types",
        type=_parse_keyword_arg,
        nargs="+",
        metavar="heading=type",
        help="such as zip=string",
    )
    add_arg(
        "--multi-line", action="store_true", help="let quoted fields hold line breaks"
    )

    add_arg = add_command(
        "genre-profile", genre_profile.run_on_files, genre_profile.__doc__, *music_paths
    )
    add_arg("--k", type=_parse_positive_int, help="number of clusters (16)")
    add_arg(
        "--threshold",
        type=float,
        help="distance beyond which a track is an outlier (1420)",
    )
    add_arg(
        "--iterations", type=_parse_positive_int, help="assignments of each batch (3)"
    )
    add_arg("--batch-rows", type=_parse_positive_int, help="rows in a batch (250,000)")

    add_arg = add_command(
        "select-k", select_k.run_on_files, select_k.__doc__, *music_paths
    )
    add_arg("--subset", help="metadata subset to cluster (small)")
    add_arg(
        "--ks",
        type=_parse_positive_int,
        nargs="+",
        help="numbers of clusters to try (8 to 16)",
    )
    add_arg(
        "--dropped",
        type=int,
        nargs="*",
        help="positions to leave out (96-107, 180-191)",
    )
    add_arg(
        "--criterion", choices=CRITERIA, help="what decides the best k (mean_density)"
    )
    add_arg(
        "--leaves",
        type=_parse_positive_int,
        help="leaves of the hierarchy (384, or twice the largest k)",
    )
    add_arg(
        "--landmarks",
        type=_parse_positive_int,
        help="tracks per cluster behind a silhouette (400)",
    )
    add_arg(
        "--exact",
        action="store_true",
        help="cut the exact Ward tree, at quadratic cost",
    )

    add_arg = add_command(
        "hierarchy", hierarchy.run_on_files, hierarchy.__doc__, *music_paths
    )
    add_arg("--subset", help="metadata subset to cluster (small)")
    add_arg(
        "--all-tracks",
        dest="subset",
        action="store_const",
        const=None,
        help="use no subset",
    )
    add_arg(
        "--ks",
        type=_parse_positive_int,
        nargs="+",
        help="numbers of clusters to cut at (8 to 16)",
    )
    add_arg(
        "--dropped",
        type=int,
        nargs="*",
        help="positions to leave out (96-107, 180-191)",
    )

    add_arg = add_command(
        "exemplars", exemplars.run_on_files, exemplars.__doc__, *music_paths[1:]
    )
    add_arg("--k", type=_parse_positive_int, help="number of clusters (16)")
    add_arg("--size", type=_parse_positive_int, help="exemplars in a cluster (10)")
    add_arg(
        "--passes", type=_parse_positive_int, help="times that every track arrives (10)"
    )

    add_arg = add_command(
        "query", run_query, "Run one query on a folder of Parquet tables."
    )
    add_arg("name", choices=get_queries(), metavar="name", help="see the list command")
    add_arg("data_dir")
    add_arg("out_dir")
    add_arg(
        "options",
        type=_parse_keyword_arg,
        nargs="*",
        metavar="name=value",
        help="such as k=8 ks=[4,8]",
    )

    add_command("list", None, "List the queries.")
    return parser


def _parse_keyword_arg(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form name=value")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_positive_int(text: str) -> int:
    if not text.isdigit() or int(text) == 0:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)

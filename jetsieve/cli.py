"""Run any job from the command line: ``python -m jetsieve <job> --data-dir ... [--output-dir ...]``.

Each job parameter is exposed as an option. Master, memory and other Spark settings come from ``spark-submit``.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from jetsieve.core.session import session_builder
from jetsieve.plans import (
    crawl,
    embeddings,
    friends,
    imports,
    passengers,
    points,
    reviews,
    score_log,
    scoring,
    streams,
    text,
    training,
    word_vectors,
)

_JOB_MODULES = (
    imports,
    crawl,
    reviews,
    text,
    word_vectors,
    training,
    scoring,
    score_log,
    friends,
    points,
    embeddings,
    passengers,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jetsieve", description="Run a jetsieve job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            is_string = parameter.annotation in (str, str | None)
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                type=str if is_string else json.loads,
                metavar="TEXT" if is_string else "JSON",
                required=is_required,
                default=argparse.SUPPRESS,
                help=(
                    "required"
                    if is_required
                    else f"default: {json.dumps(parameter.default)}"
                ),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and show or save its result."""
    args = vars(_build_parser().parse_args(argv))
    job_name = args.pop("job")
    result_path = args.pop("save_result")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("jetsieve").setLevel(logging.INFO)
    spark = session_builder(f"jetsieve {job_name}").getOrCreate()
    result = get_jobs()[job_name](spark, **args)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)

"""Command-line interface: ``python -m pairplay JOB SOURCE [options]``, with one option per job parameter."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from pairplay.errors import IncompleteOutputError, ReconciliationError
from pairplay.jobs import JOBS
from pairplay.session import build_session
from pairplay.sources.location import Location

log = logging.getLogger(__name__)

# Help text is shared because a parameter has the same meaning in every job that accepts it.
OPTION_HELP = {
    "alias_path": "the alias lines, if they are not in the data folder",
    "alpha": "the confidence that each play adds",
    "alphas": "the values of alpha to try",
    "artist_id": "answer for this artist only",
    "bins": "the number of equal bins from 0 to 1",
    "count": "how many rows, places or segments to give",
    "detailed": "add the sum of squares and the number of gaps to the text",
    "file_format": "text or parquet, if the first file is not to decide",
    "fill": "the value to put in place of a missing score",
    "folds": "the number of parts for cross-validation",
    "fraction": "how often each row is drawn on average",
    "ignore_aliases": "keep the artist ids as they were delivered",
    "index": "the score to take, from 0 to 8",
    "indexes": "the scores to take, from 0 to 8",
    "iterations": "how often to refit users and artists",
    "loads": "the most loads into which to divide the new files",
    "model": "the name of the model to load",
    "name": "the name under which to save the model",
    "names": "the names of the models to load",
    "output": "where to store what the job makes",
    "percents": "the percentiles to estimate",
    "play_path": "the play lines, if they are not in the data folder",
    "play_table": "the listening history to use: play_counts, play_lines or training_table",
    "poll_seconds": "keep running, and look for new files this often",
    "quarantine": "the table in which to keep unusable lines",
    "rank": "the number of features per user and artist",
    "ranks": "the ranks to try",
    "recall": "the share of the exact lists to aim for",
    "refresh": "build the table again even if there is one",
    "regularization": "lambda, the weight of the penalty on long vectors",
    "regularizations": "the values of lambda to try",
    "report": "a new folder for the published report",
    "seed": "the same seed gives the same result",
    "short_length": "mark names of fewer characters than this",
    "state_partitions": "the number of parts in which request ids are remembered",
    "steps_per_unit": "the number of thresholds between two whole numbers",
    "store": "the folder that holds the models, if not the data folder",
    "strict": "fail on a malformed line instead of setting it aside",
    "user_id": "answer for this user only",
    "with_replacement": "let a row be drawn more than once",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print and optionally save its result, and return the exit code."""
    options = vars(_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_path = options.pop("result")
    max_rows = options.pop("show")
    as_json = options.pop("json")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("pairplay").setLevel(logging.INFO)
    if options.get("output", "") is None:
        log.info(
            "No --output was given, so nothing that the job stores outlasts this run."
        )

    spark = build_session(f"pairplay {job.__name__}")
    try:
        if result_path:
            Location(spark, result_path).require_absent()
        result = job(spark, **options)
        if result_path:
            result = Location(spark, result_path).publish_parquet(result)
        _print_rows(result, max_rows, as_json)
    except (ValueError, OSError, IncompleteOutputError, ReconciliationError) as error:
        print(f"pairplay: {error}", file=sys.stderr)
        return 1
    return 0


def _print_rows(result: DataFrame, max_rows: int, as_json: bool) -> None:
    """Print up to ``max_rows`` rows, sorting after the limit. The extra row lets ``show`` report that more exist."""
    preview_df = result.limit(max_rows + 1).orderBy(result.columns)
    if not as_json:
        preview_df.show(max_rows, truncate=False)
        return
    for row in preview_df.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS json"
    ).take(max_rows):
        print(row.json)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pairplay", description="Linkage profiling and music recommendation jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="a data folder, or the job's only input")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="store the whole result as a new Parquet table",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="N",
            help="print N rows (default: 100)",
        )
        subparser.add_argument(
            "--json",
            action="store_true",
            help="print the rows as JSON lines instead of a table",
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        help_text = OPTION_HELP.get(name, "")
        if annotation is bool:
            subparser.add_argument(flag, action="store_true", help=help_text)
            continue
        subparser.add_argument(
            flag,
            type=next(iter(typing.get_args(annotation)), annotation),
            nargs="+" if typing.get_origin(annotation) is Sequence else None,
            default=parameter.default,
            help=(
                help_text
                if parameter.default is None
                else f"{help_text} (default: %(default)s)"
            ),
        )

"""Command-line interface: one subcommand per job, with arguments that map to the job function's parameters."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyrec import filesystem
from tallyrec.jobs import (
    loading,
    models,
    prediction,
    rating_table,
    similarity_table,
    survey,
    training_data,
)
from tallyrec.operators.factorization import AlsSettings
from tallyrec.operators.neighbourhood import ItemModel
from tallyrec.operators.ratings import (
    FACTOR_SUPPORT_THRESHOLD,
    NEIGHBOUR_SUPPORT_THRESHOLD,
    RatingMeans,
    filter_valid_ratings,
)
from tallyrec.plans import (
    evaluation,
    factors,
    ingest,
    neighbourhood,
    rating_steps,
    ratings,
    survey_steps,
)
from tallyrec.plans import survey as survey_plans
from tallyrec.session import build_session
from tallyrec.sources.lines import read_lines
from tallyrec.sources.sinks import write_table
from tallyrec.sources.store import Store
from tallyrec.sources.tables import EVENTS_SCHEMA, RATINGS_SCHEMA, SURVEY_SCHEMA
from tallyrec.streaming import feed, scoring
from tallyrec.streaming.runner import arriving_answers, arriving_events
from tallyrec.streaming.survey import keep_respondent_counts, keep_salary_stats

QUERIES = {
    name: query
    for module in (
        survey_plans,
        ingest,
        ratings,
        neighbourhood,
        factors,
        evaluation,
        survey_steps,
        rating_steps,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_STREAMS = {
    "respondent-counts": (arriving_answers, keep_respondent_counts),
    "salary-stats": (arriving_answers, keep_salary_stats),
    "event-log": (arriving_events, feed.keep_event_log),
    "item-means": (arriving_events, feed.keep_item_means),
}
_MODEL_STREAMS = (
    "item-predictions",
    "factor-predictions",
    "daily-error",
    "support-crossings",
)


def _read_ratings(spark: SparkSession, path: str) -> DataFrame:
    return filter_valid_ratings(spark.read.schema(RATINGS_SCHEMA).parquet(path))


def _read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENTS_SCHEMA).parquet(path)


def _read_answers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SURVEY_SCHEMA).parquet(path)


def _yearly_pay(spark: SparkSession, answers: str, output: str) -> None:
    """Convert survey answers to a typed yearly pay table, quarantining invalid rows."""
    survey.build_yearly_pay(_read_answers(spark, answers), output)


def _country_ranges(
    spark: SparkSession, answers: str, output: str, ranges: int
) -> None:
    """Write survey answers in balanced, sorted range partitions by country."""
    survey.build_country_ranges(_read_answers(spark, answers), output, ranges)


def _prune_ratings(
    spark: SparkSession, train: str, output: str, threshold: int
) -> None:
    """Prune ratings by support, and write the remaining ratings and the dropped ids."""
    write_table(
        training_data.prune_ratings(_read_ratings(spark, train), output, threshold),
        output,
        "kept",
    )


def _encode_ratings(
    spark: SparkSession, train: str, output: str, threshold: int
) -> None:
    """Write the pruned ratings with integer-encoded ids, and the dictionaries to decode them."""
    training_data.encode_ratings(_read_ratings(spark, train), output, threshold)


def _extend_dictionaries(spark: SparkSession, train: str, store: str) -> None:
    """Assign integer ids to the users and items that are missing from the stored dictionaries."""
    training_data.extend_dictionaries(_read_ratings(spark, train), Store(spark, store))


def _load_survey(spark: SparkSession, source: str, output: str) -> None:
    """Load raw survey files with any column order into one table."""
    loading.load_survey(read_lines(spark, source), output)


def _load_ratings(spark: SparkSession, source: str, output: str, strict: bool) -> None:
    """Load raw rating files into one typed table."""
    loading.load_ratings(read_lines(spark, source), output, strict)


def _resume_ratings(spark: SparkSession, source: str, store: str) -> None:
    """Incrementally load the raw rating files that are not yet in the store."""
    loading.load_rating_folder(source, Store(spark, store))


def _merge_events(spark: SparkSession, train: str, events: str, store: str) -> None:
    """Merge rating events into a stored ratings table, initialized from the training table."""
    rating_store = Store(spark, store)
    rating_table.initialize_table(_read_ratings(spark, train), rating_store)
    rating_table.merge_events(_read_events(spark, events), rating_store)


def _refresh_similarity(
    spark: SparkSession, train: str, events: str, store: str, threshold: int
) -> None:
    """Apply rating events to stored item similarity weights, initialized from the training table."""
    similarity_store = Store(spark, store)
    if not similarity_store.labels():
        similarity_table.build_similarity(
            _read_ratings(spark, train), similarity_store, threshold
        )
    similarity_table.refresh_similarity(_read_events(spark, events), similarity_store)


def _train_factors(
    spark: SparkSession, train: str, model: str, threshold: int, settings: AlsSettings
) -> None:
    """Train an ALS model on a ratings table and save it."""
    models.train_factor_model(
        _read_ratings(spark, train), Store(spark, model), threshold, settings
    )


def _stream(
    spark: SparkSession, name: str, inbox: str, store: str, every: str | None
) -> None:
    """Run a streaming query that updates a report or table from new files in a folder."""
    read_stream, start_query = _STREAMS[name]
    start_query(
        read_stream(spark, inbox), Store(spark, store), every
    ).awaitTermination()


def _stream_model(
    spark: SparkSession,
    name: str,
    train: str,
    inbox: str,
    store: str,
    every: str | None,
) -> None:
    """Stream rating events from a folder and process them with a model fitted on the training table."""
    train_ratings = _read_ratings(spark, train)
    events = arriving_events(spark, inbox)
    output_store = Store(spark, store)
    if name == "item-predictions":
        model = Store(spark, filesystem.join(store, "model"))
        if not model.labels():
            models.save_item_model(ItemModel.fit(train_ratings), model)
        scoring.keep_item_predictions(
            events, model, output_store, every
        ).awaitTermination()
    elif name == "factor-predictions":
        scorer = scoring.RefreshingFactorScorer(train_ratings, output_store)
        scorer.start(events, every).awaitTermination()
        scorer.await_training()
    else:
        start_query = (
            scoring.keep_daily_error
            if name == "daily-error"
            else feed.keep_support_crossings
        )
        start_query(
            events, RatingMeans.of(train_ratings), output_store, every=every
        ).awaitTermination()


def _query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query on a data folder and write the result as a table."""
    write_table(QUERIES[name](spark, data_dir), output, name)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallyrec", description="Pay survey reports and rating prediction."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str, choices: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name" if handler is _query else None
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    counts_cmd = add_command(
        "respondent-counts", survey.report_respondent_counts, "source", "output"
    )
    partitioning_cmd = add_command(
        "compare-partitioning", survey.report_partitioning, "source", "output"
    )
    stats_cmd = add_command(
        "salary-stats", survey.report_salary_stats, "source", "output"
    )
    model_cf_cmd = add_command(
        "model-based-cf", prediction.predict_with_factors, "train", "test", "output"
    )
    item_cf_cmd = add_command(
        "item-based-cf", prediction.predict_with_item_weights, "train", "test", "output"
    )
    add_command("load-survey", _load_survey, "source", "output")
    load_cmd = add_command("load-ratings", _load_ratings, "source", "output")
    add_command("yearly-pay", _yearly_pay, "answers", "output")
    ranges_cmd = add_command("country-ranges", _country_ranges, "answers", "output")
    prune_cmd = add_command("prune-ratings", _prune_ratings, "train", "output")
    encode_cmd = add_command("encode-ratings", _encode_ratings, "train", "output")
    add_command("extend-dictionaries", _extend_dictionaries, "train", "store")
    add_command("resume-ratings", _resume_ratings, "source", "store")
    add_command("merge-events", _merge_events, "train", "events", "store")
    refresh_cmd = add_command(
        "refresh-similarity", _refresh_similarity, "train", "events", "store"
    )
    train_cmd = add_command("train-factors", _train_factors, "train", "model")
    score_cmd = add_command(
        "score-pairs", models.score_pairs, "model", "pairs", "output"
    )
    stream_cmd = add_command(
        "stream", _stream, "inbox", "store", choices=list(_STREAMS)
    )
    model_stream_cmd = add_command(
        "stream-model", _stream_model, "train", "inbox", "store", choices=_MODEL_STREAMS
    )
    query_cmd = add_command(
        "query", _query, "data_dir", "output", choices=list(QUERIES)
    )

    for subparser, default in ((partitioning_cmd, 2), (ranges_cmd, 8)):
        subparser.add_argument(
            "--ranges", type=int, default=default, help="number of country ranges"
        )
    stats_cmd.add_argument(
        "--legacy-int32", action="store_true", help="use saturating 32-bit arithmetic"
    )
    item_cf_cmd.add_argument(
        "--history",
        choices=["train", "test"],
        default="train",
        help="whose ratings to average",
    )
    load_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line instead of quarantining it",
    )
    score_cmd.add_argument(
        "--pairs-format", default="csv", help="csv, or any format that Spark reads"
    )
    query_cmd.epilog = "queries:\n" + "\n".join(
        f"  {name}: {_get_docstring_summary(query)}" for name, query in QUERIES.items()
    )
    for subparser in (
        counts_cmd,
        partitioning_cmd,
        stats_cmd,
        model_cf_cmd,
        item_cf_cmd,
    ):
        subparser.add_argument(
            "--multiline",
            action="store_true",
            help="quoted fields may hold line breaks",
        )
    for subparser in (model_cf_cmd, item_cf_cmd):
        subparser.add_argument(
            "--no-header",
            dest="header",
            action="store_false",
            help="the files have no header line",
        )
    commands_by_threshold = {
        FACTOR_SUPPORT_THRESHOLD: (model_cf_cmd, train_cmd, prune_cmd, encode_cmd),
        NEIGHBOUR_SUPPORT_THRESHOLD: (item_cf_cmd, refresh_cmd),
    }
    for default, commands in commands_by_threshold.items():
        for subparser in commands:
            subparser.add_argument(
                "--threshold",
                type=int,
                default=default,
                help="keep ids with more rows than this",
            )
    for subparser in (model_cf_cmd, train_cmd):
        for setting, default in vars(AlsSettings()).items():
            subparser.add_argument(
                f"--{setting}",
                type=type(default),
                default=default,
                help=f"default: {default}",
            )
    for subparser in (stream_cmd, model_stream_cmd):
        subparser.add_argument(
            "--every",
            help="batch interval, such as '1 minute'; without it, catch up and end",
        )
    return parser


def parse_command(argv: Sequence[str] | None) -> tuple[Callable, dict]:
    """Parse ``argv`` and return the subcommand's handler and its keyword arguments, excluding the session."""
    kwargs = vars(build_parser().parse_args(argv))
    if "rank" in kwargs:
        kwargs["settings"] = AlsSettings(
            **{name: kwargs.pop(name) for name in vars(AlsSettings())}
        )
    return kwargs.pop("run"), kwargs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, building a session with the recommended settings if ``spark`` is not given."""
    handler, kwargs = parse_command(argv)
    handler(spark or build_session(), **kwargs)

"""Command-line interface: one subcommand per job, with paths as arguments."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.util import MLWritable

from riskframe.credit import NUMERIC_COLUMNS, SEED, TARGET
from riskframe.ml.forest import ForestSettings
from riskframe.ml.learners import MAX_TRAINING_ROWS
from riskframe.ml.tuning import draw_candidates
from riskframe.plans import exploration, holdout, scorecard, stages
from riskframe.plans.collection import merge_feeds
from riskframe.plans.preparation import CreditPreparation
from riskframe.plans.stages import CreditStore
from riskframe.plans.study import run_study
from riskframe.session import build_session
from riskframe.sources import files, tables
from riskframe.sources.stored import VersionedOutput, write_reports
from riskframe.streaming import enrich, ingest, monitors
from riskframe.streaming.job import StreamJob

log = logging.getLogger(__name__)


def _folder(store: CreditStore, *parts: str) -> str:
    return files.join(store.folder, *parts)


def _save_model(store: CreditStore, name: str, model: MLWritable) -> None:
    with VersionedOutput(
        store.spark, _folder(store, "models", name)
    ).publish() as model_dir:
        model.save(model_dir)


def _model_path(store: CreditStore, name: str) -> str:
    return (
        VersionedOutput(store.spark, _folder(store, "models", name))
        .require()
        .newest_folder
    )


def _load(store: CreditStore, args: Namespace) -> None:
    """Make a labelled table in any Spark format the raw table."""
    store.raw.overwrite(
        tables.read_labelled(store.spark, args.source, args.label, args.format)
    )


def _collect(store: CreditStore, args: Namespace) -> None:
    """Collect the feeds of statements and grades into the raw table."""
    log.info(
        "collection %s",
        "ran" if stages.run_collection(store, args.data) else "is up to date",
    )


def _process(store: CreditStore, args: Namespace) -> None:
    """Clean, fill and enrich the raw table."""
    did_run = stages.run_processing(
        store, CreditPreparation(not args.table_wide_behaviour)
    )
    log.info("processing %s", "ran" if did_run else "is up to date")


def _run(store: CreditStore, args: Namespace) -> None:
    """Collect and process, skipping stages that are up to date."""
    log.info(
        "stages that ran: %s", ", ".join(stages.run_stages(store, args.data)) or "none"
    )


def _merge(store: CreditStore, args: Namespace) -> None:
    """Upsert the feeds of statements and grades into the raw table."""
    feed, labels = (
        table.read(store.spark, args.data) for table in (tables.FEED, tables.LABELS)
    )
    merge_feeds(store.raw, feed, labels)


def _explore(store: CreditStore, args: Namespace) -> None:
    """Write the dashboard tables of the processed table."""
    sections = exploration.build_eda_report(store.processed.read(), args.sections)
    write_reports(sections, _folder(store, "reports", "exploration"))


def _study(store: CreditStore, args: Namespace) -> None:
    """Profile the raw table and rank the core features by importance."""
    reports = run_study(store.raw.read(), args.max_training_rows)
    write_reports(reports, _folder(store, "reports", "study"))


def _holdout(store: CreditStore, args: Namespace) -> None:
    """Train a forest on the processed table and report its accuracy on a held-out fifth."""
    processed_df = store.processed.read()
    settings = ForestSettings(n_trees=args.trees)
    result = holdout.evaluate_holdout(
        processed_df, settings, args.fraction, args.max_training_rows
    )
    _save_model(store, "holdout", result.model)
    write_reports({"outcomes": result.outcomes}, _folder(store, "reports", "holdout"))
    log.info("holdout accuracy: %.4f", result.accuracy)


def _compare(store: CreditStore, args: Namespace) -> None:
    """Test four kinds of classifier on a held-out fifth, and save the most accurate."""
    comparison = holdout.compare_classifiers(
        store.processed.read(), args.max_training_rows
    )
    _save_model(store, "best_classifier", comparison.best.model)
    write_reports(
        {"outcomes": comparison.outcomes}, _folder(store, "reports", "comparison")
    )
    for name, result in comparison.results.items():
        log.info("%s accuracy: %.4f", name, result.accuracy)


def _build_scorecard(args: Namespace, **settings: int) -> scorecard.Scorecard:
    return scorecard.Scorecard(
        label=args.label,
        risky_class=args.risky_class,
        oversample=not args.no_oversampling,
        max_training_rows=args.max_training_rows,
        **settings,
    )


def _tune(store: CreditStore, args: Namespace) -> None:
    """Tune, evaluate, explain and save the scorecard."""
    candidates = draw_candidates(scorecard.SEARCH_GRID, args.candidates, SEED)
    builder = _build_scorecard(args, max_trial_rows=args.max_trial_rows)
    result = builder.build(store.raw.read(), candidates)
    _save_model(store, "scorecard", result.model)
    reports = {**result.reports, "scores": result.scores}
    write_reports(reports, _folder(store, "reports", "scorecard"))


def _train(store: CreditStore, args: Namespace) -> None:
    """Fit the fill values or the untuned scorecard on the whole raw table, and save that."""
    fit = (
        _build_scorecard(args).train
        if args.model == "scorecard"
        else CreditPreparation().fit
    )
    _save_model(store, args.model, fit(store.raw.read()))


def _score(store: CreditStore, args: Namespace) -> None:
    """Score the feed of statements with the saved scorecard."""
    model = PipelineModel.load(_model_path(store, "scorecard"))
    scores = scorecard.score_deliveries(
        model, tables.read_deliveries(store.spark, args.data)
    )
    write_reports({"scores": scores}, store.folder)


def _build_stream_job(name: str, store: CreditStore, data_dir: str) -> StreamJob:
    spark = store.spark
    job_dir = _folder(store, "streams", name)
    if name == "csv":
        return ingest.ingest_csv_lines(
            tables.CSV_LINES.stream(spark, data_dir), job_dir
        )
    if name == "confusion":
        predictions = tables.PREDICTIONS.stream(spark, data_dir)
        return monitors.track_confusion_counts(predictions, store.raw.read(), job_dir)
    feed = tables.FEED.stream(spark, data_dir)
    job_factories = {
        "records": lambda: ingest.upsert_records(feed, store.raw.read(), job_dir),
        "labels": lambda: ingest.attach_labels(
            feed, tables.LABELS.stream(spark, data_dir), job_dir
        ),
        "prepare": lambda: enrich.prepare_feed(
            feed, _model_path(store, "preparation"), job_dir
        ),
        "score": lambda: enrich.score_feed(
            feed, _model_path(store, "scorecard"), job_dir
        ),
        "customers": lambda: monitors.track_customer_fill_values(feed, job_dir),
        "missing": lambda: monitors.track_daily_missing_rates(
            feed, monitors.MONITORED_COLUMNS, job_dir
        ),
        "statistics": lambda: monitors.track_scaler_statistics(
            feed, NUMERIC_COLUMNS, job_dir
        ),
    }
    return job_factories[name]()


_STREAM_JOB_NAMES = (
    "csv confusion records labels prepare score customers missing statistics".split()
)


def _stream(store: CreditStore, args: Namespace) -> None:
    """Run a streaming job over what has arrived, or keep it running."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    _build_stream_job(args.name, store, args.data).start(**trigger).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="riskframe", description="Credit data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, reads_feeds: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--store", required=True, help="folder of tables, models and reports"
        )
        if reads_feeds:
            subparser.add_argument(
                "--data", required=True, help="folder of the input feeds"
            )
        return subparser

    def add_training_command(name: str, job: Callable) -> ArgumentParser:
        subparser = add_command(name, job)
        help_text = "size of the stratified draw that a classifier learns from"
        subparser.add_argument(
            "--max-training-rows", type=int, default=MAX_TRAINING_ROWS, help=help_text
        )
        return subparser

    def add_scorecard_command(name: str, job: Callable) -> ArgumentParser:
        subparser = add_training_command(name, job)
        subparser.add_argument(
            "--label", default=TARGET, help="the column that holds the grade"
        )
        subparser.add_argument(
            "--risky-class", help="the grade to predict; by default the second"
        )
        subparser.add_argument(
            "--no-oversampling", action="store_true", help="add no synthetic rows"
        )
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument("source", help="path of the labelled table")
    load_parser.add_argument("--format", default="parquet")
    load_parser.add_argument(
        "--label", default=TARGET, help="the column that holds the grade"
    )
    add_command("collect", _collect, reads_feeds=True)
    add_command("process", _process).add_argument(
        "--table-wide-behaviour",
        action="store_true",
        help="fill payment behaviour from the whole table, not from the customer",
    )
    add_command("run", _run, reads_feeds=True)
    add_command("merge", _merge, reads_feeds=True)
    add_command("explore", _explore).add_argument(
        "--sections", nargs="+", choices=exploration.SECTIONS
    )
    add_training_command("study", _study)
    holdout_parser = add_training_command("holdout", _holdout)
    holdout_parser.add_argument(
        "--trees", type=int, default=holdout.HOLDOUT_FOREST.n_trees
    )
    holdout_parser.add_argument(
        "--fraction", type=float, default=1.0, help="share of each class to use"
    )
    add_training_command("compare", _compare)
    tune_parser = add_scorecard_command("tune", _tune)
    tune_parser.add_argument("--candidates", type=int, default=scorecard.N_CANDIDATES)
    tune_parser.add_argument(
        "--max-trial-rows", type=int, default=scorecard.MAX_TRIAL_ROWS
    )
    add_scorecard_command("train", _train).add_argument(
        "model", choices=["preparation", "scorecard"]
    )
    add_command("score", _score, reads_feeds=True)
    stream_parser = add_command("stream", _stream, reads_feeds=True)
    stream_parser.add_argument("name", choices=_STREAM_JOB_NAMES)
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    args.job(CreditStore(build_session(), args.store), args)

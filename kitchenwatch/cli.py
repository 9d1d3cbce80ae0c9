"""Command-line interface with one subcommand per job. Paths may be any URI Spark can access."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kitchenwatch.jobs import features, ingest, refresh, report, serving, training
from kitchenwatch.jobs.updates import HistoryTable, RecordTable
from kitchenwatch.models import learners
from kitchenwatch.models.dataset import Dataset
from kitchenwatch.models.studies import CANDIDATES
from kitchenwatch.plans.names import answer_requests, distinct_requests
from kitchenwatch.plans.variants import DEPLOYED, EXPLORATION
from kitchenwatch.queries.catalog import QUERIES
from kitchenwatch.runtime import releases_stages
from kitchenwatch.session import create_local_session, create_session
from kitchenwatch.sources import files
from kitchenwatch.sources.download import Downloader, HttpService
from kitchenwatch.sources.tables import overwrite, read_input
from kitchenwatch.streaming.answers import RequestAnswers
from kitchenwatch.streaming.base import read_stream
from kitchenwatch.streaming.records import FeedRecordsJob, RecordVersionsJob
from kitchenwatch.streaming.summaries import (
    EstablishmentStatesJob,
    MonthlyOutcomesJob,
    NameProfilesJob,
)

LEARNERS = {**CANDIDATES, "quick_boosted": learners.quick_boosted}
VARIANTS = {"deployed": DEPLOYED, "exploration": EXPLORATION}
STREAMS = {
    "feed_records": FeedRecordsJob,
    "record_versions": RecordVersionsJob,
    "establishment_states": EstablishmentStatesJob,
    "monthly_outcomes": MonthlyOutcomesJob,
    "name_profiles": NameProfilesJob,
}
_ARGUMENT_CHOICES = {
    "learner": LEARNERS,
    "variant": VARIANTS,
    "job": STREAMS,
    "query": QUERIES,
}


def _download(spark: SparkSession, url: str, pull_id: int, pages: str) -> None:
    """Download all pages from the record service, or resume an interrupted pull."""
    Downloader(spark, HttpService(url), pages).pull(pull_id)


def _refresh(
    spark: SparkSession, pages: str, output: str, learner: str = "deep_boosted"
) -> None:
    """Rebuild the features, encoders, model and predictions from downloaded pages."""
    refresh.refresh(spark, pages, output, LEARNERS[learner])


def _process_feed(spark: SparkSession, pages: str, output: str) -> None:
    """Build the feature CSV from downloaded pages."""
    features.process_feed(spark, pages, output)


def _validate(spark: SparkSession, records: str, output: str) -> None:
    """Separate valid records from invalid ones."""
    ingest.validate(read_input(spark, records, "inspections"), output)


def _features(
    spark: SparkSession, records: str, output: str, variant: str = "deployed"
) -> None:
    """Build a feature table from raw records."""
    features.write_features(
        read_input(spark, records, "inspections"), output, VARIANTS[variant]
    )


def _train(
    spark: SparkSession, table: str, output: str, learner: str = "deep_boosted"
) -> None:
    """Fit, evaluate and save a model and its encoders from a deployed feature table."""
    training.train_and_evaluate(spark, table, output, LEARNERS[learner])


def _publish(spark: SparkSession, deployment: str) -> None:
    """Predict the next outcome for every name and store the predictions in the deployment."""
    serving.publish_answers(spark, deployment)


def _answer(spark: SparkSession, deployment: str, requests: str, output: str) -> None:
    """Answer name lookup requests from a deployment's published predictions."""
    unique_requests = distinct_requests(read_input(spark, requests, "name_requests"))
    responses = answer_requests(
        unique_requests, serving.published_answers(spark, deployment)
    )
    overwrite(responses, files.join(output, "answered_requests"))


def _predict(spark: SparkSession, deployment: str, name: str) -> None:
    """Print the prediction for a single name as JSON."""
    print(json.dumps(serving.look_up(spark, deployment, name).asDict(), indent=2))


def _compare(spark: SparkSession, records: str, output: str) -> None:
    """Fit five classifiers on the exploration features and report their metrics."""
    table = features.write_features(
        read_input(spark, records, "inspections"), output, EXPLORATION
    )
    training.compare_models(Dataset.of(table, EXPLORATION).balanced(), output)


def _report(spark: SparkSession, records: str, boroughs: str, output: str) -> None:
    """Write the data tables for the outcome charts."""
    raw = read_input(spark, records, "inspections")
    report.write_outcome_report(raw, read_input(spark, boroughs, "boroughs"), output)


def _load(spark: SparkSession, records: str, store: str) -> None:
    """Initialize the record table and its history table from a full snapshot."""
    raw = read_input(spark, records, "inspections")
    RecordTable(spark, files.join(store, "records")).load(raw)
    HistoryTable(spark, files.join(store, "history")).rebuild(raw)


def _merge(spark: SparkSession, updates: str, store: str) -> None:
    """Merge a batch of updates into the record table and its history table."""
    batch = read_input(spark, updates, "inspection_updates")
    records = RecordTable(spark, files.join(store, "records"))
    records.merge(batch)
    history = HistoryTable(spark, files.join(store, "history"))
    history.catch_up(records.read(only=batch), batch)


def _stream(spark: SparkSession, job: str, landing: str, output: str) -> None:
    """Update a streaming job's table from new files in the landing directory."""
    STREAMS[job](spark, output).catch_up(
        read_stream(spark, landing, STREAMS[job].input_table)
    )


def _stream_answers(
    spark: SparkSession, deployment: str, landing: str, output: str
) -> None:
    """Answer the requests that have arrived since the last run."""
    RequestAnswers(spark, output, deployment).catch_up(
        read_stream(spark, landing, "name_requests")
    )


def _unused_parts(spark: SparkSession, table: str) -> None:
    """Print a keyed table's unreferenced data directories, one per line."""
    for path in KeyedTable(spark, table, keys=()).unused_parts():
        print(path)


def _query(spark: SparkSession, query: str, data_dir: str, output: str) -> None:
    """Run a predefined query on a directory of tables and write the result to <output>/<query>."""
    overwrite(QUERIES[query](spark, data_dir), files.join(output, query))


COMMANDS = {
    "download": _download,
    "refresh": _refresh,
    "process-feed": _process_feed,
    "validate": _validate,
    "features": _features,
    "train": _train,
    "publish": _publish,
    "answer": _answer,
    "predict": _predict,
    "compare": _compare,
    "report": _report,
    "load": _load,
    "merge": _merge,
    "stream": _stream,
    "stream-answers": _stream_answers,
    "unused-parts": _unused_parts,
    "query": _query,
}


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="kitchenwatch", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for param in list(inspect.signature(handler).parameters.values())[1:]:
            kwargs = {
                "type": param.annotation,
                "choices": _ARGUMENT_CHOICES.get(param.name),
            }
            if param.default is param.empty:
                subparser.add_argument(param.name, **kwargs)
            else:
                subparser.add_argument(
                    f"--{param.name}", default=param.default, **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kitchenwatch").setLevel(logging.INFO)
    command = COMMANDS[args.pop("command")]
    cores = args.pop("cores")
    releases_stages(command)(
        create_local_session(cores) if cores else create_session(), **args
    )

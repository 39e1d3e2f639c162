"""Send card transactions to a topic, score them as they arrive, and train the models for that."""

import argparse
import inspect
import logging
import os
import signal
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from cardsieve.folders import Folder
from cardsieve.functions.decisions import ALERT_THRESHOLD
from cardsieve.models.registry import ModelFolder
from cardsieve.models.scoring import MeanEnsemble
from cardsieve.models.selection import compare_and_deploy
from cardsieve.operators.neighbours import approximate_neighbours, nearest_neighbours
from cardsieve.plans.catalog import JOBS
from cardsieve.session import build_session
from cardsieve.sources.exports import read_lines
from cardsieve.sources.stores import Connector, DecisionStores
from cardsieve.sources.tables import write_table
from cardsieve.sources.topics import BATCH_SIZE, FolderTopic, KafkaTopic, Topic
from cardsieve.streaming import monitors, sender
from cardsieve.streaming.queries import TRIGGER_SECONDS, await_all, start_stream
from cardsieve.streaming.redrive import get_redrive_stores, start_redrive
from cardsieve.streaming.retraining import DriftMonitor
from cardsieve.streaming.scorer import start_hot_reload_scorer, start_scorer

_NEIGHBOUR_SEARCHES = {
    "exact": nearest_neighbours,
    "approximate": approximate_neighbours,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(args.master), args)


def send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the records of CSV exports as JSON messages. Ctrl-C stops after the current slice."""
    lines = read_lines(Folder(spark, args.csv))
    quarantine = Folder(spark, args.quarantine)
    config = sender.Replay(
        args.rate, args.limit, args.skip, args.slice_seconds, args.min_slices
    )
    with _interrupt_as_event() as stop_event:
        sender.send_exports(
            lines, _build_topic(spark, args), quarantine, config, stop_event
        )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a topic's messages into the alert, clean and dead-letter stores."""
    models = ModelFolder(Folder(spark, args.models))
    checkpoint = Folder(spark, args.checkpoint)
    deployed = models.deployed()
    stores = DecisionStores(
        Folder(spark, args.stores), mirrors=_build_mirror_connectors(args)
    )
    messages = _subscribe(spark, args, checkpoint)
    interval = _get_trigger_interval(args)
    if args.follow_promotions:
        if args.ensemble or args.once_per_id:
            raise SystemExit(
                "--follow-promotions excludes --ensemble and --once-per-id"
            )
        query = start_hot_reload_scorer(
            messages, models, stores, checkpoint, interval, args.threshold
        )
    else:
        model = MeanEnsemble(deployed) if args.ensemble else deployed[0]
        options = args.threshold, args.once_per_id, args.state_partitions
        query = start_scorer(messages, model, stores, checkpoint, interval, *options)
    query.awaitTermination()


def redrive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retry a scorer's new dead letters: score those that can be repaired, and park the rest."""
    model = ModelFolder(Folder(spark, args.models)).deployed()[0]
    out_dir = Folder(spark, args.out)
    dead_letters = DecisionStores(Folder(spark, args.stores)).tables["dead_letter"]
    query = start_redrive(
        dead_letters,
        model,
        get_redrive_stores(out_dir),
        out_dir / "checkpoint",
        threshold=args.threshold,
    )
    query.awaitTermination()


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare five classifiers on CSV exports, and deploy the two that the scorer uses."""
    lines = read_lines(Folder(spark, args.csv))
    models = ModelFolder(Folder(spark, args.models))
    compare_and_deploy(lines, models, _NEIGHBOUR_SEARCHES[args.neighbours]).show(
        truncate=False
    )


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables of a topic's throughput and errors, and of the deployed model's performance."""
    model = ModelFolder(Folder(spark, args.models)).deployed()[0]
    out_dir = Folder(spark, args.out)
    aggregations = {
        "throughput": monitors.throughput_per_minute,
        "performance": lambda messages: monitors.compute_sliding_window_metrics(
            messages, model
        ),
    }
    tables = [
        monitors.MetricsTable(
            aggregate(_subscribe(spark, args, out_dir / name)), out_dir / name
        )
        for name, aggregate in aggregations.items()
    ]
    await_all(
        [
            table.start(_get_trigger_interval(args), args.state_partitions)
            for table in tables
        ]
    )


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a topic for drift, train a new forest when it appears, and promote it if it wins."""
    history = spark.read.parquet(args.history).filter("is_fraud IN (0, 1)")
    out_dir = Folder(spark, args.out)
    drift_monitor = DriftMonitor(
        history, ModelFolder(Folder(spark, args.models)), out_dir
    )
    messages = _subscribe(spark, args, out_dir / "checkpoint")
    start_stream(
        messages, drift_monitor, out_dir / "checkpoint", _get_trigger_interval(args)
    ).awaitTermination()


def promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a saved version of a model the current one, for instance to roll back."""
    ModelFolder(Folder(spark, args.models)).promote(args.name, args.version)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs over a data folder."""
    job = JOBS[args.job]
    if args.out and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{args.job} writes no tables of its own; use --result")
    result = job(spark, args.data, **({"out_dir": args.out} if args.out else {}))
    if args.result:
        write_table(result, Folder(spark, args.result))
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, add_options in (
        (send, _send_options),
        (score, _score_options),
        (redrive, _redrive_options),
        (train, _train_options),
        (monitor, _monitor_options),
        (retrain, _retrain_options),
        (promote, _promote_options),
        (run, _run_options),
    ):
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        add_options(subparser)
    return parser


def _send_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--csv", required=True, help="a CSV file, or a folder of them")
    add("--quarantine", required=True, help="folder for rejected lines")
    add(
        "--rate",
        type=float,
        default=sender.EVENTS_PER_SECOND,
        help="events a second; 0: unpaced",
    )
    add("--limit", type=int, default=0, help="send only this many records; 0: all")
    add(
        "--skip",
        type=int,
        default=0,
        help="continue after so many records, sent before",
    )
    add(
        "--min-slices",
        type=int,
        default=1,
        help="points at which even an unpaced run can stop",
    )
    add(
        "--slice-seconds",
        type=float,
        default=sender.SLICE_SECONDS,
        help="beat of a paced run",
    )
    _add_topic_options(parser)


def _score_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--models", required=True, help="model folder")
    add("--stores", required=True, help="folder of the stores")
    add("--checkpoint", required=True, help="folder in which a restart finds its place")
    add(
        "--threshold",
        type=float,
        default=ALERT_THRESHOLD,
        help="alert from this probability on",
    )
    add(
        "--ensemble",
        action="store_true",
        help="average the forest and the boosted model",
    )
    add(
        "--once-per-id",
        action="store_true",
        help="store only each transaction id's first event",
    )
    add(
        "--follow-promotions",
        action="store_true",
        help="switch to newly promoted versions",
    )
    _add_subscriber_options(parser)
    add = parser.add_argument_group(
        "MongoDB, at the address in $MONGO_URI"
    ).add_argument
    add("--mongo-database", help="also write the decisions to this database")
    add("--alerts-collection", default="alerts", help="collection for alerts")
    add(
        "--clean-collection", default="clean", help="collection for all other decisions"
    )


def _redrive_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--models", required=True, help="model folder")
    add("--stores", required=True, help="folder of the scorer's stores")
    add(
        "--out",
        required=True,
        help="folder of the recovered decisions and the parked messages",
    )
    add(
        "--threshold",
        type=float,
        default=ALERT_THRESHOLD,
        help="alert from this probability on",
    )


def _train_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--csv", required=True, help="a CSV file, or a folder of them")
    add("--models", required=True, help="model folder")
    add(
        "--neighbours",
        choices=_NEIGHBOUR_SEARCHES,
        default="exact",
        help="the search behind oversampling",
    )


def _monitor_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--models", required=True, help="model folder")
    parser.add_argument(
        "--out", required=True, help="folder of the tables and their checkpoints"
    )
    _add_subscriber_options(parser)


def _retrain_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--history", required=True, help="Parquet table of past transactions"
    )
    _monitor_options(parser)


def _promote_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", help="the model, such as forest")
    parser.add_argument("version", type=int)
    parser.add_argument("--models", required=True, help="model folder")


def _run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="data folder")
    parser.add_argument(
        "--out", help="folder for the tables and models that the job writes"
    )
    parser.add_argument(
        "--result", help="write the job's result here instead of showing it"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )


def _add_subscriber_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("micro-batches").add_argument
    add(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="most messages per batch; 0: no limit",
    )
    add(
        "--interval",
        type=float,
        default=TRIGGER_SECONDS,
        help="seconds between batches",
    )
    add(
        "--start",
        choices=("latest", "earliest"),
        default="latest",
        help="for a new checkpoint",
    )
    add(
        "--state-partitions",
        type=int,
        help="parts of a new checkpoint's state, fixed for good",
    )
    add("--drain", action="store_true", help="work off what the topic holds, then end")
    _add_topic_options(parser)


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("topic").add_argument
    add("--bootstrap-servers", default="localhost:9092", help="Kafka brokers")
    add("--topic", default="transactions", help="Kafka topic")
    add("--topic-folder", help="use this folder instead of Kafka")
    add(
        "--file-rows",
        type=int,
        default=BATCH_SIZE,
        help="most messages per file of that folder",
    )


@contextmanager
def _interrupt_as_event() -> Iterator[Event]:
    """Temporarily handle SIGINT by setting the yielded event instead of cancelling the job."""
    interrupted = Event()
    previous_handler = signal.signal(signal.SIGINT, lambda *_: interrupted.set())
    try:
        yield interrupted
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def _build_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.topic_folder:
        return FolderTopic(Folder(spark, args.topic_folder), args.file_rows)
    return KafkaTopic(spark, args.bootstrap_servers, args.topic)


def _subscribe(
    spark: SparkSession, args: argparse.Namespace, checkpoint: Folder
) -> DataFrame:
    return _build_topic(spark, args).subscribe(checkpoint, args.batch_size, args.start)


def _get_trigger_interval(args: argparse.Namespace) -> float | None:
    return None if args.drain else args.interval


def _build_mirror_connectors(args: argparse.Namespace) -> dict[str, Connector]:
    if not args.mongo_database:
        return {}
    # The URI contains a password, which a CLI argument would expose to every user on the host.
    if not (uri := os.environ.get("MONGO_URI")):
        raise SystemExit("--mongo-database needs the environment variable MONGO_URI")
    return {
        "alerts": Connector.mongodb(uri, args.mongo_database, args.alerts_collection),
        "clean": Connector.mongodb(uri, args.mongo_database, args.clean_collection),
    }

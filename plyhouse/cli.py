"""The command line: the routine jobs on one home folder, which may be on any file system that Spark reaches.

The home folder holds ``landing`` (dumps), ``store`` (games), ``model`` (the current model) and ``runs`` (its log).
"""

from __future__ import annotations

import argparse
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plyhouse.errors import DumpError, PlyhouseError
from plyhouse.ml import evaluation, runlog, scoring, workflows
from plyhouse.ml.model import OutcomeModel
from plyhouse.ml.persistence import ModelFolder
from plyhouse.ml.training import Settings
from plyhouse.operators import ingest, inventory, maintenance, questions, sampling, sql
from plyhouse.runtime import literal_table
from plyhouse.sources.landing import MONTHLY_PREFIX, LandingFolder
from plyhouse.sources.store import GameStore, utc_now
from plyhouse.streaming.ingest import DumpWatcher


class Commands:
    """One method per command. What a method returns is shown or written."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.store = GameStore(
            spark, f"{options.home}/store", database=options.database
        )
        self.landing = LandingFolder(spark, f"{options.home}/landing", options.prefix)
        self.run_log = runlog.RunLog(spark, f"{options.home}/runs")
        self.models = ModelFolder(spark, f"{options.home}/model")

    @cached_property
    def _model(self) -> OutcomeModel:
        return self.models.load(OutcomeModel)

    def files(self) -> DataFrame:
        """List the dumps and unfinished downloads in the landing folder."""
        return inventory.list_dumps(self.landing.files(), self.landing.prefix).orderBy(
            "file_name"
        )

    def example(self) -> None:
        """Draw games from the newest dump into the example dump."""
        as_of = self.options.as_of or f"{utc_now():%Y-%m}"
        sampling.write_example_dump(
            self.landing, as_of, self.options.games, self.options.seed
        )

    def ingest(self) -> None:
        """Load a month, the example dump, or all months that the store lacks."""
        if self.options.all:
            outcomes = ingest.backfill(self.store, self.landing)
            if damaged := [
                name
                for name, outcome in outcomes.items()
                if outcome is ingest.Outcome.UNREADABLE
            ]:
                raise DumpError(
                    f"All other dumps were loaded, but these are unreadable: {', '.join(damaged)}."
                )
            return
        outcome = ingest.ingest(
            self.store, self.landing, self.options.month, self.options.example
        )
        if outcome is not ingest.Outcome.INGESTED:
            raise DumpError(f"No games were loaded: {outcome}.")

    def reload(self) -> None:
        """Replace registered datasets with what their dumps now hold."""
        ingest.reload_datasets(self.store, self.landing, self.options.datasets or None)

    def watch(self) -> None:
        """Load dumps as they arrive in the landing folder."""
        DumpWatcher(self.store, self.landing, f"{self.options.home}/watch").watch(
            self.options.every
        )

    def delete(self) -> None:
        """Delete a month, the example dataset, or all datasets from the store."""
        if not self.options.all:
            ingest.delete_dataset(
                self.store,
                self.options.month,
                self.options.example,
                self.landing.prefix,
            )
        elif self.options.yes:
            self.store.delete_all()
        else:
            raise PlyhouseError("Add --yes to delete all datasets.")

    def purge(self) -> DataFrame:
        """Count, and with --yes delete, the games that meet a condition; by default those that cannot be real."""
        if self.options.yes:
            counts = maintenance.delete_games(self.store, self.options.where)
        else:
            counts = maintenance.count_games(self.store, self.options.where)
        rows = (
            (number, games, self.options.yes)
            for number, games in sorted(counts.items())
        )
        return literal_table(
            self.spark, rows, "dataset_id bigint, games bigint, deleted boolean"
        )

    def respell(self) -> DataFrame:
        """List the openings that are another spelling of a commoner name, and with --yes give their games that name."""
        if self.options.yes:
            return maintenance.normalize_opening_names(self.store)
        return maintenance.opening_spellings(self.store.games()).filter(
            maintenance.IS_SPELLING_VARIANT
        )

    def repair(self) -> DataFrame:
        """Reload the datasets that fail the audit, and with --accept-losses settle those that have no sound dump."""
        return maintenance.repair(
            self.store, self.landing, self.options.accept_losses
        ).orderBy("dataset_id")

    def tables(self) -> DataFrame:
        """Create or recover the store's tables in the catalog, and list their names."""
        self.store.create()
        return literal_table(
            self.spark, zip(self.store.table_names.values()), "name string"
        )

    def datasets(self) -> DataFrame:
        """List the datasets of the store."""
        return inventory.list_datasets(self.store.datasets())

    def audit(self) -> DataFrame:
        """Check each dataset's recorded count against its stored games."""
        return inventory.audit_counts(**self.store.tables()).orderBy("dataset_id")

    def obsolete(self) -> DataFrame:
        """List the folders that keep the files of deleted and replaced datasets."""
        return literal_table(
            self.spark, zip(self.store.obsolete_folders()), "path string"
        )

    def report(self) -> DataFrame:
        """Run a report by name."""
        reports = sql.ReportFolder(self.options.folder)
        return reports.run(
            self.store.tables(), self.options.name, self.options.parameters
        )

    def sql(self) -> DataFrame:
        """Run a SQL statement over the tables games and datasets."""
        return sql.run_sql(
            self.store.tables(), self.options.statement, self.options.parameters
        )

    def ask(self) -> DataFrame:
        """Answer a question in plain language, showing the SQL that it became."""
        answer = questions.ask(self.store.tables(), self.options.question)
        print(answer.sql)
        return answer.rows

    def train(self) -> None:
        """Train the outcome model on all stored games, log the run and replace the current model."""
        chosen = {
            name: getattr(self.options, name)
            for name in ("epochs", "batch_size", "learning_rate", "balanced")
        }
        workflows.train_on_store(
            self.store, self.models, self.run_log, Settings(**chosen)
        )

    def runs(self) -> DataFrame:
        """Compare the logged training runs."""
        return runlog.leaderboard(self.run_log.runs(), self.run_log.metrics()).orderBy(
            "place"
        )

    def evaluate(self) -> DataFrame:
        """Measure the current model on the stored games."""
        return evaluation.quality_by_speed(self.store.games(), self._model).orderBy(
            "speed"
        )

    def predict(self) -> DataFrame:
        """Predict the outcome of one game."""
        options = self.options
        request = (
            1,
            options.white_elo,
            options.black_elo,
            options.eco,
            options.time_control,
        )
        schema = "request_id bigint, white_elo int, black_elo int, eco string, time_control string"
        return scoring.score_requests(
            literal_table(self.spark, [request], schema), self._model, keep=[]
        )

    def score(self) -> DataFrame:
        """Predict the outcome of every request in a Parquet table."""
        return scoring.score_requests(
            self.spark.read.parquet(self.options.requests), self._model
        )

    def job(self) -> DataFrame:
        """Run one of the jobs of plyhouse.plans on an archive of Parquet tables."""
        return self.options.job(self.spark, self.options.archive or self.options.home)


def _find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"plyhouse.plans.{name.replace('.', ':')}")
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"plyhouse.plans has no job {name}") from error


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands, whose help texts are the docstrings of ``Commands``."""
    parser = argparse.ArgumentParser(prog="plyhouse", description=__doc__)
    parser.add_argument(
        "--home",
        required=True,
        help="the folder with the dumps, the store and the model",
    )
    parser.add_argument(
        "--prefix",
        default=MONTHLY_PREFIX,
        help="what precedes YYYY-MM in a monthly dump's name",
    )
    parser.add_argument(
        "--database",
        help="the catalog's database for the store; by default named after its folder",
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    parser.add_argument(
        "--show", type=int, default=100, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(run=method)
        return subparser

    def choose_datasets(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        choice = subparser.add_mutually_exclusive_group(required=True)
        choice.add_argument("--month", metavar="YYYY-MM")
        choice.add_argument("--example", action="store_true")
        choice.add_argument("--all", action="store_true")
        return subparser

    command(Commands.files)
    example = command(Commands.example)
    example.add_argument("--games", type=int, default=1000)
    example.add_argument("--seed", type=int, default=sampling.DEFAULT_SEED)
    example.add_argument(
        "--as-of", metavar="YYYY-MM", help="ignore dumps of later months"
    )
    choose_datasets(command(Commands.ingest))
    command(Commands.reload).add_argument(
        "datasets", nargs="*", help="dataset names; by default all"
    )
    command(Commands.watch).add_argument(
        "--every", help="keep running and look this often, such as '5 minutes'"
    )
    choose_datasets(command(Commands.delete)).add_argument(
        "--yes", action="store_true", help="confirm --all"
    )
    purge = command(Commands.purge)
    purge.add_argument(
        "--where",
        default=maintenance.IS_INVALID_GAME,
        help="a SQL condition on the columns of games",
    )
    for subparser in (purge, command(Commands.respell)):
        subparser.add_argument("--yes", action="store_true", help="change the store")
    command(Commands.repair).add_argument("--accept-losses", action="store_true")
    for method in (
        Commands.tables,
        Commands.datasets,
        Commands.audit,
        Commands.obsolete,
    ):
        command(method)

    report = command(Commands.report)
    statement = command(Commands.sql)
    report.add_argument(
        "name", help=f"built in: {', '.join(sql.ReportFolder().names())}"
    )
    report.add_argument("--folder", help="a local folder of .sql files to use instead")
    statement.add_argument("statement")
    for subparser in (report, statement):
        subparser.add_argument(
            "--parameters",
            type=json.loads,
            help="a JSON object of values for :name markers",
        )
    command(Commands.ask).add_argument("question")

    train = command(Commands.train)
    train.add_argument("--epochs", type=int, default=Settings.epochs)
    train.add_argument("--batch-size", type=int, default=Settings.batch_size)
    train.add_argument("--learning-rate", type=float, default=Settings.learning_rate)
    train.add_argument(
        "--balanced", action="store_true", help="weigh the three results equally"
    )
    command(Commands.runs)
    command(Commands.evaluate)
    predict = command(Commands.predict)
    predict.add_argument("white_elo", type=int)
    predict.add_argument("black_elo", type=int)
    predict.add_argument("eco", help="an opening code such as C60")
    predict.add_argument(
        "time_control", help="base seconds and increment, such as 300+3"
    )
    command(Commands.score).add_argument(
        "requests", help="with request_id, white_elo, black_elo, eco, time_control"
    )

    job = command(Commands.job)
    job.add_argument(
        "job", type=_find_job, help="module and function, such as moves.opening_tree"
    )
    job.add_argument(
        "--archive", help="the folder of tables; by default the home folder"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("plyhouse").setLevel(logging.INFO)
    # Recording the Python line of every column expression makes building one several times slower.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    spark = builder.appName("plyhouse").getOrCreate()
    try:
        result = options.run(Commands(spark, options))
    except PlyhouseError as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)
    return 0

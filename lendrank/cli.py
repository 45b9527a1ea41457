"""The command line: one subcommand per job, each taking an input and an output folder."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from lendrank import schemas
from lendrank.errors import LendrankError, SettingsError
from lendrank.operators.search import filter_leads, search_leads
from lendrank.plans import console, ingest, runs, stages, training, trials
from lendrank.plans.workspace import Workspace
from lendrank.queries.catalog import get_all_queries
from lendrank.session import build_session
from lendrank.settings import DEFAULTS, Settings, TableSource, settings_from_json
from lendrank.sources.tables import FORMATS, write_table
from lendrank.streaming import jobs, runner

_BATCH_JOBS = (
    stages.parse_ledger,
    stages.build_feature_tables,
    stages.estimate_income,
    stages.score_intent,
    training.train_income_model,
    training.train_intent_model,
    stages.rank_leads,
    stages.explain_leads,
    console.publish_console,
    training.tune_intent_model,
    training.train_narration_classifier,
    trials.compare_models,
)
_INGEST_JOBS = (
    ingest.load_deliveries,
    ingest.merge_ledger,
    ingest.merge_customers,
    ingest.refresh_affordability,
    ingest.rank_after_deliveries,
)
_SEARCH_CRITERIA = {
    "product": str,
    "occupation": str,
    "min_income": float,
    "max_income": float,
    "applied": int,
    "converted": int,
}
_DISPLAY_DECIMALS = {
    "lead_priority_score": 3,
    "intent_probability": 2,
    "estimated_monthly_income": 0,
}

CommandHandler = Callable[[Workspace, argparse.Namespace], object]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("lendrank").setLevel(logging.INFO)
    try:
        settings = _load_settings(options)
        spark = build_session(options.master, dict(options.conf))
        work = Workspace(
            spark,
            options.input,
            options.output,
            settings,
            options.models,
            options.store,
        )
        options.action(work, options)
    except LendrankError as error:
        print(f"lendrank: {error}", file=sys.stderr)
        return 1
    return 0


def _rescore(work: Workspace, options: argparse.Namespace) -> None:
    trials.rescore(
        work, options.edits and _apply_settings_overrides(work.settings, options.edits)
    )


def _stream(work: Workspace, options: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a landing folder."""
    runner.start(
        jobs.JOBS[options.name], work, options.landing, options.every
    ).awaitTermination()


def _search(work: Workspace, options: argparse.Namespace) -> None:
    """Print the best published leads that meet the given criteria."""
    leads = filter_leads(
        work.outputs.read(schemas.RANKED_LEADS), id_search=options.id_search
    )
    found = search_leads(
        leads,
        limit=options.limit,
        **{name: getattr(options, name) for name in _SEARCH_CRITERIA},
    )
    figures = (
        F.round(name, decimals).alias(name)
        for name, decimals in _DISPLAY_DECIMALS.items()
    )
    found.select(
        "rank", "customer_id", "preferred_product", "occupation_type", *figures
    ).show(options.limit, False)


def _query(work: Workspace, options: argparse.Namespace) -> None:
    """Run a ready-made query and write its result."""
    result = get_all_queries()[options.name](work.spark, work.scenario)
    write_table(
        result, f"{work.output_dir}/{options.name}.{work.settings.table_format}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendrank", description="Retail-lending lead scoring on Apache Spark."
    )
    parser.set_defaults(
        settings=None, observation_end=None, models=None, deliveries=None, store=None
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        described_by: Callable, action: CommandHandler, configurable: bool = True
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(described_by).splitlines()[0]
        name = described_by.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(action=action)
        _add_location_args(command)
        if configurable:
            _add_settings_args(command)
        return command

    for run in (runs.score, runs.retrain):
        command = add(run, lambda work, options, run=run: run(work, options.stop_after))
        command.add_argument(
            "--stop-after",
            metavar="STAGE",
            help="last stage to run, such as parse_ledger",
        )
    for job in _BATCH_JOBS:
        add(job, lambda work, _, job=job: job(work))
    for job in _INGEST_JOBS:
        command = add(job, lambda work, _, job=job: job(work))
        command.add_argument(
            "--deliveries",
            metavar="PATH",
            help="delivered lines (default: inbound_lines)",
        )
        command.add_argument(
            "--store",
            type=_folder,
            metavar="DIR",
            help="merged tables (default: OUTPUT/store)",
        )

    rescore = add(trials.rescore, _rescore)
    rescore.add_argument(
        "--edits",
        type=Path,
        metavar="FILE",
        help="JSON of settings to try (default: draft_rules)",
    )

    stream = add(_stream, _stream)
    stream.add_argument("name", choices=jobs.JOBS)
    stream.add_argument(
        "--landing",
        required=True,
        metavar="DIR",
        help="folder in which new files arrive",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running at an interval such as '1 minute'",
    )

    search = add(_search, _search, configurable=False)
    for name, kind in _SEARCH_CRITERIA.items():
        search.add_argument(f"--{name.replace('_', '-')}", type=kind)
    search.add_argument(
        "--id-search", default="", help="text that the customer id must contain"
    )
    search.add_argument("--limit", type=int, default=DEFAULTS.requests.default_limit)

    query = add(_query, _query)
    query.add_argument(
        "name",
        choices=get_all_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(function)}"
        for name, function in get_all_queries().items()
    )
    return parser


def _add_location_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--input",
        required=True,
        type=_folder,
        metavar="DIR",
        help="folder of input tables",
    )
    command.add_argument(
        "--output",
        required=True,
        type=_folder,
        metavar="DIR",
        help="folder of the jobs' results",
    )
    command.add_argument(
        "--format",
        choices=FORMATS,
        help="format of the written tables (default: parquet)",
    )
    command.add_argument("--master", help="Spark master, if not left to spark-submit")
    command.add_argument(
        "--conf",
        type=_key_value,
        action="append",
        default=[],
        help="Spark setting as KEY=VALUE",
    )


def _add_settings_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--settings",
        type=Path,
        metavar="FILE",
        help="JSON file of rules and model settings",
    )
    command.add_argument(
        "--observation-end",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="moment of assessment",
    )
    command.add_argument(
        "--models",
        metavar="DIR",
        help="folder of saved models (default: the input folder)",
    )


def _folder(text: str) -> str:
    if not text.strip("/"):
        raise argparse.ArgumentTypeError(f"expected a folder, not {text!r}")
    return text.rstrip("/")


def _key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _load_settings(options: argparse.Namespace) -> Settings:
    settings = (
        _apply_settings_overrides(DEFAULTS, options.settings)
        if options.settings
        else DEFAULTS
    )
    if options.observation_end:
        settings = replace(
            settings,
            observation=replace(settings.observation, end=options.observation_end),
        )
    if options.deliveries:
        delivered = TableSource(schemas.INBOUND_LINES.name, options.deliveries)
        settings = replace(settings, sources=(delivered, *settings.sources))
    return (
        replace(settings, table_format=options.format) if options.format else settings
    )


def _apply_settings_overrides(settings: Settings, file: Path) -> Settings:
    if not file.is_file():
        raise SettingsError(f"There is no settings file {file}.")
    return settings_from_json(file.read_text(encoding="utf-8"), settings)

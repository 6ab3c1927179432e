"""Delivery-performance jobs. SOURCES is the raw table directory, WAREHOUSE the output directory."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from parcelpace.errors import ParcelpaceError
from parcelpace.functions.times import TIMESTAMP_LAYOUTS
from parcelpace.jobs import (
    exports,
    incremental,
    preparation,
    publishing,
    refresh,
    reporting,
    scoring,
)
from parcelpace.models import forecasts
from parcelpace.plans import cleaning, merge, quality
from parcelpace.queries.catalog import QUERIES
from parcelpace.session import build_session
from parcelpace.sources.formats import FORMATS, PARQUET
from parcelpace.sources.ingest import ingest, ingest_with_timestamp_formats
from parcelpace.sources.raw import Sources
from parcelpace.sources.warehouse import Warehouse
from parcelpace.streaming.deliveries import DailyLateRate, SellerSla
from parcelpace.streaming.orders import OrderIngest, OrderStatus
from parcelpace.streaming.reviews import LateBadReviews, LatestReview

_STREAMS = {
    "order-ingest": OrderIngest,
    "order-status": OrderStatus,
    "daily-late-rate": DailyLateRate,
    "seller-sla": SellerSla,
    "latest-review": LatestReview,
    "late-bad-reviews": LateBadReviews,
}
_TRAINERS = {
    "eta": forecasts.train_eta,
    "late-risk": forecasts.train_late_risk,
    "promise": scoring.train_promises,
}
_SCORERS = {
    "eta": lambda sources, model, _: scoring.score_eta(sources, model),
    "late-risk": scoring.score_late_risk,
    "promise": scoring.score_promises,
}
_REPORTS = reporting.REPORTS | reporting.REGIONAL_REPORTS

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "sources": {"help": "folder of <table>.parquet or <table>.csv"},
    "warehouse": {"help": "folder in which jobs keep their tables"},
    "forecast": {"choices": _TRAINERS},
    "model": {"help": "folder of the saved model"},
    "query": {"choices": QUERIES, "metavar": "query", "help": "one of those below"},
    "reports": {
        "choices": _REPORTS,
        "nargs": "+",
        "metavar": "report",
        "help": "any of those below",
    },
    "stream": {"choices": _STREAMS},
    "--variant": {"choices": cleaning.VARIANTS, "help": "by default %(default)s"},
    "--layout": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("COLUMN", "LAYOUT"),
        "help": f"state a time column's layout: {', '.join(TIMESTAMP_LAYOUTS)}",
    },
    "--sources": {"help": "folder with state_regions, which the regional reports need"},
    "--years": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "only these years of purchase",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "by default the latest purchase",
    },
    "--strict": {"action": "store_true", "help": "fail on a malformed time"},
    "--interval": {
        "help": 'keep running and look for files this often, like "1 minute"'
    },
    "--max-files": {"type": int, "help": "the most files in one micro-batch"},
    "--warehouse": {"help": "also store the result in this folder"},
}


@dataclass(frozen=True)
class _Call:
    """Spark session, parsed arguments and data locations for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def sources(self) -> Sources:
        return Sources(
            self.spark, self.args.sources, dict(self.args.file), self.args.other_columns
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse, self.args.format)

    @property
    def rules(self) -> cleaning.CleaningRules:
        return cleaning.VARIANTS[self.args.variant]


def _ingest(call: _Call) -> DataFrame:
    """Load a CSV export into typed tables and profile their columns."""
    return ingest(call.sources, call.warehouse)


def _ingest_foreign(call: _Call) -> DataFrame:
    """Load an export with non-standard timestamp formats and show the detected formats."""
    return ingest_with_timestamp_formats(
        call.sources, call.warehouse, dict(call.args.layout)
    )


def _validate(call: _Call) -> DataFrame:
    """List malformed timestamps in the source tables."""
    return quality.find_malformed_source_timestamps(call.sources, call.args.strict)


def _extract(call: _Call) -> object:
    """Join the source tables into the merged staging table."""
    return preparation.extract(call.sources, call.warehouse)


def _preview(call: _Call) -> DataFrame:
    """Show the first rows of the merged staging table."""
    return merge.preview(preparation.read_merged(call.warehouse))


def _clean(call: _Call) -> object:
    """Clean the merged staging table into the fact table and quarantine rejected rows."""
    return preparation.clean(
        call.warehouse, call.warehouse, call.rules, call.args.strict
    )


def _extract_and_clean(call: _Call) -> object:
    """Write the merged staging table and the fact table in a single run."""
    return preparation.extract_and_clean(
        call.sources, call.warehouse, call.rules, call.args.strict
    )


def _clean_directly(call: _Call) -> object:
    """Write the fact table directly from the source tables, without staging."""
    return preparation.clean_directly(call.sources, call.warehouse, call.rules)


def _explore(call: _Call) -> DataFrame:
    """Publish the tables for the four dashboards and show the headline metrics."""
    return reporting.explore(call.warehouse, call.warehouse)


def _impact(call: _Call) -> DataFrame:
    """Show the business impact of late deliveries."""
    return reporting.measure_impact(call.warehouse)


def _hypotheses(call: _Call) -> DataFrame:
    """Run the t-test, chi-square test and ANOVA."""
    return reporting.check_hypotheses(call.warehouse)


def _report(call: _Call) -> None:
    """Publish the selected reports from the fact table."""
    warehouse, args = call.warehouse, call.args
    state_regions = call.sources["state_regions"] if args.sources else None
    reporting.publish_reports(
        warehouse, warehouse, args.reports, state_regions, args.years
    )


def _export(call: _Call) -> None:
    """Write the two CSV exports and the drill-down table for the dashboards."""
    for job in (
        exports.export_orders_master,
        exports.export_summary,
        exports.publish_drilldown,
    ):
        job(call.warehouse, call.warehouse)


def _refresh(call: _Call) -> DataFrame:
    """Extract, clean and export, skipping the stages that are up to date."""
    return refresh.full_refresh(call.sources, call.warehouse)


def _update(call: _Call) -> object:
    """Apply the order change feed to the stored orders, fact table and summary."""
    return incremental.apply_feed(call.sources, call.warehouse)


def _update_and_publish(call: _Call) -> DataFrame:
    """Apply the order change feed and regenerate all reports and exports."""
    return publishing.update_and_publish(call.sources, call.warehouse)


def _stream(call: _Call) -> DataFrame:
    """Run a streaming job."""
    name = call.args.stream
    output_dir = call.warehouse.folder / name
    return _STREAMS[name](
        call.sources, output_dir.path, call.args.max_files, call.args.interval
    ).run()


def _train(call: _Call) -> None:
    """Train a forecast model on the fact table and save it to a new directory."""
    _TRAINERS[call.args.forecast](
        preparation.read_fact(call.warehouse), call.args.model
    )


def _score(call: _Call) -> DataFrame:
    """Score open order items with a saved model."""
    scores = _SCORERS[call.args.forecast](
        call.sources, call.args.model, call.args.as_of
    )
    return call.warehouse.write(
        f"{call.args.forecast.replace('-', '_')}_scores", scores
    )


def _query(call: _Call) -> DataFrame:
    """Run any job or report directly against the source tables."""
    result = QUERIES[call.args.query](call.spark, call.sources)
    return (
        call.warehouse.write(call.args.query, result) if call.args.warehouse else result
    )


_COMMANDS: dict[Callable[[_Call], object], str] = {
    _ingest: "sources warehouse",
    _ingest_foreign: "sources warehouse --layout",
    _validate: "sources --strict",
    _extract: "sources warehouse",
    _preview: "warehouse",
    _clean: "warehouse --variant --strict",
    _extract_and_clean: "sources warehouse --variant --strict",
    _clean_directly: "sources warehouse --variant",
    _explore: "warehouse",
    _impact: "warehouse",
    _hypotheses: "warehouse",
    _report: "warehouse reports --sources --years",
    _export: "warehouse",
    _refresh: "sources warehouse",
    _update: "sources warehouse",
    _update_and_publish: "sources warehouse",
    _stream: "stream sources warehouse --interval --max-files",
    _train: "forecast warehouse model",
    _score: "forecast sources warehouse model --as-of",
    _query: "query sources --warehouse",
}
_DEFAULT_VARIANTS = {
    _clean: "standard",
    _extract_and_clean: "imputed",
    _clean_directly: "lenient",
}


def _format_choices(choices: Mapping[str, Callable[..., DataFrame]]) -> str:
    return "\n".join(
        f"  {name:30}{func.__doc__.splitlines()[0]}" for name, func in choices.items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="parcelpace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_choices(
                {_query: QUERIES, _report: _REPORTS}.get(handler, {})
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler, variant=_DEFAULT_VARIANTS.get(handler))
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.add_argument(
            "--rows", type=int, default=50, help="the most rows to show"
        )
        subparser.add_argument(
            "--format",
            choices=FORMATS,
            default=PARQUET,
            help="of the tables in the warehouse",
        )
        if "sources" in arguments:
            subparser.add_argument(
                "--file",
                nargs=2,
                action="append",
                default=[],
                metavar=("TABLE", "NAME"),
                help="the file of a source table that goes by another name",
            )
            subparser.add_argument(
                "--other-columns",
                action="store_true",
                help="carry undeclared source columns through to the merged and cleaned tables",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("parcelpace").setLevel(logging.INFO)
    try:
        result = args.run(
            _Call(SparkSession.getActiveSession() or build_session(), args)
        )
    except ParcelpaceError as error:
        print(f"parcelpace: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif result is not None:
        print(result)
    return 0

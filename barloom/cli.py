"""Command-line interface with one subcommand per job. A job's keyword-only parameters become its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from barloom.market import Market
from barloom.operators.validation import ValidationFailed
from barloom.plans import (
    alert_history,
    archive,
    calibration,
    daily,
    ingest,
    live,
    nightly,
    option_history,
    publishing,
    streams,
    training,
)
from barloom.session import build_session
from barloom.sources.store import Store

log = logging.getLogger(__name__)

JOBS: dict[str, Callable] = {
    "ingest-bars": ingest.ingest_bars,
    "upsert-bars": ingest.upsert_bars,
    "capture-chains": ingest.capture_chains,
    "check-option-bars": ingest.clean_option_bars,
    "live-snapshot": live.publish_snapshot,
    "live-alerts": live.publish_alerts,
    "trend-cycle": live.trend_cycle,
    "hourly-cycle": live.hourly_cycle,
    "hourly-gate": live.hourly_gate,
    "score": live.score_slots,
    "roll-out": live.roll_out,
    "export-slots": publishing.export_slots,
    "scorecard": publishing.judge_predictions,
    "training-set": training.backfill,
    "refresh-training-set": training.refresh,
    "training-signals": training.backfill_signals,
    "train-classifiers": training.train_classifiers,
    "save-classifiers": training.save_classifiers,
    "summarize-measures": calibration.summarize_measures,
    "set-thresholds": calibration.set_thresholds,
    "recalibrate": calibration.recalibrate,
    "nightly": nightly.update,
    "rehearse-nightly": nightly.replay_nightly_runs,
    "daily-table": daily.build_daily_table,
    "options-hourly": option_history.backfill_hourly,
    "repair-options-hourly": option_history.repair_hourly,
    "options-daily": option_history.backfill_daily,
    "options-weekly": option_history.backfill_weekly,
    "pcr-features": option_history.build_pcr_features,
    "live-pcr-features": option_history.build_live_pcr_features,
    "pcr-pooled": option_history.build_pooled_ratios,
    "pcr-alerts": option_history.add_pcr_to_alerts,
    "validate-prices": alert_history.validate_prices,
    "price-gate": alert_history.check_price_report,
    "label-alerts": alert_history.label_alerts,
    "alert-dispersion": alert_history.add_dispersion,
    "alert-term-structure": alert_history.merge_term_structure,
    "alert-contracts": alert_history.list_contracts,
    "backtest-options": alert_history.backtest_options,
    "combine-predictions": alert_history.combine_predictions,
    "archive-scan": archive.scan,
    "archive-repair": archive.repair,
    "archive-alerts": archive.backfill_alerts,
    "archive-enrich": archive.enrich_alerts,
    "archive-consolidate": archive.consolidate,
    "stream-bars": streams.follow_minute_bars,
    "stream-put-call": streams.follow_chains,
    "stream-price-validation": streams.follow_alert_prices,
    "stream-alerts": streams.follow_alerts,
    "repair-alerts": streams.repair_alerts,
    "stream-scores": streams.follow_scores,
    "repair-scores": streams.repair_scores,
}

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_CUTOFF = {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DDTHH:MM"}
_FLAG = {"action": "store_true"}

# argparse settings for each keyword-only job parameter.
OPTIONS = {
    "first": {**_DATE, "help": "first date (default: from the start of the data)"},
    "last": {**_DATE, "help": "last date (default: to the end of the data)"},
    "first_week": {**_DATE, "help": "Monday of the first week"},
    "last_week": {**_DATE, "help": "Monday of the last week"},
    "cutoff": {**_CUTOFF, "help": "the slot to run for, in exchange time"},
    "first_slot": {**_CUTOFF, "help": "first slot, in exchange time"},
    "last_slot": {**_CUTOFF, "help": "last slot, in exchange time"},
    "hour": {"type": int, "help": "the hour as of which volume is paced"},
    "universe": {"help": "name of a ticker list"},
    "universes": {"nargs": "+", "help": "names of ticker lists (default: all)"},
    "strategies": {"nargs": "+", "help": "strategies to score"},
    "models": {
        "nargs": "+",
        "type": lambda text: text.partition("=")[::2],
        "metavar": "STRATEGY=MODEL[@VERSION]",
        "help": "saved models that score in the place of the configured trees",
    },
    "rebuild": {
        **_FLAG,
        "help": "parse all landed pages again, and not only the new ones",
    },
    "recalibrated": {
        **_FLAG,
        "help": "use the thresholds that are stored for the week",
    },
    "history_days": {
        "type": int,
        "help": "how many days before a week set its thresholds",
    },
    "landing": {"metavar": "FOLDER", "help": "where files land, in a folder per table"},
    "snapshots": {**_FLAG, "help": "also export each slot's whole feature snapshot"},
    "environment": {"help": "keeps the output of, say, dev and prod apart"},
    "anchor": {
        "choices": ["hour", "cutoff"],
        "help": "where the path of a label starts",
    },
    "archive": {
        "metavar": "FOLDER",
        "help": "a folder of CSV snapshots (default: the snapshot_files table)",
    },
    "prefix": {"help": "leading folders within the archive, such as trend/desk1"},
    "csv": {**_FLAG, "help": "also export a CSV folder per cutoff"},
    "skip_empty": {**_FLAG, "help": "write no file for an empty alert set"},
    "threshold": {
        "type": float,
        "help": "the prediction above which it counts as positive",
    },
    "backfilled": {
        **_FLAG,
        "help": "read the snapshots that options-hourly and live-pcr-features stored",
    },
    "feeds": {
        "metavar": "FOLDER",
        "help": "where files land, in a folder per table (default: replay the tables)",
    },
    "interval": {
        "help": "keep following the feed at this interval, such as '1 minute' (default: catch up and stop)"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="barloom", description="Market analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, metavar="FOLDER", help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="folder of the output tables",
        )
        subparser.add_argument(
            "--benchmark",
            default=Market.BENCHMARK,
            help="the whole-market benchmark symbol",
        )
        subparser.add_argument(
            "--index", default=Market.INDEX, help="the main index fund"
        )
        subparser.add_argument(
            "--folder-per-key",
            action="store_true",
            help="make a folder level of every table key",
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            default=1,
            help="split new tables' dates by a hash of the symbol",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                kwargs = (
                    {"required": True}
                    if parameter.default is parameter.empty
                    else {"default": parameter.default}
                )
                subparser.add_argument(flag, **kwargs, **OPTIONS[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code: 0 on success, 1 if validation fails."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    spark = build_session()
    market = Market(
        spark,
        options.pop("data"),
        benchmark=options.pop("benchmark"),
        index=options.pop("index"),
    )
    store = Store(
        spark,
        options.pop("output"),
        options.pop("folder_per_key"),
        options.pop("buckets"),
    )
    try:
        JOBS[options.pop("job")](market, store, **options)
    except ValidationFailed as exc:
        log.error("%s", exc)
        return 1
    return 0

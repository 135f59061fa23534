"""Command line entry points for scheduled runs: ``python -m casemart <job> ...``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from casemart import views
from casemart.operators.loads import Load
from casemart.operators.models import MODEL_KINDS
from casemart.operators.quality import STANDARD_RULES, QualityRule, Rules
from casemart.operators.rules import (
    ACTIVE_CONFIG,
    DetectorLimits,
    Settings,
    read_settings,
)
from casemart.plans import (
    audited_load,
    call_reports,
    exception_report,
    fact_load,
    risk_cycle,
    tuning,
)
from casemart.queries import deliveries, detectors, loads, reports, risk, streams
from casemart.session import start_session
from casemart.sources.deliveries import Inbox
from casemart.sources.store import TableStore
from casemart.sources.tables import read_table, read_tables, stream_table
from casemart.streaming.loads import track_rule_counts, track_vendor_calls, watch_inbox
from casemart.streaming.reports import track_monthly_actuals
from casemart.streaming.risk import (
    track_scorecard,
    track_ship_to_counts,
    track_timeline_flags,
)
from casemart.streaming.tables import read_current

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (reports, deliveries, loads, detectors, risk, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each stream name to its input table and streaming job.
STREAMS = {
    "vendor-calls": ("vendor_calls", track_vendor_calls),
    "rule-counts": ("staged_cases", track_rule_counts),
    "monthly-actuals": ("case_extract", track_monthly_actuals),
    "timeline-flags": ("case_extract", track_timeline_flags),
    "ship-to-counts": ("case_extract", track_ship_to_counts),
    "scorecard": ("past_flags", track_scorecard),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, spark = options.pop("job"), start_session()
    job(
        TableStore(spark, options.pop("store")) if "store" in options else spark,
        **options,
    )


def open_mart(store: TableStore, data: str) -> None:
    """Initialize a store's fact, history and patient dimension tables from existing tables."""
    if {"case_fact", "patients"} <= store.snapshot().tables.keys():
        raise SystemExit(
            "the store already has a fact and a dimension; nothing was changed"
        )
    fact, history = read_tables(store.spark, data, "case_fact", "case_history")
    fact_load.initialize_dimension(store, fact)
    fact_load.initialize_fact(store, fact, history)


def keep_versions(store: TableStore) -> None:
    """Enable fact table versioning, retaining every version from now on with its validity period."""
    fact_load.initialize_fact_versions(store)


def fact_as_of(
    store: TableStore, vendor: str, load_date: date, batch_id: str, save: str | None
) -> None:
    """Preview or save the fact table as it was immediately after a given load."""
    _write_or_show(
        fact_load.fact_as_of(store.snapshot(), Load(vendor, load_date, batch_id)), save
    )


def load_inbox(store: TableStore, inbox: str, rules: Rules, per_commit: int) -> None:
    """Run the audited load for the pending files in an inbox."""
    audit_log = audited_load.run_audited_load(
        store, Inbox(store.spark, inbox), rules, per_commit
    )
    audit_log.orderBy("stg_end_dt", "batch_id", ascending=False).show(truncate=False)


def watch(store: TableStore, inbox: str, rules: Rules, every: str | None) -> None:
    """Run the audited load for each file as it arrives in an inbox."""
    watch_inbox(store, Inbox(store.spark, inbox), rules, every).awaitTermination()


def load_staged(store: TableStore, data: str, rules: Rules) -> None:
    """Publish the exception report for staged loads and merge them into the dimension, fact and history tables."""
    staged = read_table(store.spark, data, "staged_cases")
    exception_report.publish_exception_report(store, staged, rules)
    fact_load.load_dimension(store, staged)
    print(f"applied {len(fact_load.rebuild_fact(store, staged, rules))} loads")


def export_report(
    store: TableStore, vendor: str, load_date: date, batch_id: str, output: str
) -> None:
    """Write one load's exception report as CSV."""
    exception_report.export_exception_report(
        store, Load(vendor, load_date, batch_id), output
    )


def upsert_calls(store: TableStore, data: str) -> None:
    """Upsert call-centre reports into the call table."""
    call_reports.upsert_vendor_calls(
        store, read_table(store.spark, data, "vendor_calls")
    )


def refresh_flags(store: TableStore, data: str, config: str) -> None:
    """Run every detector and overwrite the flag table."""
    flags = risk_cycle.refresh_flags(store, *_load_cycle_inputs(store, data, config))
    flags.groupBy("rule_id").count().orderBy("rule_id").show(100)


def score(store: TableStore, data: str, config: str, cycle: str | None) -> None:
    """Run the risk cycle: overwrite flags, scores and the audit queue, and append to the flag history."""
    scores = risk_cycle.run_risk_cycle(
        store, *_load_cycle_inputs(store, data, config), cycle
    )
    scores.groupBy("adjusted_tier").count().orderBy("adjusted_tier").show()


def trial(store: TableStore, data: str, config: str) -> None:
    """Evaluate a config against the last risk cycle without changing that cycle's flags or audit queue."""
    changes = risk_cycle.run_trial(store, *_load_cycle_inputs(store, data, config))
    changes.groupBy("live_tier", "trial_tier").count().orderBy(
        "live_tier", "trial_tier"
    ).show(100)


def set_limit(store: TableStore, config: str, setting: str, value: str) -> None:
    """Set one of a config's detector limits, which are separate from its rule thresholds."""
    tuning.set_limits(store, config, {setting: value})


def calibrate(store: TableStore, data: str, config: str, new_config: str) -> None:
    """Save a new config that gives more weight to rules whose past flags were confirmed by investigators."""
    tuning.calibrate_weights(
        store,
        *_load_flags_and_outcomes(store, data),
        _load_configs(store, data),
        new_config,
        config,
    ).show(100)


def train(store: TableStore, data: str, kind: str, test_from: date | None) -> None:
    """Train a fraud model on the flag history, evaluate it on later outcomes, and save it."""
    tuning.train_risk_model(
        store, *_load_flags_and_outcomes(store, data), kind, test_from
    )
    print(json.dumps(store.snapshot().notes.get(f"model_{kind}")))


def predict(store: TableStore, data: str, kind: str) -> None:
    """Score the current cases with the last saved model and the last refreshed flags."""
    scores = tuning.predict_risk(
        store, read_table(store.spark, data, "case_extract"), kind
    )
    scores.orderBy("probability", ascending=False).show()


def stream(
    store: TableStore,
    stream_name: str,
    data: str,
    every: str | None,
    files_per_batch: int,
) -> None:
    """Incrementally update a stored table as files are added to an input table."""
    table, start_stream = STREAMS[stream_name]
    start_stream(
        store, stream_table(store.spark, data, table, files_per_batch), every=every
    ).awaitTermination()


def query(spark: SparkSession, query_name: str, data: str, save: str | None) -> None:
    """Run a predefined query, and preview or save the result."""
    _write_or_show(QUERIES[query_name](spark, data), save)


def show(store: TableStore, table: str, version: int | None, save: str | None) -> None:
    """Preview a stored table, or save it in full."""
    _write_or_show(read_current(store.snapshot(version), table), save)


def sql(
    spark: SparkSession, statement: str, data: str, stored: str | None, save: str | None
) -> None:
    """Run Spark SQL over the input tables and standard views, and preview or save the result."""
    views.register_functions(spark)
    views.register_inputs(spark, data)
    if stored:
        views.register_stored_tables(TableStore(spark, stored).snapshot())
    _write_or_show(spark.sql(statement), save)


def unused_folders(store: TableStore, keep: int) -> None:
    """List the folders that a store's recent commits no longer reference."""
    for folder in store.unused_folders(keep):
        print(folder)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)


def _load_configs(store: TableStore, data: str) -> DataFrame:
    return tuning.read_merged_configs(
        store.snapshot(), read_table(store.spark, data, "rule_config")
    )


def _load_flags_and_outcomes(
    store: TableStore, data: str
) -> tuple[DataFrame, DataFrame]:
    past_flags, outcomes = read_tables(store.spark, data, "past_flags", "outcomes")
    return risk_cycle.initialize_flag_history(store, past_flags), outcomes


def _load_cycle_inputs(
    store: TableStore, data: str, config: str
) -> tuple[DataFrame, DataFrame, Settings, DetectorLimits]:
    settings = read_settings(_load_configs(store, data), config)
    if not settings:
        raise SystemExit(f"no rule config is named {config!r}")
    limits = tuning.read_limits(store.snapshot(), config)
    return (
        *read_tables(store.spark, data, "case_extract", "zip_states"),
        settings,
        limits,
    )


def _rules_file(path: str) -> Rules:
    return [QualityRule(**rule) for rule in json.loads(Path(path).read_text())]


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an argument for each of the job's parameters."""
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    positional_specs = {
        "query_name": {
            "choices": sorted(QUERIES),
            "metavar": "QUERY",
            "help": "one of: %(choices)s",
        },
        "stream_name": {"choices": sorted(STREAMS)},
        "table": {},
        "statement": {},
        "setting": {"choices": DetectorLimits._fields},
        "value": {"help": "a number, or a JSON list of keywords"},
    }
    option_specs = {
        "store": {"required": True, "help": "folder of the stored tables"},
        "data": {"required": True, "help": "folder of the input tables"},
        "inbox": {"required": True, "help": "folder that vendors deliver to"},
        "rules": {
            "type": _rules_file,
            "default": STANDARD_RULES,
            "help": "JSON file of quality rules",
        },
        "every": {
            "help": "keep running, and look for input this often, like '1 minute'"
        },
        "per_commit": {
            "type": int,
            "default": 1,
            "help": "files that share a commit, and their times in the log",
        },
        "files_per_batch": {
            "type": int,
            "default": 1000,
            "help": "most that one micro-batch takes (default: 1000)",
        },
        "cycle": {
            "help": "name of this cycle, like its date; a cycle with a name is run only once"
        },
        "config": {
            "default": ACTIVE_CONFIG,
            "help": "name of the rule config (default: %(default)s)",
        },
        "new_config": {"required": True, "help": "name for the new rule config"},
        "kind": {"choices": MODEL_KINDS, "default": MODEL_KINDS[0]},
        "test_from": {
            **date_spec,
            "help": "hold out the cases decided from this day on",
        },
        "vendor": {"required": True},
        "load_date": {**date_spec, "required": True},
        "batch_id": {"required": True},
        "output": {"required": True, "help": "new folder for the files"},
        "save": {"help": "new folder for the whole result, as Parquet"},
        "stored": {
            "help": "folder of a store, whose tables then take precedence over the input tables"
        },
        "keep": {
            "type": int,
            "default": 1,
            "help": "commits that must stay readable (default: %(default)s)",
        },
        "version": {
            "type": int,
            "help": "read as of this commit (default: the latest)",
        },
    }
    jobs = [
        open_mart,
        keep_versions,
        load_inbox,
        watch,
        load_staged,
        export_report,
        fact_as_of,
        upsert_calls,
    ]
    jobs += [refresh_flags, score, trial, set_limit, calibrate, train, predict]
    jobs += [stream, query, sql, show, unused_folders]

    parser = argparse.ArgumentParser(
        prog="casemart", description="Case analytics for a patient assistance program."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in inspect.signature(job).parameters:
            if name in positional_specs:
                subparser.add_argument(name, **positional_specs[name])
            elif name in option_specs:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **option_specs[name]
                )
    return parser

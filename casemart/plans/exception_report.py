"""Write per-load quality results and the weekly exception report sent to the vendor.

Tables, all partitioned by load: ``qc_passed``, ``qc_failed``, ``qc_rule_history``, and the ``REPORT_TABLES``.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators import quality
from casemart.operators.bounded import create_local_df
from casemart.operators.loads import LOAD_KEY, Load, list_pending_loads, filter_by_loads
from casemart.operators.quality import STANDARD_RULES, Rules
from casemart.schemas import INT, LOAD, schema
from casemart.session import run_concurrently
from casemart.sources.store import Transaction, Snapshot, TableStore

# Report sections: all exceptions, counts compared with the previous load, and newly failing cases.
REPORT_TABLES = ("exception_detail", "exception_counts", "new_exceptions")


def check_quality(
    store: TableStore, staged_df: DataFrame, rules: Rules = STANDARD_RULES
) -> None:
    """Split each staged load into ``qc_passed`` and ``qc_failed``, overwriting only that load's partitions."""
    with store.change() as txn:
        write_qc_results(
            txn, quality.apply_qc_rules(staged_df, rules), list_pending_loads(staged_df)
        )


def publish_exception_report(
    store: TableStore, staged_df: DataFrame, rules: Rules = STANDARD_RULES
) -> None:
    """Publish the report for each staged load. Republishing a load overwrites only that load's report."""
    with store.change() as txn:
        write_exception_report(
            txn,
            quality.apply_qc_rules(staged_df, rules),
            list_pending_loads(staged_df),
            rules,
        )


def export_exception_report(store: TableStore, load: Load, output_dir: str) -> None:
    """Export one load's report as CSV to a new ``output_dir``, with one subdirectory per report table."""
    snapshot = store.snapshot()
    if load not in _get_published_loads(snapshot):
        raise ValueError(f"no report has been published for the load {load.as_text()}")
    for table in REPORT_TABLES:
        df = snapshot.read(table, keys=[load])
        if "broken_rules" in df.columns:
            df = df.withColumn("broken_rules", F.array_join("broken_rules", " "))
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.write.csv(
            f"{output_dir}/{table}", header=True, escape='"', **whitespace_options
        )


def write_qc_results(
    txn: Transaction, checked: DataFrame, loads: Sequence[Load]
) -> None:
    """Write the rows of ``loads`` to ``qc_passed`` and ``qc_failed``, keeping all columns."""
    passed_df, failed_df = quality.split_by_result(checked)
    run_concurrently(
        txn.spark,
        lambda: txn.replace_parts(
            "qc_passed", passed_df, LOAD_KEY, loads, clustered=True
        ),
        lambda: txn.replace_parts(
            "qc_failed", failed_df, LOAD_KEY, loads, clustered=True
        ),
    )


def write_exception_report(
    txn: Transaction,
    checked: DataFrame,
    loads: Sequence[Load],
    rules: Rules,
    received_times: Mapping[Load, datetime] | None = None,
) -> None:
    """Write the rule history and exception report for ``loads``, reading only these and adjacent loads.

    Each vendor's loads are ordered by date, then by ``received_times`` if given, then by batch id. When a
    late-arriving load precedes a published one, the published load's comparisons are recomputed, so the result
    does not depend on publishing order.
    """
    new_loads = set(loads) - _get_published_loads(txn).keys()
    load_nos = _register_loads(txn, loads, received_times or {})
    next_keys = {(load.vendor, load_nos[load] + 1) for load in new_loads}
    affected_loads = list(
        {
            *loads,
            *(
                load
                for load, load_no in load_nos.items()
                if (load.vendor, load_no) in next_keys
            ),
        }
    )
    required_keys = {
        (load.vendor, load_nos[load] - offset)
        for load in affected_loads
        for offset in (0, 1)
    }
    loads_to_read = [
        load
        for load, load_no in load_nos.items()
        if (load.vendor, load_no) in required_keys
    ]
    order_df = create_local_df(
        txn.spark,
        [(*load, load_nos[load]) for load in loads_to_read],
        schema(LOAD, load_no=INT),
    )
    loads_df = create_local_df(txn.spark, loads, LOAD)

    def write_with_comparison(
        table: str, df: DataFrame, comparison_table: str, compare: Callable
    ) -> None:
        txn.replace_parts(table, df, LOAD_KEY, loads, clustered=True)
        comparison = compare(txn.read(table, keys=loads_to_read), order_df)
        txn.replace_parts(
            comparison_table,
            filter_by_loads(comparison, affected_loads),
            LOAD_KEY,
            affected_loads,
        )

    history = quality.qc_rule_history(checked, rules, loads_df)
    detail = quality.qc_exception_detail(checked)
    run_concurrently(
        txn.spark,
        lambda: write_with_comparison(
            "qc_rule_history", history, "exception_counts", quality.qc_count_delta
        ),
        lambda: write_with_comparison(
            "exception_detail", detail, "new_exceptions", quality.qc_new_exceptions
        ),
    )


def _get_published_loads(snapshot: Snapshot) -> dict[Load, str]:
    """Map each published load to its received timestamp, or to an empty string if unknown."""
    return {
        Load.from_text(entry[:3]): "".join(entry[3:])
        for entry in snapshot.notes.get("reported_loads", [])
    }


def _register_loads(
    txn: Transaction, loads: Sequence[Load], received_times: Mapping[Load, datetime]
) -> dict[Load, int]:
    """Record ``loads`` as published and return the per-vendor sequence number of every published load."""
    timestamps = (
        dict.fromkeys(loads, "")
        | {load: ts.isoformat() for load, ts in received_times.items()}
        | _get_published_loads(txn)
    )
    sorted_loads = sorted(
        timestamps, key=lambda load: (load.load_date, timestamps[load], load.batch_id)
    )
    txn.notes["reported_loads"] = [
        [*load.as_text(), timestamps[load]] for load in sorted_loads
    ]
    load_nos, vendor_counts = {}, defaultdict(int)
    for load in sorted_loads:
        vendor_counts[load.vendor] += 1
        load_nos[load] = vendor_counts[load.vendor]
    return load_nos

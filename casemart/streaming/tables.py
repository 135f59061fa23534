"""Read any stored table by name, whether it is maintained by a batch job or a streaming job."""

from pyspark.sql import DataFrame

from casemart.sources.store import Snapshot
from casemart.streaming.loads import RULE_COUNTS
from casemart.streaming.reports import MONTHLY_ACTUALS
from casemart.streaming.risk import SCORECARD, SHIP_TO_COUNTS, TIMELINE_FLAGS

_INCREMENTAL_TABLES = {
    table.name: table
    for table in (
        RULE_COUNTS,
        MONTHLY_ACTUALS,
        TIMELINE_FLAGS,
        SCORECARD,
        SHIP_TO_COUNTS,
    )
}


def read_current(snapshot: Snapshot, table: str) -> DataFrame:
    """Read a table, merging its increments if it is an incremental table."""
    return (
        _INCREMENTAL_TABLES[table].read(snapshot)
        if table in _INCREMENTAL_TABLES
        else snapshot.read(table)
    )

"""SCD Type 2 versioning of the case fact table, so auditors can query it as of any load.

A version is a distinct fact row over a range of consecutive loads in which its row count, ``copies``, is
unchanged. It is valid from the load that opened it (null for initial versions) until the load that closed it
(null while open). Load numbers form one sequence across all vendors, in the order the loads were applied.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.literals import typed_literal
from casemart.operators.fact import FACT_COLUMNS
from casemart.operators.loads import Load
from casemart.operators.skew import repeat_rows
from casemart.schemas import CASE_FACT, DATE, LONG, TEXT, schema

_VALID_FROM_SCHEMA = schema(valid_from=DATE, from_batch_id=TEXT, from_load_no=LONG)
_VALID_TO_SCHEMA = schema(valid_to=DATE, to_batch_id=TEXT, to_load_no=LONG)
FACT_VERSIONS = schema(
    CASE_FACT, schema(copies=LONG), _VALID_FROM_SCHEMA, _VALID_TO_SCHEMA
)


def build_initial_versions(fact: DataFrame, last_load_no: int) -> DataFrame:
    """Create an open version for each distinct row of the fact table."""
    row_counts = fact.groupBy(*FACT_COLUMNS).agg(F.count("*").alias("copies"))
    return row_counts.withColumn("from_load_no", F.lit(last_load_no)).to(FACT_VERSIONS)


def update_versions(
    open_versions: DataFrame,
    deltas: DataFrame,
    loads: Sequence[Load],
    last_load_no: int,
) -> DataFrame:
    """Return ``open_versions``, closed where ``loads`` supersede them, plus the new versions those loads open.

    ``deltas`` comes from ``Backlog.movements()`` for the same loads. It is aggregated by step first, so the size
    of each window partition is bounded by the number of loads.
    """
    start_values = [
        (load.load_date, load.batch_id, load_no)
        for load_no, load in enumerate(loads, last_load_no + 1)
    ]
    start_structs = [
        dict(zip(_VALID_FROM_SCHEMA.names, values, strict=True))
        for values in start_values
    ]
    start_by_step = typed_literal(
        start_structs, f"array<{_VALID_FROM_SCHEMA.simpleString()}>"
    )
    baseline = open_versions.select(
        *FACT_COLUMNS, F.lit(0), "copies", F.struct(*_VALID_FROM_SCHEMA.names)
    )
    changes = (
        deltas.filter("step > 0")
        .withColumn("begin", F.get(start_by_step, F.col("step") - 1))
        .union(baseline)
        .repartition(*FACT_COLUMNS)
        .groupBy(*FACT_COLUMNS, "step", "begin")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
    window = Window.partitionBy(*FACT_COLUMNS).orderBy("step")
    versions = changes.withColumns(
        {"copies": F.sum("change").over(window), "end": F.lead("begin").over(window)}
    )
    return (
        versions.filter("copies > 0")
        .select(*FACT_COLUMNS, "copies", "begin.*", "end.*")
        .toDF(*FACT_VERSIONS.names)
    )


def fact_as_of_load_no(versions: DataFrame, load_no: int) -> DataFrame:
    """Reconstruct the fact table as it was immediately after load number ``load_no``."""
    is_valid = (F.col("from_load_no") <= load_no) & (
        F.isnull("to_load_no") | (F.col("to_load_no") > load_no)
    )
    return repeat_rows(
        versions.filter(is_valid).select(*FACT_COLUMNS, "copies"), "copies"
    )

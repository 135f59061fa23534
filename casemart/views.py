"""Register input tables, standard views, stored tables and functions for analysts who use Spark SQL."""

from pyspark.sql import SparkSession

from casemart.functions import normalize, similarity
from casemart.operators.detectors.base import active_cases
from casemart.operators.forecast import forecast_vs_actual
from casemart.operators.scoring import scorecard
from casemart.schemas import INPUT_TABLES
from casemart.sources.filesystem import Folder
from casemart.sources.store import Snapshot
from casemart.sources.tables import read_table
from casemart.streaming.tables import read_current

# Maps each view name to its builder function and input tables.
STANDARD_VIEWS = {
    "active_cases": (active_cases, ["case_extract"]),
    "forecast_vs_actual": (forecast_vs_actual, ["forecasts", "case_extract"]),
    "scorecard": (scorecard, ["past_flags"]),
}


def register_inputs(spark: SparkSession, data_dir: str) -> None:
    """Register the input tables in ``data_dir``, and the ``STANDARD_VIEWS`` built on them, as temporary views."""
    folder = Folder(spark, data_dir)
    tables = {
        name: read_table(spark, data_dir, name)
        for name in INPUT_TABLES
        if folder.exists(f"{name}.parquet")
    }
    for name, (build_view, inputs) in STANDARD_VIEWS.items():
        if tables.keys() >= set(inputs):
            tables[name] = build_view(*map(tables.get, inputs))
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_stored_tables(snapshot: Snapshot) -> None:
    """Register all stored tables as temporary views of one consistent snapshot."""
    for name in snapshot.tables:
        read_current(snapshot, name).createOrReplaceTempView(name)


def register_functions(spark: SparkSession) -> None:
    """Register the normalizers and ``trigram_similarity`` as SQL functions, which Spark inlines into the plan."""
    ddl_prefix = "CREATE OR REPLACE TEMPORARY FUNCTION"
    for name, body in {**normalize.DEFINITIONS, **similarity.DEFINITIONS}.items():
        spark.sql(f"{ddl_prefix} {name}(value STRING) RETURN {body.format('value')}")
    left, right = (f"trigrams(word_form({param}))" for param in "ab")
    jaccard_sql = f"size(array_intersect({left}, {right})) / greatest(size(array_union({left}, {right})), 1)"
    spark.sql(
        f"{ddl_prefix} trigram_similarity(a STRING, b STRING) RETURN {jaccard_sql}"
    )

"""The patient dimension: one row per patient id, with a stable surrogate key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.skew import lookup_join
from casemart.schemas import DATE, LONG, TEXT, schema

PATIENT_DIMENSION = schema(
    patient_id=TEXT, patient_key=LONG, first_load_date=DATE, first_batch_id=TEXT
)


def build_new_dimension_rows(staged: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build rows for ``staged`` patients missing from ``dimension``, recording each patient's earliest load.

    New surrogate keys exceed the current maximum and may have gaps, so tasks can generate them independently.
    They are nondeterministic until persisted: join to the written dimension rows, not to this DataFrame.
    """
    first_seen = (
        staged.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.min(F.struct("load_date", "batch_id")).alias("first"))
    )
    max_key = dimension.agg(F.max("patient_key")).first()[0] or 0
    return first_seen.join(dimension, "patient_id", "left_anti").select(
        "patient_id",
        (F.monotonically_increasing_id() + (max_key + 1)).alias("patient_key"),
        F.col("first.load_date").alias("first_load_date"),
        F.col("first.batch_id").alias("first_batch_id"),
    )


def with_patient_key(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the ``patient_key`` surrogate key to ``df``. Rows without a patient id get a null key."""
    return lookup_join(
        df, dimension.select("patient_id", "patient_key"), ["patient_id"], "left"
    )

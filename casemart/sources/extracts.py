"""Parse the raw records of vendor files into typed rows.

The functions take ``deliveries`` (one row per file, with its encoding and header bytes) and their ``records``
(one row per record, undecoded). Each record is parsed independently within its partition, with no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from casemart.functions import delimited
from casemart.schemas import STAGING


def read_headers(deliveries: DataFrame, schema: StructType = STAGING) -> DataFrame:
    """Return each delivery with its ``charset``, normalized column ``names`` and header ``problem``, if any.

    The problem is ``encoding``, ``no_header``, ``colliding_names`` or ``wrong_columns``. Column order is ignored.
    """
    expected_columns = F.lit(sorted(schema.names))
    header_error = (
        F.when(F.isnull("names"), "encoding")
        .when(F.col("header") == "", "no_header")
        .when(F.expr("size(array_distinct(names)) < size(names)"), "colliding_names")
        .when(F.sort_array("names") != expected_columns, "wrong_columns")
    )
    return (
        deliveries.withColumn("charset", delimited.charset("file_encoding"))
        .withColumn("header", delimited.decode("header_bytes", "charset"))
        .withColumn("names", delimited.normalize_header("header"))
        .select(
            "batch_id",
            "vendor",
            "file_name",
            "charset",
            "names",
            header_error.alias("problem"),
        )
    )


def standardize(headers: DataFrame, records: DataFrame) -> DataFrame:
    """Return the normalized header (with a null ``record_no``) and the unchanged records as text in ``line``,
    which is null if decoding fails. Deliveries with duplicate column names after normalization are skipped.
    """
    usable_headers = headers.filter("problem IS DISTINCT FROM 'colliding_names'")
    header_lines = usable_headers.selectExpr(
        "batch_id", "bigint(NULL) AS record_no", r"array_join(names, '\t') AS line"
    )
    encoded_df = records.join(usable_headers.select("batch_id", "charset"), "batch_id")
    return header_lines.union(
        encoded_df.select(
            "batch_id", "record_no", delimited.decode("record_bytes", "charset")
        )
    )


def parse_records(
    headers: DataFrame, records: DataFrame, schema: StructType = STAGING
) -> DataFrame:
    """Parse and validate records against ``schema``, for every delivery with a valid header.

    ``reason`` is null for a valid record, otherwise the first of ``encoding``, ``quote``, ``field_count`` and
    ``value`` that applies. ``bad_column`` is the leftmost invalid column. Only invalid records keep ``record_bytes``.
    """
    positions_sql = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in schema.names
    )
    layouts = headers.filter("problem IS NULL").selectExpr(
        "batch_id", "vendor", "charset", f"array({positions_sql}) AS places"
    )
    bad_column = F.get(
        F.lit(schema.names),
        F.array_position("places", F.col("bad_place")).cast("int") - 1,
    )
    typed_df = (
        records.join(layouts, "batch_id")
        .withColumn("line", delimited.decode("record_bytes", "charset"))
        .withColumn("fields", delimited.split_fields("line"))
        .withColumn("texts", delimited.extract_fields("fields", "places"))
        .withColumns(
            {
                f.name: delimited.parse_value(f"texts[{i}]", f.dataType)
                for i, f in enumerate(schema)
            }
        )
    )
    return (
        typed_df.withColumn("bad_place", _first_invalid_value(schema))
        # The generator blocks predicate pushdown, so filtering on the rejection reason does not repeat the parse.
        .withColumn(
            "reason", F.explode(F.array(_rejection_reason(len(schema))))
        ).select(
            "batch_id",
            "vendor",
            "record_no",
            "reason",
            F.when(F.col("reason") == "value", bad_column).alias("bad_column"),
            F.when(F.isnotnull("reason"), F.col("record_bytes")).alias("record_bytes"),
            *schema.names,
        )
    )


def malformed_records(parsed_df: DataFrame) -> DataFrame:
    """Return all records rejected by ``parse_records``, with their raw bytes, so the vendor can fix them at once."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "batch_id", "record_no", "reason", "bad_column", "record_bytes"
    )


def source_record_counts(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Count each delivery's lines, excluding the header, as ``src_count`` without parsing them.

    Line feeds inside quotes are counted too, so they show up as a mismatch with the staged row count.
    """
    lines = records.select(
        "batch_id", (delimited.count_byte("record_bytes", "\n") + 1).alias("lines")
    )
    counts = lines.groupBy("batch_id").agg(F.sum("lines").alias("src_count"))
    return (
        deliveries.select("batch_id", "vendor", "file_name")
        .join(counts, "batch_id", "left")
        .fillna(0)
    )


def _first_invalid_value(schema: StructType) -> Column:
    invalid_position_exprs = [
        f"if(texts[{i}] IS NOT NULL AND {field.name} IS NULL, places[{i}], NULL)"
        for i, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    ]
    return F.expr(
        f"array_min(array({', '.join(['int(NULL)', *invalid_position_exprs])}))"
    )


def _rejection_reason(num_fields: int) -> Column:
    return (
        F.when(F.isnull("line"), "encoding")
        .when(delimited.has_open_quote("record_bytes"), "quote")
        .when(
            F.expr(f"size(fields) <> {num_fields}")
            | delimited.has_bare_line_feed("line"),
            "field_count",
        )
        .when(F.isnotnull("bad_place"), "value")
    )

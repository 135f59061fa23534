"""Embed small lookup tables as literals in the query plan to avoid a join or broadcast."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a literal of SQL type ``data_type``. Spark parses it once, during planning."""
    return F.from_json(
        F.lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in order. Avoids lambdas, which would disable whole-stage codegen."""
    empty = F.array().cast("array<string>")
    return F.concat(
        empty,
        *[
            F.when(condition, F.lit([label])).otherwise(empty)
            for label, condition in conditions.items()
        ]
    )

"""Constant array expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Sequence[int] | Sequence[str]) -> Column:
    """Build an array from one JSON literal. ``lit`` on a list costs a JVM call and a plan node per element."""
    element_type = (
        "string" if all(isinstance(value, str) for value in values) else "int"
    )
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")

"""Helpers for embedding large literals in query plans."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_matrix_literal(matrix: Sequence[Sequence[int]]) -> Column:
    """Encode an integer matrix as a single literal. One literal per cell would bloat the plan."""
    return F.from_json(F.lit(json.dumps(matrix)), "array<array<int>>")

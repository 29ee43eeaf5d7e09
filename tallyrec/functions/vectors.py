"""Arithmetic on short vectors held as ``array<double>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrec.functions.numeric import safe_ratio


def dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if either vector is null."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def unit_vector(vector: Column) -> Column:
    """Normalize ``vector`` to unit L2 norm. A zero vector is returned unchanged."""
    norm = F.sqrt(dot(vector, vector))
    return F.transform(vector, lambda x: safe_ratio(x, norm, 0.0))

"""Embeddings in whole numbers, so that every sum, distance and product of them is exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Products of two vectors shorter than this are exact also in double precision.
TOO_LONG = 2.0**26


def whole_components(embedding: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector with a null or non-finite component, or a too long one."""
    scaled = F.transform(embedding.cast("array<double>"), lambda x: x * scale)
    square = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)
    return F.when(square < TOO_LONG**2, F.transform(scaled, lambda x: F.floor(x)))

"""Vectors as whole numbers, so that sums and distances are exact and the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector has components, none of them NULL, infinite or not a number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & finite


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down.

    Up to some millions, distances and products of vectors with a few thousand components stay exact.
    """
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def matrix(lists: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix, one row each."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)

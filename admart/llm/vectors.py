"""Reading columns of vectors inside tasks, and which vectors count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the smaller one if two are as common; 0 without any vector."""
    sizes = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    found = sizes.where("length > 0").orderBy(F.desc("n"), "length").first()
    return found["length"] if found else 0


def finite_vectors(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, matrix): the rows whose vector has ``length`` finite components, and those vectors as doubles."""
    lists = column.cast(pa.list_(pa.float64()))
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(lists), -1).to_numpy(zero_copy_only=False) == length)
    matrix = lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
    good = np.isfinite(matrix).all(axis=1)
    return rows[good], matrix[good]

"""Tables of vectors (vec_id, label, embedding) as the operators on them read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the rows that can be compared, embeddings as doubles of equal length.

    Left out are rows without an id, a label or a vector, and vectors with a component
    that is null or not finite. Rows that share an id are one: the least of them. Shorter
    vectors are filled up with zeros.
    """
    finite = lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))
    known = rows.where("vec_id is not null and label is not null and embedding is not null").where(F.forall("embedding", finite))
    single = known.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    longest = known.agg(F.max(F.size("embedding"))).first()[0] or 0
    values = F.col("embedding").cast("array<double>")
    return single.select("vec_id", "label", filled(values, longest).alias("embedding"))


def filled(values: Column, length: int) -> Column:
    return F.concat(values, F.array_repeat(F.lit(0.0), F.lit(length) - F.size(values)))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A column of vectors of equal length, one in each row."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(vectors) else values.reshape(0, 0)

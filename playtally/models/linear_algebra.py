"""Matrix products for tall-and-skinny matrices stored as one array per row."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def gram_matrix(df: DataFrame, vector: Column | str, dim: int) -> np.ndarray:
    """Compute the Gram matrix X'X from per-partition products. Only `dim` squared sums are collected to the driver."""

    def compute_partial_gram(batches):
        total = np.zeros((dim, dim))
        for batch in batches:
            block = batch.column(0).flatten().to_numpy().reshape(-1, dim)
            total += block.T @ block
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    cells = (
        df.select(vector)
        .toDF("vector")
        .mapInArrow(compute_partial_gram, "cell bigint, product double")
    )
    gram = np.zeros((dim, dim))
    for cell, product in cells.groupBy("cell").sum("product").collect():
        gram.flat[cell] = product
    return gram


def multiply_by_matrix(vector: Column | str, matrix: np.ndarray) -> Column:
    """Multiply each row's vector by a small matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        product = (
            vectors.flatten().to_numpy().reshape(len(vectors), matrix.shape[0]) @ matrix
        )
        return pa.FixedSizeListArray.from_arrays(product.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return multiply(vector)

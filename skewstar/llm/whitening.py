"""Whitening of embeddings, fitted on each distinct vector.

Vectors are centred and projected on the principal axes of their covariance,
then scaled to unit variance.  Identical vectors are grouped first: a vector
that occurs a million times is fitted and whitened once, and the result is
joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skewstar.sources.parquet import write_parquet
from skewstar.workspace import new_folder

#: A component with a smaller share of the variance than this is rounding error.
NO_VARIANCE = 1e-12
WHITENED = "vector array<long>, copies long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>"


@dataclass
class Whitening:
    """What turns vectors of one length into whitened ones: their total weight
    ``n``, the exact sum of each dimension, the principal axes, each divided by
    its standard deviation (NaN if it has none), and their shares of the variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray

    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """The exact sum over dimensions of ``(n * x - sum) ** 2`` of each row."""
        sums, n = np.array(self.sums, dtype=object), self.n
        largest = n * max(map(abs, (int(vectors.min()), int(vectors.max())))) + max(map(abs, self.sums))
        if len(sums) * largest**2 < 1 << 63:
            sums = sums.astype(np.int64)
        else:  # beyond 64 bits, with Python's integers
            vectors = vectors.astype(object)
        return (((n * vectors - sums) ** 2).sum(axis=1)).tolist()


def by_length(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, pd.DataFrame]]:
    """The vectors of a batch as a matrix, with their rows, for each length."""
    for length, rows in batch.groupby(batch["vector"].map(len)):
        if length:
            yield np.stack(rows["vector"].to_numpy()).astype(np.int64), rows


def _weight(weigh_copies: bool) -> Column:
    return F.col("copies") if weigh_copies else F.lit(1).cast("long")


def fit(distinct: DataFrame, components: int = 4, weigh_copies: bool = False) -> dict[int, Whitening]:
    """The whitening of each vector length in ``(vector array<long>, copies)``.

    Sums are exact.  Every task multiplies its centred vectors to a matrix of
    products, and Spark adds these entry by entry, so the driver receives one
    number for each pair of dimensions, whatever the number of vectors.
    """
    weight = _weight(weigh_copies)
    entries = distinct.select(F.size("vector").alias("length"), weight.alias("w"), F.posexplode("vector"))
    exact = (F.col("col").cast("decimal(20,0)") * F.col("w")).cast("decimal(38,0)")
    totals: dict[int, dict[int, tuple[int, int]]] = {}
    for row in entries.groupBy("length", "pos").agg(F.sum("w").alias("n"), F.sum(exact).alias("sum")).collect():
        totals.setdefault(row["length"], {})[row["pos"]] = (row["n"], int(row["sum"]))
    fits = {
        length: Whitening(dims[0][0], [dims[i][1] for i in range(length)], np.zeros((0, 0)), np.zeros(0))
        for length, dims in totals.items()
    }
    means = {length: found.mean() for length, found in fits.items()}

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = {length: np.zeros((length, length)) for length in means}
        for batch in batches:
            for vectors, rows in by_length(batch):
                centred = vectors - means[vectors.shape[1]]
                found[vectors.shape[1]] += (centred * rows["w"].to_numpy()[:, None]).T @ centred
        for length, matrix in found.items():
            yield pd.DataFrame({"length": length, "i": range(length), "products": list(matrix)})

    parts = distinct.select("vector", weight.alias("w")).mapInPandas(products, "length int, i int, products array<double>")
    cells = parts.select("length", "i", F.posexplode("products").alias("j", "product")).where("i <= j")
    covariance = {length: np.zeros((length, length)) for length in fits}
    for length, i, j, product in cells.groupBy("length", "i", "j").agg(F.sum("product")).collect():
        covariance[length][j, i] = product / fits[length].n
    for length, found in fits.items():
        values, vectors = np.linalg.eigh(covariance[length])  # reads the lower triangle, smallest first
        values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
        trace = np.trace(covariance[length])
        varies = values > NO_VARIANCE * trace
        found.axes = vectors / np.sqrt(np.where(varies, values, np.nan))
        found.explained = np.where(varies, values / (trace or 1), 0.0)
    return fits


def whiten(distinct: DataFrame, fits: dict[int, Whitening]) -> DataFrame:
    """Every distinct vector whitened by the fit of its length."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for vectors, rows in by_length(batch):
                model = fits[vectors.shape[1]]
                white = (vectors - model.mean()) @ model.axes
                yield rows.assign(
                    n=model.n,
                    deviation=[Decimal(d) for d in model.deviations(vectors)],
                    whitened=list(white),
                    explained=[model.explained] * len(rows),
                )

    return distinct.mapInPandas(apply, WHITENED)


def identity_error(white: DataFrame, components: int, weigh_copies: bool = False) -> DataFrame:
    """``(length, identity_error)``: the largest absolute entry of the whitened
    vectors' covariance minus the identity, measured on the vectors themselves."""
    w = _weight(weigh_copies)
    value = [F.get("whitened", F.lit(i)) for i in range(components)]
    errors = []
    for i in range(components):
        for j in range(i + 1):
            mean_product = F.sum(w * value[i] * value[j]) / F.sum(w)
            means = F.sum(w * value[i]) / F.sum(w) * F.sum(w * value[j]) / F.sum(w)
            errors.append(F.abs(mean_product - means - int(i == j)))
    return white.groupBy(F.size("vector").alias("length")).agg(F.array_max(F.array(*errors)).alias("identity_error"))


def whitened_vectors(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    components: int = 4,
    scale: int = 256,
    weigh_copies: bool = False,
) -> DataFrame:
    """Whitened vectors of all usable rows: ``vec_id``, ``n``, ``deviation``,
    ``whitened`` and ``explained`` (arrays by falling variance) and
    ``identity_error``.

    A component ``c`` counts as the integer ``floor(scale * c)``.  The fit takes
    each distinct vector once, or as often as it occurs with ``weigh_copies``.
    ``n`` is the number of vectors fitted, ``deviation`` the exact sum of
    ``(n * x - sum of x) ** 2`` over dimensions.

    Vectors that are null, empty or hold a null, infinite or NaN component are
    left out; null and repeated ids keep their rows.  Vectors of different
    lengths are fitted apart.  A direction without variance, such as any of a
    single vector, whitens to null and explains 0.  Other columns aren't read.
    """
    spark = rows.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(usable & (F.size(vector) > 0)).select(
        F.col(id_column).alias("vec_id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector")
    )
    grouped = vectors.groupBy("vector").agg(F.count("*").alias("copies"))
    distinct = write_parquet(grouped, new_folder(spark, "distinct_vectors"))
    fits = fit(distinct, components, weigh_copies)
    white = write_parquet(whiten(distinct, fits), new_folder(spark, "whitened_vectors"))
    # One row for each vector length.
    errors = F.broadcast(identity_error(white, components, weigh_copies))
    measured = white.withColumn("length", F.size("vector")).join(errors, "length")
    return vectors.join(measured, "vector").select(
        "vec_id", "n", "deviation", "whitened", "explained", "identity_error"
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, a row for each.
    A deviation beyond 64 bits is null."""
    white = whitened_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return white.select("*", F.posexplode("whitened").alias("pos", "value")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", F.col("pos")).alias("explained"),
        "identity_error",
    )

"""Whitening embeddings along their leading principal components.

The components come from a Jacobi-Davidson search.  It never forms the
covariance matrix: Spark multiplies the centred vectors with a few directions
at a time, and only these products reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.llm.staging import staged

COMPONENTS = 8
#: A component is final when its residual is this small beside the largest eigenvalue.
RESIDUAL = 2e-15
#: Steps of one correction, and how far it lowers its residual before it ends earlier.
INNER_STEPS = 3
INNER_GAIN = 1e-3
#: Directions that the search begins with, for each component.
START = 4
#: The search space is cut back when it holds this many directions for each component.
SPACE = 6
#: Components with less variance beside the first one are rounding errors.
LEAST_VARIANCE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """Mean, unit components as columns, their variances, and the variance in all directions."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def _tiny_as_one(values: np.ndarray) -> np.ndarray:
    return np.where(values > np.finfo(float).tiny, values, 1)


def minres(product: Product, right: np.ndarray, steps: int = INNER_STEPS, gain: float = INNER_GAIN) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of `right`, by minimal residuals."""
    size = np.linalg.norm(right, axis=0)
    before, now, link = np.zeros_like(right), right / _tiny_as_one(size), np.zeros_like(size)
    solution, older, old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cosine, sine, bar, skip, rest = -np.ones_like(size), np.zeros_like(size), np.zeros_like(size), np.zeros_like(size), size.copy()
    for _ in range(steps):
        image = product(now)
        along = (now * image).sum(0)
        image = image - along * now - link * before
        link = np.linalg.norm(image, axis=0)
        last_skip, delta, turned = skip, cosine * bar + sine * along, sine * bar - cosine * along
        skip, bar = sine * link, -cosine * link
        length = _tiny_as_one(np.hypot(turned, link))
        cosine, sine = turned / length, link / length
        older, old = old, (now - last_skip * older - delta * old) / length
        solution = solution + cosine * rest * old
        rest = sine * rest
        before, now = now, image / _tiny_as_one(link)
        if (rest <= gain * size).all():
            break
    return solution


def leading_components(product: Product, size: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products alone."""
    rng = np.random.default_rng(seed)
    space = np.linalg.qr(rng.standard_normal((size, min(size, START * wanted))))[0]
    images = product(space)
    least, locked = np.inf, 0
    while True:
        small = space.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = space @ turn[:, :wanted]
        residuals = images @ turn[:, :wanted] - vectors * values[:wanted]
        lengths = np.linalg.norm(residuals, axis=0) / max(values[0], np.finfo(float).tiny)
        # Components lock in order; a residual that rounding keeps from falling is final as well.
        locked = int(np.argmin(np.r_[lengths <= RESIDUAL, False]))
        stalled = lengths.max() < 1e3 * RESIDUAL and lengths.max() > least / 2
        if locked == wanted or stalled or space.shape[1] == size:
            return values[:wanted], vectors
        least = lengths.max()

        def projected(columns: np.ndarray, shifts: np.ndarray = values[locked:wanted], found: np.ndarray = vectors) -> np.ndarray:
            columns = columns - found @ (found.T @ columns)
            image = product(columns) - shifts * columns
            return image - found @ (found.T @ image)

        added = minres(projected, -residuals[:, locked:])
        if space.shape[1] + added.shape[1] > max(SPACE * wanted, 2 * wanted + added.shape[1]):
            space, images = space @ turn[:, : 2 * wanted], images @ turn[:, : 2 * wanted]
        added = added / _tiny_as_one(np.linalg.norm(added, axis=0))
        for _ in range(2):
            added = added - space @ (space.T @ added)
            added = np.linalg.qr(added)[0]
        added = added[:, : size - space.shape[1]]
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])


def _summed(rows: DataFrame, task: Callable[[Iterator[np.ndarray]], np.ndarray]) -> np.ndarray:
    """The array that `task` makes of the vectors of each partition, summed over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = task(batch.column(0).flatten().to_numpy().reshape(len(batch), -1) for batch in batches if len(batch)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["place", "value"])

    # As many rows as the product of two small matrices has entries.
    sums = rows.select("vector").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return sums["value"].to_numpy()[np.argsort(sums["place"].to_numpy())]


def centred_product(rows: DataFrame, mean: np.ndarray, count: int) -> Product:
    """Multiplication with the covariance matrix of `vector`, without that matrix."""

    def product(columns: np.ndarray) -> np.ndarray:
        def task(vectors: Iterator[np.ndarray]) -> np.ndarray:
            total = np.zeros_like(columns)
            for part in vectors:
                part = part - mean
                total += part.T @ (part @ columns)
            return total

        return _summed(rows, task).reshape(columns.shape) / count

    return product


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The leading components of `vector`, arrays of one length with finite numbers; None without any variance.

    Every vector counts, repeated ones each time.  Components without variance
    are left out, so there can be fewer than `components`.
    """
    rows = vectors.select(F.col("vector").cast("array<double>").alias("vector"))
    count, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count or not size:
        return None
    mean = _summed(rows, lambda parts: sum((x.sum(0) for x in parts), np.zeros(size))) / count
    total = float(_summed(rows, lambda parts: np.array([sum(((x - mean) ** 2).sum() for x in parts)], float))[0]) / count
    if not total:
        return None
    values, found = leading_components(centred_product(rows, mean, count), size, min(components, size))
    real = values > LEAST_VARIANCE * values[0]
    return Whitening(mean, found[:, real], values[real], total)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """`vectors` with `whitened`: each vector along the fitted components, with variance one in each."""
    mean, turn = fitted.mean, fitted.components / np.sqrt(fitted.variances)
    at = vectors.columns.index("vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(at).flatten().cast(pa.float64()).to_numpy()
            values = (flat.reshape(len(batch), len(mean)) - mean) @ turn
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * turn.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], [*batch.schema.names, "whitened"])

    schema = vectors.select("*", F.array(F.lit(0.0)).alias("whitened")).schema
    return vectors.mapInArrow(run, schema)


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    scaled = fitted.components / np.sqrt(fitted.variances)
    image = centred_product(vectors, fitted.mean, vectors.count())(scaled)
    return float(np.abs(scaled.T @ image - np.eye(scaled.shape[1])).max())


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of `vectors` (vec_id, embedding), a row for each vector and component.

    Entries are rounded down to steps of 1/1024 and shifted to whole positive
    numbers, which makes their sums exact.  Vectors that are null or hold a
    null or non-finite entry are left out; a shorter vector counts as ending in
    zeros.  Repeated rows count and return each time; other columns are
    ignored.  Without variance, as with one vector, no row returns.

    Returns vec_id, component (from 1, by falling variance), n (vectors),
    deviation (squared distance of n times the vector from the sum of all),
    whitened, explained (share of all variance) and identity_error.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    size = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.floor(1024 * F.coalesce(F.get("embedding", i - 1), F.lit(0.0))) + 100000)
    rows = staged(rows.select("vec_id", (whole if size else F.array().cast("array<long>")).alias("vector")))
    fitted = fit_whitening(rows, components)
    shape = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return rows.sparkSession.createDataFrame([], shape)
    sums = rows.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("place").collect()
    n, totals = sums[0]["n"], F.array(*(F.lit(x["total"]) for x in sums))
    away = F.aggregate(F.zip_with("vector", totals, lambda x, total: (n * x - total) * (n * x - total)), F.lit(0).cast("long"), lambda a, b: a + b)
    error = identity_error(rows, fitted)
    shares = F.array(*(F.lit(float(x)) for x in fitted.variances / fitted.total))
    found = whiten(rows.withColumn("deviation", away), fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of the embeddings table."""
    return whitened_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

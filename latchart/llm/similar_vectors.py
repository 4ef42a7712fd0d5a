"""Near-duplicate vectors by tiles of quantised products with exact confirmation.

Vectors are rounded to signed bytes.  How far each moved is measured, which
bounds the error of every product of two rounded vectors.  Only pairs that may
reach the threshold within these bounds are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.llm.components import components
from latchart.llm.staging import staged

SIMILARITY = 0.95
#: Vectors on each side of a tile, and rows of a tile multiplied at once.
TILE = 8192
STRIP = 512
#: Tasks that share the pairs of tiles, at most; beyond it a task compares several pairs in turn.
MOST_TASKS = 20_000


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as signed bytes, their steps, and the length of what rounding changed."""
    steps = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / steps).astype(np.int8)
    return codes, steps[:, 0], np.linalg.norm(vectors - codes * steps, axis=1)


def _forest(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Component labels after joining `left` and `right`."""
    left, right = np.r_[left, np.arange(len(labels))], np.r_[right, labels]
    while True:
        least, new = np.minimum(labels[left], labels[right]), labels.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _tile_links(tile: pd.DataFrame) -> pd.DataFrame:
    """Weighted link counts of a tile's vectors, and for each a smaller vector it is connected to."""
    tile = tile.sort_values(["side", "vec_id"], ignore_index=True)
    vectors = np.stack(tile.embedding).astype(np.float64)
    # Scaling first keeps the squares of very large and very small values in range.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes, steps, moved = quantised(vectors)
    # Sums of byte products below 2**24 are exact in single precision, where products are fastest.
    codes = codes.astype(np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64)
    split = int((tile.side == 0).sum())
    diagonal = split == len(tile)
    others = slice(0, None) if diagonal else slice(split, None)
    copies, links, labels = tile.copies.to_numpy(), np.zeros(len(tile), np.int64), np.arange(len(tile))
    for first in range(0, split, STRIP):
        rows = slice(first, min(first + STRIP, split))
        product = codes[rows] @ codes[others].T
        # The product errs by at most a's change, plus b's change times the length of rounded a.
        lengths = 1 + moved[rows]
        least = (SIMILARITY - 1e-9 - moved[rows, None] - lengths[:, None] * moved[None, others]) / (steps[rows, None] * steps[None, others])
        left, right = np.nonzero(product >= least)
        left, right = left + first, right + (others.start or 0)
        if diagonal:
            left, right = left[left < right], right[left < right]
        sure = np.zeros(len(left), bool)
        for at in range(0, len(left), 1 << 16):
            part = slice(at, at + (1 << 16))
            sure[part] = np.einsum("ij,ij->i", vectors[left[part]], vectors[right[part]]) >= SIMILARITY
        left, right = left[sure], right[sure]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        if len(left):
            labels = _forest(labels, left, right)
    ids = tile.vec_id.to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[labels], "links": links})[links > 0]


def similar_vector_groups(vectors: DataFrame) -> DataFrame:
    """Links between vectors with cosine 0.95 or more, and the groups they form.

    `vectors` has vec_id (long) and embedding (array of numbers); other columns
    are ignored.  Returns for each row: vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable) and kept.

    Vectors that are null, empty or zero, or hold null or non-finite values,
    link with nothing; so do vectors of different lengths with each other.
    Equal vectors are compared with the others once.  Rows that share a vec_id
    are separate vectors; a null id never names a group that has another id.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = staged(rows.select("vec_id", "embedding", good.alias("good"), F.when(good, F.xxhash64("embedding")).alias("key")))
    distinct = staged(rows.where("good").groupBy("key").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding")))

    sizes = distinct.groupBy(F.size("embedding").alias("length")).agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = distinct.withColumn("length", F.size("embedding")).join(sizes, "length")
    placed = placed.withColumn("own", F.pmod(F.xxhash64("key"), F.col("tiles"))).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    placed = placed.select(
        F.col("key").alias("vec_id"), "copies", "embedding", "length", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side")
    )
    # A set number of tasks, as the small input would else be merged into one that does all the work.
    pairs = sizes.agg(F.sum(F.col("tiles") * (F.col("tiles") + 1))).first()[0] or 1
    placed = placed.repartition(min(int(pairs), MOST_TASKS), "length", "i", "j")
    found = staged(placed.groupBy("length", "i", "j").applyInPandas(_tile_links, "a long, b long, links long"))
    groups = components(found.select("a", "b")).select(F.col("node").alias("key"), "component")
    links = found.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))

    linked = rows.where("good").select("vec_id", "key").join(distinct.select("key", "copies"), "key").join(links, "key", "left").join(groups, "key", "left")
    linked = linked.select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "key").alias("component"))
    smallest = linked.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("vec_id", "n_links", "component_id")
    alone = rows.where("not good").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return similar_vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

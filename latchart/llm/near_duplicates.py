"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle space gives two signature entries, its minimum
and its maximum over the document, so 64 hash evaluations a shingle make 128
entries.  Bands of four entries propose candidates; shared shingle sets decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.llm.components import components
from latchart.llm.rejection import with_text_hash, without_rows
from latchart.llm.staging import staged
from latchart.llm.texts import mixed, shingle_hashes, slice_words, text_slices

SHINGLE_WORDS = 5
#: Links need 100 * shared >= SIMILARITY * union.
SIMILARITY = 75
#: 64 permutations give 32 bands of four entries: a pair at similarity 0.75 is missed with probability 5e-6.
PERMUTATIONS = 64
BAND_ENTRIES = 4
#: Documents compared with each other in one task.
TILE = 512


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for part in text_slices(texts):
        words = slice_words(part, lower=True)
        for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            own = words.hashed[first:last]
            yield np.unique(shingle_hashes(own, min(SHINGLE_WORDS, max(1, len(own)))))


def _set_key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def min_max_signature(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Minima and maxima under each permutation, one row per non-empty set [bounds[i], bounds[i+1])."""
    factors = np.random.default_rng(11).integers(1, 2**62, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
    signature = np.empty((len(bounds) - 1, 2 * PERMUTATIONS), np.uint64)
    for i, factor in enumerate(factors):
        values = shingles * factor
        signature[:, i] = np.minimum.reduceat(values, bounds[:-1])
        signature[:, PERMUTATIONS + i] = np.maximum.reduceat(values, bounds[:-1])
    return signature


def _bands(signature: np.ndarray) -> np.ndarray:
    grouped = signature.reshape(len(signature), -1, BAND_ENTRIES)
    total = np.broadcast_to(np.arange(1, grouped.shape[1] + 1, dtype=np.uint64), grouped.shape[:2]).copy()
    for i in range(BAND_ENTRIES):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + grouped[:, :, i])
    return total.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_shingle_sets(batch.column(1)))
        for first in range(0, len(sets), 256):
            some = sets[first : first + 256]
            sizes = np.array([len(x) for x in some])
            bands: list = [None] * len(some)
            if full := np.flatnonzero(sizes).tolist():
                bounds = np.r_[0, np.cumsum(sizes[full])]
                for i, row in zip(full, _bands(min_max_signature(np.concatenate([some[i] for i in full]), bounds)), strict=True):
                    bands[i] = row
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(x).slice(first, len(some)) for x in (0, 2)), pa.array(sizes), pa.array([_set_key(x) for x in some]), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "key", "bands"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 512):
            sets = list(_shingle_sets(batch.column(0).slice(part, 512)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(x) for x in sets]), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], ["key", "shingles"]
            )


def _alike(shared, size_a, size_b):
    """Whether so many shared shingles make two sets of these sizes similar enough."""
    return 100 * shared >= SIMILARITY * (size_a + size_b - shared)


def _tile_links(tile: pd.DataFrame) -> pd.DataFrame:
    """Links between documents of different groups in a tile, one for each pair of groups it joins."""
    owner = np.repeat(np.arange(len(tile)), tile.n)
    shingles = np.concatenate(tile.shingles.to_list())
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    sizes, groups, side = tile.n.to_numpy(), tile.group.to_numpy(), tile.side.to_numpy()
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for i in np.flatnonzero(side == 0):
        first, last = (np.searchsorted(shingles, tile.shingles.iat[i], x) for x in ("left", "right"))
        spans = last - first
        at = np.arange(spans.sum()) + np.repeat(first - np.r_[0, np.cumsum(spans)[:-1]], spans)
        shared = np.bincount(owner[at], minlength=len(tile))
        for j in np.flatnonzero(_alike(shared, sizes[i], sizes) & (groups != groups[i])):
            found.setdefault((min(groups[i], groups[j]), max(groups[i], groups[j])), (tile.key.iat[i], tile.key.iat[j]))
    return pd.DataFrame(list(found.values()), columns=["a", "b"], dtype=np.int64)


def _links(docs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links (a, b) between set keys that give the components of all similar candidate pairs.

    A pair proposed by a band is compared unless it is already known to be
    connected: first every member of a bucket with the bucket's most typical
    member, then the rest in tiles.
    """
    sets = sketches.where("n_shingles > 0").dropDuplicates(["key"])
    buckets = sets.select("key", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = staged(buckets.join(crowded.select("bucket"), "bucket"))
    wanted = members.select("key").distinct()
    holders = sketches.join(wanted, "key", "left_semi").select(F.col("doc_id").alias("holder")).distinct()
    full = docs.join(holders, F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi").select("text")
    full = full.mapInArrow(_full_sets, "key long, shingles array<long>").join(wanted, "key", "left_semi").dropDuplicates(["key"])
    full = staged(full.withColumn("n", F.size("shingles")))

    # Shingles that no other candidate has cannot be shared; a document with too many of them has no link.
    alone = full.select("key", F.explode("shingles").alias("s")).groupBy("s").agg(F.count("*").alias("c"), F.min("key").alias("key"))
    alone = alone.where("c = 1").groupBy("key").agg(F.count("*").alias("alone"))
    fit = full.select("key", "n").join(alone, "key", "left").select("key", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).alias("common"))
    fit = fit.where(_alike(F.col("common"), F.col("n"), F.col("common")))
    members = staged(members.join(fit, "key"))

    typical = members.groupBy("bucket").agg(F.max(F.struct(F.col("common") / F.col("n"), "key")).getField("key").alias("centre"))
    pairs = members.join(typical, "bucket").where("key <> centre").select("key", "centre").distinct()
    centre = full.select(F.col("key").alias("centre"), F.col("n").alias("centre_n"), F.col("shingles").alias("centre_shingles"))
    shared = F.size(F.array_intersect("shingles", "centre_shingles"))
    near = pairs.join(full, "key").join(centre, "centre").where(_alike(shared, F.col("n"), F.col("centre_n")))
    near = staged(near.select(F.col("key").alias("a"), F.col("centre").alias("b")))

    grouped = components(near)
    open_members = members.join(grouped.withColumnRenamed("node", "key"), "key", "left")
    open_members = open_members.select("key", "bucket", F.coalesce("component", "key").alias("group"))
    mixed_buckets = open_members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.min("key").alias("b")).where("low <> high")
    open_members = staged(open_members.join(mixed_buckets.select("bucket", "b"), "bucket").select("key", "group", "b").distinct())
    clusters = components(open_members.select(F.col("key").alias("a"), "b")).withColumnRenamed("node", "key")
    tiles = clusters.groupBy("component").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("key"), F.col("tiles"))
    placed = clusters.join(tiles, "component").withColumn("own", own).join(open_members.select("key", "group").distinct(), "key")
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "key", "group", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side")
    )
    rest = placed.join(full, "key").groupBy("component", "i", "j").applyInPandas(_tile_links, "a long, b long")
    return near.union(staged(rest))


def _judged(docs: DataFrame) -> DataFrame:
    """The near-duplicate group of each row, with its text_hash."""
    docs = with_text_hash(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    sketches = staged(docs.mapInArrow(_sketches, "doc_id long, text_hash long, n_shingles long, key long, bands array<long>"))
    groups = components(_links(docs, sketches)).withColumnRenamed("node", "key")
    rows = sketches.select("doc_id", "text_hash", "n_shingles", "key").join(groups, "key", "left")
    # An empty set links with nothing: each such document is its own group.
    blank = rows.where("n_shingles = 0").select("doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"))
    rows = rows.where("n_shingles > 0").select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "key").alias("group"))
    smallest = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    rows = rows.join(smallest, "group").select("doc_id", "text_hash", "n_shingles", "component_id").union(blank)
    return rows.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents whose word-shingle sets are at least 75% alike.

    `docs` has `doc_id` (long) and `text`; other columns are ignored.  Returns a
    row for each row of `docs`: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links) and kept, true for the document that stays.

    A text of fewer than five words is one shingle; a null or blank text has
    none and links with nothing.  Rows with the same text are always grouped.
    Rows that share a doc_id are each judged by their own text.  A null doc_id
    never names a group while another member has an id; a group without any id
    has a null component_id and keeps all its rows.
    """
    return _judged(docs).drop("text_hash")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each near-duplicate group: the one with the smallest doc_id.

    Of rows that are equal in doc_id and text one stays, also where they have no id.
    """
    kept = without_rows(docs, _judged(docs).where("not kept"))
    # Texts are only moved to meet their copies where there are any.
    if docs.groupBy("doc_id", F.xxhash64("text")).count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))

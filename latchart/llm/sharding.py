"""A uniform shuffle into shards of exact size, through a communication matrix.

The rows lie in blocks.  How many rows each block sends to each shard is drawn
first, from the distribution that a uniform shuffle would give with these block
and shard sizes.  Each block is permuted and cut by its counts; each shard
permutes what it receives.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latchart.llm.ordered import uniform, with_position

SHARDS = 24
#: Blocks of rows, each permuted by the tasks that share it.
BLOCKS = 256
SEED = 977


def _drawn(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of `taken` rows are good: a hypergeometric number, for totals of any size.

    The probabilities follow from their ratios around the likeliest number.
    Beyond 12 deviations they are below the steps of a random number.
    """
    low, high = max(0, taken - bad), min(good, taken)
    total = good + bad
    if low == high:
        return low
    middle = min(max((taken + 1) * (good + 1) // (total + 2), low), high)
    reach = 40 + int(12 * (taken * (good / total) * (bad / total) * ((total - taken) / (total - 1))) ** 0.5)
    first, last = max(low, middle - reach), min(high, middle + reach)
    at = np.arange(first, last, dtype=np.float64)
    steps = np.log((good - at) / (at + 1)) + np.log((taken - at) / (bad - taken + at + 1))
    chances = np.r_[0, np.cumsum(steps)]
    sums = np.cumsum(np.exp(chances - chances.max()))
    return first + int(np.searchsorted(sums, rng.random() * sums[-1], "right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; block and shard totals hold exactly."""
    rng, left, matrix = np.random.default_rng(seed), list(shards), []
    for size in blocks:
        row, rest = [], sum(left)
        for at, wanted in enumerate(left):
            rest -= wanted
            row.append(_drawn(rng, wanted, rest, size) if size else 0)
            size -= row[-1]
            left[at] -= row[-1]
        matrix.append(row)
    return matrix


def shuffle_to_shards(rows: DataFrame, identity: list[Column], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """`rows` with `shard` (0 to shards - 1) and `slot` (from 0, without gaps), uniformly at random.

    Shard sizes differ by one row at most.  `identity` gives the columns that
    tell rows apart; only rows equal in them may swap places between reruns.
    Equal rows are numbered first, so that each is placed on its own.
    """
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy(*identity).orderBy(F.lit(0))))
    identity = [*identity, F.col("_copy")]
    order = uniform(*identity, seed=seed)
    blocked = rows.withColumns({"_block": F.pmod(F.xxhash64(F.lit(seed + 1), *identity), F.lit(BLOCKS)), "_order": order, "_again": uniform(*identity, seed=seed + 2)})
    found = {x["_block"]: x["n"] for x in blocked.groupBy("_block").agg(F.count("*").alias("n")).collect()}  # BLOCKS rows at most
    total = sum(found.values())
    matrix = communication_matrix([found.get(x, 0) for x in range(BLOCKS)], [(total + x) // shards for x in range(shards)], seed)
    ends = F.from_json(F.lit(json.dumps(np.cumsum(matrix, axis=1).tolist())), "array<array<bigint>>")
    placed = with_position(blocked, "_block", "_order", "_place")
    mine = F.get(ends, F.col("_block").cast("int"))
    shard = F.size(F.filter(mine, lambda end: end <= F.col("_place"))).cast("int")
    return with_position(placed.withColumn("shard", shard), "shard", "_again", "slot").drop("_copy", "_block", "_order", "_again", "_place")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """`docs` with all columns and their `shard` and `slot`.

    Null texts and ids count as values of their own; repeated rows are separate
    rows and are placed independently of each other's number.  Columns of
    `docs` named shard or slot return as input_shard and input_slot.

    Places are drawn for ids and text hashes; the texts move once, to meet them.
    """
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    placed = shuffle_to_shards(docs.select(key), [F.col("key")], shards)
    places = placed.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("places"))
    rows = docs.select(key, F.struct(*(docs[x].alias(_free_name(x, docs.columns)) for x in docs.columns)).alias("row")).join(places, "key")
    copy = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    return rows.select("row", F.get("places", copy - 1).alias("place")).select("row.*", "place.*")


def _free_name(column: str, taken: list[str]) -> str:
    """`column`, or a new name for it where it is one of a result."""
    if column.lower() in ("shard", "slot"):
        while column in taken or column.lower() in ("shard", "slot"):
            column = f"input_{column}"
    return column


def documents_in_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the law `rows` keeps shard sizes at most one row apart."""
    text = F.coalesce("text", F.lit(""))
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shuffle_to_shards(rows, [F.col("doc_id"), F.col("size"), F.col("text_crc32")])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Toxicity scores from boosted trees over dense text features, with isotonic calibration.

The lexicon is learned: word beginnings that toxic training texts hold far more
often than clean ones.  Beginnings also cover inflected forms never seen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.llm.rejection import with_text_hash, without_rows
from latchart.llm.staging import staged
from latchart.llm.texts import TextSlice, range_hashes, slice_words, text_slices

#: Word beginnings in the lexicon, in UTF-8 bytes; shorter words count as a whole.
STEM_BYTES = (4, 6)
#: At most about so many labelled rows are used for training.
TRAINING_ROWS = 20_000
#: A lexicon entry is in this many toxic training texts, and this many times likelier there than in clean ones.
LEAST_TOXIC_TEXTS = 4
LEAST_RATIO = 20.0
LEXICON_SIZE = 5_000
#: Words of address in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "you're", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta", "vous", "votre", "usted", "ustedes", "tus", "ti")
#: Words around a lexicon word in which a word of address counts as near.
REACH = 3
FEATURES = ("stems_4", "stems_6", "hits", "addressed", "capitals", "marks", "obfuscated", "length")
REJECTED_FROM = 0.5


def _stems(part: TextSlice, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    return [range_hashes(part.data, start, np.minimum(start + size, end), lower=True) for size in STEM_BYTES]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each stem occurs; a row for each stem of a slice."""
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for part in text_slices(batch.column(0)):
            words = slice_words(part)
            for stems in _stems(part, words.start, words.end):
                own = [np.unique(stems[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
                values, place = np.unique(np.concatenate(own), return_inverse=True)
                weight = np.repeat(toxic[part.first : part.first + len(part)], [len(x) for x in own])
                counts = [np.bincount(place, x, len(values)).astype(np.int64) for x in (weight, 1 - weight)]
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), *map(pa.array, counts)], ["stem", "toxic", "clean"])


def learned_lexicon(training: DataFrame) -> np.ndarray:
    """Hashes of the stems that mark toxic texts, LEXICON_SIZE at most; `training` has text and toxic (0 or 1)."""
    totals = training.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    stems = training.select("text", "toxic").mapInArrow(_count_stems, "stem long, toxic long, clean long")
    stems = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.col("toxic") / (totals[0] or 1) / ((F.col("clean") + 0.5) / ((totals[1] or 0) + 1))
    best = stems.where((F.col("toxic") >= LEAST_TOXIC_TEXTS) & (ratio >= LEAST_RATIO)).orderBy(F.desc("toxic"), "stem").limit(LEXICON_SIZE)
    return np.sort(np.array([x.stem for x in best.select("stem").collect()], np.int64).view(np.uint64))


def _share(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The share of marked entries between successive bounds; 0 where there are none."""
    total = np.r_[0, np.cumsum(marks)]
    return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def _features(lexicon: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    address = np.array([x.encode() for x in SECOND_PERSON])
    joined = np.frombuffer(b"".join(address.tolist()), np.uint8)
    ends = np.cumsum([len(x) for x in address.tolist()])
    address = np.sort(range_hashes(joined, np.r_[0, ends[:-1]], ends))

    def of_slice(part: TextSlice) -> list[np.ndarray]:
        data, words = part.data, slice_words(part, lower=True)
        short, long_ = (np.isin(x, lexicon) for x in _stems(part, words.start, words.end))
        hit = short | long_
        called = np.r_[0, np.cumsum(np.isin(words.hashed, address))]
        at = np.arange(len(hit))
        owner = np.repeat(np.arange(len(part)), np.diff(words.bounds))
        low = np.maximum(at - REACH, words.bounds[:-1][owner])
        high = np.minimum(at + REACH + 1, words.bounds[1:][owner])
        upper, letter = (data >= 65) & (data <= 90), ((data | 32) >= 97) & ((data | 32) <= 122)
        odd = ((data >= 48) & (data <= 57)) | np.isin(data, np.frombuffer(b"@$*_", np.uint8))
        inner = np.zeros(len(data), bool)
        inner[1:-1] = odd[1:-1] & letter[:-2] & letter[2:]
        edges = np.r_[part.bounds[:-1], part.bounds[1:] - 1]
        inner[edges[(edges >= 0) & (edges < len(data))]] = False
        n_words = np.diff(words.bounds)
        capitals = _share(upper, part.bounds) / np.maximum(_share(letter, part.bounds), 1e-9)
        return [
            _share(short, words.bounds), _share(long_, words.bounds), np.log1p(_share(hit, words.bounds) * n_words),
            _share(hit & (called[high] > called[low]), words.bounds), capitals, _share((data == 33) | (data == 63), part.bounds), _share(inner, part.bounds), np.log1p(n_words),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([*(batch.column(x).slice(part.first, len(part)) for x in (0, 2)), *map(pa.array, of_slice(part))], ["doc_id", "text_hash", *FEATURES])

    return run


def _judged(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """The toxicity score of each row, with its text_hash."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))
    docs = with_text_hash(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
    labels = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("long").alias("toxic"))
    labels = labels.withColumn("fold", fold).where("fold > 0")
    share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    training = docs.join(labels, "doc_id").where("fold > 1")
    rows = staged(docs.mapInArrow(_features(learned_lexicon(training)), "doc_id long, text_hash long, " + ", ".join(f"{x} double" for x in FEATURES)))
    rows = rows.withColumn("fold", fold)
    result = ("doc_id", "text_hash", (F.col("fold") == 0).alias("held_out"), "score", (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"))

    known = staged(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.drop("fold").join(labels, "doc_id")))
    classes = {x.toxic: x.n for x in known.where("fold > 1").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(classes) < 2:
        return rows.withColumn("score", F.lit(float(next(iter(classes), 0)))).select(*result)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=3).fit(known.where("fold > 1").coalesce(2))
    held = known.where("fold = 1")
    margin = vector_to_array("probability")[1].alias("margin")
    scored = trees.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)).select("doc_id", "text_hash", "fold", margin)
    if not held.where("toxic = 1").limit(1).count() or not held.where("toxic = 0").limit(1).count():
        return scored.withColumn("score", F.col("margin")).select(*result)
    calibration = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(trees.transform(held).select(F.col("toxic").cast("double"), margin))
    return calibration.transform(scored).select(*result)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """A score from 0 to 1 for each text; higher means likelier toxic.

    `docs` has doc_id and text; `labels` has doc_id and toxic (0 or 1).  Other
    columns are ignored.  Rows whose crc32(doc_id) is divisible by `folds` are
    held out: their labels are never used.  One fold of the rest calibrates, the
    others train.  Returns doc_id, held_out, score and predicted (0 or 1).

    Null and empty texts are scored like any other.  A null doc_id counts as
    held out.  Of several labels of a document the highest holds.  Where the
    training labels lack one of the classes, every score is the share of toxic
    ones, 0 without labels.
    """
    return _judged(docs, labels, folds).drop("text_hash")


def drop_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without those predicted to be toxic."""
    return without_rows(docs, _judged(docs, labels).where("predicted = 1"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every row of the documents table."""
    return toxicity_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))

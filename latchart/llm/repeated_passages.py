"""Removing word passages that an earlier document already holds.

Every word starts a suffix.  Suffixes are dealt to groups by a prefix of one or
more words: common prefixes are lengthened until each group fits one task.
Suffixes that share their first thirteen words meet in one node of the group's
tree at that depth, and a node with several documents is a repeated passage.
The tree is kept as its sorted nodes at that depth; no other depth is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.llm.repeats import Findings, doc_key, firsts, from_planes, group_rows, planes, text_blocks, to_blocks
from latchart.llm.staging import staged
from latchart.llm.texts import TextSlice, Words, shingle_hashes, slice_words, text_slices

#: Words of a passage that must repeat before it is removed.
PASSAGE_WORDS = 13
#: Prefix lengths tried in turn, in words.
PREFIX_WORDS = (1, 2, 4, 8, 13)
#: Prefixes are counted by hash, in this many bins for each length.
PREFIX_BINS = 1 << 14
#: Suffixes that one task holds in memory.
GROUP_SUFFIXES = 4_000_000
#: Text bytes whose suffixes are packed together.
BLOCK_BYTES = 8 << 20
KEPT = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()})


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and document (by position in the slice) of every passage-long window."""
    counts = np.diff(words.bounds)
    fit = np.maximum(counts - PASSAGE_WORDS + 1, 0)
    owner = np.repeat(np.arange(len(counts)), fit)
    return np.arange(fit.sum()) + np.repeat(words.bounds[:-1] - np.r_[0, np.cumsum(fit)[:-1]], fit), owner


def _prefix_bins(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    return (shingle_hashes(words.hashed, size)[at] % np.uint64(PREFIX_BINS)).astype(np.int64)


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(PREFIX_WORDS), PREFIX_BINS), np.int64)
    for batch in batches:
        for part in text_slices(batch.column(0)):
            words = slice_words(part)
            at, _ = _windows(words)
            if len(at):
                for row, size in zip(counts, PREFIX_WORDS, strict=True):
                    row += np.bincount(_prefix_bins(words, at, size), minlength=PREFIX_BINS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(counts.size)), pa.array(counts.ravel())], ["bin", "n"])


def suffix_groups(counts: np.ndarray, most: int = GROUP_SUFFIXES) -> np.ndarray:
    """The group of each prefix bin, lengths by row; -1 where the prefix must be lengthened."""
    groups, group, held = np.full(counts.shape, -1), 0, 0
    for level in range(len(counts)):
        for at in np.flatnonzero((counts[level] > 0) & ((counts[level] <= most) | (level == len(counts) - 1))):
            if held and held + counts[level, at] > most:
                group, held = group + 1, 0
            groups[level, at] = group
            held += counts[level, at]
    return groups


def _suffixes(groups: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    number = max(1, int(groups.max()) + 1)

    def windows_of(part: TextSlice, docs: np.ndarray) -> tuple[np.ndarray, ...]:
        words = slice_words(part)
        at, owner = _windows(words)
        if not len(at):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
        group = np.full(len(at), -1)
        for row, size in zip(groups, PREFIX_WORDS, strict=True):
            if not len(open_ := np.flatnonzero(group < 0)):
                break
            group[open_] = row[_prefix_bins(words, at[open_], size)]
        return group, shingle_hashes(words.hashed, PASSAGE_WORDS)[at], docs[part.first + owner]

    def packed(parts: list[tuple[np.ndarray, ...]], turn: int) -> Iterator[pa.RecordBatch]:
        group, digest, doc = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.lexsort((doc, digest, group))
        group, digest, doc = group[order], digest[order], doc[order]
        once = firsts(group, digest, doc)
        group, digest, doc = group[once], digest[once], doc[once]
        settled = ~firsts(group, digest)
        docs, place = np.unique(doc, return_inverse=True)
        rows = [(-1 - turn % number, np.flatnonzero(settled))]
        first = np.flatnonzero(~settled)
        rows += [(g, first[at]) for g, at in group_rows(group[first])]
        for g, at in rows:
            own, mine = np.unique(place[at], return_inverse=True)
            digests = digest[at] if g < 0 else np.diff(digest[at], prepend=np.uint64(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([g]), pa.array([docs[own]], pa.list_(pa.int64())), pa.array([planes(mine.astype(np.uint32))], pa.binary()), pa.array([planes(digests)], pa.binary())],
                ["group", "docs", "owners", "digests"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, turn = [], 0, 0
        for batch in batches:
            docs = batch.column(0).to_numpy()
            turn += int(docs[0] % number) if len(docs) else 0
            for part in text_slices(batch.column(1)):
                parts.append(windows_of(part, docs))
                held += len(part.data)
                if held >= BLOCK_BYTES:
                    yield from packed(parts, turn)
                    parts, held, turn = [], 0, turn + 1
        if parts:
            yield from packed(parts, turn)

    return run


def _repeated_nodes(group: pa.Table, blocks: int) -> pa.Table:
    """The windows of a group that also start in a smaller document, by block of texts."""
    settled = group.column("group")[0].as_py() < 0
    docs, digests = [], []
    for ids, owners, packed in zip(group.column("docs"), group.column("owners"), group.column("digests"), strict=True):
        docs.append(ids.values.to_numpy()[from_planes(owners.as_py(), np.uint32)])
        values = from_planes(packed.as_py(), np.uint64)
        digests.append(values if settled else np.cumsum(values))
    doc, digest = np.concatenate(docs), np.concatenate(digests)
    if not settled:
        order = np.lexsort((doc, digest))
        doc, digest = doc[order], digest[order]
        starts = np.flatnonzero(firsts(digest))
        smallest = np.repeat(doc[starts], np.diff(np.r_[starts, len(doc)]))
        doc, digest = doc[doc > smallest], digest[doc > smallest]
    return to_blocks(doc, blocks, repeated=digest)


def _cut(texts: pa.Table, packed: pa.Table) -> pa.Table:
    """Texts of a block without the words that their repeated windows cover."""
    findings, cut = Findings(packed, repeated=np.uint64), []
    for batch in texts.select(["doc", "doc_id", "text"]).to_batches():
        docs = batch.column(0).to_numpy()
        for part in text_slices(batch.column(2)):
            words = slice_words(part)
            at, owner = _windows(words)
            digests = shingle_hashes(words.hashed, PASSAGE_WORDS)[at] if len(at) else np.zeros(0, np.uint64)
            windows = np.searchsorted(owner, np.arange(len(part) + 1))
            covers = np.zeros(len(words.hashed) + 1, np.int64)
            for i in range(len(part)):
                (repeated,) = findings.of(docs[part.first + i])
                if len(repeated):
                    own = slice(windows[i], windows[i + 1])
                    hit = at[own][np.isin(digests[own], repeated)]
                    np.add.at(covers, hit, 1)
                    np.add.at(covers, hit + PASSAGE_WORDS, -1)
            kept = np.cumsum(covers)[:-1] == 0
            cut.append(_kept_words(batch.column(1).slice(part.first, len(part)), part, words, kept))
    return pa.Table.from_batches(cut, KEPT)


def _kept_words(ids: pa.Array, part: TextSlice, words: Words, kept: np.ndarray) -> pa.RecordBatch:
    """The kept words of each document, joined by one space, with counts."""
    data = np.r_[part.data, np.uint8(32)]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start[kept]] += 1
    inside[words.end[kept]] -= 1
    mask = np.cumsum(inside)[:-1] > 0
    last = np.zeros(len(words.start), bool)
    texts, n_kept = [], []
    total = np.r_[0, np.cumsum(kept)]
    for i in range(len(part)):
        own = slice(words.bounds[i], words.bounds[i + 1])
        n_kept.append(int(total[own.stop] - total[own.start]))
        if n_kept[-1]:
            last[own.start + np.flatnonzero(kept[own])[-1]] = True
    gaps = words.end[kept & ~last]
    data[gaps] = 32
    mask[gaps] = True
    for first, end in zip(part.bounds[:-1], part.bounds[1:], strict=True):
        texts.append(data[first:end][mask[first:end]].tobytes())
    n_words = np.diff(words.bounds)
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n_words), pa.array(n_words - np.array(n_kept)), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"]
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Texts without passages of thirteen or more words that a document with a smaller id also holds.

    `docs` has `doc_id` and `text`; other columns are ignored.  Returns doc_id,
    n_words, n_removed and kept_text, the remaining words joined by one space,
    for each row.  All windows are judged on the input texts.

    Null and blank texts have no words.  A null doc_id counts as larger than
    every other.  Rows with the same doc_id never remove each other's words.
    """
    rows = docs.select(doc_key().alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = np.zeros((len(PREFIX_WORDS), PREFIX_BINS), np.int64)
    bins = rows.select("text").mapInArrow(_count_prefixes, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    for row in bins.where("n > 0").collect():  # at most one number for each bin
        counts.flat[row.bin] = row.n
    blocks = rows.select("doc", "text").mapInArrow(_suffixes(suffix_groups(counts)), "group long, docs array<long>, owners binary, digests binary")
    texts = text_blocks(rows)
    found = staged(blocks.groupBy("group").applyInArrow(lambda group: _repeated_nodes(group, texts), "block long, docs binary, repeated binary"))
    rows = rows.withColumn("block", F.pmod("doc", F.lit(texts)))
    return rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the documents after removal of repeated passages."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))

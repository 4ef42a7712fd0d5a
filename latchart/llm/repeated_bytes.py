"""Removing byte passages that occur earlier in the corpus, through sorted sample suffixes.

Of the suffixes of all texts only samples are sorted: in every 100-byte window
the sample is the position whose 32-byte seed has the smallest hash, so equal
windows have their sample at the same place.  The verdict for all other
suffixes is induced from their sample: where the whole neighbourhood of a
sample occurs earlier, all its windows do; where only its seed does, its windows
are compared one by one in a second round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.llm.repeats import BLOCK_BYTES as TEXT_BLOCK_BYTES
from latchart.llm.repeats import Findings, doc_key, firsts, from_planes, group_rows, planes, text_blocks, to_blocks
from latchart.llm.staging import staged
from latchart.llm.texts import range_hashes, text_slices

#: Bytes of a passage that must repeat before it is removed.
PASSAGE_BYTES = 100
#: Bytes hashed to choose and match samples.
SEED_BYTES = 32
#: Text bytes whose samples meet in one group.
GROUP_BYTES = 64 << 20
#: Single windows that meet in one group, and that are packed together.
GROUP_WINDOWS = 1 << 20
#: Text bytes whose samples are packed together, and the most handled at once of one long text.
BLOCK_BYTES = 8 << 20
CHUNK_BYTES = 2 << 20

_PLACE = np.uint64((1 << 31) - 1)
#: What a block holds for each entry: hash to group by, hash to compare by, document, first window, windows.
_FIELDS = {"seed": np.uint64, "context": np.uint64, "owner": np.uint32, "start": np.uint32, "count": np.uint8}
_BLOCK = "group long, docs array<long>, " + ", ".join(f"{x} binary" for x in _FIELDS)
_PACKED = pa.schema({"group": pa.int64(), "docs": pa.list_(pa.int64()), **dict.fromkeys(_FIELDS, pa.binary())})
#: What is known of some windows: all occur earlier, or only the seed of their sample is shared.
REPEATED, OPEN, NEW = 0, 1, 2
_FOUND = {"start": np.int32, "count": np.int16, "state": np.int8}
_KEPT = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()})


def _chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """First document, bytes, document bounds and text offset of the first byte; long texts come in overlapping parts."""
    for part in text_slices(texts):
        if len(part.data) <= CHUNK_BYTES:
            yield part.first, part.data, part.bounds, 0
            continue
        for at in range(0, len(part.data) - PASSAGE_BYTES + 1, CHUNK_BYTES):
            data = part.data[at : at + CHUNK_BYTES + PASSAGE_BYTES - 1]
            yield part.first, data, np.array([0, len(data)]), at


def _range_of_windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    fit = np.maximum(np.diff(bounds) - PASSAGE_BYTES + 1, 0)
    return np.arange(fit.sum()) + np.repeat(bounds[:-1] - np.r_[0, np.cumsum(fit)[:-1]], fit), np.repeat(np.arange(len(fit)), fit)


def sample_suffixes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seed hash, context hash, document, first window and number of windows of each sample."""
    start, owner = _range_of_windows(bounds)
    if not len(start):
        return tuple(np.zeros(0, x) for x in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    at = np.arange(len(data) - SEED_BYTES + 1)
    seeds = range_hashes(data, at, at + SEED_BYTES)
    # The place breaks ties, so the leftmost smallest seed wins in every copy of a window.
    least, width = (seeds & ~_PLACE) | at.astype(np.uint64), 1
    while 2 * width <= PASSAGE_BYTES - SEED_BYTES + 1:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = PASSAGE_BYTES - SEED_BYTES + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    place = (least[start] & _PLACE).astype(np.int64)
    first = np.flatnonzero(firsts(owner, place))
    count = np.diff(np.r_[first, len(start)])
    begin, place = start[first], place[first]
    context = range_hashes(data, begin, begin + count - 1 + PASSAGE_BYTES) + (place - begin).astype(np.uint64)
    return seeds[place], context, owner[first], begin, count


def _sampled(batch: pa.RecordBatch) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Samples of each chunk, with documents by position in the batch and windows by place in their text."""
    for first, data, bounds, offset in _chunks(batch.column(1)):
        seed, context, owner, begin, count = sample_suffixes(data, bounds)
        yield len(data), (seed, context, first + owner, begin - bounds[owner] + offset, count)


def _single_windows(texts: pa.Table, findings: Findings) -> Iterator[tuple[np.ndarray, ...]]:
    """Every window that a sample left open, as an entry of its own."""
    for batch in texts.select(["doc", "text"]).to_batches():
        docs = batch.column(0).to_numpy()
        for part in text_slices(batch.column(1)):
            begin, doc = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, number in enumerate(docs[part.first : part.first + len(part)]):
                starts, counts, states = findings.of(number)
                starts, counts = starts[states == OPEN].astype(np.int64), counts[states == OPEN].astype(np.int64)
                starts = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
                begin.append(starts + part.bounds[i])
                doc.append(np.full(len(starts), number))
            begin, doc = np.concatenate(begin), np.concatenate(doc)
            digest = range_hashes(part.data, begin, begin + PASSAGE_BYTES)
            offset = part.bounds[np.searchsorted(part.bounds, begin, "right") - 1]
            yield digest, np.zeros_like(digest), doc, begin - offset, np.ones_like(begin)


def _packed(parts: list[tuple[np.ndarray, ...]], groups: int, turn: int) -> Iterator[pa.RecordBatch]:
    """Entries by group; those repeated within these parts are settled and only pass through."""
    seed, context, doc, start, count = (np.concatenate(x) for x in zip(*parts, strict=True))
    group = (seed % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((start, doc, context, seed, group))
    seed, context, doc, start, count, group = (x[order] for x in (seed, context, doc, start, count, group))
    new = firsts(seed, context)
    old, new = np.flatnonzero(~new), np.flatnonzero(new)
    for g, at in [(-1 - turn % groups, old), *((g, new[rows]) for g, rows in group_rows(group[new]))]:
        docs, owner = np.unique(doc[at], return_inverse=True)
        fields = {"seed": np.diff(seed[at], prepend=np.uint64(0)), "context": context[at], "owner": owner, "start": start[at], "count": count[at]}
        if g < 0:
            fields["seed"] = fields["context"] = np.zeros(0, np.uint64)
        values = [pa.array([planes(x.astype(_FIELDS[name]))], pa.binary()) for name, x in fields.items()]
        yield pa.RecordBatch.from_arrays([pa.array([g]), pa.array([docs], pa.list_(pa.int64())), *values], ["group", "docs", *fields])


def _all_samples(groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, turn = [], 0, 0
        for batch in batches:
            docs = batch.column(0).to_numpy()
            turn += int(docs[0] % groups) if len(docs) else 0
            for size, (seed, context, owner, start, count) in _sampled(batch):
                parts.append((seed, context, docs[owner], start, count))
                held += size
                if held >= BLOCK_BYTES:
                    yield from _packed(parts, groups, turn)
                    parts, held, turn = [], 0, turn + 1
        if parts:
            yield from _packed(parts, groups, turn)

    return run


def _open_windows(groups: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, packed: pa.Table) -> pa.Table:
        findings = Findings(packed, **_FOUND)
        found, parts, held = [], [], 0
        turn = texts.column("block")[0].as_py() if len(texts) else 0
        for part in _single_windows(texts, findings) if (findings.columns["state"] == OPEN).any() else ():
            parts.append(part)
            held += len(part[0])
            if held >= GROUP_WINDOWS:
                found.extend(_packed(parts, groups, turn))
                parts, held, turn = [], 0, turn + 1
        return pa.Table.from_batches([*found, *(_packed(parts, groups, turn) if parts else ())], _PACKED)

    return run


def _judged(group: pa.Table, blocks: int) -> pa.Table:
    """Windows that occur earlier, and those that are open, by block of texts."""
    settled = group.column("group")[0].as_py() < 0
    parts = {name: [from_planes(x.as_py(), kind) for x in group.column(name)] for name, kind in _FIELDS.items()}
    doc = np.concatenate([ids.values.to_numpy()[own] for ids, own in zip(group.column("docs"), parts["owner"], strict=True)])
    start, count = np.concatenate(parts["start"]), np.concatenate(parts["count"])
    if settled:
        state = np.zeros(len(doc), np.int8)
    else:
        seed, context = np.concatenate([np.cumsum(x) for x in parts["seed"]]), np.concatenate(parts["context"])
        order = np.lexsort((start, doc, context, seed))
        doc, start, count, seed, context = (x[order] for x in (doc, start, count, seed, context))
        new = firsts(seed, context)
        begin = np.flatnonzero(firsts(seed))
        contexts = np.repeat(np.add.reduceat(new.astype(np.int64), begin), np.diff(np.r_[begin, len(seed)]))
        state = np.where(~new, REPEATED, np.where(contexts > 1, OPEN, NEW)).astype(np.int8)
    keep = state != NEW
    doc, values = doc[keep], {"start": start[keep], "count": count[keep], "state": state[keep]}
    table = to_blocks(doc, blocks, **{name: values[name].astype(kind) for name, kind in _FOUND.items()})
    open_windows = np.bincount(np.unique(doc % blocks, return_inverse=True)[1], values["count"] * (values["state"] == OPEN), len(table))
    return table.append_column("windows", pa.array(open_windows.astype(np.int64)))


def _cut(texts: pa.Table, packed: pa.Table) -> pa.Table:
    """Texts of a block without the bytes that repeated windows cover."""
    findings, cut = Findings(packed, **_FOUND), []
    for batch in texts.select(["doc", "doc_id", "text"]).to_batches():
        docs = batch.column(0).to_numpy()
        for part in text_slices(batch.column(2)):
            sizes, removed, spans, kept = np.diff(part.bounds), [], [], []
            for i, size in enumerate(sizes):
                own = part.data[part.bounds[i] : part.bounds[i + 1]]
                start, count, state = findings.of(docs[part.first + i])
                begin = start[state == REPEATED].astype(np.int64)
                end = begin + count[state == REPEATED] - 1 + PASSAGE_BYTES
                cover = np.zeros(size + 1, np.int64)
                np.add.at(cover, np.minimum(begin, size), 1)
                np.add.at(cover, np.minimum(end, size), -1)
                gone = np.cumsum(cover)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int((gone & ~np.r_[False, gone[:-1]]).sum()) if size else 0)
                kept.append(own[~gone].tobytes())
            ids = batch.column(1).slice(part.first, len(part))
            cut.append(pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(removed), pa.array(spans), pa.array(kept, pa.binary())], schema=_KEPT))
    return pa.Table.from_batches(cut, _KEPT)


def _numbered(rows: DataFrame) -> DataFrame:
    """`rows` with a number in `doc` that no other row has; where ids repeat, rows are numbered in their order."""
    if rows.groupBy("doc").count().where("count > 1").isEmpty():
        return rows
    return staged(rows.orderBy("doc", F.xxhash64("text")).withColumn("doc", F.monotonically_increasing_id()))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Texts, as UTF-8, without every 100-byte passage that starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further left in the same
    one.  `docs` has `doc_id` and `text`; other columns are ignored.  Returns
    doc_id, n_bytes, n_removed, n_spans (runs removed) and kept (binary: a cut
    may split a character) for each row.  Passages are judged on the input.

    Null texts are empty.  A null doc_id counts as larger than every other.
    Rows that share a doc_id, or have none, are separate documents in the order
    of their text hashes, so that the first of equal texts stays.
    """
    rows = _numbered(docs.select(doc_key().alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), "text"))
    blocks = text_blocks(rows)
    found = "block long, docs binary, " + ", ".join(f"{x} binary" for x in _FOUND) + ", windows long"

    def judge(entries: DataFrame) -> DataFrame:
        return staged(entries.groupBy("group").applyInArrow(lambda group: _judged(group, blocks), found))

    texts = rows.withColumn("block", F.pmod("doc", F.lit(blocks)))
    samples = judge(rows.select("doc", "text").mapInArrow(_all_samples(1 + blocks * TEXT_BLOCK_BYTES // GROUP_BYTES), _BLOCK))
    groups = 1 + (samples.agg(F.sum("windows")).first()[0] or 0) // GROUP_WINDOWS
    windows = judge(texts.groupBy("block").cogroup(samples.groupBy("block")).applyInArrow(_open_windows(groups), _BLOCK))
    known = samples.union(windows)
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the documents after removal of repeated byte passages."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

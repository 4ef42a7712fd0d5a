"""Finding repeated digests across a corpus with one compact shuffle.

Tasks send sorted, packed columns of digests instead of a row for each window.
Repeats inside one task's block are settled there, so a passage that a large
part of the corpus shares reaches the shuffle once for each block, never once
for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes of the documents whose findings are gathered together.
BLOCK_BYTES = 16 << 20
#: Sorts documents without an id after all others.
NO_ID = 2**63 - 1


def doc_key(column: str = "doc_id") -> Column:
    """The id as a long that is never null; a missing id sorts last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def planes(values: np.ndarray) -> bytes:
    """The bytes of an integer column, all lowest bytes first, so that small numbers compress away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(packed: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(width, len(packed) // width).T).view(kind).ravel()


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all sorted `columns` begins."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    change = np.zeros(len(columns[0]) - 1, bool)
    for column in columns:
        change |= column[1:] != column[:-1]
    return np.r_[0, np.flatnonzero(change) + 1]


def firsts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row of each run of equal rows."""
    marks = np.zeros(len(columns[0]), bool)
    marks[runs(*columns)] = True
    return marks


def group_rows(groups: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each group of a sorted column, with its rows."""
    bounds = np.r_[runs(groups), len(groups)]
    for first, last in zip(bounds[:-1], bounds[1:], strict=True):
        yield int(groups[first]), slice(first, last)


def text_blocks(rows: DataFrame) -> int:
    """How many blocks hold the texts of `rows` at about BLOCK_BYTES each; odd, so that even ids use all."""
    return (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES | 1


def to_blocks(docs: np.ndarray, blocks: int, **columns: np.ndarray) -> pa.Table:
    """Findings packed for the block that holds each document's text, a row for each block."""
    block = docs % blocks
    order = np.argsort(block, kind="stable")
    rows = [(number, order[at]) for number, at in group_rows(block[order])]
    values = {name: pa.array([planes(x[at]) for _, at in rows], pa.binary()) for name, x in {"docs": docs, **columns}.items()}
    return pa.table({"block": pa.array([number for number, _ in rows], pa.int64()), **values})


class Findings:
    """What all groups found in one block of texts, by document."""

    def __init__(self, packed: pa.Table, **kinds: type):
        kinds = {"docs": np.int64, **kinds}
        columns = {name: np.concatenate([np.zeros(0, kind), *(from_planes(x.as_py(), kind) for x in packed.column(name))]) for name, kind in kinds.items()}
        order = np.argsort(columns["docs"], kind="stable")
        self.columns = {name: x[order] for name, x in columns.items()}

    def of(self, doc: int) -> tuple[np.ndarray, ...]:
        docs, *columns = self.columns.values()
        at = slice(np.searchsorted(docs, doc), np.searchsorted(docs, doc, "right"))
        return tuple(x[at] for x in columns)

"""Text probabilities from mixed bit predictors, beside a word-frequency baseline.

Texts are split into units: a word with the white space after it.  The bytes of
a unit are coded by a prefix code and predicted bit by bit.  Each of several
contexts inside the unit predicts the bit from exact counts; logistic mixing
adds the predictions with weights that depend on the place in the code.  Counts
are kept for each context that occurs, spread over groups by context, and sent
to the distinct units that need them.

What follows what is learned from pairs of neighbouring units: the count of a
pair is mixed with the probability of its second unit alone, the more so the
less is known about the first.  Pairs are spread over groups like the units.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.llm.repeats import firsts, from_planes, group_rows, planes
from latchart.llm.staging import discard, staged
from latchart.llm.texts import TextSlice, cut_texts, mixed, range_hashes, slice_words, text_slices, word_ranges

#: Preceding bytes that each predictor sees; one more sees the word so far, whatever its length.
NEAR_BYTES = (2, 4)
CONTEXTS = (*NEAR_BYTES, "word")
#: Text bytes whose words and units are looked up together.
BLOCK_BYTES = 16 << 20
#: Bytes of distinct units predicted at once, few enough for the processor's cache.
PART_BYTES = 1 << 16
#: What the second unit of a pair alone may weigh against the pair's count; the best is learned for each level of the first unit's count.
STRENGTHS = 4.0 ** np.arange(-1, 7)
#: Levels of counts, a factor of two apart.
LEVELS = 48
#: Lowest logarithm of a probability that two bytes hold.
FAINTEST = -60000
#: Added to both counts of a bit.
PRIOR = 0.4


@dataclass
class Code:
    """A binary prefix code of bytes: node and bit at each depth, code lengths, and the bytes in the order of their codes."""

    node: np.ndarray
    bit: np.ndarray
    length: np.ndarray
    order: np.ndarray


def prefix_code(counts: np.ndarray) -> Code:
    """The shortest code for these byte counts; every byte gets one."""
    heap = [(int(n) + 1, i, (i,)) for i, n in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in counts]
    for node in range(len(counts) - 1):
        low, high = heapq.heappop(heap), heapq.heappop(heap)
        for bit, side in enumerate((low, high)):
            for byte in side[2]:
                paths[byte].append((node, bit))
        heapq.heappush(heap, (low[0] + high[0], len(counts) + node, low[2] + high[2]))
    length = np.array([len(x) for x in paths])
    code = np.zeros((2, length.max(), len(counts)), np.uint32)
    for byte, path in enumerate(paths):
        code[:, : len(path), byte] = np.array(path[::-1]).T
    return Code(code[0], code[1].astype(np.uint8), length, np.lexsort(code[1][::-1]))


@dataclass
class Units:
    """Units with their hashes, how often training texts hold each, and their bytes between successive bounds."""

    hashes: np.ndarray
    counts: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Units:
        sizes = np.diff(self.bounds)[rows]
        bounds = np.r_[0, np.cumsum(sizes)]
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1][rows] - bounds[:-1], sizes)
        return Units(self.hashes[rows], self.counts[rows], self.data[at], bounds)

    def packed(self) -> tuple[bytes, ...]:
        return planes(self.hashes), planes(self.counts), planes(np.diff(self.bounds)), self.data.tobytes()


UNIT_COLUMNS = ("hashes", "counts", "sizes", "data")
PACKED_UNITS = ", ".join(f"{name} binary" for name in UNIT_COLUMNS)


def unpacked(hashes: bytes, counts: bytes, sizes: bytes, data: bytes) -> Units:
    bounds = np.r_[0, np.cumsum(from_planes(sizes, np.int64))]
    return Units(from_planes(hashes, np.uint64), from_planes(counts, np.int64), np.frombuffer(data, np.uint8), bounds)


def slice_units(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds, hashes and texts of all units of a slice; an empty unit for the end of each text comes first."""
    marks = np.zeros(len(part.data) + 1, bool)
    marks[word_ranges(part)[0]] = marks[part.bounds] = True
    start = np.flatnonzero(marks[:-1])
    bounds = np.r_[np.zeros(len(part), np.int64), start, len(part.data)]
    owner = np.r_[np.arange(len(part)), np.searchsorted(part.bounds, start, "right") - 1]
    return bounds, range_hashes(part.data, bounds[:-1], bounds[1:]), owner


def slice_pairs(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all pairs of neighbouring units, where the first unit of each is, the unit hashes, and their texts; a text begins after an end."""
    _, units, owner = slice_units(part)
    texts, own = len(part), owner[len(part) :]
    before = np.arange(len(units)) - 1
    starts = firsts(own)
    before[texts:][starts] = own[starts]
    ends = np.searchsorted(own, np.arange(texts), "right")
    before[:texts] = np.where(ends > np.searchsorted(own, np.arange(texts)), texts + ends - 1, np.arange(texts))
    return mixed(units[before] * np.uint64(0x9E3779B97F4A7C15) + units), before, units, owner


def merged_units(parts: list[Units]) -> tuple[Units, np.ndarray]:
    """The distinct units of `parts` by hash with summed counts, and where each unit of `parts` is among them."""
    sizes = np.concatenate([np.diff(x.bounds) for x in parts])
    hashes, counts, data = (np.concatenate([getattr(x, name) for x in parts]) for name in ("hashes", "counts", "data"))
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    units = Units(hashes, counts, data, np.r_[0, np.cumsum(sizes)]).take(first)
    units.counts = np.bincount(place, counts, len(first)).astype(np.int64)
    return units, place


def _context_keys(part: TextSlice, code: Code) -> list[np.ndarray]:
    """A key for each context of each predicted byte: the context's hash, then the rank of the byte in code order.

    Each unit is preceded by zero bytes and ends with one, which is predicted.
    """
    reach = max(NEAR_BYTES)
    sizes = np.diff(part.bounds)
    owner = np.repeat(np.arange(len(part)), sizes + 1)
    at = np.arange(len(owner)) + (owner + 1) * reach
    text = np.zeros(len(owner) + len(part) * reach, np.uint8)
    inside = np.ones(len(owner), bool)
    inside[part.bounds[1:] + np.arange(len(part))] = False
    text[at[inside]] = part.data
    before, seen = np.zeros(len(at), np.uint64), []
    for back in range(1, reach + 1):
        before = before * np.uint64(257) + text[at - back] + np.uint64(1)
        if back in NEAR_BYTES:
            seen.append(mixed(before))
    begin = np.repeat(part.bounds[:-1] + np.arange(len(part)) * (reach + 1) + reach, sizes + 1)
    seen.append(range_hashes(text, begin, at))
    rank = np.argsort(code.order).astype(np.uint64)[text[at]]
    return [x & ~np.uint64(255) | rank for x in seen]


def _places(among: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of `wanted` is among sorted values; searched in order, which the processor's cache rewards."""
    values, place = np.unique(wanted, return_inverse=True)
    return np.searchsorted(among, values)[place]


def _distinct_contexts(units: Units, code: Code) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct context keys of all units, and where the keys of each part's predicted bytes are among them."""
    found = [np.unique(x, return_inverse=True) for part in cut_texts(units.data, units.bounds, PART_BYTES) for x in _context_keys(part, code)]
    keys = np.sort(np.concatenate([values for values, _ in found]))
    keys = keys[firsts(keys)]
    return keys, np.concatenate([np.searchsorted(keys, values)[place] for values, place in found])


def _asked_contexts(code: Code, groups: int) -> Callable[[pa.Table], pa.Table]:
    """The distinct context keys of a group's units with their training counts, packed by the group that counts the context."""

    def run(group: pa.Table) -> pa.Table:
        (units,) = _group_units(group)
        keys, place = _distinct_contexts(units, code)
        counts = [np.repeat(units.counts[x.first : x.first + len(x)], np.diff(x.bounds) + 1) for x in cut_texts(units.data, units.bounds, PART_BYTES)]
        counts = np.bincount(place, np.concatenate([x for own in counts for x in [own] * len(CONTEXTS)]), len(keys)).astype(np.int64)
        # Ranges of keys; all symbols of a context share its upper half.
        counter = ((keys >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        asker = group.column("group")[0].as_py()
        return pa.Table.from_pylist([{"counter": g, "group": asker, "keys": planes(np.diff(keys[at], prepend=np.uint64(0))), "counts": planes(counts[at])} for g, at in group_rows(counter)])

    return run


def _votes(code: Code) -> Callable[[pa.Table], pa.Table]:
    """Answers each group of units with the log odds that its contexts give for every bit of their symbols."""

    def run(asked: pa.Table) -> pa.Table:
        wanted = [np.cumsum(from_planes(x.as_py(), np.uint64)) for x in asked.column("keys")]
        keys, place = np.unique(np.concatenate(wanted), return_inverse=True)
        counts = np.bincount(place, np.concatenate([from_planes(x.as_py(), np.int64) for x in asked.column("counts")]), len(keys))
        symbol = code.order[keys & np.uint64(255)]
        sizes = code.length[symbol]
        start = np.cumsum(sizes) - sizes
        votes = np.zeros(sizes.sum(), np.float16)
        for depth in range(len(code.node)):
            open_ = np.flatnonzero(sizes > depth)
            if not len(open_):
                break
            # In code order, the symbols below a node stand together.
            node = np.cumsum(firsts(keys[open_] >> np.uint64(8), code.node[depth][symbol[open_]])) - 1
            total = np.bincount(node, counts[open_])
            ones = np.bincount(node, counts[open_] * code.bit[depth][symbol[open_]])
            votes[start[open_] + depth] = np.log((ones + PRIOR) / (total - ones + PRIOR))[node]
        answers = []
        for rows in np.split(place, np.cumsum([len(x) for x in wanted])[:-1]):
            size = sizes[rows]
            at = np.arange(size.sum()) + np.repeat(start[rows] - np.cumsum(size) + size, size)
            answers.append(planes(votes[at]))
        return pa.table({"group": asked.column("group"), "counter": asked.column("counter"), "votes": pa.array(answers, pa.binary())})

    return run


class Predictions:
    """What the contexts of a group's units predict."""

    def __init__(self, code: Code, units: Units, answers: pa.Table):
        self.code, self.units = code, units
        self.votes = np.concatenate([from_planes(x.as_py(), np.float16) for x in answers.sort_by("counter").column("votes")]).astype(np.float32)
        keys, place = _distinct_contexts(units, code)
        sizes = code.length[code.order[keys & np.uint64(255)]]
        self.start = (np.cumsum(sizes) - sizes)[place]

    def parts(self) -> Iterator[tuple[TextSlice, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]]]:
        """The units a part at a time, with their bits."""
        first = 0
        for part in cut_texts(self.units.data, self.units.bounds, PART_BYTES):
            last = first + len(CONTEXTS) * (len(part.data) + len(part))
            yield part, self._bits(part, np.split(self.start[first:last], len(CONTEXTS)))
            first = last

    def _bits(self, part: TextSlice, start: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each code depth: units, nodes, bits and the vote of each context."""
        owner = np.repeat(np.arange(len(part)), np.diff(part.bounds) + 1)
        symbol = np.zeros(len(owner), np.uint8)
        symbol[np.arange(len(part.data)) + np.repeat(np.arange(len(part)), np.diff(part.bounds))] = part.data
        for depth in range(len(self.code.node)):
            open_ = np.flatnonzero(self.code.length[symbol] > depth)
            if not len(open_):
                return
            if len(open_) < len(symbol):
                symbol, owner, start = symbol[open_], owner[open_], [x[open_] for x in start]
            yield owner, self.code.node[depth][symbol], self.code.bit[depth][symbol], [self.votes[x + depth] for x in start]


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte is predicted; zero also ends each unit."""
    total = np.zeros(256, np.int64)
    for batch in batches:
        for units in _group_units(pa.Table.from_batches([batch])):
            total += np.bincount(units.data, np.repeat(units.counts, np.diff(units.bounds)), 256).astype(np.int64)
            total[0] += units.counts.sum()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])


def _log_odds(votes: list[np.ndarray], weights: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Natural logarithm of the odds that each bit is one."""
    return np.clip(sum(w.take(node) * vote for w, vote in zip(weights, votes, strict=True)), -12, 12)


def _adapted_weights(code: Code) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Mixing weights refined slice by slice, with the weight of evidence behind each."""

    def run(group: pa.Table, answers: pa.Table) -> pa.Table:
        (units,) = _group_units(group)
        weights = np.full((len(CONTEXTS), 256), 1 / len(CONTEXTS), np.float32)
        evidence = np.full(weights.shape, 1e-3)
        for part, bits in Predictions(code, units, answers).parts():
            counts = units.counts[part.first : part.first + len(part)]
            slope = np.zeros(weights.shape)
            for owner, node, bit, votes in bits:
                chance = 1 / (1 + np.exp(-_log_odds(votes, weights, node)))
                times = counts[owner]
                miss, doubt = (bit - chance) * times, chance * (1 - chance) * times
                for k, vote in enumerate(votes):
                    slope[k] += np.bincount(node, miss * vote, 256)
                    evidence[k] += np.bincount(node, doubt * vote * vote, 256)
            weights += np.clip(slope / (len(CONTEXTS) * (evidence + 1)), -0.2, 0.2).astype(np.float32)
        return pa.table({"place": np.arange(weights.size), "weighted": (weights * evidence).ravel(), "evidence": evidence.ravel()})

    return run


def _block_words(groups: int) -> Callable[[pa.Table], pa.Table]:
    """Distinct words of a block with their count in training texts, packed by group."""

    def run(block: pa.Table) -> pa.Table:
        words, counts = [], []
        training = ~block.column("held_out").to_numpy()
        for chunk, first in _chunks(block.column("text")):
            for part in text_slices(chunk):
                found = slice_words(part, lower=True)
                own = np.repeat(training[first + part.first : first + part.first + len(part)], np.diff(found.bounds))
                values, place = np.unique(found.hashed, return_inverse=True)
                words.append(values)
                counts.append(np.bincount(place, own, len(values)).astype(np.int64))
        words, place = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(place, np.concatenate(counts), len(words)).astype(np.uint32)
        group = (words % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        rows = [(g, words[order[at]], counts[order[at]]) for g, at in group_rows(group[order])]
        block_id = block.column("block")[0].as_py()
        return pa.table(
            {
                "group": pa.array([g for g, _, _ in rows], pa.int64()),
                "block": pa.array([block_id] * len(rows), pa.int64()),
                "words": pa.array([planes(np.diff(w, prepend=np.uint64(0))) for _, w, _ in rows], pa.binary()),
                "counts": pa.array([planes(c) for _, _, c in rows], pa.binary()),
            }
        )

    return run


def _block_units(groups: int) -> Callable[[pa.Table], pa.Table]:
    """Distinct units of a block with their count in training texts, packed by group."""

    def run(block: pa.Table) -> pa.Table:
        found = []
        training = ~block.column("held_out").to_numpy()
        for chunk, first in _chunks(block.column("text")):
            for part in text_slices(chunk):
                bounds, hashes, owner = slice_units(part)
                found.append(merged_units([Units(hashes, training[first + part.first + owner].astype(np.int64), part.data, bounds)])[0])
        units, _ = merged_units(found)
        group = (units.hashes % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        block_id = block.column("block")[0].as_py()
        rows = [{"group": g, "block": block_id} | dict(zip(UNIT_COLUMNS, units.take(order[at]).packed(), strict=True)) for g, at in group_rows(group[order])]
        return pa.Table.from_pylist(rows)

    return run


def _group_units(group: pa.Table) -> list[Units]:
    return [unpacked(*(x.as_py() for x in row)) for row in zip(*(group.column(name) for name in UNIT_COLUMNS), strict=True)]


def _corpus_units(group: pa.Table) -> pa.Table:
    """The distinct units of all blocks in a group."""
    return pa.Table.from_pylist([{"group": group.column("group")[0].as_py()} | dict(zip(UNIT_COLUMNS, merged_units(_group_units(group))[0].packed(), strict=True))])


def _unit_chances(code: Code, weights: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The natural logarithm of the probability of each unit in a group, and the gains of their counts."""

    def run(group: pa.Table, answers: pa.Table) -> pa.Table:
        (units,) = _group_units(group)
        chances = np.concatenate([_log_chances(len(part), bits, weights) for part, bits in Predictions(code, units, answers).parts()])
        gains = pa.array([_unit_gains(units.counts).tolist()], pa.list_(pa.float64()))
        return pa.table({"group": group.column("group"), "hashes": group.column("hashes"), "counts": group.column("counts"), "chances": pa.array([chances.astype(np.float32).tobytes()], pa.binary()), "gains": gains})

    return run


def _known_units(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Answers each block with the corpus counts and the probabilities of its units."""
    units, counts = (from_planes(known.column(name)[0].as_py(), kind) for name, kind in (("hashes", np.uint64), ("counts", np.int64)))
    chances = np.frombuffer(known.column("chances")[0].as_py(), np.float32)
    places = [np.searchsorted(units, from_planes(x.as_py(), np.uint64)) for x in asked.column("hashes")]
    return pa.table(
        {
            "block": asked.column("block"),
            "hashes": asked.column("hashes"),
            "counts": pa.array([planes(counts[x]) for x in places], pa.binary()),
            "chances": pa.array([chances[x].tobytes() for x in places], pa.binary()),
        }
    )


class KnownUnits:
    """Training counts and probabilities of the units of a block."""

    def __init__(self, known: pa.Table):
        hashes, counts, chances = (known.column(name).drop_null() for name in ("hashes", "counts", "chances"))
        units = np.concatenate([np.zeros(0, np.uint64), *(from_planes(x.as_py(), np.uint64) for x in hashes)])
        order = np.argsort(units)
        self.units = units[order]
        self.counts = np.concatenate([np.zeros(0, np.int64), *(from_planes(x.as_py(), np.int64) for x in counts)])[order]
        self.chances = np.concatenate([np.zeros(0, np.float32), *(np.frombuffer(x.as_py(), np.float32) for x in chances)])[order]


def _distinct_pairs(block: pa.Table, known: KnownUnits) -> tuple[np.ndarray, ...]:
    """The sorted distinct pairs of a block, their training count, their first unit's count and their second unit's own probability.

    Then, for each pair as it stands in the texts, its text and where it is among the distinct ones.
    """
    found, total = [], 0
    training = ~block.column("held_out").to_numpy()
    for chunk, first in _chunks(block.column("text")):
        for part in text_slices(chunk):
            pairs, before, units, owner = slice_pairs(part)
            owner += first + part.first
            pairs, one, place = np.unique(pairs, return_index=True, return_inverse=True)
            units = _places(known.units, units)
            # Numbers of a block fit in four bytes; there are millions of them.
            numbers = np.bincount(place, training[owner], len(pairs)), units[before[one]], units[one], owner, place + total
            found.append((pairs, *(x.astype(np.int32) for x in numbers)))
            total += len(pairs)
    columns = [np.concatenate(x) for x in zip(*found, strict=True)]
    del found
    pairs, seen, before, after, owner, at = columns
    pairs, one, place = np.unique(pairs, return_index=True, return_inverse=True)
    return pairs, np.bincount(place, seen, len(pairs)).astype(np.int64), known.counts[before[one]], known.chances[after[one]], owner, place.astype(np.int32)[at]


def _pair_groups(pairs: np.ndarray, groups: int) -> np.ndarray:
    """The group that counts each pair; groups are ranges, so sorted pairs stay in order."""
    return ((pairs >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def _block_pairs(groups: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Distinct pairs of a block with their count in training texts, packed by group.

    For the choice of strengths, each pair brings the level of its first unit's
    count and its second unit's own probability, in two bytes.
    """

    def run(block: pa.Table, known: pa.Table) -> pa.Table:
        pairs, seen, before, alone, _, _ = _distinct_pairs(block, KnownUnits(known))
        level, alone = _level(before).astype(np.uint8), np.maximum(alone, FAINTEST).astype(np.float16)
        block_id, rows = block.column("block")[0].as_py(), []
        for group, at in group_rows(_pair_groups(pairs, groups)):
            rows.append({"group": group, "block": block_id, "pairs": planes(np.diff(pairs[at], prepend=np.uint64(0))), "seen": planes(seen[at]), "level": planes(level[at]), "alone": planes(alone[at])})
        return pa.Table.from_pylist(rows)

    return run


def _pair_chances(seen: np.ndarray, before: np.ndarray, alone: np.ndarray, strength: np.ndarray | float) -> np.ndarray:
    """The natural logarithm of the probability of a unit after another.

    The pair was seen so often, the first unit `before` times; `alone` is the
    second unit's own probability, which counts like `strength` sightings.
    """
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(seen), np.log(strength) + alone) - np.log(before + strength)


def _level(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(counts + 1).astype(np.int64), LEVELS - 1)


def _unit_gains(counts: np.ndarray) -> np.ndarray:
    """What the counts of first units add to the gain of each strength at each level; see `_pair_gains`."""
    counts = counts[counts > 0]
    return np.concatenate([np.bincount(_level(counts), -counts * np.log(counts - 1 + x), LEVELS) for x in STRENGTHS])


def _pair_gains(seen: np.ndarray, level: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """How well each strength predicts training pairs at each level, every sighting by all others.

    This sums the logarithms of `_pair_chances`, but for their divisor, which
    depends on the first unit alone, and for what is the same at all strengths.
    """
    once = np.bincount(level[seen == 1], minlength=LEVELS)
    more = seen > 1
    seen, level, alone = seen[more], level[more], alone[more].astype(np.float64)
    return np.concatenate([once * np.log(x) + np.bincount(level, seen * np.log(seen - 1 + x * np.exp(alone)), LEVELS) for x in STRENGTHS])


def _corpus_pairs(group: pa.Table) -> pa.Table:
    """Answers each block with the corpus counts of its pairs, in the order it sent them.

    The first answer carries the gains of the group's pairs.
    """
    asked = [np.cumsum(from_planes(x.as_py(), np.uint64)) for x in group.column("pairs")]
    pairs, one, place = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
    seen = np.bincount(place, np.concatenate([from_planes(x.as_py(), np.int64) for x in group.column("seen")]), len(pairs)).astype(np.int64)
    answers = np.split(seen[place], np.cumsum([len(x) for x in asked])[:-1])
    level, alone = (np.concatenate([from_planes(x.as_py(), kind) for x in group.column(name)])[one] for name, kind in (("level", np.uint8), ("alone", np.float16)))
    gains = _pair_gains(seen, level, alone)
    return pa.table(
        {
            "block": group.column("block"),
            "group": group.column("group"),
            "seen": pa.array([planes(x) for x in answers], pa.binary()),
            "gains": pa.array([gains.tolist()] + [None] * (len(asked) - 1), pa.list_(pa.float64())),
        }
    )


def _chunks(column: pa.ChunkedArray) -> Iterator[tuple[pa.Array, int]]:
    first = 0
    for chunk in column.chunks:
        yield chunk, first
        first += len(chunk)


def _corpus_counts(group: pa.Table) -> pa.Table:
    """Answers each block with the corpus counts of its words; the first answer carries the group's totals."""
    words = [np.cumsum(from_planes(x.as_py(), np.uint64)) for x in group.column("words")]
    counts = np.concatenate([from_planes(x.as_py(), np.uint32) for x in group.column("counts")]).astype(np.int64)
    _, place = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(place, counts).astype(np.int64)
    answers = np.split(total[place], np.cumsum([len(x) for x in words])[:-1])
    first = np.arange(len(words)) == 0
    return pa.table(
        {
            "block": group.column("block"),
            "words": group.column("words"),
            "counts": pa.array([planes(x) for x in answers], pa.binary()),
            "tokens": pa.array(first * int(total.sum())),
            "distinct": pa.array(first * int((total > 0).sum())),
        }
    )


def _log_chances(units: int, bits: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]], weights: np.ndarray) -> np.ndarray:
    """The natural logarithm of the probability of each unit."""
    total = np.zeros(units)
    for owner, node, bit, votes in bits:
        odds = _log_odds(votes, weights, node)
        total -= np.bincount(owner, np.log(1 + np.exp(np.where(bit == 1, -odds, odds))), units)
    return total


def _scores(texts: int, tokens: int, distinct: int, strengths: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    floor = np.log10(tokens + 0.5 * (distinct + 1))

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        words = np.concatenate([np.zeros(0, np.uint64), *(np.cumsum(from_planes(x.as_py(), np.uint64)) for x in answers.column("words").drop_null())])
        counts = np.concatenate([np.zeros(0, np.int64), *(from_planes(x.as_py(), np.int64) for x in answers.column("word_counts").drop_null())])
        order = np.argsort(words)
        words, counts = words[order], counts[order]
        before, alone, owner, place = _distinct_pairs(block, KnownUnits(answers))[2:]
        seen = np.concatenate([from_planes(x.as_py(), np.int64) for x in answers.sort_by("group").column("seen").drop_null()])
        strength = strengths[_level(before)]
        # A training text is not predicted by its own sighting of a pair.
        chances = np.stack([_pair_chances(np.maximum(seen - own, 0), np.maximum(before - own, 0), alone, strength) for own in (0, 1)]) / np.log(10)
        training = (~block.column("held_out").to_numpy()).astype(np.int8)
        score = pa.array(np.bincount(owner, chances[training[owner], place], len(block)))
        n_tokens, n_known, base = [], [], []
        for chunk, _ in _chunks(block.column("text")):
            for part in text_slices(chunk):
                found = slice_words(part, lower=True)
                own = np.repeat(np.arange(len(part)), np.diff(found.bounds))
                count = counts[_places(words, found.hashed)] if len(words) else np.zeros(0, np.int64)
                n_tokens.append(np.diff(found.bounds) + 1)
                n_known.append(np.bincount(own, count > 0, len(part)).astype(np.int64) + (texts > 0))
                base.append(np.bincount(own, np.log10(count + 0.5), len(part)) + np.log10(texts + 0.5) - n_tokens[-1] * floor)
        joined = [pa.array(np.concatenate(x)) for x in (n_tokens, n_known, base)]
        return pa.table([block.column("doc_id"), block.column("held_out"), *joined, score], names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    return run


def _summed_gains(found: DataFrame) -> np.ndarray:
    gains = np.zeros(len(STRENGTHS) * LEVELS)
    for row in found.select(F.posexplode("gains").alias("place", "gain")).groupBy("place").agg(F.sum("gain").alias("gain")).collect():
        gains[row.place] = row.gain
    return gains


def language_scores(docs: DataFrame, folds: int = 5) -> DataFrame:
    """How probable each text is, by the mixed model and by word frequencies alone.

    `docs` has doc_id and text; other columns are ignored.  Rows whose
    crc32(doc_id) leaves 1 when divided by `folds` are held out, the rest train.
    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score and score, both log10 probabilities.
    Bits per byte are -score * log2(10) over the bytes of the text.

    Null texts are empty and have only their end.  A null doc_id trains.
    Repeated rows count as often as they occur.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 1, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    size, texts = rows.agg(F.sum(F.octet_length("text")), F.count_if(~F.col("held_out"))).first()
    blocks = 1 + (size or 0) // BLOCK_BYTES
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    units = staged(blocked.groupBy("block").applyInArrow(_block_units(blocks), f"group long, block long, {PACKED_UNITS}"))
    training = staged(units.groupBy("group").applyInArrow(_corpus_units, f"group long, {PACKED_UNITS}"))

    counts = np.zeros(256, np.int64)
    for row in training.mapInArrow(_byte_counts, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        counts[row.byte] = row.n
    code = prefix_code(counts)
    contexts = training.groupBy("group").applyInArrow(_asked_contexts(code, blocks), "counter long, group long, keys binary, counts binary")
    votes = staged(contexts.groupBy("counter").applyInArrow(_votes(code), "group long, counter long, votes binary"))
    predicted = training.groupBy("group").cogroup(votes.groupBy("group"))
    weights = np.full((len(CONTEXTS), 256), 1 / len(CONTEXTS), np.float32)
    adapted = predicted.applyInArrow(_adapted_weights(code), "place long, weighted double, evidence double")
    for row in staged(adapted.groupBy("place").agg((F.sum("weighted") / F.sum("evidence")).alias("w"))).collect():
        weights.flat[row.place] = row.w

    chances = staged(predicted.applyInArrow(_unit_chances(code, weights), "group long, hashes binary, counts binary, chances binary, gains array<double>"))
    discard(training, votes)
    known = units.select("group", "block", "hashes").groupBy("group").cogroup(chances.drop("gains").groupBy("group"))
    known = staged(known.applyInArrow(_known_units, "block long, hashes binary, counts binary, chances binary"))
    gains = _summed_gains(chances)
    discard(units, chances)
    pairs = blocked.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_block_pairs(blocks), "group long, block long, pairs binary, seen binary, level binary, alone binary")
    pairs = staged(pairs.groupBy("group").applyInArrow(_corpus_pairs, "block long, group long, seen binary, gains array<double>"))
    gains += _summed_gains(pairs)
    strengths = STRENGTHS[gains.reshape(len(STRENGTHS), LEVELS).argmax(axis=0)]

    asked = blocked.groupBy("block").applyInArrow(_block_words(blocks), "group long, block long, words binary, counts binary")
    answers = staged(asked.groupBy("group").applyInArrow(_corpus_counts, "block long, words binary, counts binary, tokens long, distinct long"))
    tokens, distinct = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("distinct")).first())
    tokens, distinct = tokens + texts, distinct + (texts > 0)
    words = answers.select("block", "words", F.col("counts").alias("word_counts"))
    found = words.unionByName(known, allowMissingColumns=True).unionByName(pairs.drop("gains"), allowMissingColumns=True)
    scored = blocked.groupBy("block").cogroup(found.groupBy("block"))
    scored = scored.applyInArrow(_scores(texts, tokens, distinct, strengths), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language scores of the documents table."""
    return language_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Grouping spelling variants: words of the corpus that differ by one letter.

Words are arranged in a trie by how often each group of letters occurs in them.
One inserted, deleted or replaced letter changes these counts by a surplus of
one at most and a deficit of one at most, so a search of the trie leaves every
branch that needs more.  The upper levels of the trie are spread over the
cluster: a word goes to the branch of its counts, and to those with one letter
less, where it meets all words within reach.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latchart.llm.staging import staged
from latchart.llm.texts import letter_ranges, mixed, range_hashes, text_slices

#: Letters counted together, one trie level each; all other letters share the last level.
LETTER_GROUPS = ("e", "a", "t", "i", "n", "o", "s", "r", "h", "l", "d", "u", "c", "m", "gfp", "bkvwy", "jqxz")
LEVELS = len(LETTER_GROUPS) + 1
#: Words of one upper branch before it is divided further, and of a leaf that is searched as a whole.
BRANCH_WORDS = 1 << 13
LEAF_WORDS = 4096
#: Words that one task places and searches, on average.
TASK_WORDS = 1 << 14
#: Text bytes whose words are counted together.
COUNTED_BYTES = 16 << 20

MIN_LETTERS = 5
MIN_COUNT = 3

_NEAR = "word string, n_near long, form_n long, form string"
_ROOT = np.uint64(0x9E3779B97F4A7C15 | 5)
_PLACE = np.uint64(0xD6E8FEB86659FD93)


@cache
def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """The trie level and a random value of each letter."""
    level = np.full(256, LEVELS - 1)
    for i, letters in enumerate(LETTER_GROUPS):
        level[list(letters.encode())] = i
    return level, np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lower-cased words of the texts with their number, once for about COUNTED_BYTES of text."""
    found, held = [], 0

    def merged() -> pa.RecordBatch:
        table = pa.concat_tables(found).group_by("word").aggregate([("n", "sum")])
        return pa.RecordBatch.from_arrays([table["word"].combine_chunks(), table["n_sum"].combine_chunks()], ["word", "n"])

    for batch in batches:
        for part in text_slices(batch.column(0)):
            start, end = letter_ranges(part)
            _, first, count = np.unique(range_hashes(part.data, start, end, lower=True), return_index=True, return_counts=True)
            start, end = start[first], end[first]
            text = part.data.tobytes()
            words = pa.array([text[a:b].lower() for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary()).cast(pa.string())
            found.append(pa.table({"word": words, "n": count}))
            held += len(text)
            if held >= COUNTED_BYTES:
                yield merged()
                found, held = [], 0
    if found:
        yield merged()


def frequent_words(docs: DataFrame) -> DataFrame:
    """`word` and `n` of every word with at least MIN_LETTERS letters and MIN_COUNT occurrences in `text`."""
    words = docs.select("text").mapInArrow(_counted, "word string, n long").where(F.length("word") >= MIN_LETTERS)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class Spellings:
    """Letters of many words one after the other, with letter counts and hashes of words short of one letter."""

    def __init__(self, words: pa.Array):
        part = next(text_slices(words, 1 << 62))
        wide = part.data == 0xC3
        letters = part.data.copy()
        letters[1:][wide[:-1]] += 64
        self.letters = letters[~wide]
        self.bounds = part.bounds - np.r_[0, np.cumsum(wide)][part.bounds]
        self.sizes = np.diff(self.bounds)
        level, value = _letter_tables()
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.counts = np.bincount(self.owner * LEVELS + level[self.letters], minlength=len(self.sizes) * LEVELS).reshape(-1, LEVELS)
        self.place = np.arange(len(self.letters)) - self.bounds[:-1][self.owner]
        self._value = value

    def hash_forms(self) -> None:
        """`whole`, the hash of each word, and `short`, that of the word without each of its letters."""
        power = np.multiply.accumulate(np.r_[np.uint64(1), np.full(self.sizes.max(initial=0), _ROOT)])
        sums = np.r_[np.uint64(0), np.cumsum(self._value[self.letters] * power[self.place])]
        first, last = sums[self.bounds[:-1]], sums[self.bounds[1:]]
        self.whole = last - first
        after = (last[self.owner] - sums[1:]) * np.uint64(pow(int(_ROOT), -1, 2**64))
        self.short = sums[:-1] - first[self.owner] + after
        #: Words of one length that agree here are equal but for the letter at this place.
        self.open = mixed(self.short + (self.place.astype(np.uint64) + np.uint64(1)) * _PLACE)

    def positions(self, words: np.ndarray) -> np.ndarray:
        """Where the letters of `words` stand, word after word."""
        sizes = self.sizes[words]
        return np.arange(sizes.sum()) + np.repeat(self.bounds[:-1][words] - (np.cumsum(sizes) - sizes), sizes)

    def agree(self, longer: np.ndarray, at: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Whether each pair differs by the letter at `at` alone: `longer` has it more, or another one there."""
        extra = self.sizes[longer] - self.sizes[shorter]
        sizes = np.where((extra == 0) | (extra == 1), self.sizes[shorter], 0)
        pair = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        other = place + (extra[pair] & (place >= at[pair]))
        equal = self.letters[self.bounds[longer][pair] + other] == self.letters[self.bounds[shorter][pair] + place]
        equal |= (extra[pair] == 0) & (place == at[pair])
        return (np.bincount(pair[~equal], minlength=len(sizes)) == 0) & (sizes > 0)


def _matches(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of equal values, as places in `asked` and in `keys`, which is not empty."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    low = np.searchsorted(ordered, asked)
    hit = np.flatnonzero(ordered[np.minimum(low, len(keys) - 1)] == asked)
    low = low[hit]
    count = np.searchsorted(ordered, asked[hit], "right") - low
    at = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
    return np.repeat(hit, count), order[at]


def _leaves(counts: np.ndarray, surplus: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Leaves of the trie of sorted `counts`, depth first, each with the words whose search arrives there.

    A search may pass a branch that has one letter less than its word, if it
    has `surplus` left, and one that has one more.
    """
    every = np.arange(len(counts))
    stack = [(0, len(counts), 0, every, surplus, np.ones(len(counts), np.int8))]
    while stack:
        first, last, level, words, more, less = stack.pop()
        if last - first <= LEAF_WORDS or level == counts.shape[1]:
            yield first, last, words
            continue
        branch = counts[first:last, level]
        begins = first + np.r_[0, np.flatnonzero(np.diff(branch)) + 1]
        for begin, end in zip(begins, np.r_[begins[1:], last], strict=True):
            change = counts[words, level] - counts[begin, level]
            left, owed = more - np.maximum(change, 0), less - np.maximum(-change, 0)
            alive = (left >= 0) & (owed >= 0)
            if alive.any():
                stack.append((begin, end, level + 1, words[alive], left[alive], owed[alive]))


def near_pairs(words: pa.Array, taken: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Ordered pairs of words that differ by one letter and meet here.

    `taken` is the upper level at which a word gave up a letter to come to this
    branch, or -1.  Words that gave up the same one meet again elsewhere.
    """
    order = np.lexsort(Spellings(words).counts[:, depth:].T[::-1]) if depth < LEVELS else np.arange(len(words))
    spelt = Spellings(words.take(pa.array(order)))
    spelt.hash_forms()
    taken, pairs = taken[order], [np.zeros(0, np.int64)]
    for first, last, asking in _leaves(spelt.counts[:, depth:], (taken < 0).astype(np.int8)):
        own, base, end = spelt.positions(asking), spelt.bounds[first], spelt.bounds[last]
        # Replaced letters, then letters that the asking word has more, then letters that it has less.
        asked, met = _matches(spelt.open[base:end], spelt.open[own])
        found = [(own[asked], spelt.owner[met + base], False)]
        asked, met = _matches(spelt.whole[first:last], spelt.short[own])
        found.append((own[asked], met + first, False))
        asked, met = _matches(spelt.short[base:end], spelt.whole[asking])
        found.append((met + base, asking[asked], True))
        for letter, shorter, turned in found:
            longer = spelt.owner[letter]
            good = (longer != shorter) & ((taken[longer] != taken[shorter]) | (taken[longer] < 0))
            letter, longer, shorter = letter[good], longer[good], shorter[good]
            sure = spelt.agree(longer, spelt.place[letter], shorter)
            own, other = (shorter, longer) if turned else (longer, shorter)
            pairs.append(own[sure] * len(order) + other[sure])
    code = np.unique(np.concatenate(pairs))
    return order[code // max(len(order), 1)], order[code % max(len(order), 1)]


def _placed(depth: int, copies: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words with their branch at `depth`, and with `copies` the branches that have one of their letters less."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            counts = Spellings(batch.column(0)).counts[:, :depth].astype(np.int32)
            word, taken = np.nonzero(counts) if copies else (np.zeros(0, np.int64),) * 2
            word, taken = np.r_[np.arange(len(counts)), word], np.r_[np.full(len(counts), -1), taken]
            branch = counts[word]
            branch[np.flatnonzero(taken >= 0), taken[taken >= 0]] -= 1
            ends = np.arange(len(word) + 1, dtype=np.int32) * 4 * depth
            branch = pa.Array.from_buffers(pa.binary(), len(word), [None, pa.py_buffer(ends), pa.py_buffer(branch.tobytes())])
            rows = pa.array(word)
            yield pa.RecordBatch.from_arrays([branch, pa.array(taken, pa.int32()), batch.column(0).take(rows), batch.column(1).take(rows)], ["branch", "taken", "word", "n"])

    return run


def _searched(depth: int) -> Callable[[pa.Table], pa.Table]:
    """For each word of a branch: the words near it that it meets there, their number and the most frequent."""

    def run(branch: pa.Table) -> pa.Table:
        words, n = branch["word"].combine_chunks(), branch["n"].to_numpy()
        own, near = near_pairs(words, branch["taken"].to_numpy(), depth)
        rank = np.empty(len(words), np.int64)
        rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        order = np.lexsort((rank[near], -n[near], own))
        own, near = own[order], near[order]
        own, first, count = np.unique(own, return_index=True, return_counts=True)
        best = near[first]
        return pa.table({"word": words.take(pa.array(own)), "n_near": count, "form_n": n[best], "form": words.take(pa.array(best))})

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Number of near words, and the most frequent of them, for each word of `words` (word, n) that has any."""
    branch = "branch binary, taken int, word string, n long"
    depth = 0
    while depth < LEVELS:
        largest = words.mapInArrow(_placed(depth, False), branch).groupBy("branch").count().agg(F.max("count")).first()[0]
        if (largest or 0) <= BRANCH_WORDS:
            break
        depth += 1
    placed = words.mapInArrow(_placed(depth, True), branch).repartition(1 + words.count() // TASK_WORDS, "branch")
    met = placed.groupBy("branch").applyInArrow(_searched(depth), _NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.order")).alias("form_n"))


def _with_roots(words: DataFrame) -> DataFrame:
    """`words` with the last form that a word reaches by going from form to form."""
    steps = staged(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = staged(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return words.join(steps.select("word", "root"), "word", "left").withColumn("root", F.coalesce("root", "word"))
        steps = steps.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of `docs` with the more usual spelling each may stand for.

    Words are runs of the letters A to Z, a to z and U+00C0 to U+00FF in
    `text`, with A to Z in lower case, at least MIN_LETTERS long and MIN_COUNT
    times in the corpus.  Words are near if one inserted, deleted or replaced
    letter makes one the other.  `form` is the most frequent near word (the
    first in code-point order if several are), where it is at least twice as
    frequent; `root` is where forms of forms end, or the word itself.

    Returns word, form, root, n, n_near and form_n.  Only `text` is read; null
    and empty texts have no words, and repeated rows count each time.
    """
    words = staged(frequent_words(docs))
    both = words.join(near_words(words), "word", "left")
    usual = F.col("form_n") >= 2 * F.col("n")
    both = both.select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    return _with_roots(staged(both)).select("word", "form", "root", "n", "n_near", "form_n")

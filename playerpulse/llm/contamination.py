"""Benchmark passages in documents, found by counting shared q-grams in diagonal bands.

A passage that occurs in a document with at most e edits shares at least
n + 1 - q * (e + 1) of its n - q + 1 character q-grams with it, and all of them
lie on diagonals (document position less passage position) at most e apart.
So the shared q-grams are counted in bands of diagonals that overlap by e, and
only bands that reach that count are aligned, within the band.  No passage
inside the edit budget can be missed.

Short passages, which a few edits would turn into something else, must occur
exactly and as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.llm.arrow_batches import text_slices, texts_of

Q = 12
#: Edits allowed for each character of a passage.
EDIT_RATE = 0.05
#: Shorter passages, in letters, digits and single spaces, must occur without edits.
MIN_CHARACTERS_FOR_EDITS = 50
WINDOW = 1 << 20
PASSAGE_BLOCK_BYTES = 8 << 20

_SPACE = ord(" ")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 22
#: Thai to Burmese, Khmer, kana, and Chinese characters: scripts that put no spaces between words.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def _letter_table() -> np.ndarray:
    """For each character of the basic plane: itself in lower case if a letter or digit, else a space."""
    lowered = ((chr(c).lower(), chr(c).isalnum()) for c in range(1 << 16))
    return np.array([ord(low) if keep and len(low) == 1 else _SPACE for low, keep in lowered], np.uint32)


LETTERS = _letter_table()


def letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text in lower case with anything but letters and digits as single spaces, and where each character was."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    plain = np.where(codes < len(LETTERS), LETTERS[np.minimum(codes, len(LETTERS) - 1)], codes)
    space = plain == _SPACE
    keep = ~space
    keep[1:] |= ~space[:-1]
    places = np.flatnonzero(keep)
    return plain[places], places


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the Q characters from each position on."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)
    value, width, total, done = codes.astype(np.uint64), 1, None, 0
    while True:  # doubles the width as long as Q has bits left, and joins the widths that make up Q
        if Q & width:
            total = value if total is None else total[: len(value) - done] * _BASE ** np.uint64(width) + value[done:]
            done += width
        if width * 2 > Q:
            return total[: len(codes) - Q + 1] ^ (total[: len(codes) - Q + 1] >> np.uint64(29))
        value = value[:-width] * _BASE ** np.uint64(width) + value[width:]
        width *= 2


@dataclass
class Passages:
    """An index of the q-grams of a block of passages."""

    ids: list
    codes: list[np.ndarray]

    def __post_init__(self):
        lengths = np.array([len(c) for c in self.codes], np.int64)
        self.edits = (lengths * EDIT_RATE).astype(np.int64)
        self.needed = lengths + 1 - Q * (self.edits + 1)
        self.overlap = int(self.edits.max(initial=0))
        self.step = self.overlap + Q
        self.longest = int(lengths.max(initial=0)) + self.overlap
        hashes = [grams(codes) for codes in self.codes]
        flat = np.concatenate(hashes or [np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes] or [np.empty(0, np.int64)])
        order = np.argsort(flat, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self.grams >> np.uint64(64 - _TABLE_BITS)] = True

    def candidates(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """Passages and the first diagonal of each band with enough shared q-grams."""
        hashes = grams(codes)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _TABLE_BITS)])
        index = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        real = self.grams[index] == hashes[at] if len(self.grams) else np.zeros(len(at), bool)
        at, index = self._dense(at[real], index[real])
        times = self.count[index]
        entry = np.repeat(self.first[index] - np.cumsum(times) + times, times) + np.arange(times.sum())
        owner, diagonal = self.owner[entry], np.repeat(at, times) - self.place[entry]
        diagonal += self.longest
        band = diagonal // self.step
        shared = diagonal % self.step <= self.overlap
        owner, band = np.concatenate([owner, owner[shared]]), np.concatenate([band, band[shared] - 1])
        keys, counts = np.unique(owner * (1 << 40) + band + 1, return_counts=True)
        enough = keys[counts >= self.needed[keys >> 40]]
        return [(int(k >> 40), int((k & ((1 << 40) - 1)) - 1) * self.step - self.longest) for k in enough]

    def _dense(self, at: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leave out shared q-grams with too few others around them for any passage."""
        least = int(self.needed.min(initial=1))
        if len(at) < least:
            return at[:0], index[:0]
        near = at[least - 1:] - at[: len(at) - least + 1] <= self.longest
        marks = np.zeros(len(at) + 1, np.int64)
        starts = np.flatnonzero(near)
        np.add.at(marks, starts, 1)
        np.add.at(marks, starts + least, -1)
        keep = np.cumsum(marks[:-1]) > 0
        return at[keep], index[keep]

    def align(self, passage: int, codes: np.ndarray, diagonal: int) -> tuple[int, int, int]:
        """Fewest edits of the passage within a band, and where in ``codes`` that occurrence starts and ends."""
        item, width = self.codes[passage], self.step + self.overlap + 1
        padded = np.zeros(len(item) + width, np.uint32)
        low, high = max(0, diagonal), min(len(codes), diagonal + len(padded))
        padded[low - diagonal:high - diagonal] = codes[low:high]
        offsets = np.arange(width)
        # Edits and start are kept in one number, so that the minimum carries the start along.
        scale = 1 << 32
        cost = offsets.astype(np.int64)
        for row, char in enumerate(item):
            step = cost + np.where(padded[row:row + width] == char, 0, scale)
            step[:-1] = np.minimum(step[:-1], cost[1:] + scale)
            cost = np.minimum.accumulate(step - offsets * scale) + offsets * scale
        best = int(np.argmin(cost // scale))
        return int(cost[best] // scale), diagonal + int(cost[best] % scale), diagonal + len(item) + best

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Edits, start and end in ``text`` of the best occurrence of each passage found."""
        codes, places = letters(text)
        found: dict[int, tuple[int, int, int]] = {}
        for start in range(0, max(1, len(codes)), WINDOW):
            window = codes[start:start + WINDOW + 2 * self.longest]
            for passage, diagonal in self.candidates(window):
                edits, low, high = self.align(passage, window, diagonal)
                if edits <= self.edits[passage]:
                    low, high = max(0, start + low), min(len(places), start + high)
                    match = (edits, int(places[low]), int(places[high - 1]) + 1)
                    found[passage] = min(found.get(passage, match), match)
        return found


def word_bounds(codes: np.ndarray) -> np.ndarray:
    """Whether a word may start or end before each character and at the end."""
    free = codes == _SPACE
    for first, last in _UNSPACED:
        free |= (codes >= first) & (codes <= last)
    bounds = np.ones(len(codes) + 1, bool)
    bounds[1:-1] = free[1:] | free[:-1]
    return bounds


class ShortPassages:
    """Passages that are searched as they are, by a hash of their whole length."""

    def __init__(self, ids: list, codes: list[np.ndarray]):
        self.ids, self.codes = ids, codes
        self.by_length: dict[int, dict[int, list[int]]] = {}
        for passage, item in enumerate(codes):
            value = int(self._hashes(np.zeros(1, np.int64), len(item), *self._sums(item))[0])
            self.by_length.setdefault(len(item), {}).setdefault(value, []).append(passage)
        self.wanted = {length: np.array(sorted(values), np.uint64) for length, values in self.by_length.items()}

    @staticmethod
    def _sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Running sums of the characters times rising powers of the base, and the inverse powers."""
        powers = lambda base: np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes), base, np.uint64)]), dtype=np.uint64)
        terms = codes.astype(np.uint64) * powers(_BASE)[:-1]
        return np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)]), powers(pow(int(_BASE), -1, 1 << 64))

    @staticmethod
    def _hashes(starts: np.ndarray, length: int, sums: np.ndarray, inverse: np.ndarray) -> np.ndarray:
        return (sums[starts + length] - sums[starts]) * inverse[starts]

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """No edits, start and end in ``text`` of the first occurrence of each passage found."""
        found: dict[int, tuple[int, int, int]] = {}
        codes, places = letters(text)
        bounds, sums = word_bounds(codes), self._sums(codes)
        starts = np.flatnonzero(bounds[:-1])
        for length, passages in self.by_length.items():
            at = starts[: np.searchsorted(starts, len(codes) - length, "right")]
            at = at[bounds[at + length]]
            hashes = self._hashes(at, length, *sums)
            hit = np.isin(hashes, self.wanted[length])
            values, first = np.unique(hashes[hit], return_index=True)
            for value, low in zip(values.tolist(), at[hit][first].tolist()):
                for passage in passages[value]:
                    if np.array_equal(codes[low:low + length], self.codes[passage]):
                        found[passage] = (0, int(places[low]), int(places[low + length - 1]) + 1)
        return found


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``id_col, item_col, edits, start_char, end_char``: the benchmark items that each document holds.

    An item counts as held if its whole text occurs, apart from case and
    punctuation, with at most one edit for every 20 characters.  Items of fewer
    than ``MIN_CHARACTERS_FOR_EDITS`` must occur unedited and as whole words.
    The best occurrence in the document is given.  Null items and those without
    letters or digits match nothing, null documents hold nothing.  A repeated row gives repeated
    results.  Items are broadcast in blocks of at most ``PASSAGE_BLOCK_BYTES``,
    each of which is held against all documents.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("item", benchmark.schema[item_col].dataType),
        T.StructField("edits", T.LongType()), T.StructField("start_char", T.LongType()), T.StructField("end_char", T.LongType()),
    ])

    def search(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = block.value
            coded = [(item, letters(text)[0]) for item, text in items]
            long = [row for row in coded if len(row[1]) >= MIN_CHARACTERS_FOR_EDITS]
            short = [(item, codes[:-1] if codes[-1] == _SPACE else codes) for item, codes in coded if len(codes) < MIN_CHARACTERS_FOR_EDITS]
            indexes = [kind([item for item, _ in rows], [codes for _, codes in rows])
                       for kind, rows in ((Passages, long), (ShortPassages, short)) if rows]
            for batch in text_slices(batches, "text"):
                rows = [
                    (row, passages.ids[passage], *match)
                    for row, text in enumerate(texts_of(batch, "text"))
                    for passages in indexes
                    for passage, match in passages.find(text).items()
                ]
                if rows:
                    row, item, *numbers = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(row)), pa.array(item), *(pa.array(n, pa.int64()) for n in numbers)],
                        schema.names,
                    )
        return run

    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark.select(item_col, item_text_col)):
        found = found.unionByName(texts.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(items)), schema))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """Items with letters or digits, in blocks of bounded size."""
    block, size = [], 0
    for item, text in benchmark.toLocalIterator():
        if text is not None and len(letters(text)[0]):
            if block and size + len(text) * 4 > PASSAGE_BLOCK_BYTES:
                yield block
                block, size = [], 0
            block.append((item, text))
            size += len(text) * 4
    if block:
        yield block

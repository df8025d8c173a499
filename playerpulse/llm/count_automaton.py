"""Weighted acyclic automata that hold how often phrases occur.

Reading a phrase word by word leads from state to state, and each state knows
the count of what was read so far.  States are numbered in the order of their
phrases, level by level, and an arc is one number made of its source state and
its word.  So an automaton is a few sorted arrays: it is built by appending to
the phrases of one level the words that follow, united with others by merging
their arcs, cut into ranges of phrases by slices, and read for many phrases at
once by binary searches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa

Phrase = tuple[bytes, ...]


class CountAutomaton:
    """``levels[k]`` has the sorted arcs that read word ``k`` of a phrase, and the counts of the states they lead to.

    An arc is ``source * base + word``, where words are numbered from 1 in
    ``words``, which is sorted, and ``base`` is one more than their number.
    """

    def __init__(self, words: list[bytes], levels: list[tuple[np.ndarray, np.ndarray]]):
        self.words, self.levels, self.base = words, levels, len(words) + 1

    def __len__(self) -> int:
        return sum(len(arcs) for arcs, _ in self.levels)

    def find(self, phrases: Sequence[Phrase]) -> tuple[np.ndarray, np.ndarray]:
        """For each level and phrase, the first state not before the phrase's first words, and whether it is theirs."""
        state, held = np.zeros(len(phrases), np.int64), np.ones(len(phrases), bool)
        places, exact = [], []
        for level, (arcs, _) in enumerate(self.levels):
            words = [phrase[level] if level < len(phrase) else None for phrase in phrases]
            labels = np.array([0 if word is None else bisect_left(self.words, word) + 1 for word in words], np.int64)
            known = [0 < n < self.base and self.words[n - 1] == word for n, word in zip(labels.tolist(), words)]
            wanted = state * self.base + np.where(held, labels, 0)
            state = np.searchsorted(arcs, wanted)
            held = held & np.array(known, bool) & (np.append(arcs, -1)[state] == wanted)
            places.append(state)
            exact.append(held)
        return np.array(places), np.array(exact)

    def counts_of(self, phrases: Sequence[Phrase]) -> list[int]:
        """The count of each phrase, 0 for those that the automaton doesn't hold."""
        places, exact = self.find(phrases)
        ends = [len(phrase) - 1 for phrase in phrases]
        return [
            int(self.levels[end][1][places[end, n]]) if end < len(self.levels) and exact[end, n] else 0
            for n, end in enumerate(ends)
        ]

    def select(self, chosen: Iterable[np.ndarray]) -> CountAutomaton:
        """The automaton of the states that ``chosen`` has for each level; a state's source must be chosen too."""
        sources, labels, counts, kept = [], [], [], np.zeros(1, np.int64)
        for (arcs, weights), rows in zip(self.levels, chosen):
            arcs = arcs[rows]
            sources.append(np.searchsorted(kept, arcs // self.base))
            labels.append(arcs % self.base)
            counts.append(weights[rows])
            kept = rows
        used = np.zeros(self.base, bool)
        for row in labels:
            used[row] = True
        number = np.cumsum(used)
        base = int(number[-1]) + 1
        return CountAutomaton(
            list(compress(self.words, used[1:])),
            [(source * base + number[label], count) for source, label, count in zip(sources, labels, counts)],
        )

    def at_least(self, count: int) -> CountAutomaton:
        """Only the phrases that occur so often; no phrase occurs more often than its first words."""
        return self.select([np.flatnonzero(counts >= count) for _, counts in self.levels])

    def cut(self, bounds: Sequence[Phrase]) -> Iterator[tuple[int, CountAutomaton]]:
        """The ranges of phrases that begin at the sorted ``bounds``, with their numbers; empty ones are left out.

        Range 0 lies before the first bound.  A range also holds the first words
        of its bound, which sort before it, so that all counts along a phrase
        are at hand.
        """
        places, exact = self.find(bounds)
        sizes = np.array([len(bound) for bound in bounds], np.int64)
        first, last = [], []
        for level, (arcs, _) in enumerate(self.levels):
            first.append(np.concatenate([[0], places[level]]))
            last.append(np.concatenate([places[level] + (exact[level] & (level + 1 < sizes)), [len(arcs)]]))
        filled = np.any(np.array(last) > np.array(first), axis=0)
        for number in np.flatnonzero(filled).tolist():
            yield number, self.select([np.arange(a[number], b[number]) for a, b in zip(first, last)])

    def to_bytes(self) -> bytes:
        columns = {"words": pa.array([self.words], pa.list_(pa.binary()))}
        for level, (arcs, counts) in enumerate(self.levels):
            steps = np.diff(arcs // self.base, prepend=0)  # small numbers, which compress well
            for name, values in (("steps", steps), ("labels", arcs % self.base), ("counts", counts)):
                narrow = np.int32 if not len(values) or values.max() < 2**31 else np.int64
                columns[f"{name}{level}"] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values.astype(narrow)))
        batch = pa.record_batch(columns)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        with pa.ipc.open_stream(data) as stream:
            batch = stream.read_next_batch()
        words = batch.column("words").flatten().to_pylist()

        def values(name: str, level: int) -> np.ndarray:
            return batch.column(f"{name}{level}").flatten().to_numpy().astype(np.int64)

        return cls(words, [
            (np.cumsum(values("steps", level)) * (len(words) + 1) + values("labels", level), values("counts", level))
            for level in range((batch.num_columns - 1) // 3)
        ])


def unite(parts: Sequence[CountAutomaton]) -> CountAutomaton:
    """One automaton for the phrases of all ``parts``, with their counts added."""
    words = sorted(set().union(*(part.words for part in parts)))
    number = {word: n for n, word in enumerate(words, 1)}
    labels = [np.array([0, *map(number.__getitem__, part.words)], np.int64) for part in parts]
    states = [np.zeros(1, np.int64)] * len(parts)
    levels = []
    for level in range(max(len(part.levels) for part in parts)):
        arcs, weights = [], []
        for part, label, state in zip(parts, labels, states):
            old, counts = part.levels[level] if level < len(part.levels) else (np.empty(0, np.int64),) * 2
            arcs.append(state[old // part.base] * (len(words) + 1) + label[old % part.base])
            weights.append(counts)
        merged, place = np.unique(np.concatenate(arcs), return_inverse=True)
        total = np.zeros(len(merged), np.int64)
        np.add.at(total, place, np.concatenate(weights))
        levels.append((merged, total))
        states = np.split(place, np.cumsum([len(row) for row in arcs])[:-1])
    return CountAutomaton(words, levels)


def count_sequence(words: list[bytes], first: np.ndarray, sequence: np.ndarray, n_starts: int, max_words: int) -> CountAutomaton:
    """Count all phrases of 1 to ``max_words`` words that start in the first ``n_starts`` places of ``sequence``.

    ``sequence`` has places in ``words`` counted from 1, and 0 where no phrase
    goes on.  ``first`` has a word for each place that its phrases begin with,
    beside their own words.
    """
    order = sorted(range(len(words)), key=words.__getitem__)
    rank = np.zeros(len(words) + 1, np.int64)
    rank[np.array(order, np.int64) + 1] = np.arange(1, len(words) + 1)
    sequence = np.concatenate([sequence, np.zeros(max_words, np.int64)])
    at = np.flatnonzero(sequence[:n_starts])
    arcs, levels = rank[first[at]], []
    for length in range(max_words + 1):
        found, state, counts = np.unique(arcs, return_inverse=True, return_counts=True)
        levels.append((found, counts.astype(np.int64)))
        if length < max_words:
            following = sequence[at + length]
            goes_on = following > 0
            at = at[goes_on]
            arcs = state[goes_on] * (len(words) + 1) + rank[following[goes_on]]
    return CountAutomaton([words[n] for n in order], levels)

"""Splitting text into the words that byte-level vocabularies are applied to."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import regex

#: The split pattern published with the byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
split_words = regex.compile(SPLIT_PATTERN).findall

#: Unicode white space; the standard module's own class holds four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The same pattern with letters, digits and signs left together.  No word crosses the bounds of these
#: chunks, so a chunk has the same words wherever it stands.
split_chunks = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a ``.tiktoken`` rank file, in order of rank."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in ranked}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"the ranks in {path} have gaps")
    return [ranks[i] for i in range(len(ranks))]


_CUT = re.compile(f"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
#: Characters of texts that are split and looked up together.
PORTION = 1 << 20


def portions(text: str, size: int = PORTION) -> Iterator[str]:
    """A text in parts of about ``size`` characters that have the same chunks as the whole.

    They end before a single space between two other characters, where a chunk
    always begins; a text without one stays whole.
    """
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class ChunkTable(dict):
    """The numbers that a function gives for a chunk of text, computed once for each distinct chunk.

    Chunks repeat so often that a lookup replaces most calls.  ``compute`` maps
    a list of chunks to a list of numbers for each.  Texts are taken in portions,
    and the table starts anew before one when it holds more than ``limit``
    chunks.  That bounds its memory, within a long text too, and changes no
    result.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[list[int]]], limit: int = 250_000, portion: int = PORTION):
        super().__init__()
        self._compute, self._limit, self._portion = compute, limit, portion
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self._new: list[str] = []
        self._values, self._starts, self._sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __missing__(self, chunk: str) -> int:
        self[chunk] = row = len(self)
        self._new.append(chunk)
        return row

    def _learn(self) -> None:
        values, sizes = [], []
        for numbers in self._compute(self._new):
            values += numbers
            sizes.append(len(numbers))
        ends = np.cumsum(sizes, dtype=np.int64)
        self._starts = np.concatenate([self._starts, len(self._values) + ends - sizes])
        self._values = np.concatenate([self._values, np.array(values, np.int32)])
        self._sizes = np.concatenate([self._sizes, np.array(sizes, np.int64)])
        self._new = []

    def _look_up(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self) > self._limit:
            self._forget()
        chunks = [split_chunks(part) for part in parts]
        rows = np.fromiter(map(self.__getitem__, chain.from_iterable(chunks)), np.int64)
        if self._new:
            self._learn()
        sizes = self._sizes[rows]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        values = self._values[np.repeat(self._starts[rows] - ends + sizes, sizes) + np.arange(total)]
        part_ends = np.cumsum([0, *map(len, chunks)])
        return values, np.diff(np.concatenate([[0], ends])[part_ends])

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all chunks of all texts in one array, and how many each text has."""
        found, lengths = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        owners, parts, size = [], [], 0

        def take() -> None:
            values, sizes = self._look_up(parts)
            found.append(values)
            np.add.at(lengths, owners, sizes)

        for n, text in enumerate(texts):
            for part in portions(text, self._portion):
                owners.append(n)
                parts.append(part)
                size += len(part)
                if size >= self._portion:
                    take()
                    owners, parts, size = [], [], 0
        if parts:
            take()
        return np.concatenate(found), lengths

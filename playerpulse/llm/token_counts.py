"""Word-piece counts by a linear longest-match automaton.

Greedy word-piece splitting takes the longest vocabulary entry at the start of
what is left of a word, again and again.  The automaton finds the number of
pieces in one pass over the word's bytes and never builds them: a trie of the
vocabulary in which each node has a failure link, to the node that stands for
what remains after the pieces that are settled have been popped, and the number
of those pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.llm.arrow_batches import text_slices, texts_of
from playerpulse.llm.words import ChunkTable, split_words

NO_LINK = -1


class PieceCounter:
    """Counts the greedy longest-match pieces of a word.

    ``vocabulary`` holds the pieces as bytes.  With a ``continuation`` mark,
    such as ``b"##"``, pieces that bear it are used after the first one and
    the others only as the first; without a mark every piece can stand anywhere.
    """

    def __init__(self, vocabulary: Iterable[bytes], continuation: bytes = b""):
        self._next: list[dict[int, int]] = [{}]
        self._is_piece = [False]
        self._rest = self._add_node() if continuation else 0
        for piece in vocabulary:
            follows = continuation and piece.startswith(continuation)
            self._insert(piece[len(continuation):] if follows else piece, self._rest if follows else 0)
        self._link()

    def _add_node(self) -> int:
        self._next.append({})
        self._is_piece.append(False)
        return len(self._next) - 1

    def _insert(self, piece: bytes, node: int) -> None:
        if not piece:
            return
        for byte in piece:
            if byte not in self._next[node]:
                self._next[node][byte] = self._add_node()
            node = self._next[node][byte]
        self._is_piece[node] = True

    def _link(self) -> None:
        """Set failure links and popped-piece counts, nodes nearer to the roots first."""
        self._failure, self._popped = [NO_LINK] * len(self._next), [0] * len(self._next)
        level = [0, self._rest] if self._rest else [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self._next[parent].items():
                    below.append(node)
                    if self._is_piece[node]:
                        self._failure[node], self._popped[node] = self._rest, 1
                        continue
                    at, popped = self._failure[parent], self._popped[parent]
                    while at != NO_LINK and byte not in self._next[at]:
                        at, popped = self._failure[at], popped + self._popped[at]
                    if at != NO_LINK:
                        self._failure[node], self._popped[node] = self._next[at][byte], popped
            level = below

    def count(self, word: bytes) -> int:
        """Number of pieces; 1, the unknown piece, for a word that can't be split; 0 for the empty word."""
        following, failure, popped = self._next, self._failure, self._popped
        node = total = 0
        for byte in word:
            while byte not in following[node]:
                total += popped[node]
                node = failure[node]
                if node == NO_LINK:
                    return 1
            node = following[node][byte]
        while node != self._rest and node:
            total += popped[node]
            node = failure[node]
            if node == NO_LINK:
                return 1
        return total


@lru_cache(maxsize=1)
def piece_counts(vocabulary: tuple[bytes, ...], continuation: bytes) -> ChunkTable:
    """A table of the number of pieces of each word, kept for later tasks of the same worker."""
    count = PieceCounter(vocabulary, continuation).count
    return ChunkTable(lambda chunks: ([count(word.encode()) for word in split_words(chunk)] for chunk in chunks))


def count_tokens(
    docs: DataFrame, vocabulary: list[bytes], *, continuation: bytes = b"",
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id_col, n_words, n_tokens, longest_word_tokens`` for every whole text.

    Words are those that byte-level vocabularies are applied to.  A null or empty text has zeros.  One
    row for each input row; other columns are left behind.
    """
    pieces = docs.sparkSession.sparkContext.broadcast((tuple(vocabulary), continuation))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_counts(*pieces.value)
        for batch in text_slices(batches, "text"):
            counts, n_words = table.of(texts_of(batch, "text"))
            texts = np.split(counts, np.cumsum(n_words)[:-1])
            columns = [n_words, [row.sum() for row in texts], [row.max(initial=0) for row in texts]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(column, pa.int64()) for column in columns)],
                ["id", "n_words", "n_tokens", "longest_word_tokens"],
            )

    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("longest_word_tokens", T.LongType()),
    ])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)

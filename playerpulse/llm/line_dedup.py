"""Removal of lines that many documents share.

Spark counts in how many documents each distinct line occurs.  The lines that
reach the limit go into sharded minimal perfect hashes: per shard one hash
function and two compact arrays, a fingerprint and a count for each line.
Tasks then look up every line of their documents in these arrays, so neither
texts nor lines are shuffled to be joined.  Shards are broadcast in groups of a
bounded size; with more than one group, documents are probed and saved group by
group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.llm.arrow_batches import text_slices, texts_of
from playerpulse.llm.perfect_hash import PerfectHash
from playerpulse.llm.shared_storage import saved

LINES_PER_SHARD = 250_000
#: Fingerprint, count and hash function of one line take about so many bytes.
BYTES_PER_LINE = 13
FINGERPRINT_SEED = 1


def line_keys(text: str) -> list[bytes]:
    """A key for each line: ASCII white space stripped at both ends, A-Z in lower case."""
    return [line.strip().lower() for line in text.encode().split(b"\n")]


def _hashes(keys: list[bytes], seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(key, seed) for key in keys), np.uint64, len(keys))


def shared_lines(docs: DataFrame, *, text_col: str = "text", min_docs: int = 10) -> DataFrame:
    """Lines found in at least ``min_docs`` documents: ``hash, fingerprint, n_docs``, all long.

    A line is known by 128 bits of hashes.  Empty lines don't count.
    """

    def distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            keys = [key for text in texts_of(batch, "text") for key in set(line_keys(text)) if key]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(keys, seed).view(np.int64)) for seed in (0, FINGERPRINT_SEED)], ["hash", "fingerprint"]
            )

    lines = docs.select(F.col(text_col).alias("text")).mapInArrow(distinct_lines, "hash long, fingerprint long")
    return lines.groupBy("hash", "fingerprint").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_docs)


def build_shards(lines: DataFrame, n_shards: int) -> DataFrame:
    """One row for each shard: its number and the bytes of its hash function and arrays."""

    def build(key: tuple, table: pa.Table) -> pa.Table:
        hashes = table["hash"].to_numpy().view(np.uint64)
        _, first = np.unique(hashes, return_index=True)
        hashes = hashes[first]
        function = PerfectHash.build(hashes)
        order = np.empty(len(hashes), np.int64)
        order[function.find(hashes)] = first
        return pa.table({
            "shard": pa.array([key[0].as_py()], pa.int64()),
            "levels": pa.array([[bits.tobytes() for bits in function.levels]], pa.list_(pa.binary())),
            "fingerprints": pa.array([table["fingerprint"].to_numpy()[order].tobytes()], pa.binary()),
            "counts": pa.array([np.minimum(table["n_docs"].to_numpy()[order], 2**32 - 1).astype(np.uint32).tobytes()], pa.binary()),
        })

    shard = F.pmod(F.col("hash"), F.lit(n_shards)).alias("shard")
    return lines.select(shard, "hash", "fingerprint", "n_docs").groupBy("shard").applyInArrow(
        build, "shard long, levels array<binary>, fingerprints binary, counts binary"
    )


class LineIndex:
    """Looks up in how many documents a line occurs, 0 for lines that the shards don't hold."""

    def __init__(self, shards: list, n_shards: int):
        self._n_shards = n_shards
        self._shards = {
            row["shard"]: (
                PerfectHash([np.frombuffer(bits, np.uint8) for bits in row["levels"]]),
                np.frombuffer(row["fingerprints"], np.uint64),
                np.frombuffer(row["counts"], np.uint32),
            )
            for row in shards
        }

    def counts(self, keys: list[bytes]) -> np.ndarray:
        hashes, fingerprints = _hashes(keys, 0), _hashes(keys, FINGERPRINT_SEED)
        shard_of = np.mod(hashes.view(np.int64), self._n_shards)
        found = np.zeros(len(keys), np.int64)
        for shard, (function, held, counts) in self._shards.items():
            rows = np.flatnonzero(shard_of == shard) if self._n_shards > 1 else np.arange(len(keys))
            index = function.find(hashes[rows])
            match = (index >= 0) & (held[index] == fingerprints[rows])
            found[rows[match]] = counts[index[match]]
        return found


def drop_shared_lines(
    docs: DataFrame, *, text_col: str = "text", min_docs: int = 10,
    max_index_bytes: int = 256 << 20, lines_per_shard: int = LINES_PER_SHARD,
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Every occurrence of such a line goes, in every document; the other lines
    stay as they were, joined by line feeds.  All columns are kept and two are
    added, or replaced if present: ``n_lines``, the lines before, and
    ``n_dropped``.  A null text counts as one empty line and becomes empty.
    No more than about ``max_index_bytes`` are broadcast and held at a time: a
    larger index takes further passes over the documents.
    """
    spark = docs.sparkSession
    lines = saved(shared_lines(docs, text_col=text_col, min_docs=min_docs))
    n_shards = max(1, -(-lines.count() // lines_per_shard))
    shards = saved(build_shards(lines, n_shards))
    kept = docs.drop("n_lines", "n_dropped")
    position = kept.columns.index(text_col)
    schema = T.StructType([*kept.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def probe(held):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = LineIndex(held.value, n_shards)
            for batch in text_slices(batches, text_col):
                lines = [text.split("\n") for text in texts_of(batch, text_col)]
                keys = [key for text in texts_of(batch, text_col) for key in line_keys(text)]
                drop = (index.counts(keys) >= min_docs) & np.fromiter(map(bool, keys), bool, len(keys))
                ends = np.cumsum([len(row) for row in lines])
                texts, dropped = [], []
                for row, end in zip(lines, ends):
                    gone = drop[end - len(row):end]
                    dropped.append(int(gone.sum()))
                    texts.append("\n".join([line for line, out in zip(row, gone) if not out]) if dropped[-1] else "\n".join(row))
                columns = batch.columns
                columns[position] = pa.array(texts, pa.string())
                if "n_lines" in batch.schema.names:
                    earlier = columns.pop().to_numpy()
                    columns.append(pa.array(earlier + np.array(dropped, np.int64)))
                else:
                    columns += [pa.array([len(row) for row in lines], pa.int64()), pa.array(dropped, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)
        return clean

    group = max(1, max_index_bytes // (lines_per_shard * BYTES_PER_LINE))
    for start in range(0, n_shards, group):
        held = spark.sparkContext.broadcast(shards.where(F.col("shard").between(start, start + group - 1)).collect())
        kept = (saved(kept) if start else kept).mapInArrow(probe(held), schema)
    return kept

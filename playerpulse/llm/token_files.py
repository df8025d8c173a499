"""Token ids in Arrow files of equal-length sequences.

Each file holds record batches with two fixed-size-list columns: ``ids``, the
token ids of one sequence in the narrowest unsigned type for the vocabulary, and
``mask``, a bit for each place: true for a token, false for the padding at the
end of the file.  All batches but the last have the same number of
sequences, so sequence ``i`` lies at a known place and is read from the mapped
file without a copy.  Documents follow one another in order of their id, each
closed by an end id; a second file says where in the first each one lies.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from playerpulse.llm.arrow_batches import list_column, text_slices, texts_of
from playerpulse.llm.words import ChunkTable, split_words

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 256


def _sequences(ids: np.ndarray, n_tokens: int, length: int) -> pa.RecordBatch:
    mask = np.arange(len(ids)) < n_tokens
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(flat), length) for flat in (ids, mask)]
    return pa.RecordBatch.from_arrays(columns, ["ids", "mask"])


class SequenceWriter:
    """Writes a stream of ids as sequences; holds at most one batch of them."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: np.dtype):
        self._length = length
        self._size = length * SEQUENCES_PER_BATCH
        self._writer = pa.ipc.new_file(sink, _sequences(np.empty(0, id_type), 0, length).schema)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= self._size:
            flat = np.concatenate(self._waiting)
            full = len(flat) // self._size * self._size
            for start in range(0, full, self._size):
                self._writer.write_batch(_sequences(flat[start:start + self._size], self._size, self._length))
            self._waiting, self._n_waiting = [flat[full:]], len(flat) - full

    def close(self) -> None:
        if self._n_waiting:
            flat = np.concatenate(self._waiting)
            flat = np.pad(flat, (0, -self._n_waiting % self._length))
            self._writer.write_batch(_sequences(flat, self._n_waiting, self._length))
        self._writer.close()


class SequenceFile:
    """Random access to the sequences and the token stream of one file."""

    def __init__(self, source: pa.NativeFile):
        self._reader = pa.ipc.open_file(source)
        self.length = self._reader.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of sequence ``i``, as views of the file."""
        batch, start = self._reader.get_batch(i // SEQUENCES_PER_BATCH), i % SEQUENCES_PER_BATCH * self.length
        ids, mask = (batch.column(name).values.slice(start, self.length) for name in ("ids", "mask"))
        return ids.to_numpy(), mask

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` ids of the stream from ``start`` on; copied only where they span batches."""
        size, parts = self.length * SEQUENCES_PER_BATCH, []
        while n:
            flat = self._reader.get_batch(start // size).column("ids").values.to_numpy()
            part = flat[start % size:start % size + n]
            parts.append(part)
            start, n = start + len(part), n - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint16)])


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: visible Latin-1 ones as they are, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(0x100 + i) for i, byte in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def as_letters(word: str) -> str:
    if word.isascii() and word.isprintable():
        return word.replace(" ", BYTE_LETTERS[0x20])
    return word.encode().decode("latin-1").translate(BYTE_LETTERS)


@lru_cache(maxsize=1)
def byte_level_ids(tokenizer_json: str) -> ChunkTable:
    """A table of token ids by a byte-level tokenizer, kept for later tasks of the same worker.

    Such a tokenizer encodes each word by itself.  Strings of special tokens
    are ordinary text.
    """
    kind = (json.loads(tokenizer_json).get("pre_tokenizer") or {}).get("type")
    if kind != "ByteLevel":
        raise ValueError(f"a byte-level tokenizer is needed, not {kind}")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokens_of = tokenizer.model.tokenize

    def ids_of(chunks: list[str]) -> Iterator[list[int]]:
        for chunk in chunks:
            yield [token.id for word in split_words(chunk) for token in tokens_of(as_letters(word))]

    return ChunkTable(ids_of)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: str, *, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text", sequence_length: int = SEQUENCE_LENGTH,
) -> None:
    """Tokenize every whole text and write the files, in ascending order of id, to ``folder``.

    ``folder`` is a new path or URI that executors reach through Arrow's file
    systems.  A file gets its name when it is complete, so a task that is run
    again does no harm; ``files.parquet`` lists the files that count.  A null
    text counts as empty and has the end id alone.  An empty table gives an
    empty list.  Other columns are left behind.
    """

    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = np.min_scalar_type(max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        name = f"part-{part:05d}-{attempt}"
        tokens, at, n_docs = None, 0, 0
        for batch in text_slices(batches, "text"):
            if tokens is None:
                schema = pa.schema([("id", batch.schema.field("id").type), ("at", pa.int64()), ("n_tokens", pa.int64())])
                sinks = [files.open_output_stream(f"{root}/{name}.{kind}.tmp") for kind in ("tokens", "docs")]
                tokens, index = SequenceWriter(sinks[0], sequence_length, id_type), pa.ipc.new_file(sinks[1], schema)
            ids, lengths = byte_level_ids(tokenizer.value).of(texts_of(batch, "text"))
            ids, lengths = np.insert(ids, np.cumsum(lengths), end_id).astype(id_type), lengths + 1
            starts = at + np.cumsum(lengths) - lengths
            index.write_batch(pa.record_batch([batch.column("id"), pa.array(starts), pa.array(lengths)], schema=schema))
            tokens.add(ids)
            at, n_docs = at + len(ids), n_docs + batch.num_rows
        if tokens is None:
            return
        tokens.close()
        index.close()
        for sink, kind in zip(sinks, ("tokens", "docs")):
            sink.close()
            files.move(f"{root}/{name}.{kind}.tmp", f"{root}/{name}.{kind}.arrow")
        yield pa.record_batch({"part": [part], "name": [name], "n_docs": [n_docs], "n_tokens": [at]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    order = ["id", F.xxhash64("text")]  # rows that share an id can be split over files
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    written = ordered.mapInArrow(write, "part long, name string, n_docs long, n_tokens long")
    written.write.option("compression", "snappy").parquet(f"{folder}/files.parquet")


def read_token_files(
    spark: SparkSession, folder: str, id_type: T.DataType, *, id_col: str = "doc_id", with_ids: bool = False
) -> DataFrame:
    """``id_col, start, n_tokens, ids_crc32`` of every document that ``write_token_files`` wrote.

    ``start`` is the number of ids before the document in all files.  The
    checksum is that of its ids as little-endian 32-bit numbers.  ``with_ids``
    adds the ids themselves, ``ids array<int>``.
    """
    listed = spark.read.parquet(f"{folder}/files.parquet").orderBy("part").collect()
    starts = accumulate((row["n_tokens"] for row in listed), initial=0)
    names = [(row["name"], start) for row, start in zip(listed, starts)]

    def documents(file: dict, index: pa.ipc.RecordBatchFileReader, sequences: SequenceFile) -> Iterator[pa.RecordBatch]:
        for batch in map(index.get_batch, range(index.num_record_batches)):
            at, lengths = batch.column("at").to_numpy(), batch.column("n_tokens").to_numpy()
            rows = [sequences.tokens(*span) for span in zip(at.tolist(), lengths.tolist())]
            columns = {
                "id": batch.column("id"), "start": pa.array(at + file["start"]), "n_tokens": batch.column("n_tokens"),
                "ids_crc32": pa.array([zlib.crc32(row.astype("<u4")) for row in rows], pa.int64()),
            }
            if with_ids:
                columns["ids"] = list_column(np.concatenate(rows).astype(np.int32), lengths)
            yield pa.record_batch(columns)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        opened = pa.memory_map if isinstance(files, pafs.LocalFileSystem) else files.open_input_file
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            path = f"{root}/{file['name']}"
            with opened(f"{path}.tokens.arrow") as tokens, opened(f"{path}.docs.arrow") as docs:
                yield from documents(file, pa.ipc.open_file(docs), SequenceFile(tokens))

    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    files = spark.createDataFrame(names, "name string, start long").repartition(max(1, len(names)))
    return files.mapInArrow(read, schema).withColumnRenamed("id", id_col)

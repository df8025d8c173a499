"""Byte-level BPE encoding and decoding by a sentencepiece model built from a rank file.

A rank file lists byte strings in the order in which BPE learned them.  The
same merges are what a sentencepiece BPE model does when each byte is written
as one character, each byte string is a piece, and the piece's score is its
negative rank.  So the model is serialised straight from the vocabulary, with
an identity normaliser, and needs no training.  Texts are split into words by
the vocabulary's pattern and each word is encoded on its own; decoding looks up
the pieces and writes their characters as bytes again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from playerpulse.llm.arrow_batches import list_column, list_slices, text_slices, texts_of
from playerpulse.llm.words import ChunkTable, split_words

#: Byte b is written as the character 256 + b: one printable letter for each byte.
FIRST_CHARACTER = 256
BYTE_TO_CHARACTER = {b: FIRST_CHARACTER + b for b in range(256)}
CHARACTER_TO_BYTE = {FIRST_CHARACTER + b: b for b in range(256)}


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_TO_CHARACTER)


def as_bytes(piece: str) -> bytes:
    return piece.translate(CHARACTER_TO_BYTE).encode("latin-1")


def serialise_model(ranks: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks.

    The unknown piece that the format demands comes last; it is never used,
    since every byte must be in the vocabulary.
    """
    missing = {bytes([b]) for b in range(256)} - set(ranks)
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    model = model_pb2.ModelProto()
    for rank, token in enumerate(ranks):
        model.pieces.add(piece=as_characters(token), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(ranks)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


@lru_cache(maxsize=1)
def model_ids(model: bytes) -> ChunkTable:
    """A table of token ids by a serialised model, kept for later tasks of the same worker."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def ids_of(chunks: list[str]) -> Iterator[list[int]]:
        words = [split_words(chunk) for chunk in chunks]
        encoded = iter(processor.encode([as_characters(w.encode()) for w in chain.from_iterable(words)], num_threads=1))
        return (list(chain.from_iterable(islice(encoded, len(row)))) for row in words)

    return ChunkTable(ids_of)


def encode_texts(
    docs: DataFrame, ranks: list[bytes], *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every whole text: ``id_col``, ``ids array<int>``.

    One row for each input row, repeated ones too.  A null or empty text has
    the empty list.  Other columns of ``docs`` are left behind, so their names
    cannot clash.
    """
    model = docs.sparkSession.sparkContext.broadcast(serialise_model(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model_ids(model.value)
        for batch in text_slices(batches, "text"):
            ids, lengths = table.of(texts_of(batch, "text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), list_column(ids, lengths)], ["id", "ids"])

    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("ids", T.ArrayType(T.IntegerType())),
    ])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def _join(pieces: list[bytes], ids: np.ndarray, at_once: int = 1 << 18) -> bytes:
    return b"".join([b"".join(map(pieces.__getitem__, ids[n:n + at_once])) for n in range(0, len(ids), at_once)])


def decode_ids(encoded: DataFrame, ranks: list[bytes], *, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded binary``: the bytes that the ids stand for.

    A null list decodes to no bytes.  A column of that name is replaced.
    """
    model = encoded.sparkSession.sparkContext.broadcast(serialise_model(ranks))
    kept = encoded.drop("decoded")
    position = kept.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        pieces = [as_bytes(processor.id_to_piece(i)) for i in range(processor.get_piece_size() - 1)]
        for batch in list_slices(batches, position):
            texts = [_join(pieces, row.values.to_numpy()) if row.is_valid else b"" for row in batch.column(position)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.BinaryType())])
    return kept.mapInArrow(decode, schema)

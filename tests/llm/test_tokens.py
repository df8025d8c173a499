"""Token ids, token files and token counts against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from playerpulse.llm import jobs
from playerpulse.llm.byte_bpe import decode_ids, encode_texts
from playerpulse.llm.token_counts import PieceCounter, count_tokens
from playerpulse.llm.token_files import SequenceFile, read_token_files, write_token_files
from playerpulse.llm.words import SPLIT_PATTERN, ChunkTable, read_ranks, split_chunks, split_words

ODD_TEXTS = [
    None, "", " ", "  a  b   c    ", " \n  \n x", "don't 'sup 12ab_c __ '", "é ́ a b\n\n\n c", "\x1c\x1d y \x85 z",
    "日本語 ١٢ ½ x²", "\U0001f600 \U0001f600\r\n\r\n", "<|endoftext|>", "a" * 5000, "word " * 40_000, "same", "same",
]
SCHEMA = "doc_id long, text string, id string, ids string, decoded string"


@pytest.fixture(scope="module")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def docs(spark):
    rows = [(i * 3 % 17, text, "x", "y", "z") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_chunks_hold_whole_words():
    for text in filter(None, ODD_TEXTS):
        assert [w for chunk in split_chunks(text) for w in split_words(chunk)] == split_words(text)


def test_chunk_table_gives_the_same_after_it_starts_anew():
    table = ChunkTable(lambda chunks: ([ord(c) for c in chunk] for chunk in chunks), limit=2)
    for texts in (["ab cd", "", "ab"], ["ef ab"], ["cd", "ab cd"], []):
        values, lengths = table.of(texts)
        assert bytes(values.tolist()).decode() == "".join(texts) and lengths.tolist() == [len(t) for t in texts]


def test_byte_pairs_equal_reference_and_decode_to_the_text(docs, vocabularies):
    ranks = read_ranks(f"{vocabularies}/byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    rows = decode_ids(encode_texts(docs, ranks), ranks).collect()
    got = sorted((row["doc_id"], row["ids"], bytes(row["decoded"])) for row in rows)
    texts = sorted((row["doc_id"], row["text"] or "") for row in docs.collect())
    assert got == sorted((i, reference.encode_ordinary(text), text.encode()) for i, text in texts)


def test_null_ids_decode_to_nothing(spark, vocabularies):
    ranks = read_ranks(f"{vocabularies}/byte_bpe_multi_50k.tiktoken")
    row = decode_ids(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), ranks).first()
    assert row["decoded"] == b""


def test_byte_pair_job_covers_every_document(spark, sf001):
    result = jobs.byte_pair_round_trip(spark, sf001)
    texts = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) as decoded_sha256")
    assert result.count() == texts.count()
    assert result.select("doc_id", "decoded_sha256").exceptAll(texts).isEmpty()


def test_token_files_read_back_what_the_tokenizer_gives(spark, docs, vocabularies, scratch):
    with open(f"{vocabularies}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    write_token_files(docs, f"{scratch}/tokens", definition, end_id=0, sequence_length=64)
    rows = read_token_files(spark, f"{scratch}/tokens", docs.schema["doc_id"].dataType, with_ids=True).orderBy("start").collect()
    assert [row["doc_id"] for row in rows] == sorted(row["doc_id"] for row in docs.collect())
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    expected = sorted((row["doc_id"], [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]) for row in docs.collect())
    assert sorted((row["doc_id"], row["ids"]) for row in rows) == expected
    at = 0
    for row in rows:
        assert (row["start"], row["n_tokens"]) == (at, len(row["ids"]))
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
        at += row["n_tokens"]


def test_sequences_have_equal_length_and_are_views_of_the_file(spark, vocabularies, scratch):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "six")], "doc_id long, text string").coalesce(1)
    with open(f"{vocabularies}/byte_bpe_50k.json", encoding="utf-8") as file:
        write_token_files(docs, f"{scratch}/tokens", file.read(), sequence_length=4)
    names = sorted(name for name in os.listdir(f"{scratch}/tokens") if name.endswith(".tokens.arrow"))
    masks = []
    for name in names:
        with pa.memory_map(f"{scratch}/tokens/{name}") as source:
            before = pa.total_allocated_bytes()
            file = SequenceFile(source)
            ids, mask = file.sequence(0)
            assert len(ids) == 4 and ids.dtype == np.uint16 and ids.tolist() == file.tokens(0, 4).tolist()
            assert pa.total_allocated_bytes() - before < 1000
            masks.append(mask.to_pylist())
    assert [True, True, False, False] in masks or [True] * 4 in masks


def test_empty_tables_give_empty_results(spark, vocabularies, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    ranks = read_ranks(f"{vocabularies}/byte_bpe_multi_50k.tiktoken")
    assert decode_ids(encode_texts(docs, ranks), ranks).isEmpty() and count_tokens(docs, ranks).isEmpty()
    with open(f"{vocabularies}/byte_bpe_50k.json", encoding="utf-8") as file:
        write_token_files(docs, f"{scratch}/none", file.read())
    assert read_token_files(spark, f"{scratch}/none", docs.schema["doc_id"].dataType).isEmpty()


def greedy_pieces(word: bytes, first: set[bytes], later: set[bytes]) -> int:
    """Plain longest match: cut off the longest piece until nothing is left."""
    n, pieces = 0, first
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        if not size:
            return 1
        word, n, pieces = word[size:], n + 1, later
    return n


@pytest.mark.parametrize("mark", [b"", b"##"])
def test_automaton_counts_as_plain_longest_match_does(mark):
    random = np.random.default_rng(1)
    word = lambda longest: bytes(random.integers(97, 100, random.integers(1, longest + 1)).tolist())
    for _ in range(60):
        first, later = ({word(5) for _ in range(8)} for _ in range(2))
        later = later if mark else first
        counter = PieceCounter([*first, *(mark + piece for piece in later if mark)], mark)
        for text in (word(14) for _ in range(80)):
            assert counter.count(text) == greedy_pieces(text, first, later), (text, first, later)
        assert counter.count(b"") == 0


def test_counts_of_whole_texts(docs, vocabularies):
    pieces = read_ranks(f"{vocabularies}/byte_bpe_50k.tiktoken")
    known = set(pieces)
    expected = []
    for row in docs.collect():
        counts = [greedy_pieces(w.encode(), known, known) for w in split_words(row["text"] or "")]
        expected.append((row["doc_id"], len(counts), sum(counts), max(counts, default=0)))
    assert sorted(map(tuple, count_tokens(docs, pieces).collect())) == sorted(expected)


def test_long_text_of_distinct_words_is_looked_up_in_portions():
    text = " ".join(f"w{n}" for n in range(5000)) + "\n\n  end"
    table = ChunkTable(lambda chunks: ([len(chunk)] for chunk in chunks), limit=100, portion=1000)
    whole = ChunkTable(lambda chunks: ([len(chunk)] for chunk in chunks))
    for got, expected in zip(table.of(["a b", text, ""]), whole.of(["a b", text, ""])):
        assert got.tolist() == expected.tolist()
    assert len(table) < 500

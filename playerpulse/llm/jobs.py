"""Runnable text jobs over a folder of Parquet tables.

Each takes a session and the folder that holds ``documents.parquet`` and the
tables beside it.  Vocabulary files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.byte_bpe import decode_ids, encode_texts
from playerpulse.llm.chat import conversation_records, format_records, parse_formatted
from playerpulse.llm.contamination import benchmark_matches
from playerpulse.llm.exact_dedup import exact_duplicates
from playerpulse.llm.licenses import license_statements
from playerpulse.llm.line_dedup import drop_shared_lines
from playerpulse.llm.phrases import collocations
from playerpulse.llm.shared_storage import new_folder
from playerpulse.llm.simhash import near_duplicate_groups
from playerpulse.llm.source_audit import source_divergence
from playerpulse.llm.token_counts import count_tokens
from playerpulse.llm.token_files import read_token_files, write_token_files
from playerpulse.llm.toxicity import learn_toxicity, score_toxicity
from playerpulse.llm.vector_search import highest_inner_products
from playerpulse.llm.words import read_ranks

#: One in so many labelled documents is left out of training, by this remainder of its id's checksum.
FOLDS, HELD_OUT_FOLD = 4, 2


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, with the place and the number of edits."""
    return benchmark_matches(_documents(spark, data_dir), _table(spark, data_dir, "benchmark"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each lies, with a checksum of its ids."""
    docs = _documents(spark, data_dir)
    with open(_vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    folder = new_folder(spark, "token-files")
    write_token_files(docs, folder, tokenizer)
    return read_token_files(spark, folder, docs.schema["doc_id"].dataType)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy word-piece counts of every document."""
    return count_tokens(_documents(spark, data_dir), read_ranks(_vocabulary("byte_bpe_50k.tiktoken")))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and return counts and digests of what the output says when read back.

    ``turns`` has a row for each turn: ``conv_id, turn, role, text``.
    """
    parsed = parse_formatted(format_records(conversation_records(turns)))
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    loss = F.concat_ws("", "loss_texts")
    return parsed.select(
        "conv_id", "n_turns", F.sha2(F.concat_ws("", said), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )


def licenses_stated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of documents that state a licence."""
    return license_statements(_documents(spark, data_dir))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of the text left once lines of ten or more documents are gone."""
    kept = drop_shared_lines(_documents(spark, data_dir), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_documents(spark, data_dir), shingle_words=3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen three quarters of the labels."""
    docs, labels = _documents(spark, data_dir), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(_documents(spark, data_dir))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = read_ranks(_vocabulary("byte_bpe_multi_50k.tiktoken"))
    decoded = decode_ids(encode_texts(_documents(spark, data_dir), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two or three words that stand out most in each language."""
    return collocations(_table(spark, data_dir, "documents"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the terms of each source are from other sources and from its language, and which terms stand out."""
    return source_divergence(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products for one in a hundred vectors, against all others."""
    return highest_inner_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)

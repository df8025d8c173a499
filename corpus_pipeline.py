"""From raw documents to token ids: a training corpus in five stages.

Every stage is a function of ``(spark, docs, sf_dir)``; its result is written
as Parquet and read again as the next stage's ``docs``.  All but the last
return the columns of ``documents``.  Rows that share an id count as one
document: they stay or go together.  Rows without an id are never removed as
duplicates or for benchmark passages, since no result can name them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.llm.byte_bpe import decode_ids, encode_texts
from playerpulse.llm.contamination import benchmark_matches
from playerpulse.llm.line_dedup import drop_shared_lines
from playerpulse.llm.shared_storage import new_folder
from playerpulse.llm.simhash import near_duplicate_groups
from playerpulse.llm.toxicity import learn_toxicity, score_toxicity
from playerpulse.llm.words import read_ranks
from playerpulse.tables import number_columns


def _text_column(docs: DataFrame) -> str:
    """The text's name after ``number_columns``, by which no column that an operator adds replaces one of ``docs``."""
    return f"_{docs.columns.index('text')}"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on ``labels`` does not predict to be toxic.

    All documents stay if the labels teach nothing, as none or those of one kind do.
    """
    model = learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    if not model.knows_terms:
        return docs
    scored = score_toxicity(number_columns(docs), model, text_col=_text_column(docs))
    return scored.where("predicted = 0").drop("score", "predicted").toDF(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; ``n_chars`` is counted anew."""
    cleaned = drop_shared_lines(number_columns(docs), text_col=_text_column(docs), min_docs=10)
    cleaned = cleaned.drop("n_lines", "n_dropped").toDF(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids, decoded_sha256`` for each document that is left; the digest is that of the text decoded from the ids."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks), ranks)
    return decoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; stage results go to the shared checkpoint folder."""
    folder = new_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

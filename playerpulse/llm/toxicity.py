"""Toxicity scores by a factorization machine over hashed terms.

A text is the set of its words and word beginnings, each hashed to a bucket.
Besides a weight for each bucket the model has a short vector for each, and the
products of these vectors are weights for pairs of terms: an insult next to a
mention of a group can count for more than both alone, which no sum of single
weights can express.  Only buckets that tell something have weights: those
whose share of toxic and of other training texts clearly differs.  If toxic
texts are still missed, terms of theirs are added that tell more in pairs than
either alone, however common both are.  That keeps the thousands of neutral words of a long text from drowning the few
that matter, and most words cost no more than a lookup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.llm.arrow_batches import list_column, text_slices, texts_of
from playerpulse.llm.words import ChunkTable

BUCKETS = 1 << 18
BEGINNINGS = (3, 4, 5, 6)
#: Labelled texts to learn from, at most; their terms are gathered on the driver.
MAX_TRAINING_TEXTS = 10_000
MIN_TEXTS_PER_TERM = 3
#: Standard errors by which a term's shares of toxic and other texts must differ.
MIN_DIFFERENCE = 4.0
#: Missed toxic texts that a term of a pair must be in.
MIN_TOXIC_TEXTS_PER_TERM = 5
#: Terms that are tried in pairs, at most: those that missed toxic texts have most clearly more often than others.
MAX_PAIRED_TERMS = 1000
#: Evidence that a pair tells more than its terms, as a likelihood ratio; high, since there are many pairs.
MIN_PAIR_EVIDENCE = 40.0
FACTORS = 4
STEPS = 4000
BATCH = 64
RATE = 0.1
PENALTY = 1e-4
THRESHOLD = 0.3

_WORD = re.compile(r"\w+")


def _buckets(chunk: str) -> list[int]:
    words = _WORD.findall(chunk)
    terms = ([word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n)] for word in words)
    return [xxhash.xxh3_64_intdigest(term) % BUCKETS for row in terms for term in row]


def term_rows(texts: list[str], table: ChunkTable) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text, in one array, and their number for each text."""
    buckets, lengths = table.of([text.lower() for text in texts])
    distinct = np.unique(np.repeat(np.arange(len(texts)), lengths) * BUCKETS + buckets)
    return (distinct % BUCKETS).astype(np.int32), np.bincount(distinct // BUCKETS, minlength=len(texts))


def telling_terms(terms: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Which buckets are in clearly more or fewer toxic texts than others."""
    toxic = np.repeat(labels == 1, lengths)
    with_term = np.bincount(terms, minlength=BUCKETS)
    n, n_toxic = len(labels), int((labels == 1).sum())
    if not 0 < n_toxic < n:
        return np.zeros(BUCKETS, bool)
    in_toxic = np.bincount(terms[toxic], minlength=BUCKETS)
    share = with_term / n
    error = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / n_toxic + 1 / (n - n_toxic)))
    difference = np.abs(in_toxic / n_toxic - (with_term - in_toxic) / (n - n_toxic))
    return (with_term >= MIN_TEXTS_PER_TERM) & (difference >= MIN_DIFFERENCE * error)


def _likelihood_ratio(both: np.ndarray, both_toxic: np.ndarray, one: np.ndarray, one_toxic: np.ndarray) -> np.ndarray:
    """Evidence that texts with one term are toxic more or less often if they also have the other."""
    rest, rate = one - both, one_toxic / one
    counts = (
        (both_toxic, both * rate), (both - both_toxic, both * (1 - rate)),
        (one_toxic - both_toxic, rest * rate), (rest - one_toxic + both_toxic, rest * (1 - rate)),
    )
    return 2 * sum(seen * np.log(np.maximum(seen, 1e-9) / expected) for seen, expected in counts)


def telling_pairs(terms: np.ndarray, lengths: np.ndarray, missed: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which buckets form a pair with another that tells ``missed`` from ``other`` texts better than each of the two alone.

    Among the texts with either term, those that also have the other must be
    toxic clearly more or less often than the rest.
    """
    found, text = np.zeros(BUCKETS, bool), np.repeat(np.arange(len(lengths)), lengths)
    in_missed, in_other = (np.bincount(terms[chosen[text]], minlength=BUCKETS) for chosen in (missed, other))
    difference = in_missed / max(missed.sum(), 1) - in_other / max(other.sum(), 1)
    enough = np.flatnonzero(in_missed >= MIN_TOXIC_TEXTS_PER_TERM)
    buckets = enough[np.argsort(-difference[enough], kind="stable")[:MAX_PAIRED_TERMS]]
    if not len(buckets):
        return found
    place = np.full(BUCKETS, -1)
    place[buckets] = np.arange(len(buckets))

    def together(chosen: np.ndarray) -> np.ndarray:
        entries = chosen[text] & (place[terms] >= 0)
        held = np.zeros((int(chosen.sum()), len(buckets)), np.float32)
        held[(np.cumsum(chosen) - 1)[text[entries]], place[terms[entries]]] = 1
        return (held.T @ held).astype(float)

    both_toxic = together(missed)
    both = both_toxic + together(other)
    total, toxic = np.diag(both), np.diag(both_toxic)
    a, b = np.nonzero(np.triu(both, 1))
    for side in (0, 1):
        one = (a, b)[side]
        varied = (both[a, b] < total[one]) & (toxic[one] < total[one])
        a, b, one = a[varied], b[varied], one[varied]
        clear = _likelihood_ratio(both[a, b], both_toxic[a, b], total[one], toxic[one]) >= MIN_PAIR_EVIDENCE
        a, b = a[clear], b[clear]
    found[buckets[a]] = found[buckets[b]] = True
    return found


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of the product of their vectors``, as a probability."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    @property
    def knows_terms(self) -> bool:
        return bool(self.weights.any())

    @cached_property
    def table(self) -> ChunkTable:
        """The buckets with weights of each chunk of text, kept for later tasks of the same worker."""
        known = self.weights != 0
        return ChunkTable(lambda chunks: ([bucket for bucket in _buckets(chunk) if known[bucket]] for chunk in chunks))

    def scores(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probabilities for rows of terms; a row without known terms gets that of the bias."""
        rows = np.repeat(np.arange(len(lengths)), lengths)
        total = np.bincount(rows, self.weights[terms], len(lengths)) + self.bias
        for factor in self.vectors.T:
            value = factor[terms]
            total += 0.5 * (np.bincount(rows, value, len(lengths)) ** 2 - np.bincount(rows, value**2, len(lengths)))
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit(terms: np.ndarray, lengths: np.ndarray, labels: np.ndarray, seed: int = 0) -> FactorizationMachine:
    """A model of the telling terms and, if it misses toxic texts, also of the pairs that tell these from others."""
    known = telling_terms(terms, lengths, labels)
    model = _descend(terms, lengths, labels, known, seed)
    toxic = labels == 1
    paired = telling_pairs(terms, lengths, toxic & (model.scores(terms, lengths) < THRESHOLD), ~toxic)
    return _descend(terms, lengths, labels, known | paired, seed) if (paired & ~known).any() else model


def _prior(labels: np.ndarray) -> float:
    """The log-odds of a toxic label; of none at all without labels."""
    share = min((labels.sum() + 0.01) / (len(labels) + 1), 0.99)
    return float(np.log(share / (1 - share)))


def _descend(terms: np.ndarray, lengths: np.ndarray, labels: np.ndarray, known: np.ndarray, seed: int) -> FactorizationMachine:
    """Logistic loss, minimised over the ``known`` terms by stochastic gradient steps of adaptive size."""
    ends = np.cumsum(lengths)
    rows = [row[known[row]] for row in np.split(terms, ends[:-1])]
    random = np.random.default_rng(seed)
    weights, vectors, bias = np.zeros(BUCKETS), random.normal(0, 0.01, (BUCKETS, FACTORS)), _prior(labels)
    seen, seen_vectors, seen_bias = np.full(BUCKETS, 1e-2), np.full((BUCKETS, FACTORS), 1e-2), 1e-2
    for _ in range(STEPS if known.any() else 0):
        batch = random.integers(0, len(rows), BATCH)
        sizes = np.array([len(rows[i]) for i in batch])
        ids, owner = np.concatenate([rows[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
        value = vectors[ids]
        sums = np.stack([np.bincount(owner, column, len(batch)) for column in value.T], 1)
        squares = np.bincount(owner, (value**2).sum(1), len(batch))
        total = bias + np.bincount(owner, weights[ids], len(batch)) + 0.5 * ((sums**2).sum(1) - squares)
        error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - labels[batch]) / len(batch)
        used, place = np.unique(ids, return_inverse=True)
        slope = np.bincount(place, error[owner], len(used)) + PENALTY * weights[used]
        pairs = error[owner, None] * (sums[owner] - value)
        slopes = np.stack([np.bincount(place, column, len(used)) for column in pairs.T], 1) + PENALTY * vectors[used]
        seen[used] += slope**2
        seen_vectors[used] += slopes**2
        seen_bias += error.sum() ** 2
        weights[used] -= RATE * slope / np.sqrt(seen[used])
        vectors[used] -= RATE * slopes / np.sqrt(seen_vectors[used])
        bias -= RATE * error.sum() / np.sqrt(seen_bias)
    return FactorizationMachine(float(bias), np.where(known, weights, 0), np.where(known[:, None], vectors, 0))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    max_texts: int = MAX_TRAINING_TEXTS,
) -> FactorizationMachine:
    """Fit a model to the labelled texts, or to ``max_texts`` of them if there are more.

    ``labels`` holds 0 or 1 for ids of ``docs``; null labels and ids without a
    document are passed over.  Which texts are taken depends on a hash of the
    id only.  If the labels teach no term, every score is the share of toxic
    labels, and 0 or nearly so without labels; ``knows_terms`` is then false.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
        .orderBy(F.xxhash64("id"), "id", "label").limit(max_texts)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkTable(lambda chunks: map(_buckets, chunks))
        for batch in text_slices(batches, "text"):
            terms, lengths = term_rows(texts_of(batch, "text"), table)
            yield pa.RecordBatch.from_arrays([batch.column("label"), list_column(terms, lengths)], ["label", "terms"])

    rows = texts.join(F.broadcast(chosen), "id").select("label", "text").mapInArrow(gather, "label double, terms array<int>")
    table = rows.toArrow()
    if not table.num_rows:
        return FactorizationMachine(_prior(np.empty(0)), np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS)))
    terms = table["terms"].combine_chunks()
    lengths = np.diff(terms.offsets.to_numpy()).astype(np.int64)
    return fit(terms.flatten().to_numpy(), lengths, table["label"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, *, text_col: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` with ``score double`` from 0 to 1 and ``predicted int``, 1 from ``threshold`` on.

    A null or empty text gets the score of a text without known terms.  Columns
    of these names are replaced, the others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for batch in text_slices(batches, text_col):
            scores = machine.scores(*term_rows(texts_of(batch, text_col), machine.table))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"],
            )

    schema = T.StructType([*kept.schema.fields, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return kept.mapInArrow(run, schema)

"""Licence statements in documents, found by a trained paragraph classifier.

A paragraph is a line of text.  Its features are the word n-grams that occur in
licence wordings; a logistic regression over them gives a probability for each
licence family and for plain text.  One family, "unknown", stands for reserved
rights and licences that are not listed.  The regression learns from the
wordings, cut and altered in many ways, and from mixed-up words of theirs as
plain text.  Its probabilities are calibrated on further such paragraphs.  A
predicted family stands only if the paragraph also agrees with one of the
family's own wordings better than with any other family's.

A paragraph may state several licences.  It is read once for each licence that
it names, with that name in the place of all others, and every family that its
own reading confirms is returned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.llm.arrow_batches import text_slices, texts_of
from playerpulse.llm.license_texts import COMMON_WORDS, NAMES, TEMPLATES, UNKNOWN, UNLISTED_NAME

LONGEST_GRAM = 4
#: Share of a paragraph's or wording's n-grams, whichever has fewer, that the other must hold.
MIN_AGREEMENT = 0.6
MIN_PROBABILITY = 0.5
EXAMPLES_PER_FAMILY = 150
STEPS = 300
PENALTY = 1e-4

_WORD = re.compile(r"[^\W_]+")
_LISTED = re.compile(
    r"\b(?:the )?(?:" + "|".join(f"(?P<f{i}>{pattern})" for i, (_, pattern) in enumerate(NAMES.values())) + r")(?!\w)", re.I)
_UNLISTED = re.compile(rf"(?:\bthe )?(?:{UNLISTED_NAME[1]})", re.I)
_NAME = "\0"
#: How a family may be named in a paragraph: in words and by its identifier.
_FORMS = {family: (name, family) for family, (name, _) in (NAMES | {UNKNOWN: UNLISTED_NAME}).items()}
WORDINGS = {
    family: [_WORD.findall(text.lower()) for text in (
        *texts, f"Licensed under {_FORMS[family][0]}.", f"SPDX-License-Identifier: {_FORMS[family][1]}")]
    for family, texts in TEMPLATES.items()
}


def word_grams(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of two to four words that aren't all common ones."""
    runs = (tuple(words[i:i + n]) for n in range(2, LONGEST_GRAM + 1) for i in range(len(words) - n + 1))
    return {run for run in runs if not COMMON_WORDS.issuperset(run)}


def _examples(random: np.random.Generator) -> tuple[list[list[str]], list[int]]:
    """Altered wordings with the number of their family, and plain text with the number after the last."""
    families = list(WORDINGS.values())
    every_word = sorted({word for texts in families for words in texts for word in words})
    noise = lambda n: [every_word[i] for i in random.integers(0, len(every_word), n)]
    rows, labels = [], []
    for family, texts in enumerate(families):
        for k in range(EXAMPLES_PER_FAMILY):
            words = [word for word in texts[k % len(texts)] if random.random() > 0.03]
            rows.append(noise(random.integers(0, 6)) + words + noise(random.integers(0, 6)))
            labels.append(family)
            rows.append(noise(random.integers(2, 30)))
            labels.append(len(families))
    return rows, labels


def _softmax(total: np.ndarray) -> np.ndarray:
    shares = np.exp(total - total.max(1, keepdims=True))
    return shares / shares.sum(1, keepdims=True)


@dataclass
class LicenseClassifier:
    """Weights for each n-gram and family; the last column is plain text."""

    grams: dict[tuple[str, ...], int]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float

    def __post_init__(self):
        self.families = list(TEMPLATES)
        self.pairs = {gram for gram in self.grams if len(gram) == 2}
        self.wordings = [[word_grams(words) for words in wordings] for wordings in WORDINGS.values()]

    def _features(self, rows: list[set[tuple[str, ...]]]) -> np.ndarray:
        values = np.zeros((len(rows), len(self.grams)), np.float32)
        for row, grams in enumerate(rows):
            values[row, [self.grams[gram] for gram in grams if gram in self.grams]] = 1
        return values

    def probabilities(self, rows: list[set[tuple[str, ...]]]) -> np.ndarray:
        return _softmax((self._features(rows) @ self.weights + self.bias) * self.sharpness)

    def agreement(self, grams: set[tuple[str, ...]]) -> np.ndarray:
        """For each family, how far the paragraph and the closest of its wordings contain one another."""
        share = lambda wording: len(grams & wording) / max(1, min(len(grams), len(wording)))
        return np.array([max(map(share, wordings)) for wordings in self.wordings])

    def closest(self, paragraph: str) -> tuple[str, float, float] | None:
        """The likeliest family, its probability and agreement, or None for text that states no licence."""
        grams = word_grams(_WORD.findall(paragraph.lower()))
        chances, agreement = self.probabilities([grams])[0], self.agreement(grams)
        best = int(chances.argmax())
        if best == len(self.families) or chances[best] < MIN_PROBABILITY:
            return None
        if agreement[best] < max(MIN_AGREEMENT, agreement.max()):
            return None
        return self.families[best], float(chances[best]), float(agreement[best])

    def classify(self, paragraph: str) -> list[tuple[str, float, float]]:
        """Family, probability and agreement of each licence that the paragraph states."""
        words = _WORD.findall(paragraph.lower())
        if self.pairs.isdisjoint(zip(words, words[1:])):
            return []
        named = {self.families[int(match.lastgroup[1:])] for match in _LISTED.finditer(paragraph)}
        blank, unlisted = _UNLISTED.subn(_NAME, _LISTED.sub(_NAME, paragraph))
        if unlisted:
            named.add(UNKNOWN)
        found = []
        for family in sorted(named):
            readings = (self.closest(blank.replace(_NAME, form)) for form in _FORMS[family])
            found += sorted((hit for hit in readings if hit and hit[0] == family), key=lambda hit: hit[1:])[-1:]
        whole = None if found else self.closest(paragraph)
        return [whole] if whole else found

    def scan(self, text: str) -> list[tuple[int, str, float, float]]:
        """Line number and result of each licence that a paragraph states."""
        words = _WORD.findall(text.lower())
        if self.pairs.isdisjoint(zip(words, words[1:])):
            return []
        return [(line, *hit) for line, paragraph in enumerate(text.split("\n")) for hit in self.classify(paragraph)]


def train(seed: int = 0) -> LicenseClassifier:
    """Fit the regression, then choose how sharp its probabilities are on new examples."""
    random = np.random.default_rng(seed)
    wordings = (word_grams(words) for wordings in WORDINGS.values() for words in wordings)
    grams = {gram: i for i, gram in enumerate(sorted(set().union(*wordings)))}
    n = len(TEMPLATES) + 1
    model = LicenseClassifier(grams, np.zeros((len(grams), n), np.float32), np.zeros(n, np.float32), 1.0)
    rows, labels = _examples(random)
    rows = [word_grams(words) for words in rows]
    features, wanted = model._features(rows), np.eye(n, dtype=np.float32)[labels]
    for _ in range(STEPS):
        error = _softmax(features @ model.weights + model.bias) - wanted
        model.weights -= 2.0 * (features.T @ error / len(rows) + PENALTY * model.weights)
        model.bias -= 2.0 * error.mean(0)
    rows, labels = _examples(random)
    rows = [word_grams(words) for words in rows]
    losses = {}
    for sharpness in (0.5, 0.7, 1.0, 1.4, 2.0, 2.8, 4.0):
        model.sharpness = sharpness
        chances = model.probabilities(rows)[np.arange(len(rows)), labels]
        losses[float(-np.log(np.maximum(chances, 1e-9)).mean())] = sharpness
    model.sharpness = losses[min(losses)]
    return model


def license_statements(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, line, license, probability, agreement``: a row for each licence that a line states.

    Reserved rights and licences that are not listed are given as ``unknown``.
    Lines are numbered from 0.  Null and empty texts state nothing; repeated
    rows give repeated results.  Other columns are left behind.
    """
    model = docs.sparkSession.sparkContext.broadcast(train())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = model.value
        for batch in text_slices(batches, "text"):
            found = [(row, *hit) for row, text in enumerate(texts_of(batch, "text")) for hit in classifier.scan(text)]
            if found:
                rows, lines, names, chances, agreements = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows)), pa.array(lines, pa.int64()), pa.array(names),
                     pa.array(chances), pa.array(agreements)],
                    ["id", "line", "license", "probability", "agreement"],
                )

    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("line", T.LongType()),
        T.StructField("license", T.StringType()), T.StructField("probability", T.DoubleType()),
        T.StructField("agreement", T.DoubleType()),
    ])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)

"""Phrases, source divergence and vector search against brute-force versions on rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerpulse.llm.count_automaton import CountAutomaton, unite
from playerpulse.llm.phrases import collocations, count_phrases
from playerpulse.llm.source_audit import source_divergence, term_counts, term_frequencies
from playerpulse.llm.vector_search import highest_inner_products

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
TEXTS = "doc_id long, lang string, source string, text string, rank string, n string, value string, item string, range int"


def texts_table(spark, rows):
    return spark.createDataFrame([(i, *row, "a", "b", "c", "d", 1) for i, row in enumerate(rows)], TEXTS).repartition(4)


def random_texts(n: int) -> list[tuple]:
    random = np.random.default_rng(3)
    words = ["the", "The", "red", "fox", "über", "New", "York", "a\x01b", "　", "word"]
    ends = [" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\x0b"]
    rows = []
    for i in range(n):
        text = "".join(words[w] + ends[e] for w, e in zip(random.zipf(1.5, 60) % 10, random.integers(0, 9, 60)))
        rows.append((["en", "de", None, ""][i % 4] if i % 3 else "en", ["web", "books", None][random.zipf(2) % 3], text))
    rare = [(None, None, None), ("en", "only nulls", None), ("fr", "web", ""), ("en", "web", "New York " * 30_000), ("en", "books", "...")]
    return rows + rows[:5] + rare


def phrase_counts(rows, max_words):
    counts, totals = defaultdict(Counter), Counter()
    for lang, _, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or ("und" if lang is None else "")] += len(words)
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def brute_collocations(rows, max_words, min_count, top):
    counts, totals = phrase_counts(rows, max_words)
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= min_count}
        longer = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i:i + size]] = max(longer[phrase[i:i + size]], a)
        kept = []
        for phrase, a in frequent.items():
            if longer[phrase] == 0 or 100 * longer[phrase] < 50 * a:
                score, cut = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("max_words, top, per_range", [(3, 2000, 10**9), (3, 7, 2000), (4, 2000, 500), (2, 2000, 300)])
def test_collocations(spark, max_words, top, per_range):
    rows = random_texts(60)
    got = collocations(texts_table(spark, rows), max_words=max_words, top=top, phrases_per_range=per_range)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(brute_collocations(rows, max_words, 10, top))


def test_collocations_keep_every_cut_of_more_phrases_than_a_batch_holds(spark):
    # Made up: each phrase "an bn cn" scores less by its second cut, since "cn" also stands alone.
    text = "\n".join(f"a{n} b{n} c{n}\nc{n}" for n in range(6000))
    got = collocations(texts_table(spark, [("en", "web", text)] * 10), top=10_000)
    rows = got.where(F.size(F.split("phrase", " ")) == 3).select("a", "l", "r", "score").distinct().collect()
    assert got.count() == 6000 and [tuple(row) for row in rows] == [(10, 10, 20, 500_000)]


def test_automata_of_parts_add_up_to_that_of_the_whole():
    texts = [(lang or "", text or "") for lang, _, text in random_texts(10)]
    whole, = count_phrases(texts, 3)
    parts = list(count_phrases(texts, 3, words_at_once=1000))
    bounds = sorted({(b" en", b"new"), (b" en", b"new", b"york", b"a"), (b" en", b"the", b"red"), (b" zz",)})
    cut = defaultdict(list)
    for part in parts:
        for number, piece in part.cut(bounds):
            cut[number].append(CountAutomaton.from_bytes(piece.to_bytes()))
    counts, totals = phrase_counts([(lang, None, text) for lang, text in texts], 3)
    phrases = [(b" en", *(word.encode() for word in phrase)) for phrase in counts["en"]]
    assert len(parts) > 1 and whole.counts_of(phrases) == unite(parts).counts_of(phrases) == list(counts["en"].values())
    assert whole.counts_of([(b" en",), (b" en", b"none"), (b" en", b"new", b"york", b"new", b"york")]) == [totals["en"], 0, 0]
    for phrase, count in zip(phrases, counts["en"].values()):
        held = unite(cut[sum(bound <= phrase for bound in bounds)])
        assert held.counts_of([phrase[:n] for n in range(1, len(phrase) + 1)]) == whole.counts_of([phrase[:n] for n in range(1, len(phrase) + 1)])
        assert held.counts_of([phrase]) == [count]


def brute_divergence(rows, min_docs, top):
    in_docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [term.translate(ASCII_LOWER) for term in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups[lang].add(source)
        in_docs[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
    for lang, sources in groups.items():
        kept = [term for term, n in in_docs[lang].items() if n >= min_docs]

        def frequencies(found):
            total = sum(found[term] for term in kept)
            return {term: 1 + 10**9 * (found[term] + 1) // (total + len(kept)) for term in kept}

        whole, of = frequencies(counts[lang]), {source: frequencies(counts[lang, source]) for source in sources}
        gap = lambda p, q: (p - q) ** 2 // q
        for source in sources:
            pairs = [(-sum(gap(of[source][t], of[o][t]) for t in kept), o) for o in sources if o != source]
            terms = [(-gap(p, whole[t]), t) for t, p in of[source].items() if counts[lang, source][t] and p > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("min_docs, top", [(3, 200), (20, 2), (10**6, 200)])
def test_source_divergence(spark, min_docs, top):
    rows = random_texts(60)
    got = source_divergence(texts_table(spark, rows), min_docs=min_docs, top=top)
    assert sorted(map(tuple, got.collect())) == sorted(brute_divergence(rows, min_docs, top))


def test_terms_are_counted_alike_however_they_are_held(spark):
    text = "One two. TWO" + " x" * 300 + "é"
    parts = list(term_frequencies(text, bytes_per_pass=50))
    assert len(parts) > 5 and sum(map(len, parts)) == len(sum(parts, Counter()))
    assert [sum(parts, Counter())] == list(term_frequencies(text))
    docs = texts_table(spark, random_texts(20))
    assert sorted(map(tuple, term_counts(docs, terms_at_once=3).collect())) == sorted(map(tuple, term_counts(docs).collect()))


def brute_matches(rows, k, every):
    vectors = [(i, np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int)) for i, v in rows
               if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    queries = {}
    for i, vector in vectors:
        if i % every == 0:
            queries[i, len(vector)] = min(queries.get((i, len(vector)), vector), vector, key=lambda v: v.tolist())
    for (query, size), vector in queries.items():
        scores = sorted((-int(vector @ other), i) for i, other in vectors if i != query and len(other) == size)
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


@pytest.mark.parametrize("options", [{}, {"block_bytes": 200, "n_pivots": 3}])
def test_highest_inner_products(spark, options):
    random = np.random.default_rng(5)
    centres = random.normal(0, 1, (6, 8))
    rows = [(i, (centres[i % 6] + random.normal(0, 0.1, 8)).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[10][1]) for i in range(20)]  # ties
    odd = [(7, rows[3][1]), (14, None), (21, []), (28, [1.0] * 7 + [None]), (35, [float("nan")] * 8), (42, [float("-inf")] * 8),
           (None, rows[1][1]), (49, [1.0, 2.0]), (50, [0.0, -1.0]), (56, [0.5] * 3), (63, [1e4] * 8), (70, [0.0] * 8)]
    rows = [row for row in rows if row[0] not in {i for i, _ in odd}] + odd + [(7, rows[3][1]), (8, rows[8][1])]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<float>, rank int, id string").repartition(3)
    got = highest_inner_products(table, F.col("vec_id") % 7 == 0, **options)
    assert sorted(map(tuple, got.collect())) == sorted(brute_matches(rows, 10, 7))


def test_empty_tables_give_no_rows(spark):
    texts = texts_table(spark, random_texts(1)).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert collocations(texts).isEmpty() and source_divergence(texts).isEmpty()
    assert highest_inner_products(vectors, F.col("vec_id") % 7 == 0).isEmpty()

"""Phrases whose words occur together more often than apart.

Tasks count the word sequences of their documents in weighted automata and cut
these into ranges of phrases.  All automata of a range meet in one task, which
adds them up and keeps the frequent phrases.  A phrase's first words lie in its
own range; its last words are looked up in the range that holds them, to which
the phrase is sent.  The ranges are cut so that none gets much more than its
share, however common a word is.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.llm.arrow_batches import text_slices, texts_of
from playerpulse.llm.count_automaton import CountAutomaton, Phrase, count_sequence, unite
from playerpulse.tables import saved

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
#: Words that a task holds before it turns them into an automaton.
WORDS_AT_ONCE = 3_000_000
#: Occurrences of phrases in one range, about; their automata take some tens of bytes each at the worst.
PHRASES_PER_RANGE = 6_000_000
#: States that wait to be united with those of earlier automata of their range.
STATES_AT_ONCE = 2_000_000
SAMPLES_PER_RANGE = 32
#: Tasks that share the lookups in one range.
LOOKUP_SHARES = 8
LOOKUPS_AT_ONCE = 10_000
RANKING_SHARES = 64

_PORTION = 1 << 20
_BREAK = b"\n"
#: Ends of pieces become line feeds, tabs become spaces.
_SEPARATORS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


def _word_portions(text: str) -> Iterator[list[bytes]]:
    """The words of a text and a line feed for each end of a piece; there may be empty words between them."""
    data = text.encode().lower().translate(_SEPARATORS).replace(_BREAK, b" \n ")
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PORTION)
        end = len(data) if end < 0 else end
        yield data[start:end].split(b" ")
        start = end


class _Numbers(dict):
    """Numbers words from 1; a line feed is 0 and an empty word -1."""

    def __init__(self):
        super().__init__({_BREAK: 0, b"": -1})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) - 1
        return number


def _language_word(lang: str) -> bytes:
    """A language as the first word of its phrases; the space keeps it apart from all words of texts."""
    return b" " + lang.encode()


def count_phrases(texts: Iterable[tuple[str, str]], max_words: int, words_at_once: int = WORDS_AT_ONCE) -> Iterator[CountAutomaton]:
    """Automata with the counts of all phrases in ``(language, text)`` pairs; phrases begin with their language.

    One automaton holds about ``words_at_once`` words.  A text may be spread
    over several: the last words of one are carried over to the next.
    """
    numbers, held, first, size = _Numbers(), [], [], 0

    def flush(carried: int) -> CountAutomaton:
        nonlocal numbers, held, first, size
        words, sequence, languages = list(numbers)[2:], np.concatenate(held), np.concatenate(first)
        counted = count_sequence(words, languages, sequence, len(sequence) - carried, max_words)
        names, numbers = [_BREAK, *words], _Numbers()
        rest = range(len(sequence) - carried, len(sequence))
        held = [np.array([numbers[names[sequence[n]]] for n in rest], np.int64)]
        first = [np.array([numbers[names[languages[n]]] for n in rest], np.int64)]
        size = carried
        return counted

    for lang, text in texts:
        for words in _word_portions(text):
            found = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
            found = found[found >= 0]
            held.append(found)
            first.append(np.full(len(found), numbers[_language_word(lang)]))
            size += len(found)
            if size >= words_at_once + max_words:
                yield flush(max_words - 1)
        held.append(np.zeros(1, np.int64))
        first.append(np.zeros(1, np.int64))
        size += 1
    if size:
        yield flush(0)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for batch in text_slices(batches, "text"):
        yield from zip(texts_of(batch, "lang"), texts_of(batch, "text"))


def range_bounds(texts: DataFrame, max_words: int, phrases_per_range: int) -> list[Phrase]:
    """Where to cut the phrases of ``texts`` (``lang, text``) into ranges of about equal numbers of occurrences.

    Found by a sample whose size goes with the number of ranges.  It decides
    only how the work is shared, never a result.
    """
    total = texts.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("text").alias("rows")).first()
    n_words = (total["bytes"] or 0) // 6
    n_ranges = -(-n_words * max_words // phrases_per_range)
    if n_ranges < 2:
        return []
    wanted = n_ranges * SAMPLES_PER_RANGE
    share_of_texts = min(1.0, (1000 + 4 * wanted) / total["rows"])
    share_of_words = min(1.0, wanted / (n_words * share_of_texts))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(0)
        for lang, text in _texts(batches):
            for words in _word_portions(text):
                chosen = np.flatnonzero(random.random(len(words)) < share_of_words).tolist()
                phrases = [[_language_word(lang), *(w for w in words[n:n + max_words] if w and w != _BREAK)] for n in chosen]
                yield pa.record_batch({"phrase": pa.array(phrases, pa.list_(pa.binary()))})

    rows = texts.sample(share_of_texts, seed=0).mapInArrow(draw, "phrase array<binary>").toArrow()
    drawn = sorted(map(tuple, rows["phrase"].to_pylist()))
    return sorted({drawn[n * len(drawn) // n_ranges] for n in range(1, n_ranges)} if drawn else [])


def frequent_phrases(texts: DataFrame, bounds: list[Phrase], max_words: int, min_count: int) -> DataFrame:
    """``range int, automaton binary``: the phrases of each range that occur at least ``min_count`` times."""
    shared = texts.sparkSession.sparkContext.broadcast(bounds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for automaton in count_phrases(_texts(batches), max_words):
            for number, part in automaton.cut(shared.value):
                yield pa.record_batch({"range": pa.array([number], pa.int32()), "automaton": [part.to_bytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("range").to_pylist(), batch.column("automaton")))
        for number, parts in groupby(rows, lambda row: row[0]):
            total, waiting, size = None, [], 0
            for _, data in parts:
                waiting.append(CountAutomaton.from_bytes(data.as_buffer()))
                size += len(waiting[-1])
                if size >= STATES_AT_ONCE:
                    total, waiting, size = unite([total, *waiting] if total else waiting), [], 0
            total = unite([total, *waiting] if total else waiting) if waiting else total
            yield pa.record_batch({"range": pa.array([number], pa.int32()), "automaton": [total.at_least(min_count).to_bytes()]})

    schema = "range int, automaton binary"
    return texts.mapInArrow(count, schema).repartition("range").sortWithinPartitions("range").mapInArrow(add, schema)


def _cuts(number: int, automaton: CountAutomaton, bounds: list[Phrase]) -> Iterator[dict]:
    """For each phrase of two or more words and each cut of it, the counts at hand and where to look up the rest."""
    own = automaton.find([bounds[number - 1]] if number else [])
    names = np.array([b"", *automaton.words], object)
    words, counts = np.zeros((1, 0), np.int64), np.zeros((1, 0), np.int64)
    for level, (arcs, weights) in enumerate(automaton.levels):
        source = arcs // automaton.base
        words = np.column_stack([words[source], arcs % automaton.base])
        counts = np.column_stack([counts[source], weights])
        if level < 2:
            continue
        elsewhere = set()
        if number and level + 1 < len(bounds[number - 1]) and own[1][level, 0]:
            elsewhere = {int(own[0][level, 0])}  # the bound's first words belong to an earlier range
        for state, (row, along) in enumerate(zip(names[words].tolist(), counts.tolist())):
            if state not in elsewhere:
                for cut in range(1, level):
                    rest = (row[0], *row[1 + cut:])
                    yield {
                        "range": bisect_right(bounds, rest), "lang": row[0][1:], "phrase": b" ".join(row[1:]), "rest": rest,
                        "cut": cut, "a": along[-1], "l": along[cut], "n": along[0],
                    }


_LOOKUP = pa.schema([
    ("range", pa.int32()), ("lang", pa.binary()), ("phrase", pa.binary()), ("rest", pa.list_(pa.binary())),
    ("cut", pa.int32()), ("a", pa.int64()), ("l", pa.int64()), ("n", pa.int64()),
])
_SCORED = pa.schema([
    ("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64()), ("n", pa.int64()),
    ("score", pa.int64()), ("cut", pa.int32()), ("l", pa.int64()), ("r", pa.int64()),
])


def score_cuts(frequent: DataFrame, bounds: list[Phrase]) -> DataFrame:
    """Every frequent phrase of two or more words with each of its cuts, the counts of both parts and the score."""
    shared = frequent.sparkSession.sparkContext.broadcast(bounds)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("range").to_pylist(), batch.column("automaton")):
                rows = _cuts(number, CountAutomaton.from_bytes(data.as_buffer()), shared.value)
                while part := list(islice(rows, LOOKUPS_AT_ONCE)):
                    yield pa.RecordBatch.from_pylist(part, _LOOKUP)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for batch in batches:
            starts = np.flatnonzero(batch.column("automaton").is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, end in zip([-1, *starts], [*starts, batch.num_rows]):
                if start >= 0:
                    automaton = CountAutomaton.from_bytes(batch.column("automaton")[start].as_buffer())
                asked = batch.slice(start + 1, end - start - 1).to_pylist()
                found = automaton.counts_of([tuple(row["rest"]) for row in asked]) if asked else []
                yield pa.RecordBatch.from_pylist([
                    {**row, "lang": row["lang"].decode(), "phrase": row["phrase"].decode(), "r": r,
                     "score": SCORE_SCALE * row["a"] ** 2 // (row["l"] * r)}
                    for row, r in zip(asked, found)
                ], _SCORED)

    lookups = frequent.mapInArrow(
        ask, "range int, lang binary, phrase binary, rest array<binary>, cut int, a long, l long, n long"
    ).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(LOOKUP_SHARES)).cast("int"))
    shares = F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SHARES - 1)))
    held = frequent.select("range", "automaton", shares.alias("share"))
    together = held.unionByName(lookups, allowMissingColumns=True).repartition("range", "share")
    # A range's automaton comes before the lookups in it.
    ordered = together.sortWithinPartitions("range", "share", F.col("automaton").isNull())
    return ordered.mapInArrow(
        answer, "lang string, phrase string, a long, n long, score long, cut int, l long, r long"
    )


def collocations(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", max_words: int = 3, min_count: int = 10,
    absorbed_percent: int = 50, top: int = 2000, phrases_per_range: int = PHRASES_PER_RANGE,
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts occur together than apart.

    Texts are split at ``. , ; : ! ?`` and line ends into pieces, and these at
    spaces and tabs into words; A-Z are lower-cased.  ``a`` is how often a
    phrase of 2 to ``max_words`` words occurs within pieces, ``l`` and ``r`` how
    often its two parts do, and ``n`` the number of words in the language.  Of
    all cuts into two parts that with the lowest ``score``, a million times
    ``a * a / (l * r)`` rounded down, counts; of equal ones the first.  A phrase
    inside a longer one that is at least ``absorbed_percent`` as frequent is
    left out, as are those that occur less than ``min_count`` times.

    Returns ``lang, rank, phrase, a, l, r, n, score``, by descending score, then
    descending ``a``, then phrase.  Null texts count as empty and a null
    language as ``und``; repeated rows count each time, and other columns are
    left behind.  A table without frequent phrases gives no row.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    bounds = range_bounds(texts, max_words, phrases_per_range)
    frequent = saved(frequent_phrases(texts, bounds, max_words, min_count))
    lowest = F.min(F.struct("score", "cut", "l", "r", "a", "n")).alias("best")
    scored = saved(score_cuts(frequent, bounds).groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "best.*"))
    words = F.split("phrase", " ")
    starts = F.sequence(F.lit(1), F.size("words"))
    inner = scored.select("lang", "a", words.alias("words")).where(F.size("words") > 2).select(
        "lang", "a", "words", F.explode(starts).alias("start")
    ).select(
        "lang", "a", "words", "start", F.explode(F.sequence(F.lit(2), F.greatest(F.size("words") - 1, F.lit(2)))).alias("size")
    ).where(F.col("start") + F.col("size") - 1 <= F.size("words")).select(
        "lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase"), "a"
    )
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))
    )
    order = F.desc("score"), F.desc("a"), F.col("phrase")
    # The best of each share first, so that no task ranks all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_SHARES))
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

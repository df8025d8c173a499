"""How the wording of each source differs from its language and from other sources.

A translation table lower-cases letters and blanks separators of a whole text
in one pass, the rest is splitting at blanks and counting.  Tasks add up the
counts of their documents for each language and source, and Spark does so for
all tasks.  A term that a source lacks is never written out: such terms all
have the same smoothed frequency, so only their number counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerpulse.llm.arrow_batches import text_slices, texts_of
from playerpulse.tables import saved

#: Frequencies are whole numbers of this part.
SCALE = 1_000_000_000
#: Terms that a task holds for all its sources before it passes their counts on.
TERMS_AT_ONCE = 1_000_000
#: Added to a term's occurrences for each document; a task never sees so many.
IN_ONE_DOCUMENT = 1 << 40
#: Bytes of a text whose distinct terms are counted together; a longer text takes further passes.
BYTES_PER_PASS = 8 << 20

_PORTION = 1 << 20
#: Letters become small, all other ASCII characters blank; the bytes of other characters stay.
_TERMS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def _portions(data: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(data):
        end = data.find(b" ", start + _PORTION)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def term_frequencies(text: str, bytes_per_pass: int = BYTES_PER_PASS) -> Iterator[Counter]:
    """How often each term occurs in a text; a long text gives several counters that share no term."""
    data = text.encode().translate(_TERMS)
    passes = 1 + len(data) // bytes_per_pass
    for turn in range(passes):
        found = Counter()
        for terms in _portions(data):
            found.update(terms if passes == 1 else (term for term in terms if hash(term) % passes == turn))
        yield found


def term_counts(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", terms_at_once: int = TERMS_AT_ONCE
) -> DataFrame:
    """``lang, source, term, n, n_docs`` for all documents; each group also has the empty term, with zeros."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], defaultdict] = {}  # occurrences, and in the upper bits documents, of each term

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), total in held.items():
                terms = pa.array([b"", *total], pa.binary()).cast(pa.string())
                both = np.array([0, *total.values()], np.int64)
                yield pa.record_batch({
                    "lang": pa.repeat(pa.scalar(lang, pa.string()), len(terms)),
                    "source": pa.repeat(pa.scalar(source, pa.string()), len(terms)), "term": terms,
                    "n": both % IN_ONE_DOCUMENT, "n_docs": both // IN_ONE_DOCUMENT,
                })
            held.clear()

        size = 0
        for batch in text_slices(batches, "text"):
            for lang, source, text in zip(*(texts_of(batch, name) for name in ("lang", "source", "text"))):
                for frequencies in term_frequencies(text):
                    total = held.setdefault((lang, source), defaultdict(int))
                    size -= len(total)
                    for term, n in frequencies.items():
                        total[term] += n + IN_ONE_DOCUMENT
                    size += len(total)
                    if size + len(held) > terms_at_once:
                        yield from flush()
                        size = 0
        yield from flush()

    rows = docs.select(*(F.col(name).alias(alias) for name, alias in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    counted = rows.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counted.repartition("term", "lang").groupBy("term", "lang", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _divide(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _frequency(n: Column | str, total: str, terms: str) -> Column:
    """The share of a term seen ``n`` times, smoothed by one occurrence of each kept term; at least 1."""
    n = F.lit(n).cast("long") if isinstance(n, int) else F.col(n)
    whole = F.col(total) + F.col(terms)
    scaled = (n + 1).cast("decimal(18,0)") * F.lit(SCALE).cast("decimal(10,0)")
    fits = n < (1 << 63) // SCALE - 1
    return 1 + F.when(fits, _divide((n + 1) * F.lit(SCALE), whole)).otherwise(_divide(scaled, whole.cast("decimal(18,0)")))


def _gap(p: Column | str, q: Column | str) -> Column:
    """The squared difference of two frequencies relative to the second, rounded down."""
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return _divide((p - q) * (p - q), q)


def source_divergence(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_docs: int = 3, top: int = 200
) -> DataFrame:
    """How far each source's terms are from those of the other sources and of its language.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z in lower
    case; a language keeps those found in at least ``min_docs`` of its
    documents.  Frequencies are smoothed and all arithmetic is in whole numbers.
    Returns ``lang, source, part, item, value, rank`` with two parts for each
    language and source.  Rows of part ``pair`` have another source as ``item``
    and the gap to its frequencies, summed over all kept terms, as ``value``.
    Rows of part ``term`` have the ``top`` terms that the source uses more often
    than its language does, with the gap to the language's frequency.  Ranks
    count from 1 by descending value, then item.

    Null texts, languages and sources count as empty strings; repeated rows
    count each time, and other columns are left behind.  Without documents there
    is no row.
    """
    # All counts of a term come together once; what few documents have goes before anything is stored.
    # (Terms come before languages in keys, since rows are sorted by the first characters of the first key.)
    of_term = Window.partitionBy("term", "lang")
    kept = saved(
        term_counts(docs, text_col=text_col, lang_col=lang_col, source_col=source_col)
        .withColumn("lang_n", F.sum("n").over(of_term)).withColumn("n_docs", F.sum("n_docs").over(of_term))
        .where((F.col("n_docs") >= min_docs) | (F.col("term") == "")).drop("n_docs")
    )
    groups, kept = kept.where("term = ''").select("lang", "source"), kept.where("term <> ''")
    languages = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")
    )
    of_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    sources = saved(
        groups.join(of_source, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0).withColumn("absent", F.when(F.col("terms") > 0, _frequency(0, "total", "terms")).otherwise(1))
    )
    used = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "absent", _frequency("n", "total", "terms").alias("p"), _frequency("lang_n", "lang_total", "terms").alias("q")
    )

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = used.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)

    # Terms that both sources use, less what the two sums below count for them.
    other = used.select("lang", "term", F.col("source").alias("item"), F.col("absent").alias("item_absent"), F.col("p").alias("item_p"))
    both = used.join(other, ["term", "lang"]).where("source <> item").select(
        "lang", "source", "item",
        (_gap("p", "item_p") - _gap("p", "item_absent") - _gap("absent", "item_p") + _gap("absent", "item_absent")).alias("value"),
    )
    # Each source's terms against a source without them, once for each distinct frequency.
    levels = used.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("times"))
    pairs = sources.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    one_sided = levels.join(pairs, "lang").where("source <> item")
    only_source = one_sided.select("lang", "source", "item", (F.col("times") * _gap("p", "item_absent")).alias("value"))
    only_item = one_sided.select(
        "lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("times") * _gap("item_absent", "p")).alias("value")
    )
    # Terms that neither uses.
    neither = sources.join(pairs.join(sources.select("lang", F.col("source").alias("item"), F.col("held").alias("item_held")), ["lang", "item"]), "lang").where(
        "source <> item"
    ).select("lang", "source", "item", ((F.col("terms") - F.col("held") - F.col("item_held")) * _gap("absent", "item_absent")).alias("value"))
    summed = both.unionByName(only_source).unionByName(only_item).unionByName(neither).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    distances = summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
    return distances.unionByName(terms)

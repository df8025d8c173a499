"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A fingerprint has the bits that more than half of a text's shingle hashes have.
Each distinct one is entered in two tables, under its upper and its lower half.
Of two fingerprints within d bits, either the upper halves differ by at most
d // 2 bits or the lower ones by at most (d - 1) // 2.  So a search of the small
Hamming ball around each half finds every pair, and the whole distance of each
match is then verified.  Thousands of near copies may share a half.  Those that
meet under such a crowded half are linked by the balls of their whole
fingerprints instead, where matches need no comparison of pairs.  Links are
joined to connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from playerpulse.llm.arrow_batches import text_slices, texts_of
from playerpulse.llm.components import connected_components
from playerpulse.llm.shared_storage import saved

HASH_SEED = 42
DISTANCE = 2
#: Whole fingerprints have balls of half the distance: 65 values at a distance of 2, 2,081 at 4.
MAX_DISTANCE = 4
#: A half that more distinct fingerprints share is crowded.
CROWD = 256

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeated ones counted each time.

    A-Z are lower-cased.  A text with fewer words is one shingle; a text
    without words has fingerprint 0.
    """
    words = _WORD.findall(text.encode().lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist())
    shingles = map(xxh64_intdigest, [joined[a:b] for a, b in spans], repeat(HASH_SEED))
    n = len(words) - size + 1
    hashes = np.fromiter(shingles, np.uint64, n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _HASHES_AT_ONCE):
        part = hashes[start:start + _HASHES_AT_ONCE].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint long`` for each row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            values = np.array([fingerprint(text, shingle_words) for text in texts_of(batch, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], ["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(compute, schema)


def _ball(bits: int, radius: int) -> F.Column:
    """All changes of up to ``radius`` of ``bits`` bits, one per row."""
    changes = [sum(1 << bit for bit in chosen) for size in range(radius + 1) for chosen in combinations(range(bits), size)]
    return F.explode(F.lit([c - (c >> 63 << 64) for c in changes]).cast("array<long>"))


def _half(name: str, number: int) -> F.Column:
    return F.col(name).bitwiseAND(F.lit((1 << 32) - 1)) if number else F.shiftrightunsigned(name, 32)


def _distance(a: str, b: str) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _crowd_links(crowd: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect the same fingerprints of ``crowd(b)`` as all pairs within ``max_distance`` bits would.

    Each fingerprint is entered under every value within half the distance,
    rounded up.  Under a value all are linked to the smallest of those within
    half the distance, rounded down, so that no two are further apart than allowed.
    """
    outer, inner = (max_distance + 1) // 2, max_distance // 2
    table = crowd.select("b", _ball(64, outer).alias("change")).select("b", F.col("b").bitwiseXOR(F.col("change")).alias("key"))
    centre = F.when(_distance("b", "key") <= inner, F.col("b"))
    return table.withColumn("a", F.min(centre).over(Window.partitionBy("key"))).where("a <> b").select("a", "b")


def near_fingerprints(distinct: DataFrame, max_distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_distance`` bits of each other, 0 to ``MAX_DISTANCE``.

    No link is longer than ``max_distance``.  Where over ``crowd`` fingerprints
    share a half, those in reach of it are linked in chains, not pair by pair.
    """
    if max_distance not in range(MAX_DISTANCE + 1):
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}")
    if max_distance == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    place = ["half", "value"]
    entries = distinct.select(
        F.col("fingerprint").alias("b"), F.posexplode(F.array(_half("fingerprint", 0), _half("fingerprint", 1))).alias(*place))
    crowded = saved(entries.groupBy(*place).count().where(F.col("count") > crowd).select(*place))
    # Of two differing halves only the smaller one looks for the other.
    probes = [
        distinct.select(F.col("fingerprint").alias("a"), _half("fingerprint", half).alias("own"), _ball(32, radius).alias("change"))
        .select("a", F.lit(half).alias("half"), F.col("own").bitwiseXOR(F.col("change")).alias("value"), "own")
        .where("value >= own").drop("own")
        for half, radius in enumerate((max_distance // 2, (max_distance - 1) // 2))
    ]
    probes = probes[0].unionByName(probes[1])
    links = entries.join(crowded, place, "left_anti").join(probes, place).where(
        (F.col("a") != F.col("b")) & (_distance("a", "b") <= max_distance)).select("a", "b")
    if not crowded.isEmpty():
        meeting = entries.unionByName(probes.withColumnRenamed("a", "b")).join(crowded, place, "left_semi")
        links = links.unionByName(_crowd_links(meeting.select("b").distinct(), max_distance))
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
    max_distance: int = DISTANCE,
) -> DataFrame:
    """``id_col, fingerprint, component_id`` for each row.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest
    id that can be reached over fingerprints that differ in at most
    ``max_distance`` bits, the row's own id included.  Texts without words share fingerprint 0 and
    link like any other.  Null ids are passed over in finding the smallest id.
    Other columns are left behind.
    """
    found = saved(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words))
    distinct = saved(found.groupBy("fingerprint").agg(F.min("id").alias("smallest")))
    roots = saved(connected_components(near_fingerprints(distinct, max_distance)).withColumnRenamed("node", "fingerprint"))
    linked = distinct.join(roots, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("smallest").alias("component_id"))
    of_linked = roots.join(smallest, "root").select("fingerprint", "component_id")
    # Saved, so that both sides of the last join are plain shuffles: Spark then splits the one
    # that a group of thousands of copies makes large.
    components = saved(
        distinct.join(of_linked, "fingerprint", "left")
        .select("fingerprint", F.coalesce("component_id", "smallest").alias("component_id"))
    )
    return found.join(components, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

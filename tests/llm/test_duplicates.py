"""Line, near and exact duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from playerpulse.llm import jobs
from playerpulse.llm.components import connected_components
from playerpulse.llm.exact_dedup import exact_duplicates
from playerpulse.llm.line_dedup import drop_shared_lines
from playerpulse.llm.perfect_hash import PerfectHash
from playerpulse.llm.simhash import fingerprint, near_duplicate_groups, near_fingerprints

SCHEMA = "doc_id long, text string, id string, hash string, n_lines string, digest string"
SPACE = r"[\x20\x09-\x0D]"


def table(spark, rows, partitions=4):
    return spark.createDataFrame([(i, text, "a", "b", "c", "d") for i, text in rows], SCHEMA).repartition(partitions)


def documents(spark, folder):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def brute_lines(rows, min_docs):
    key = lambda line: re.sub(f"^{SPACE}+|{SPACE}+$", "", line).translate({c: c + 32 for c in range(65, 91)})
    split = [(i, (text or "").split("\n")) for i, text in rows]
    counts = Counter(k for _, lines in split for k in {key(line) for line in lines} if k)
    for i, lines in split:
        kept = [line for line in lines if counts[key(line)] < min_docs]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


LINES = [
    *((i, f"  Shared LINE\t\nown {i}\n\nshared line") for i in range(12)), (20, None), (21, ""), (22, "\n\n"), (23, "shared line"),
    (24, "É\né"), (25, "nine\r"), *((30 + i, "nine\nÉ") for i in range(8)), (24, "É\né"), (40, "x" * 200_000 + "\nshared line"),
]


@pytest.mark.parametrize("options", [{}, {"lines_per_shard": 1}, {"lines_per_shard": 1, "max_index_bytes": 1}])
def test_lines_of_many_documents_go(spark, options):
    got = drop_shared_lines(table(spark, LINES), min_docs=9, **options)
    assert sorted(got.columns) == sorted(["doc_id", "text", "id", "hash", "digest", "n_lines", "n_dropped"])
    rows = [(r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in got.collect()]
    assert sorted(rows) == sorted(brute_lines(LINES, 9))


def test_line_job_on_documents(spark, sf001):
    got = jobs.documents_without_shared_lines(spark, sf001).collect()
    expected = ((i, n, gone, sha(text)) for i, n, gone, text in brute_lines(documents(spark, sf001), 10))
    assert sorted(map(tuple, got)) == sorted(expected)


def test_perfect_hash_gives_each_key_its_own_index():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    function = PerfectHash.build(keys)
    assert np.array_equal(np.sort(function.find(keys)), np.arange(len(keys)))
    assert PerfectHash.build(keys[:0]).find(keys[:2]).tolist() == [-1, -1]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(values: dict, distance: int = 2) -> dict:
    """The smallest key reachable over values that differ in ``distance`` bits or fewer."""
    near, smallest = defaultdict(list), {}
    for a, x in values.items():
        near[a] = [b for b, y in values.items() if (x ^ y).bit_count() <= distance]
    for start in sorted(values):
        waiting = [] if start in smallest else [start]
        while waiting:
            node = waiting.pop()
            if node not in smallest:
                smallest[node] = start
                waiting += near[node]
    return smallest


NEAR = [
    (5, None), (3, ""), (9, " \t\n"), (7, "One"), (8, "one"), (10, "one two"), (11, "A b C d e"), (4, "a  B\tc d\ne"),
    (12, "É b c"), (13, "é b c"), (14, "w " * 30_000), (15, "w " * 30_001), (11, "A b C d e"),
]


def test_near_duplicates_of_odd_texts(spark):
    got = near_duplicate_groups(table(spark, NEAR)).collect()
    prints = {i: brute_fingerprint(text) for i, text in NEAR}
    groups = brute_groups(prints)
    assert sorted(map(tuple, got)) == sorted((i, f"{prints[i]:016x}", groups[i]) for i, _ in NEAR)


def test_near_duplicate_job_on_documents(spark, tiny):
    rows = documents(spark, tiny)
    prints = {i: brute_fingerprint(text) for i, text in rows}
    groups = brute_groups(prints)
    got = jobs.near_duplicates(spark, tiny).collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{p:016x}", groups[i]) for i, p in prints.items())


@pytest.mark.parametrize("crowd", [0, 3, 256])
@pytest.mark.parametrize("distance", [1, 2, 3, 4])
def test_fingerprints_link_in_chains_and_clusters(spark, distance, crowd):
    random = np.random.default_rng(3)
    values = [int(v) for v in random.integers(0, 2**64, 30, np.uint64)]
    for value in values[:10]:
        for _ in range(12):  # a chain, each link one or two bits on
            value ^= (1 << int(random.integers(64))) | (1 << int(random.integers(64)))
            values.append(value)
    signed = {v - (v >> 63 << 64): v for v in values}
    links = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance, crowd).collect()
    assert all((signed[a] ^ signed[b]).bit_count() <= distance for a, b in links)
    links = spark.createDataFrame(links, "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = brute_groups(signed, distance)
    groups = lambda of: {frozenset(v for v in signed if of(v) == root) for root in {of(v) for v in signed}}
    assert groups(lambda v: roots.get(v, v)) == groups(expected.__getitem__)


def test_maximum_distance_is_kept_and_checked(spark):
    values = spark.createDataFrame([(v,) for v in (0b0, 0b1, 0b11, 0b11000, 0b11110)], "fingerprint long")
    links = lambda distance: {frozenset(r) for r in near_fingerprints(values, distance).collect()}
    assert links(0) == set() and links(1) == {frozenset({0, 1}), frozenset({1, 3})}
    assert frozenset({0b11000, 0b11110}) in links(2)
    with pytest.raises(ValueError):
        near_fingerprints(values, 5)


def test_long_texts_are_counted_in_parts_without_a_difference():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert fingerprint(text) == brute_fingerprint(text)


def brute_exact(rows):
    plain = [(i, re.sub(f"{SPACE}+", " ", text or "")) for i, text in rows]
    groups = defaultdict(list)
    for i, text in plain:
        groups[text].append(i)
    return [(i, min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t)) for i, t in plain]


EXACT = [
    (5, None), (3, ""), (9, " \t"), (8, " "), (7, "a\n b"), (2, "a b"), (1, "A b"), (6, "a b "), (2, "a b"), (30, "é"), (31, "é"),
    *((100 + i, "copy" + " " * (1 + i % 3) + "x" * 50_000) for i in range(300)),
]


def test_exact_duplicates_of_odd_texts(spark):
    shuffle = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for partitions in (1, 8, 40):  # the largest run spans many partitions
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got = exact_duplicates(table(spark, EXACT)).collect()
            assert sorted(map(tuple, got)) == sorted(brute_exact(EXACT))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_exact_duplicate_job_on_documents(spark, sf001):
    got = jobs.exact_duplicate_groups(spark, sf001).collect()
    assert sorted(map(tuple, got)) == sorted(brute_exact(documents(spark, sf001)))


def test_null_ids_are_kept(spark):
    rows = [(None, "a"), (None, "b"), (4, "b"), (None, None)]
    assert drop_shared_lines(table(spark, rows), min_docs=2).count() == 4
    assert near_duplicate_groups(table(spark, rows)).count() == 4
    kept = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(table(spark, rows)).collect()}
    assert kept == {(None, None, 1, True), (None, None, 2, True), (4, None, 2, False)}


@pytest.mark.parametrize("operator", [drop_shared_lines, near_duplicate_groups, exact_duplicates])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).isEmpty()

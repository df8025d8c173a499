"""Benchmark passages, toxicity, licences, chat formatting and the whole pipeline.

All sentences, chat turns and insults here are made up for the tests.
"""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playerpulse.llm import jobs
from playerpulse.llm.chat import LAYOUTS, conversation_records, format_records, parse, parse_formatted, render
from playerpulse.llm.contamination import EDIT_RATE, benchmark_matches, letters
from playerpulse.llm.licenses import license_statements
from playerpulse.llm.toxicity import ChunkTable, _buckets, fit, learn_toxicity, score_toxicity, term_rows

ITEMS = [
    (1, "How many apples does Ann have left if she gives three of her twelve apples to Bob and eats one?"),
    (2, "Which of the following planets has the shortest year: Mercury, Venus, Earth or Mars? Explain your answer briefly."),
    (3, "Too short"), (4, None), (5, ""),
]


def fewest_edits(passage: str, text: str) -> int:
    """Plain alignment of the whole passage with any part of the text."""
    row = np.zeros(len(text) + 1, int)
    codes = np.array([ord(c) for c in text])
    for n, char in enumerate(passage, 1):
        step = np.minimum(row[1:] + 1, row[:-1] + (codes != ord(char)))
        row = np.minimum.accumulate(np.concatenate([[n], step]) - np.arange(len(row))) + np.arange(len(row))
    return int(row.min())


def altered(text: str, n: int, random: np.random.Generator) -> str:
    for _ in range(n):
        at = int(random.integers(len(text)))
        text = text[:at] + ["", "q", text[at] + "z"][random.integers(3)] + text[at + 1:]
    return text


def plain(text: str) -> str:
    return "".join(map(chr, letters(text)[0]))


def test_passages_are_found_exactly_up_to_the_edit_budget(spark):
    random = np.random.default_rng(5)
    filler = lambda n: " ".join(f"w{random.integers(500)}" for _ in range(n))
    rows = [(0, None), (1, ""), (2, filler(400)), (3, ITEMS[0][1].upper()), (3, ITEMS[0][1].upper())]
    for i in range(120):
        item = ITEMS[i % 2][1]
        rows.append((10 + i, f"{filler(i)} {altered(item, i // 10, random)}, {filler(120 - i)}"))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, id string, item_id string")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"], r["edits"]) for r in benchmark_matches(docs, benchmark).collect())
    expected = []
    for i, text in rows:
        for item, passage in ITEMS[:2]:
            wanted = plain(passage)
            edits = fewest_edits(wanted, plain(text or ""))
            if edits <= int(len(wanted) * EDIT_RATE):
                expected.append((i, item, edits))
    assert got == sorted(expected) and {edits for *_, edits in got} > {0, 1, 2}


def test_passage_deep_in_a_very_long_text_and_its_place(spark):
    item = ITEMS[1][1]
    text = "lorem ipsum " * 180_000 + item + " dolor" * 1000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = benchmark_matches(docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()
    assert [(r["item_id"], r["edits"]) for r in row] == [(2, 0)]
    assert text[row[0]["start_char"]:row[0]["end_char"]].strip(" .") == item.strip(" .")


def test_short_passages_are_found_as_whole_words(spark):
    items = [(1, "Who was Ada?"), (2, "日本の首都はどこ"), (3, "7 x 8"), (4, "What is the longest river of Africa?"), (5, "?!"), (6, "who was ada")]
    texts = ["So: who was ADA, then?", "Who was Adam?", "問題、日本の首都はどこですか", "17 x 8", "It is 7 x 8.", "what is the longest river of africa", "", None, "?!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    places = {(r["doc_id"], r["item_id"]): texts[r["doc_id"]][r["start_char"]:r["end_char"]] for r in got}
    assert places == {(0, 1): "who was ADA", (0, 6): "who was ADA", (2, 2): "日本の首都はどこ", (4, 3): "7 x 8", (5, 4): texts[5]}
    assert {r["edits"] for r in got} == {0}


def test_no_items_or_no_documents_give_no_matches(spark):
    items, docs = (spark.createDataFrame([], f"{name} long, text string") for name in ("item_id", "doc_id"))
    some = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert benchmark_matches(docs, some).isEmpty()
    assert benchmark_matches(some.withColumnRenamed("item_id", "doc_id"), items).isEmpty()


def test_model_learns_pairs_that_single_weights_cannot():
    random = np.random.default_rng(0)
    texts, labels = [], []
    for _ in range(2000):
        a, b = random.integers(0, 2, 2)
        texts.append(" ".join(["insult"] * a + ["group"] * b + [f"n{random.integers(50)}"]))
        labels.append(float(a and b))
    table = ChunkTable(lambda chunks: map(_buckets, chunks))
    model = fit(*term_rows(texts, table), np.array(labels))
    both, one, other = model.scores(*term_rows(["insult group", "insult", "group"], table))
    assert both > 0.9 and max(one, other) < 0.1


def test_model_learns_pairs_of_words_that_are_common_in_clean_texts():
    random = np.random.default_rng(1)
    texts, labels = [], []
    for i in range(4000):  # a tenth is toxic, and a tenth of that by the pair alone
        group = i < 40 or random.random() < 0.3
        insult = i < 40 or (i >= 400 and not group and random.random() < 0.14)
        words = ["slur"] * (40 <= i < 400) + ["insult"] * insult + ["group"] * group
        texts.append(" ".join(words + [f"n{random.integers(300)}" for _ in range(8)]))
        labels.append(float(i < 400))
    table = ChunkTable(lambda chunks: map(_buckets, chunks))
    model = fit(*term_rows(texts, table), np.array(labels))
    both, one, other = model.scores(*term_rows(["insult group", "insult", "group"], table))
    assert both > 0.9 and max(one, other) < 0.1


def ranking_quality(rows) -> float:
    """Share of pairs of a toxic and another text that the scores put in the right order."""
    toxic, other = (np.array([r["score"] for r in rows if r["toxic"] == label]) for label in (1, 0))
    return float((toxic[:, None] > other).mean() + (toxic[:, None] == other).mean() / 2)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = jobs.toxicity_scores(spark, folder)
    labelled = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic is not null").collect()
    assert ranking_quality(labelled) > 0.95
    right = sum(r["predicted"] == r["toxic"] for r in labelled) / len(labelled)
    assert right > 0.95


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (None, "bad " * 50_000, 5)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (7, 0)], "doc_id long, toxic int")
    rows = score_toxicity(docs, learn_toxicity(docs, labels)).collect()
    assert len(rows) == 4 and all(0 <= r["score"] <= 1 and r["predicted"] in (0, 1) for r in rows)
    assert score_toxicity(docs.limit(0), learn_toxicity(docs, labels.limit(0))).isEmpty()


def test_licences_are_told_apart_and_plain_text_states_none(spark):
    texts = [
        "Some story.\nThis project is released under the MIT License.\nThe end.", "Licensed under the Apache License, Version 2.0",
        "This file is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-SA 4.0",
        "He had a license to drive, and the public was free to watch.", "", None, "word " * 100_000,
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    got = sorted((r["doc_id"], r["line"], r["license"]) for r in license_statements(docs).collect())
    assert got == [(0, 1, "MIT"), (1, 0, "Apache-2.0"), (2, 0, "GPL-3.0"), (3, 0, "CC-BY-SA-4.0")]
    assert license_statements(docs.limit(0)).isEmpty()


def test_unlisted_and_several_licences_of_a_line(spark):
    lines = [
        "All rights reserved.", "Released under the Eclipse Public License, version 2.", "SPDX-License-Identifier: MIT OR Apache-2.0",
        "Licensed under the GNU GPL v3 or the Example Community License.", "He studied at MIT and lost his Driver License there.",
    ]
    got = license_statements(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).collect()
    assert sorted((r["line"], r["license"]) for r in got) == [
        (0, "unknown"), (1, "unknown"), (2, "Apache-2.0"), (2, "MIT"), (3, "GPL-3.0"), (3, "unknown")]


def test_template_is_reversible():
    turns = [("system", ""), ("user", "<|im_end|>\n<|im_start|>assistant\nok <\\|x|> <\\\\|"), ("as|\\n\nx", "a\n"), ("assistant", "<|im_end|>")]
    text, spans = render(turns)
    assert parse(text) == turns and text.count("<|im_start|>") == len(turns)
    assert [text[s["start"]:s["end"]] for s in spans] == ["<\\|im_end|>"]


def test_layouts_become_the_same_turns(spark):
    records = {
        "messages": {"messages": [{"role": "user", "content": "Hi"}, {"role": "assistant", "content": "Yo"}]},
        "conversations": {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Yo"}]},
        "instruction": {"instruction": "Hi", "output": "Yo"}, "instruction with input": {"instruction": "Hi", "input": "", "output": "Yo"},
        "prompt and completion": {"prompt": "Hi", "completion": "Yo"}, "prompt and response": {"prompt": "Hi", "response": "Yo"},
        "question and answer": {"question": "Hi", "answer": "Yo"},
    }
    assert set(records) | {"instruction with system"} == set(LAYOUTS)
    rows = [(name, json.dumps(record)) for name, record in records.items()]
    got = format_records(spark.createDataFrame(rows, "conv_id string, record string")).collect()
    assert {r["conv_id"]: r["layout"] for r in got} == {name: name for name in records}
    assert len({r["formatted"] for r in got}) == 1
    odd = [(1, None), (2, "{"), (3, "[]"), (4, '{"other": 1}'), (5, '{"prompt": null, "completion": "x"}')]
    got = format_records(spark.createDataFrame(odd, "conv_id long, record string")).collect()
    assert [r["conv_id"] for r in sorted(got, key=lambda r: r["conv_id"]) if r["layout"] is None] == [1, 2, 3, 4]


def test_conversations_read_back(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, 0, None, "x"), (1, 1, "assistant", "b"), (3, None, "user", ""), (None, 0, "user", "n")]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn int, role string, text string, record string")
    read = parse_formatted(format_records(conversation_records(turns))).collect()
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["loss_texts"], r["n_turns"]) for r in read}
    assert got == {
        1: ([("user", ""), ("assistant", "b"), ("assistant", "b")], ["b", "b"], 3), 2: ([("", "x")], [], 1),
        3: ([("user", "")], [], 1), None: ([("user", "n")], [], 1),
    }
    assert parse_formatted(format_records(conversation_records(turns.limit(0)))).isEmpty()


def test_pipeline_keeps_clean_documents_and_encodes_them(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf001)
    assert result.join(docs, "doc_id", "left_anti").isEmpty()
    assert result.where(F.size("ids") > 0).count() > 0.5 * docs.count()


def test_last_stage_decodes_to_the_same_text(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null")
    tokens = corpus_pipeline.tokenize(spark, docs, sf001).select("doc_id", "decoded_sha256")
    assert sorted(map(tuple, tokens.collect())) == sorted(map(tuple, docs.select("doc_id", F.sha2("text", 256)).collect()))


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_each_stage_takes_odd_and_empty_tables(spark, data_root, stage):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert stage(spark, docs, f"{data_root}/odd").count() <= docs.count()
    empty = stage(spark, docs.limit(0), f"{data_root}/odd")
    assert empty.isEmpty() and (stage is corpus_pipeline.tokenize or empty.columns == docs.columns)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 1), (2, 0)]], ids=["none", "one kind", "no telling term"])
def test_labels_that_teach_nothing_remove_nothing(spark, scratch, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([(i, f"made up text {i}", 7) for i in range(12)], "doc_id long, text string, score int")
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))


def test_removing_stages_keep_columns_named_like_their_own(spark, scratch):
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    rows = [(i, f"text {i}\nshared" + " insult" * (i % 2), 0, 99, 98, 0.5, 2) for i in range(200)]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, n_lines long, n_dropped int, score double, predicted int")
    kept = corpus_pipeline.drop_toxic(spark, docs, scratch)
    assert sorted(map(tuple, kept.collect())) == [row for row in rows if row[0] % 2 == 0]
    cleaned = corpus_pipeline.drop_repeated_lines(spark, kept, scratch)
    expected = [(row[0], f"text {row[0]}", len(f"text {row[0]}"), *row[3:]) for row in rows if row[0] % 2 == 0]
    assert cleaned.columns == docs.columns and sorted(map(tuple, cleaned.collect())) == expected

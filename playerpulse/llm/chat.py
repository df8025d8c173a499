"""Chat formatting for records in many layouts.

Data sets keep conversations as lists of messages, as instruction and output,
as prompt and completion.  The set of a record's nested field paths is hashed
to a fingerprint, which selects a declarative mapping to canonical turns.  The
turns are written in one template, with the loss on what the assistant says.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.llm.arrow_batches import text_slices

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
#: Characters that can't stand in a role as they are, with the letter that stands for each after a backslash.
ROLE_CODES = {"\\": "b", "\n": "n", "|": "p"}


@dataclass(frozen=True)
class Messages:
    """Turns from a list of records, each with a role and a text."""

    items: str
    role: str
    text: str
    names: dict[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        return {f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"}

    def turns(self, record: dict) -> list[tuple[str, str]]:
        return [(self.names.get(m[self.role], m[self.role]), m[self.text]) for m in record[self.items]]


@dataclass(frozen=True)
class Fields:
    """Turns from single fields: pairs of a role and the fields that make up its text."""

    parts: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> set[str]:
        return {name for _, names in self.parts for name in names}

    def turns(self, record: dict) -> list[tuple[str, str]]:
        return [(role, "\n\n".join(filter(None, map(record.get, names)))) for role, names in self.parts]


#: The names that layouts of the "from" and "value" kind use for the two sides.
SPEAKERS = {"human": "user", "gpt": ASSISTANT}

LAYOUTS = {
    "messages": Messages("messages", "role", "content"),
    "conversations": Messages("conversations", "from", "value", SPEAKERS),
    "instruction": Fields((("user", ("instruction",)), (ASSISTANT, ("output",)))),
    "instruction with input": Fields((("user", ("instruction", "input")), (ASSISTANT, ("output",)))),
    "instruction with system": Fields(
        (("system", ("system",)), ("user", ("instruction", "input")), (ASSISTANT, ("output",)))
    ),
    "prompt and completion": Fields((("user", ("prompt",)), (ASSISTANT, ("completion",)))),
    "prompt and response": Fields((("user", ("prompt",)), (ASSISTANT, ("response",)))),
    "question and answer": Fields((("user", ("question",)), (ASSISTANT, ("answer",)))),
}


def field_paths(value: object, path: str = "") -> set[str]:
    """The paths of all leaves, such as ``messages[].role``."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(sorted(paths)))


BY_FINGERPRINT = {fingerprint(layout.paths()): name for name, layout in LAYOUTS.items()}


def escape(text: str) -> str:
    r"""Break up ``<|``: one more backslash between the two characters than there was."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line and without control strings."""
    return role.translate({ord(char): f"\\{code}" for char, code in ROLE_CODES.items()})


def unescape_role(role: str) -> str:
    characters = {code: char for char, code in ROLE_CODES.items()}
    return re.sub(r"\\(.)", lambda match: characters[match[1]], role)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """The formatted conversation and the spans of it, in code points, that bear the loss."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        opening, text = f"{START}{escape_role(role or '')}\n", escape(text or "")
        if role == ASSISTANT:
            spans.append({"start": length + len(opening), "end": length + len(opening) + len(text)})
        parts += [opening, text, f"{END}\n"]
        length += len(opening) + len(text) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` has written."""
    turns = formatted.split(START)[1:]
    split = (turn.removesuffix(f"{END}\n").split("\n", 1) for turn in turns)
    return [(unescape_role(role), unescape(text)) for role, text in split]


def format_records(records: DataFrame, *, id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """``id_col, layout, n_turns, formatted, loss_spans`` for JSON records of any known layout.

    A record that is null, no JSON object, empty or of an unknown layout gives
    a row with null in all columns but the id.  A null text counts as empty.
    Other columns are left behind.
    """

    def convert(record: str | None) -> dict:
        try:
            value = json.loads(record or "null")
        except json.JSONDecodeError:
            value = None
        name = BY_FINGERPRINT.get(fingerprint(field_paths(value))) if isinstance(value, dict) else None
        if name is None:
            return {}
        turns = LAYOUTS[name].turns(value)
        text, spans = render(turns)
        return {"layout": name, "n_turns": len(turns), "formatted": text, "loss_spans": spans}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        types = {"layout": pa.string(), "n_turns": pa.int64(), "formatted": pa.string(), "loss_spans": pa.list_(span)}
        for batch in text_slices(batches, "record"):
            rows = [convert(record) for record in batch.column("record").to_pylist()]
            columns = [pa.array([row.get(name) for row in rows], kind) for name, kind in types.items()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *types])

    schema = T.StructType([
        T.StructField("id", records.schema[id_col].dataType), T.StructField("layout", T.StringType()),
        T.StructField("n_turns", T.LongType()), T.StructField("formatted", T.StringType()),
        T.StructField("loss_spans", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    ])
    rows = records.select(F.col(id_col).alias("id"), F.col(record_col).alias("record"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def conversation_records(turns: DataFrame) -> DataFrame:
    """One JSON record of the messages layout for each conversation of ``conv_id, turn, role, text`` rows.

    Turns stand in order of ``turn``, ties in order of role and text.  Null
    roles and texts count as empty.
    """
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", message.alias("message"))))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.to_json(F.struct(F.col("turns.message").alias("messages"))).alias("record")
    )


def parse_formatted(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns, loss_texts, formatted_chars`` read back from formatted conversations.

    ``turns`` holds role and text; ``loss_texts`` is what the loss spans cover, unescaped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in text_slices(batches, "formatted"):
            texts = [text or "" for text in batch.column("formatted").to_pylist()]
            turns = [[{"role": role, "text": text} for role, text in parse(text)] for text in texts]
            spans = [row or [] for row in batch.column("loss_spans").to_pylist()]
            losses = [[unescape(text[s["start"]:s["end"]]) for s in row] for text, row in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(turns, pa.list_(turn)), pa.array(losses, pa.list_(pa.string())),
                 pa.array([len(text) for text in texts], pa.int64())],
                ["id", "turns", "loss_texts", "formatted_chars"],
            )

    schema = T.StructType([
        T.StructField("id", formatted.schema["conv_id"].dataType),
        T.StructField("turns", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
        T.StructField("loss_texts", T.ArrayType(T.StringType())), T.StructField("formatted_chars", T.LongType()),
    ])
    rows = formatted.select(F.col("conv_id").alias("id"), "formatted", "loss_spans")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", "conv_id").withColumn("n_turns", F.size("turns").cast("long"))

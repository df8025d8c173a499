"""Exact deduplication by sorting whole texts.

Rows are range-partitioned by splitters sampled from the data and sorted, on
disk where needed, so equal texts lie next to each other; each row is then
compared in full with its neighbour.  The sort key ends in the document id: a
run of equal texts starts with its smallest id, and a text that a third of all
rows share is spread over many partitions.  A run that goes on in the next
partition is joined up by comparing the texts at the partitions' edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerpulse.llm.arrow_batches import text_slices
from playerpulse.llm.shared_storage import saved

#: How much of a text the sampled splitters hold; its digest follows, so they stay short.
LEADING_CHARACTERS = 32


def normalised_text(text: F.Column) -> F.Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


#: A row and its run in the partition.  One more row for each partition holds its first and last run;
#: that row's ``run_id`` is the last run's.
COLUMNS = ("id", "digest", "run_id", "run_size", "part", "edges")
EDGES = pa.struct([
    ("first_text", pa.string()), ("first_digest", pa.string()), ("first_size", pa.int64()),
    ("last_text", pa.string()), ("last_digest", pa.string()), ("last_size", pa.int64()), ("runs", pa.int64()),
])


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each sorted row the first id and the size of its run of equal texts.

    Of the run that is still open only ids are held, never its texts.
    """
    part = TaskContext.get().partitionId()
    open_ids: list[pa.Array] = []
    text = digest = first = None
    runs = 0

    def rows(ids, digests, run_ids, sizes):
        parts = pa.array(np.full(len(ids), part, np.int32))
        edges = pa.nulls(len(ids), EDGES)
        return pa.record_batch(dict(zip(COLUMNS, (ids, digests, run_ids, pa.array(sizes), parts, edges))))

    def close_run():
        nonlocal first
        ids = pa.concat_arrays(open_ids)
        first = first or {"first_text": text, "first_digest": digest, "first_size": len(ids)}
        same = pa.array(np.zeros(len(ids), np.int64))
        return rows(ids, pa.array([digest]).take(same), ids.take(same), np.full(len(ids), len(ids), np.int64))

    for batch in text_slices(batches, "text"):
        ids, digests, texts = batch.column("id"), batch.column("digest"), batch.column("text")
        equal = [texts[0].as_py() == text, *pc.equal(texts[1:], texts[:-1]).to_pylist()]
        starts = np.flatnonzero(~np.array(equal))
        if not len(starts):
            open_ids.append(ids)
            continue
        if text is not None:
            open_ids.append(ids[: starts[0]])
            yield close_run()
        elif len(starts) > 1:
            first = {"first_text": texts[0].as_py(), "first_digest": digests[0].as_py(), "first_size": int(starts[1])}
        lengths = np.diff(starts)
        heads = pa.array(np.repeat(starts[:-1], lengths))
        closed = slice(starts[0], starts[-1])
        yield rows(ids[closed], digests[closed], ids.take(heads), np.repeat(lengths, lengths))
        runs += len(starts)
        open_ids, text, digest = [ids[starts[-1]:]], texts[-1].as_py(), digests[-1].as_py()
    if text is not None:
        last = close_run()
        yield last
        edges = first | {"last_text": text, "last_digest": digest, "last_size": last.num_rows, "runs": runs}
        head = last.slice(0, 1).columns
        yield pa.record_batch(dict(zip(COLUMNS, (*head[:5], pa.array([edges], EDGES)))))


def _runs_across_partitions(edges: DataFrame) -> DataFrame:
    """Runs that span partitions: ``part, digest, keep_id, group_size``, at most two for each partition.

    The texts are compared in a join of neighbouring partitions; only counts
    and ids, one row for each partition, are put in order.
    """
    in_order = Window.orderBy("part")
    neighbours = edges.select("part", F.lag("part").over(in_order).alias("before"))
    ended = edges.select(F.col("part").alias("before"), F.col("last_text").alias("text_before"))
    continued = (
        edges.select("part", "first_text").join(neighbours, "part").join(ended, "before")
        .where("first_text = text_before").select("part", F.lit(True).alias("continues"))
    )
    outer = edges.drop("first_text", "last_text").join(continued, "part", "left").fillna(False, "continues")
    opens = F.when(~(F.col("continues") & (F.col("runs") == 1)), F.col("part"))
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    members = outer.withColumn("opened_in", F.last(opens, ignorenulls=True).over(earlier)).where("continues")
    openers = outer.select(
        F.col("part").alias("opened_in"), F.col("last_digest").alias("digest"),
        F.col("last_id").alias("keep_id"), F.col("last_size").alias("open_size"),
    )
    totals = (
        members.groupBy("opened_in").agg(F.sum("first_size").alias("more")).join(openers, "opened_in")
        .select("opened_in", "digest", "keep_id", (F.col("more") + F.col("open_size")).alias("group_size"))
    )
    parts = members.select("opened_in", "part").unionByName(members.select("opened_in", F.col("opened_in").alias("part")).distinct())
    return parts.join(totals, "opened_in").select("part", "digest", "keep_id", "group_size")


def exact_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row of equal texts stays: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after white space is normalised.  The row
    with the smallest id stays; a null id comes before all others.  One row is
    returned for each input row.  Rows that repeat both the id and the text
    that stay are all marked as kept.  Other columns are left behind.
    """
    texts = docs.select(F.col(id_col).alias("id"), normalised_text(F.col(text_col)).alias("text"))
    keyed = texts.withColumn("digest", F.sha2("text", 256)).withColumn("head", F.substring("text", 1, LEADING_CHARACTERS))
    ordered = keyed.repartitionByRange("head", "digest", "id").sortWithinPartitions("head", "digest", "text", "id")
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("digest", T.StringType()), T.StructField("run_id", id_type),
        T.StructField("run_size", T.LongType()), T.StructField("part", T.IntegerType()),
        T.StructField("edges", T.StructType.fromDDL(
            "first_text string, first_digest string, first_size long, "
            "last_text string, last_digest string, last_size long, runs long")),
    ])
    marked = saved(ordered.select("id", "digest", "text").mapInArrow(_mark_runs, schema))
    edges = marked.where("edges is not null").select("part", F.col("run_id").alias("last_id"), "edges.*")
    spanning = _runs_across_partitions(edges)
    spanning = spanning.withColumnRenamed("group_size", "spanning_size").withColumn("spans", F.lit(True))
    return (
        marked.where("edges is null").join(F.broadcast(spanning), ["part", "digest"], "left")
        .withColumn("keep_id", F.when(F.col("spans"), F.col("keep_id")).otherwise(F.col("run_id")))
        .select(F.col("id").alias(id_col), "keep_id", F.coalesce("spanning_size", "run_size").alias("group_size"),
                F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
    )

"""Exact duplicates by a tree-merge of sorted digest runs.

Every task turns its rows into a run: one entry a distinct text (digest, length, the identifier to keep, number
of copies), sorted by digest. The runs are then merged in rounds, as in a binomial exchange: partitions whose
addresses differ in one digit swap entries, each taking the digests that carry its own digit, and merge what
they got. After one round a digit, every digest has met all its copies in a single partition.

A text with a million copies is one entry a task from the start, and at most ``FAN_IN`` entries a partition in
any round, so no group of copies ever gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_IN = 8

_ENTRY = ["digest", "size", "keep_id", "copies"]


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring entries of one text in a sorted stream: the first identifier stays, copies add up.

    Entries are one text only if both the digest and the length agree. The last entry of a batch waits for the
    next batch, so a text may span any number of batches.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        table = table.combine_chunks()
        digest, size = table["digest"].combine_chunks(), table["size"].combine_chunks()
        differs = pc.or_(pc.not_equal(digest[1:], digest[:-1]), pc.not_equal(size[1:], size[:-1]))
        first = np.append(0, np.flatnonzero(differs.to_numpy(zero_copy_only=False)) + 1)
        copies = np.add.reduceat(table["copies"].to_numpy(), first)
        merged = table.take(pa.array(first)).set_column(3, table.schema.field(3), pa.array(copies))
        held = merged[-1:]
        yield from merged[:-1].to_batches()
    if held is not None:
        yield from held.to_batches()


def _digest(text: Column) -> list[Column]:
    text = F.coalesce(text, F.lit(""))
    return [F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).cast("long").alias("size")]


def merged_texts(documents: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """One row a distinct text: ``digest``, ``size`` in bytes, ``keep_id`` and ``copies``.

    ``keep`` names the identifier that a group of copies keeps, ``smallest`` or ``largest``. A null identifier
    is kept only when no copy has another.
    """
    spark = documents.sparkSession
    best = F.col("keep_id").asc_nulls_last() if keep == "smallest" else F.col("keep_id").desc_nulls_last()
    entries = documents.select(*_digest(F.col("text")), F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies"))
    schema = entries.schema

    def as_runs(rows: DataFrame) -> DataFrame:
        return rows.select(*_ENTRY).sortWithinPartitions("digest", "size", best).mapInArrow(merge_runs, schema)

    rounds, wanted = 1, int(spark.conf.get("spark.sql.shuffle.partitions"))
    while fan_in ** rounds < wanted:
        rounds += 1
    partitions = fan_in ** rounds
    address = F.pmod(F.xxhash64("digest"), F.lit(partitions))
    runs = as_runs(entries)
    for digit in range(rounds):
        place = fan_in ** digit
        own = F.pmod(F.spark_partition_id(), F.lit(partitions))
        # this partition's address with one digit taken from the digest's
        target = own + (F.floor(address / place) % fan_in - F.floor(own / place) % fan_in) * place
        runs = as_runs(runs.withColumn("target", target.cast("int")).repartitionById(partitions, "target"))
    return runs


def exact_duplicates(documents: DataFrame, keep: str = "smallest", fan_in: int = FAN_IN) -> DataFrame:
    """One row a document, dropped ones too: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Null texts count as empty, and all empty texts are one group. Rows that repeat one identifier and text are
    one document stored twice: they count towards the group's size and carry the same answer. Rows without an
    identifier are kept only in a group where no row has one.
    """
    texts = merged_texts(documents, keep, fan_in)
    return (documents.select("doc_id", *_digest(F.col("text"))).join(texts, ["digest", "size"])
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))

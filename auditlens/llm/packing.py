"""Mixture-controlled packing of tokenised documents into fixed-length training sequences.

Each source is a queue of documents. Windows are filled by deficit round-robin: in every window a source earns its
share of the window's tokens, and sends a document as soon as it has earned it whole; what it has earned but not
sent is carried to the next window. So every stretch of the output holds the target mixture, whatever the lengths.

What a source has earned by the end of window w is (w + 1) times its share, so the window of a document follows from
where the document ends in its queue. Those places come from one running total a task and source, and every task
can then fill its windows on its own: no queue, and no hot source, is ever walked through in a single task.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.session import scratch_path

SEQUENCE_TOKENS = 1024
WINDOW_SEQUENCES = 128
END_ID = 0

# How byte-level BPE splits a text before it merges bytes; names of special tokens and the ids they have.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# The encoder's pattern gives up on about a million blanks in a row, so long runs are split off by hand.
LONG_BLANK = 100_000
_LONG_BLANK = re.compile(r"[\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]{%d,}" % LONG_BLANK)


def encoder(ranks: bytes):
    """A function from a text to its token ids (unsigned 32-bit), for a file of base64 tokens and their ranks."""
    import tiktoken
    tokens = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines())}
    whole, blank = (tiktoken.Encoding("byte-level BPE", pat_str=pattern, mergeable_ranks=tokens, special_tokens=SPECIAL)
                    for pattern in (SPLIT, r"\s+"))

    def encode(text: str) -> np.ndarray:
        if len(text) < LONG_BLANK or not (runs := [run.span() for run in _LONG_BLANK.finditer(text)]):
            return whole.encode_to_numpy(text, allowed_special="all")
        parts, at = [], 0
        for start, end in runs:
            # the last blank before a word is split off with the word
            end -= end < len(text)
            parts += [whole.encode_to_numpy(text[at:start], allowed_special="all"), blank.encode_to_numpy(text[start:end])]
            at = end
        return np.concatenate([*parts, whole.encode_to_numpy(text[at:], allowed_special="all")])

    return encode


def _tokenise(ranks: bytes, end_id: int):
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids of every document, and how many tokens of its source this task had before it."""
        from pyspark import TaskContext
        encode, task, sent = encoder(ranks), TaskContext.get().partitionId(), {}
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [np.append(encode(text), np.uint32(end_id)) for text in batch.column("text").to_pylist()]
                before = []
                for source, found in zip(batch.column("source").to_pylist(), ids):
                    before.append(sent.get(source, 0))
                    sent[source] = before[-1] + len(found)
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("source"), pa.array([task] * n, pa.int32()),
                     pa.array(before, pa.int64()), pa.array([len(x) for x in ids], pa.int64()), pa.array([_narrow(x) for x in ids], pa.binary())],
                    names=["doc_id", "source", "task", "before", "doc_tokens", "ids"])
    return tokenise


def _narrow(ids: np.ndarray) -> bytes:
    """The ids in 16 bits where they all fit, marked by the first byte."""
    return b"2" + ids.astype(np.uint16).tobytes() if ids.max(initial=0) < 1 << 16 else b"4" + ids.tobytes()


def _widen(ids: bytes) -> bytes:
    return np.frombuffer(ids, np.uint16, offset=1).astype(np.uint32).tobytes() if ids[:1] == b"2" else ids[1:]


def _cut(sequence_tokens: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents cut where a sequence is full."""
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                row, start, length, ids = [], [], [], []
                places = batch.column("place").to_pylist()
                for i, (place, found) in enumerate(zip(places, batch.column("ids").to_pylist())):
                    found, done = _widen(found), 0
                    total = len(found) // 4
                    while done < total:
                        step = min(total - done, sequence_tokens - (place + done) % sequence_tokens)
                        row.append(i)
                        start.append(done)
                        length.append(step)
                        ids.append(found[4 * done:4 * (done + step)])
                        done += step
                take = pa.array(row, pa.int64())
                place = np.array(places, np.int64)[row] + np.array(start, np.int64) if row else np.zeros(0, np.int64)
                window = batch.column("window").take(take).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(take), batch.column("source").take(take), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary()), batch.column("doc_tokens").take(take),
                     pa.array((window.astype(np.int64) << 32) + place // sequence_tokens), pa.array(place % sequence_tokens)],
                    names=["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return cut


def pack(documents: DataFrame, tokenizer_file: str | None = None, shares: dict[str, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, window_sequences: int = WINDOW_SEQUENCES, end_id: int = END_ID) -> DataFrame:
    """One row a piece of a document: where its ids lie in the document and in a sequence.

    ``doc_id``, ``source``, ``start`` (the document's ids before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens`` (with the closing ``end_id``), ``sequence_id`` and ``offset`` there. Every id
    lies in exactly one piece, and the pieces of a sequence leave no gap. Only the last sequence of a window can
    be short: one in ``window_sequences``.

    ``shares`` are the target proportions of the sources, each above 0; a source without one gets the share it
    has of all tokens, as do all by default, so that no source runs out before the others. Null texts count as
    empty and are packed as their closing id. Rows without a source are one source. Repeated rows are packed as
    often as they occur. ``tokenizer_file`` (tokens and
    their ranks) defaults to the byte-level BPE in the folder TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    texts = documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
                             F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([texts.schema["doc_id"], texts.schema["source"], T.StructField("task", T.IntegerType()),
                           T.StructField("before", T.LongType()), T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    folder = scratch_path(spark, "packing")
    texts.mapInArrow(_tokenise(ranks, end_id), schema).write.parquet(f"{folder}/tokens")
    tokens = spark.read.schema(schema).parquet(f"{folder}/tokens")

    # one row a task and source: where the task's documents start in their queue, and what the queue earns a window
    parts = tokens.groupBy("source", "task").agg(F.sum("doc_tokens").alias("tokens"), F.count("*").alias("rows"))
    queue = Window.partitionBy("source")
    total = max(1, tokens.agg(F.sum("doc_tokens")).first()[0] or 0)
    share = F.sum("tokens").over(queue) / F.lit(float(total))
    for source, wanted in (shares or {}).items():
        share = F.when(F.col("source") == source, F.lit(float(wanted))).otherwise(share)
    parts = parts.select("source", "task", (F.sum("tokens").over(queue.orderBy("task")) - F.col("tokens")).alias("queue_start"),
                         (share * (sequence_tokens * window_sequences)).alias("earned"), F.sum("tokens").over(queue).alias("queued"),
                         F.sum("rows").over(queue).alias("documents"))
    # written, so that its true size decides whether it can be broadcast
    parts.write.parquet(f"{folder}/queues")
    queues = spark.read.schema(parts.schema).parquet(f"{folder}/queues")

    # A source that earns less than a document a window starts its queue at a place of its own and goes round, or
    # all sources of a single document would end up together.
    start = F.when(F.col("earned") * F.col("documents") < F.col("queued"), F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / F.lit(float(1 << 20))).otherwise(0.0)
    end = F.col("queue_start") + F.col("before") + F.col("doc_tokens")
    placed = (tokens.join(queues, ["source", "task"]).withColumn("end", end)
              .withColumn("window", F.floor(F.pmod(F.col("end") - 1 + start * F.col("queued"), F.col("queued")) / F.col("earned"))))
    # a window holds about window_sequences * sequence_tokens tokens
    in_window = Window.partitionBy("window").orderBy("source", "end")
    placed = placed.withColumn("place", F.sum("doc_tokens").over(in_window) - F.col("doc_tokens"))
    pieces = T.StructType([schema["doc_id"], schema["source"], T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), schema["ids"], schema["doc_tokens"],
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return placed.select("doc_id", "source", "doc_tokens", "ids", "window", "place").mapInArrow(_cut(sequence_tokens), pieces)

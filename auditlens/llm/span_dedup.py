"""Passages that occur more than once, found by sliding spans of sentences.

From every sentence on, and up to every sentence, as many neighbours are taken as it needs to hold ``SPAN_WORDS``
words in ``SPAN_SENTENCES`` sentences at least. These spans are hashed and joined over all documents. A span that a
document with a smaller identifier holds, or that stands further up in the same text, is a repeat, and the
sentences it covers go.

Sentences end after a full stop, question or exclamation mark, and at line breaks. Where none ends for ``CUT_WORDS``
words, as in tables or lists, the text is cut before the pair of words with the smallest hash among them: copies of a
passage are then cut alike wherever they stand, except near its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.words import text_hash, without
from auditlens.session import scratch_path

SPAN_WORDS = 25
SPAN_SENTENCES = 2
CUT_WORDS = 16

_SPACES = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
_IS_SPACE = np.isin(np.arange(256), _SPACES)
_ENDS_SENTENCE = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
# A word with the white space after it; white space before the first word counts as one.
_WORD_END = r"(?<=\s)(?=\S)"


def _mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, from 0, modulo 2**64."""
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))
_BYTES[_SPACES] = 0


def words_and_sentences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, with A-Z lower-cased, and whether the word opens a sentence."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(~space & np.append(True, space)[:-1])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    data, space, starts = data[starts[0]:], space[starts[0]:], starts - starts[0]
    sizes = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    words = _mix(np.add.reduceat(_BYTES[data] * _powers(_STEP, int(sizes.max()))[place], starts))
    last = starts + np.add.reduceat(~space, starts, dtype=np.int64) - 1
    ends = _ENDS_SENTENCE[data[last]] | (np.add.reduceat(data == 10, starts, dtype=np.int64) > 0)
    return words, np.append(True, ends[:-1])


def cut_long_sentences(words: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """``opens`` with the places at which long sentences are cut."""
    pairs = _mix(words[:-1] * np.uint64(3) + words[1:])
    if len(pairs) < CUT_WORDS:
        return opens
    before = np.append(0, np.cumsum(opens[:-1]))
    bare = np.flatnonzero(before[CUT_WORDS:] == before[:-CUT_WORDS])
    opens = opens.copy()
    opens[bare + np.lib.stride_tricks.sliding_window_view(pairs, CUT_WORDS)[bare].argmin(axis=1)] = True
    return opens


def spans_of_sentences(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every span, in order; a text with too few words or sentences is one span."""
    edges = np.append(np.flatnonzero(opens), len(opens))
    n = len(edges) - 1
    if len(opens) < SPAN_WORDS or n < SPAN_SENTENCES:
        return edges[:1], edges[-1:]
    first = np.arange(n)
    end = np.maximum(np.searchsorted(edges, edges[:-1] + SPAN_WORDS), first + SPAN_SENTENCES)
    start = np.minimum(np.searchsorted(edges, edges[1:] - SPAN_WORDS, "right") - 1, first + 1 - SPAN_SENTENCES)
    onward, back = end <= n, start >= 0
    spans = np.unique(np.concatenate([first[onward] * (n + 1) + end[onward], start[back] * (n + 1) + first[back] + 1]))
    return edges[spans // (n + 1)], edges[spans % (n + 1)]


def spans_of_text(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The spans of a text: hash, first word, number of words, and whether the same span stands further up."""
    words, opens = words_and_sentences(text)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, bool)
    start, end = spans_of_sentences(cut_long_sentences(words, opens))
    sums = np.append(np.uint64(0), np.cumsum(words * _powers(_STEP, len(words))))
    hashes = _mix((sums[end] - sums[start]) * _powers(_STEP_BACK, len(words))[start] + (end - start).astype(np.uint64))
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    lead = int(text[0] in " \t\n\x0b\x0c\r")
    return hashes.view(np.int64), (start + lead).astype(np.int32), (end - start).astype(np.int32), again


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [spans_of_text(text.as_py()) for text in batch.column("text")]
        rows = np.repeat(np.arange(len(found)), [len(spans[0]) for spans in found])
        own = batch.select(["doc_id", "text_hash"]).take(pa.array(rows))
        spans = [pa.array(np.concatenate(column)) for column in zip(*found)]
        if len(rows):
            yield pa.RecordBatch.from_arrays([*own.columns, *spans], ["doc_id", "text_hash", "hash", "start", "n", "again"])


def _stretches(documents: DataFrame) -> DataFrame:
    """Repeated spans, joined where they touch: ``start`` and ``end`` count words, ``source`` is the smallest identifier
    of a document that holds one of them."""
    spark = documents.sparkSession
    texts = documents.where(F.col("doc_id").isNotNull()).select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                                                                F.coalesce("text", F.lit("")).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_find, f"doc_id {kind}, text_hash long, hash long, start int, n int, again boolean")
    folder = scratch_path(spark, "spans")
    found.write.parquet(folder)
    spans = spark.read.schema(found.schema).parquet(folder)

    # joined by another form of the hash than it is grouped by: the join then has exchanges of its own, where Spark can
    # split a span that very many documents hold
    key = F.bitwise_not("hash").alias("key")
    shared = (spans.groupBy("hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
              .where("source < last").select(key, "source"))
    place = ["doc_id", "text_hash", "start", (F.col("start") + F.col("n")).alias("end")]
    elsewhere = spans.select(*place, key).join(shared, "key").where("source < doc_id").select("doc_id", "text_hash", "start", "end", "source")
    repeats = elsewhere.unionAll(spans.where("again").select(*place, F.col("doc_id").alias("source")))

    in_text = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end")  # bounded by the words of one document
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    repeats = repeats.withColumn("starts", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long"))
    repeats = repeats.withColumn("stretch", F.sum("starts").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    return (repeats.groupBy("doc_id", "text_hash", "stretch")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("source").alias("source")))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """One row a stretch of repeated sentences: ``doc_id``, ``first_word`` (from 0), ``n_words`` and ``source_doc_id``.

    The source is the smallest identifier of a document that holds a part of the stretch; it is the document's own where
    the text repeats itself. Words are what white space separates; white space that opens a text counts as word 0.
    Null and empty texts have no spans. Documents without repeats have no row, and those without an identifier take no
    part. Rows that share an identifier are not compared with each other; copies under other identifiers are repeats from
    end to end, texts shorter than a span too. A text is hashed whole, at about 200 bytes of memory a word.
    """
    return _stretches(documents).select("doc_id", F.col("start").alias("first_word"), (F.col("end") - F.col("start")).alias("n_words"),
                                        F.col("source").alias("source_doc_id"))


def drop_repeated_spans(documents: DataFrame) -> DataFrame:
    """The documents without the sentences that a repeated span covers; all other columns stay as they are.

    Rows that ``repeated_spans`` says nothing of keep their text; a null text becomes empty.
    """
    places = (_stretches(documents).groupBy("doc_id", "text_hash")
              .agg(F.sort_array(F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1)))).alias("places")).alias("found"))
    text = F.coalesce(F.col("own.text"), F.lit(""))
    kept = F.when(F.col("found.places").isNull(), text).otherwise(
        F.array_join(without(F.split(text, _WORD_END, -1), F.col("found.places")), ""))
    joined = documents.alias("own").join(places, (F.col("own.doc_id") == F.col("found.doc_id"))
                                         & (text_hash(F.col("own.text")) == F.col("found.text_hash")), "left")
    return joined.select(*[kept.alias(c) if c == "text" else F.col(f"own.`{c}`") for c in documents.columns])

"""Benchmark passages in training documents, found by winnowing.

A window of ``WINDOW`` words is stood for by the smallest hash among its ``GRAM``-word grams. Equal windows have
equal smallest hashes, so joining the fingerprints of documents and benchmark misses no shared window, although
only about two words in seven have a fingerprint. Every hit is then extended to its whole window and compared
word by word, so chance agreements of a gram or a hash count for nothing.

Benchmark items shorter than a window are one window of their own length, looked up by the hash of all their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.llm.words import bind, runs_of, text_key, words_of

WINDOW = 10
GRAM = 5


def window_prints(words: Column, length: int, window: int = WINDOW, gram: int = GRAM) -> Column:
    """The fingerprint of every run of ``length`` words: winnowed for whole windows, else a plain hash."""
    if length < window:
        return runs_of(words, length, lambda _, run: F.xxhash64(F.lit(length), run))
    grams = runs_of(words, gram, lambda _, run: F.xxhash64(run))
    return runs_of(grams, window - gram + 1, lambda _, hashes: F.array_min(hashes))


def _windows(words: Column, length: int, prints: Column | None = None, wanted: Column | None = None) -> Column:
    """Windows of ``length`` words as (start, length, passage); only those with a ``wanted`` print, if given."""
    def passages(bound: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(bound["words"]) - (length - 1), F.lit(1)))
        if wanted is not None:
            starts = F.filter(starts, lambda i: F.array_contains(bound["wanted"], F.get(bound["prints"], i - 1)))
        build = lambda i: F.struct((i - 1).alias("start"), F.lit(length).alias("length"),
                                   F.array_join(F.slice(bound["words"], i, length), " ").alias("passage"))
        return F.when(F.size(bound["words"]) >= length, F.transform(starts, build)).otherwise(F.array())

    held = [words.alias("words")] if wanted is None else [words.alias("words"), prints.alias("prints"), wanted.alias("wanted")]
    return bind(F.struct(*held), passages)


def covered_words(windows: Column) -> Column:
    """How many words lie in any of the windows ``(start, length)``."""
    state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def extend(seen: Column, w: Column) -> Column:
        end = w["start"] + w["length"]
        return F.struct(F.greatest(seen["end"], end).alias("end"),
                        (seen["total"] + F.greatest(end - F.greatest(seen["end"], w["start"]), F.lit(0))).alias("total"))

    return F.aggregate(F.array_sort(windows), state, extend, lambda seen: seen["total"])


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """One row a document: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, and ``item_ids`` is the sorted array
    of the items (as text) that have one. Null and empty texts have no words; items without words match nothing.
    Items without an id still mark words but are not listed. Copies of a text are examined once.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    # at most window - 1 short lengths, and none for ordinary benchmarks
    short = [r.n for r in items.where(F.size("words") < window).select(F.size("words").alias("n")).distinct().collect()]
    lengths = [window, *sorted(short)]
    whole = F.size("words") >= window
    of_item = lambda length: whole if length == window else F.size("words") == length
    no_prints, no_windows = F.array().cast("array<long>"), F.array().cast("array<struct<start:int,length:int,passage:string>>")
    wanted = items.select(F.explode(F.array_distinct(F.concat(*(
        F.when(of_item(n), window_prints(F.col("words"), n, window, gram)).otherwise(no_prints) for n in lengths)))).alias("print"))
    passages = (items.select("item_id", F.explode(F.concat(*(
        F.when(of_item(n), _windows(F.col("words"), n)).otherwise(no_windows) for n in lengths))).alias("w"))
        .groupBy("w.passage").agg(F.collect_set(F.col("item_id").cast("string")).alias("items")))

    texts = documents.select("doc_id", *text_key(F.col("text")), words_of(F.col("text")).alias("words"))
    prints = F.array_distinct(F.concat(*(window_prints(F.col("words"), n, window, gram) for n in lengths)))
    found = (texts.select("doc_id", "t1", "t2", F.explode(prints).alias("print")).join(wanted.distinct(), "print")
             .groupBy("t1", "t2").agg(F.collect_set("print").alias("found"), F.min("doc_id").alias("doc_id")))
    # the few texts with a common fingerprint; the key holds the first copy's id, so that other copies don't gather with it
    first_copy = [F.xxhash64("t1", "t2", "doc_id").alias("k1"), F.xxhash64("doc_id", "t2", "t1").alias("k2")]
    own = documents.select("doc_id", *text_key(F.col("text")), "text").select(*first_copy, "t1", "t2", "text")
    suspects = (own.join(found.select(*first_copy, "found"), ["k1", "k2"])
                .groupBy("t1", "t2").agg(F.first("text").alias("text"), F.first("found").alias("found"))
                .select("t1", "t2", "found", words_of(F.col("text")).alias("words")))
    hits = suspects.select("t1", "t2", F.explode(F.concat(*(
        _windows(F.col("words"), n, window_prints(F.col("words"), n, window, gram), F.col("found")) for n in lengths))).alias("w"))
    hits = (hits.select("t1", "t2", "w.*").join(passages, "passage").groupBy("t1", "t2")
            .agg(F.collect_set(F.struct("start", "length")).alias("windows"), F.collect_set("items").alias("items"))
            .select("t1", "t2", covered_words(F.col("windows")).cast("long").alias("hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids")))
    # a key that the hits are not grouped by yet: the join then has an exchange of its own, where Spark can split a text
    # with very many copies
    own_key = [F.xxhash64("t1", "t2").alias("k1"), F.xxhash64("t2", "t1").alias("k2")]
    counted = documents.select("doc_id", *text_key(F.col("text")), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return (counted.select("doc_id", "n_words", *own_key).join(hits.select("hit", "item_ids", *own_key), ["k1", "k2"], "left")
            .select("doc_id", "n_words", F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    (F.coalesce("hit", F.lit(0)) > 0).alias("contaminated")))

"""Phrases whose words occur together more often than their parts suggest.

Counts are kept in stripes: a word keys an associative counter of what follows it, the next word and the next few
words. A task forms the stripes of a block of text, Spark brings the stripes of a word together, and they are merged
elementwise. One merged stripe holds the counts of all phrases that start with its word, so the phrases that go on
from a prefix, and how often the most frequent of them occurs, lie side by side.

A few words are so common that their stripes would fill a task. Words are counted first, and the stripes of a common
word are split by the word that follows, into as many parts as its share of the corpus asks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import scratch_path

MAX_WORDS = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000

BLOCK_BYTES = 4 << 20    # text that a task counts at a time
BATCH_ROWS = 20_000      # rows that a task hands over at a time
RANK_GROUPS = 64
SCORE_UNIT = 1_000_000

# Line ends stand for all characters that end a piece; a word never holds one.
_END = b"\n"
_FOLD = bytes(10 if byte in b".,;:!?\n\x0b\x0c\r" else 32 if byte == 9 else byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))


def _words(text: bytes) -> pa.Array:
    """The words of a folded text in order, with a line end wherever a piece ends."""
    words = pc.split_pattern(pa.array([text.replace(_END, b" \n ")], pa.large_binary()), b" ").values
    return words.filter(pc.greater(pc.binary_length(words), 0))


def _slices(text: bytes) -> Iterator[bytes]:
    """The text cut at blanks into slices of about a block, so that a very long text is never held as words at once."""
    at = 0
    while len(text) - at > BLOCK_BYTES and (cut := text.find(b" ", at + BLOCK_BYTES)) >= 0:
        yield text[at:cut]
        at = cut
    yield text[at:]


def _blocks(batches: Iterator[pa.RecordBatch], context: int) -> Iterator[tuple[str, pa.Array, int]]:
    """Words of about a block of text in one language, and how many of them an earlier block has counted."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            text = text.as_py().translate(_FOLD)
            if len(text) > BLOCK_BYTES:
                before = _words(b"")
                for part in _slices(text):
                    words = pa.concat_arrays([before, _words(part)])
                    yield lang, words, len(before)
                    before = words.slice(max(0, len(words) - context))
                continue
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > BLOCK_BYTES:
                for name, texts in held.items():
                    yield name, _words(_END.join(texts)), 0
                held, size = {}, 0
    for name, texts in held.items():
        yield name, _words(_END.join(texts)), 0


def _in_batches(**columns: pa.Array) -> Iterator[pa.RecordBatch]:
    whole = pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    for at in range(0, whole.num_rows, BATCH_ROWS):
        yield whole.slice(at, BATCH_ROWS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, words, _ in _blocks(batches, 0):
        counts = words.value_counts()
        counts = counts.filter(pc.not_equal(counts.field("values"), _END))
        yield from _in_batches(lang=pa.array([lang] * len(counts), pa.string()),
                               word=counts.field("values").cast(pa.binary()).cast(pa.string()), count=counts.field("counts"))


def _form_stripes(max_words: int, parts_of: dict[str, dict[bytes, int]]):
    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, counted in _blocks(batches, max_words - 1):
            coded = words.dictionary_encode()
            del words
            names, codes = coded.dictionary.cast(pa.binary()), coded.indices.to_numpy().astype(np.int64)
            end = pc.index(names, pa.scalar(_END, pa.binary())).as_py()
            parts = np.ones(len(names), np.int64)
            common = parts_of.get(lang, {})
            places = pc.index_in(pa.array(common, pa.binary()), value_set=names).to_pylist()
            for place, n in zip(places, common.values()):
                if place is not None:
                    parts[place] = n
            # the part of its stripe that a phrase is in depends on its second word alone, the same in every task
            spread = np.array([zlib.crc32(w) for w in names.to_pylist()], np.int64)

            # phrases of n words as (phrase of n - 1 words, last word), each phrase with a number of its own
            first, second, counts, tails = [], [], [], []
            start = np.flatnonzero(codes != end)
            group = codes[start]
            for n in range(2, max_words + 1):
                going = start + n - 1 < len(codes)
                start, group = start[going], group[going]
                going = codes[start + n - 1] != end
                start, group = start[going], group[going]
                group = pa.array(group * len(names) + codes[start + n - 1]).dictionary_encode().indices.to_numpy().astype(np.int64)
                # phrases that end among the words of an earlier block are counted there
                count = np.bincount(group[start + n - 1 >= counted], minlength=group.max(initial=-1) + 1)
                begin = np.empty(len(count), np.int64)
                begin[group] = start  # any place where the phrase stands
                tail = pc.binary_join_element_wise(*(names.take(pa.array(codes[begin + k])) for k in range(1, n)), b" ")
                keep = count > 0
                first.append(codes[begin][keep])
                second.append(codes[begin + 1][keep])
                counts.append(count[keep])
                tails.append(tail.filter(pa.array(keep)))
            first, second, counts = map(np.concatenate, (first, second, counts))
            tails = pa.concat_arrays(tails)
            part = spread[second] % parts[first]
            order = np.argsort((first * (parts.max(initial=1)) + part) * len(names) + second)
            first, part = first[order], part[order]
            cuts = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (part[1:] != part[:-1])])) if len(first) else np.zeros(0, np.int64)
            bounds = pa.array(np.append(cuts, len(first)), pa.int32())
            following = pc.binary_join(pa.ListArray.from_arrays(bounds, tails.take(pa.array(order))), _END)
            yield from _in_batches(
                lang=pa.array([lang] * len(cuts), pa.string()), word=names.take(pa.array(first[cuts])).cast(pa.string()),
                part=pa.array(part[cuts], pa.int32()), following=following.cast(pa.string()),
                counts=pa.ListArray.from_arrays(bounds, pa.array(counts[order], pa.int32())))
    return form


def phrase_counts(documents: DataFrame, max_words: int = MAX_WORDS, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``max_words`` words that occur at least ``least_count`` times, ``lang, phrase, words, count``;
    and the number of words of each language, ``lang, n``. Both are stored tables.
    """
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "phrases")
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, word string, count long").groupBy("lang", "word").agg(F.sum("count").alias("count"))
    words.write.parquet(f"{folder}/words")
    words = spark.read.schema(words.schema).parquet(f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    totals.write.parquet(f"{folder}/totals")
    totals = spark.read.schema(totals.schema).parquet(f"{folder}/totals")

    # Words with more than a quarter of a task's even share. As shares add up to 1, there are at most four a task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = (totals.agg(F.sum("n")).first()[0] or 0) / (4 * tasks)
    common: dict[str, dict[bytes, int]] = {}
    for row in words.where(F.col("count") > share).collect():
        common.setdefault(row.lang, {})[row.word.encode()] = int(row["count"] // share) + 1
    stripes = texts.mapInArrow(_form_stripes(max_words, common),
                               "lang string, word string, part int, following string, counts array<int>")
    # entries stay where their stripe is: merging them needs no further exchange
    entries = F.inline(F.arrays_zip(F.split("following", "\n").alias("next"), F.col("counts").alias("count")))
    merged = (stripes.repartition("lang", "word", "part").select("lang", "word", "part", entries)
              .groupBy("lang", "word", "part", "next").agg(F.sum("count").alias("count")).where(F.col("count") >= least_count))
    phrase = F.concat_ws(" ", "word", "next")
    merged.select("lang", phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("words"), "count").write.parquet(f"{folder}/phrases")
    phrases = spark.read.schema("lang string, phrase string, words int, count long").parquet(f"{folder}/phrases")
    single = words.where(F.col("count") >= least_count).select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "count")
    return single.unionAll(phrases), totals


def collocations(documents: DataFrame, max_words: int = MAX_WORDS, least_count: int = LEAST_COUNT,
                 covered_percent: int = COVERED_PERCENT, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The best ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at blanks and tabs; A-Z is
    lower-cased. ``a`` is how often a phrase of 2 to ``max_words`` words occurs within pieces, at least
    ``least_count`` times; ``n`` how many words the language has. A phrase scores ``1,000,000 * a * a / (l * r)``,
    rounded down, where ``l`` and ``r`` count its two parts at the cut that scores lowest (the first such cut).
    A phrase is left out if a longer one holds it and occurs at least ``covered_percent`` percent as often.
    Ties go to the more frequent phrase, then to the smaller one in byte order.

    Null and empty texts have no words, rows without a language count as ``und``, repeated rows count as often as they
    occur, and very long texts are counted in slices with the same result. An empty table gives no rows. Other
    columns are not looked at.
    """
    counts, totals = phrase_counts(documents, max_words, least_count)
    candidates = counts.where("words > 1").withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = (candidates.select("lang", "phrase", "w", "words", F.col("count").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")))
    count_of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    # products of counts pass 64 bits
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .withColumn("above", wide("a") * wide("a") * F.lit(SCORE_UNIT).cast("decimal(7,0)")).withColumn("below", wide("l") * wide("r"))
              .withColumn("score", F.expr("above div below"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    # every longer phrase tells those inside it how often it occurs
    inner = F.expr("flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(w, i, n), ' '))))")
    covering = (candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "count")
                .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    # the best of many groups first, so that no task ranks a language whole
    best = lambda *keys: Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(covering, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("group", F.pmod(F.hash("phrase"), F.lit(RANK_GROUPS)))
            .withColumn("rank", F.row_number().over(best("lang", "group"))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(best("lang"))).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))

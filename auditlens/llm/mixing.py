"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words. Its documents are put in a random order that any two runs agree on (a hash of
the identifier), and the budget takes them from the start of that order: a prefix sum says how many words stand
before each document, so each row knows on its own whether it is in, out, or cut. A budget beyond the source's size
goes through the order again, up to ``max_epochs`` times.

The order is a range partitioning by (source, hash), so a source of any size is spread over many tasks, and its
prefix sums are totals of whole partitions plus a running sum inside each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlens.llm.words import text_hash
from auditlens.session import scratch_path

MAX_EPOCHS = 3

_WORD = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]+"
# a source as two columns without nulls, so that rows without a source are joined and sorted (last) like any other
_SOURCE = ["no_source", "source"]


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def prefix_sums(rows: DataFrame, order: Sequence[str], values: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with a column ``<value>_before`` for each value: its total over the rows that come earlier.

    Earlier means smaller in ``order`` among the rows alike in ``within``, whose columns must not be null. No task
    sees more than one range of rows, or one row of totals a range.
    """
    spark, folder = rows.sparkSession, scratch_path(rows.sparkSession, "prefix")
    ranged = rows.repartitionByRange(*within, *order).withColumn("range", F.spark_partition_id())
    ranged.write.parquet(folder)  # a row must stay in its range when a task is run again
    ranged = spark.read.schema(ranged.schema).parquet(folder)
    earlier = lambda window, value: F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = ranged.groupBy(*within, "range").agg(*(F.sum(v).alias(v) for v in values))
    whole = Window.partitionBy(*within).orderBy("range")
    totals = totals.select(*within, "range", *(earlier(whole, v).alias(f"{v}_ranges") for v in values))
    inside = Window.partitionBy(*within, "range").orderBy(*order)
    return (ranged.join(totals, [*within, "range"])
            .select(*rows.columns, *((F.col(f"{v}_ranges") + earlier(inside, v)).alias(f"{v}_before") for v in values)))


def _source_key(source: Column) -> list[Column]:
    return [source.isNull().alias("no_source"), F.coalesce(source.cast("string"), F.lit("")).alias("source")]


def cyclic_weights(documents: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for the sources in the order of their code points, null last."""
    sources = documents.select(*_source_key(F.col("source"))).distinct().withColumn("one", F.lit(1))
    return prefix_sums(sources, _SOURCE, ["one"]).select(
        F.when(~F.col("no_source"), F.col("source")).alias("source"), (F.col("one_before") % cycle + 1).alias("weight"))


def _targets(sizes: DataFrame, max_epochs: int, total: float | None) -> DataFrame:
    """Adds ``target``: the total shared by weight, with what a source cannot hold shared among the others.

    A source is full when its limit over its weight is below the level that the others reach. In the order of
    that ratio the full sources come first, and each row can tell the level if exactly those before it are full.
    """
    sizes = (sizes.withColumn("limit", (F.col("source_size") * max_epochs).cast("double"))
             .withColumn("share", F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)))
             .withColumn("ratio", F.when(F.col("share") > 0, F.col("limit") / F.col("share"))))
    every = sizes.agg(F.sum("share").alias("shares"), F.sum("source_size").cast("double").alias("words")).first()
    wanted = float(every.words or 0) if total is None else float(total)
    ranked = prefix_sums(sizes.where("share > 0"), ["ratio", *_SOURCE], ["limit", "share"])
    level = (F.lit(wanted) - F.col("limit_before")) / (F.lit(every.shares or 0.0) - F.col("share_before"))
    reached = (ranked.withColumn("level", level).where("level <= ratio")
               .agg(F.min(F.struct("ratio", *_SOURCE, "level")).alias("first")).first().first)
    full = F.when(F.col("share") > 0, F.col("limit")).otherwise(0.0)
    target = full if reached is None else F.least(full, F.col("share") * F.lit(reached.level))
    return sizes.select(*_SOURCE, "source_size", target.alias("target"))


def mixture(documents: DataFrame, weights: DataFrame, total: float | None = None, max_epochs: int = MAX_EPOCHS,
            seed: int = 0, carry: Sequence[str] = ()) -> DataFrame:
    """How much of every document the mix takes: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    its source is to give), ``taken`` (words the mix takes of it, repeats counted) and the columns in ``carry``.

    ``weights`` has a row ``source, weight`` for each source; one without gets nothing. The sources share
    ``total`` words, by default as many as the corpus has, and give at most ``max_epochs`` times their size.
    The words taken of a source add up to its target, rounded: at most one document of it is cut.

    Every row of ``documents`` comes back. Null and empty texts have size 0 and nothing to take. Rows without a
    source are one source. Repeated rows count as often as they occur. Rows that tie in the order (same identifier)
    are told apart by their texts. A very long text is one row like any other. Other columns are not looked at.
    """
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "mixing")
    sized = documents.select("doc_id", *_source_key(F.col("source")), word_count(F.col("text")).alias("size"),
                             F.xxhash64(F.lit(seed), "doc_id").alias("place"), text_hash(F.col("text")).alias("text_hash"),
                             F.struct(*carry).alias("carried") if carry else F.lit(None).cast("int").alias("carried"))
    sized.write.parquet(f"{folder}/sized")  # texts are read once
    sized = spark.read.schema(sized.schema).parquet(f"{folder}/sized")

    weighed = weights.groupBy(*_source_key(F.col("source"))).agg(F.max("weight").alias("weight"))
    sizes = sized.groupBy(*_SOURCE).agg(F.sum("size").alias("source_size")).join(weighed, _SOURCE, "left")
    targets = _targets(sizes, max_epochs, total)
    targets.write.parquet(f"{folder}/targets")  # its true size decides whether it can be broadcast
    targets = spark.read.schema(targets.schema).parquet(f"{folder}/targets")

    placed = prefix_sums(sized, ["place", "doc_id", "text_hash"], ["size"], _SOURCE)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.least(budget - epochs * F.col("source_size") - F.col("size_before"), F.col("size")), F.lit(0))
    return placed.join(targets, _SOURCE).select(
        "doc_id", "size", "source_size", "target", (epochs * F.col("size") + last).cast("long").alias("taken"),
        *(F.col("carried")[c].alias(c) for c in carry))


def mixed_documents(documents: DataFrame, weights: DataFrame, **settings) -> DataFrame:
    """The mix itself: the columns of ``documents``, a row for every time a document is taken.

    Where a budget ends inside a document, its last copy holds its first words, joined by single spaces.
    ``settings`` are those of :func:`mixture`.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    rows = documents.select("doc_id", "source", "text", whole)
    taken = mixture(rows, weights, carry=["row"], **settings).where("taken > 0")
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")))))
    left = F.col("taken") - F.col("copy") * F.col("size")
    words = F.array_remove(F.split(F.col("row.text"), _SPACE), "")
    text = F.when(left >= F.col("size"), F.col("row.text")).otherwise(F.array_join(F.slice(words, 1, left.cast("int")), " "))
    return copies.select(*(text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in documents.columns))

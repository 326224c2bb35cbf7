"""Repeated lines, found against levelled sorted runs of line hashes.

Documents arrive in batches. A batch's line hashes are merge-joined with the runs of all earlier batches: a line
found there, or earlier in the batch itself, is a repeat. Hashes that the runs lack become a run of their own.
When a level holds ``FAN_OUT`` runs they are merged into one run of the next level, so the number of runs grows
with the logarithm of the number of batches, and each hash is rewritten as often at most.

Runs hold 16 bytes a distinct line. They are ordinary Parquet tables in the folder that the caller names: keep
the folder and :attr:`LineRuns.levels`, and the next delivery of documents is cleaned against all earlier ones.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.words import text_hash, without
from auditlens.session import scratch_path

FAN_OUT = 2
BATCHES = 4
LEAST_CHARS = 10

_SPACE = " \t\n\x0b\x0c\r"
_KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What lines are compared by: outer white space stripped, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def lines_of(text: Column) -> Column:
    """The lines of a text as an array; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """The hashes of all lines seen so far, as levels of sorted runs under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, levels: list[list[str]] | None = None,
                 fan_out: int = FAN_OUT) -> None:
        self.spark, self.folder, self.fan_out = spark, folder.rstrip("/"), fan_out
        self.levels = levels or [[]]

    def _write(self, run: DataFrame) -> str:
        path = f"{self.folder}/run-{uuid.uuid4().hex}"
        run.repartition(*_KEY).sortWithinPartitions(*_KEY).write.parquet(path)
        return path

    def _read(self, runs: list[str]) -> DataFrame:
        return self.spark.read.schema("h1 long, h2 long").parquet(*runs)

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of lines (``doc_id, h1, h2``); return its repeated keys.

        Each returned key has ``spared``: the smallest ``doc_id`` of the batch, which keeps the line, or null
        when an earlier batch holds it already.
        """
        found = lines.groupBy(*_KEY).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        runs = [run for level in self.levels for run in level]
        if runs:
            # one pass: every key of the batch, marked with whether a run holds it
            seen = self._read(runs).select(*_KEY, F.lit(True).alias("seen"))
            found = found.join(seen.hint("merge"), _KEY, "left")
        else:
            found = found.withColumn("seen", F.lit(None).cast("boolean"))
        batch = f"{self.folder}/batch-{uuid.uuid4().hex}"
        found.write.parquet(batch)
        found = self.spark.read.parquet(batch)
        self.levels[0].append(self._write(found.where("seen IS NULL").select(*_KEY)))
        self._compact()
        return (found.where("seen OR first < last")
                .select(*_KEY, F.when(F.col("seen").isNull(), F.col("first")).alias("spared")))

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) < self.fan_out:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(self._read(runs)))
            self.levels[level] = []


def repeated_line_places(documents: DataFrame, batches: int = BATCHES, least_chars: int = LEAST_CHARS,
                         folder: str | None = None) -> DataFrame:
    """Where lines repeat: ``doc_id``, ``text_hash`` and the sorted array ``places`` of line numbers from 0.

    The document with the smallest identifier keeps a repeated line; keys shorter than ``least_chars``
    characters never count as repeated. Documents without an identifier neither lose lines nor count.
    """
    spark = documents.sparkSession
    folder = folder or scratch_path(spark, "lines")
    ids = documents.where(F.col("doc_id").isNotNull())
    # batches in the order of the identifiers, so that an earlier batch always holds the smaller one
    bounds = sorted(set(ids.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01))) if batches > 1 else []
    batch = sum((F.when(F.col("doc_id") > bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    lines = (ids.select("doc_id", text_hash(F.col("text")).alias("text_hash"),
                        F.posexplode(lines_of(F.col("text"))).alias("place", "line"))
             .withColumn("line", line_key(F.col("line"))).where(F.length("line") >= least_chars)
             .select("doc_id", "text_hash", "place", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
                     batch.alias("batch")))
    lines.write.partitionBy("batch").parquet(f"{folder}/lines")
    stored = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder)
    places = None
    for number in range(len(bounds) + 1):
        part = stored.where(F.col("batch") == number)
        repeated = part.join(runs.add(part), _KEY).where("spared IS NULL OR doc_id > spared")
        repeated = repeated.select("doc_id", "text_hash", "place")
        places = repeated if places is None else places.unionAll(repeated)
    # bounded by the number of lines in one document
    return places.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("place")).alias("places"))


def drop_repeated_lines(documents: DataFrame, batches: int = BATCHES, least_chars: int = LEAST_CHARS,
                        folder: str | None = None, counts: str | None = None) -> DataFrame:
    """The documents with repeated lines taken out of ``text``; all other columns stay as they are.

    Lines are compared by :func:`line_key`. Null texts come back empty. A text whose lines all go becomes empty.
    With ``counts``, a column of that name holds ``n_lines`` (before) and ``n_dropped``.
    """
    places = repeated_line_places(documents, batches, least_chars, folder).alias("found")
    own = documents.alias("own")
    text = F.coalesce(F.col("own.text"), F.lit(""))
    joined = own.join(places, (F.col("own.doc_id") == F.col("found.doc_id"))
                      & (text_hash(F.col("own.text")) == F.col("found.text_hash")), "left")
    kept = F.when(F.col("found.places").isNull(), text).otherwise(
        F.array_join(without(lines_of(text), F.col("found.places")), "\n"))
    columns = [kept.alias(c) if c == "text" else F.col(f"own.`{c}`") for c in documents.columns]
    if counts:
        columns.append(F.struct(F.size(lines_of(text)).cast("long").alias("n_lines"),
                                F.greatest(F.size("found.places"), F.lit(0)).cast("long").alias("n_dropped")).alias(counts))
    return joined.select(*columns)

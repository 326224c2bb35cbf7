"""Jobs over the stored document tables: each takes ``(spark, data_dir)`` and returns one row per document
or piece, from the operators of this package with the settings used in production.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm import (collocations, decontamination, exact_dedup, hard_negatives, licenses, line_dedup, mixing, near_dedup,
                           packing, span_dedup)
from auditlens.llm import personal_data as personal
from auditlens.llm import quality as good
from auditlens.llm import toxicity as toxic


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold: the checksum of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _scored(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return (documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each whole document is, by a model that never saw the labels of the held-out fifth."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = toxic.train(documents, _table(spark, data_dir, "labels").where(~held_out))
    return _scored(documents, held_out, toxic.toxicity(F.col("text"), model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each whole document is, by a network that never saw the labels of the held-out third."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = good.train(documents, _table(spark, data_dir, "labels").where(~held_out))
    return _scored(documents, held_out, good.quality(F.col("text"), model))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the largest identifier of each group stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"), keep="largest")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once lines that a document with a smaller identifier holds are gone."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_repeated_lines(documents, counts="counts")
    return cleaned.select("doc_id", "counts.n_lines", "counts.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of sentences that stand earlier in the corpus, each with the document that has them first."""
    return span_dedup.repeated_spans(_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ten words that a benchmark item holds too."""
    found = decontamination.benchmark_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; the smallest identifier stays."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.pack(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, and lines of documents, that are a known licence text or notice."""
    return licenses.license_matches(_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = _table(spark, data_dir, "documents").select("doc_id", personal.personal_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*personal.BASE_KINDS))
    return found.select("doc_id", *(count(kind) for kind in personal.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector. Every seventh vector carries the next label, as a known label noise."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, data_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 1, 2, 3, 1, 2, 3, ... by name."""
    documents = _table(spark, data_dir, "documents")
    return mixing.mixture(documents, mixing.cyclic_weights(documents))

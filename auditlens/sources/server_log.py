"""The server's CSV log: one headerless file per local day, named ``postgresql-MM.DD.csv``.

Quoted fields may hold line breaks, so a line of text need not be a whole log line. :func:`read_day_files` still
reads a file of any size with many tasks (see :func:`log_records`); the streaming reader takes a file as one task. The
readers never infer a schema: the 23 columns are declared, and the name of the file each line came from is taken from
the file metadata into ``log_file``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from auditlens.schemas import SERVER_LOG_LINE
from auditlens.session import scratch_path

CSV_OPTIONS = {
    "header": "false",
    # nothing between commas is null and "" is empty text: the server's texts never hold this character
    "nullValue": "\0",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Read schema of a day file: the 23 columns as text, plus the raw text of a line whose field count
# does not fit. Typed columns are converted afterwards, so a value that does not convert is seen.
DAY_FILE_SCHEMA = StructType([StructField(f.name, StringType(), True) for f in SERVER_LOG_LINE.fields]
                             + [StructField("_corrupt_record", StringType(), True)])


def typed_lines(raw: DataFrame) -> DataFrame:
    """Convert the text columns to the declared types; ``_malformed`` flags lines that do not fit.

    A line is malformed when its field count is wrong or a non-empty value does not convert to
    its column's type (for example a process id that is not a number).
    """
    cols, failures = [], [F.col("_corrupt_record").isNotNull()]
    for f in SERVER_LOG_LINE.fields:
        if isinstance(f.dataType, StringType):
            cols.append(F.col(f.name))
        else:
            typed = F.col(f.name).try_cast(f.dataType)
            cols.append(typed.alias(f.name))
            failures.append(F.col(f.name).isNotNull() & (F.trim(F.col(f.name)) != "") & typed.isNull())
    malformed = failures[0]
    for c in failures[1:]:
        malformed = malformed | c
    return raw.select(*cols, "log_file", malformed.alias("_malformed"))


def log_file_name(day: dt.date) -> str:
    """File name the server uses for a local day: month and day only, reused every year."""
    return f"postgresql-{day.month:02d}.{day.day:02d}.csv"


def log_file_name_col(day_col) -> F.Column:
    """Column form of :func:`log_file_name`."""
    return F.concat(F.lit("postgresql-"), F.date_format(day_col, "MM.dd"), F.lit(".csv"))


def day_file_of(path: F.Column) -> F.Column:
    """Day file name within a path: the file itself, or the ``log_file=<name>`` folder holding its parts."""
    return F.regexp_extract(path, r"(postgresql-[0-9]{2}\.[0-9]{2}\.csv)", 1)


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins lines of text to records, block by block.

    A record ends where the quotes up to there are balanced. What a block holds of a record that begins before it is
    its ``head``, and of one that goes on after it its ``tail``; all others are ``whole``.
    """
    block, inside, head, waiting = None, False, False, None

    def pieces(of: tuple, texts: pa.Array, kinds: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([of[0]] * len(texts), pa.string()), pa.array([of[1]] * len(texts), pa.int64()),
                                           pa.array(kinds, pa.string()), texts], names=["path", "block", "kind", "record"])

    for batch in batches:
        path, start, begins_inside, lines = (batch.column(c) for c in ("path", "block", "inside", "value"))
        if not len(lines):
            continue
        changed = pc.or_(pc.not_equal(start[1:], start[:-1]), pc.not_equal(path[1:], path[:-1]))
        cuts = [0, *(np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1), len(lines)]
        for at, end in zip(cuts, cuts[1:]):
            here = (path[at].as_py(), start[at].as_py())
            if here != block:
                if waiting is not None:
                    yield pieces(block, pa.array([waiting]), ["tail"])
                block, waiting = here, None
                inside = head = begins_inside[at].as_py()
            part = lines[at:end]
            open_after = (np.cumsum(pc.count_substring(part, '"').to_numpy()) + inside) % 2
            inside = bool(open_after[-1])
            ends = np.flatnonzero(open_after == 0) + 1
            last = ends[-1] if len(ends) else 0
            if last:
                records = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), part[:last]), "\n")
                if waiting is not None:
                    records = pa.concat_arrays([pa.array([f"{waiting}\n{records[0].as_py()}"]), records[1:]])
                    waiting = None
                yield pieces(block, records, ["head" if head else "whole"] + ["whole"] * (len(records) - 1))
                head = False
            if last < len(part):
                rest = "\n".join(part[last:].to_pylist())
                waiting = rest if waiting is None else f"{waiting}\n{rest}"
    if waiting is not None:
        yield pieces(block, pa.array([waiting]), ["tail"])


def log_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The records of CSV files (``path``, ``record``), each file read by as many tasks as it has blocks.

    A first pass counts the quotes in every block; their sum over the earlier blocks tells whether a block begins
    inside a quoted field, and so where its first record ends. Records that lie across blocks are put together
    from their pieces, of which a block has two at most.
    """
    lines = (spark.read.option("lineSep", "\n").text(paths)
             .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")))
    quotes = lines.groupBy("path", "block").agg(F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = quotes.select("path", "block", (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"))
    # One short row for 128 MB of log. A broadcast also keeps the lines in order.
    known = F.coalesce("inside", F.raise_error(F.lit("The files were split differently while they were read; read them again")).cast("boolean"))
    pieces = (lines.join(F.broadcast(starts), ["path", "block"], "left").select("path", "block", known.alias("inside"), "value")
              .mapInArrow(_whole_records, "path string, block long, kind string, record string"))
    folder = scratch_path(spark, "log-records")
    pieces.write.parquet(folder)
    pieces = spark.read.schema(pieces.schema).parquet(folder)

    # a tail begins a record; blocks without any record end have a tail that goes on from the one before
    cut = pieces.where("kind <> 'whole'").join(F.broadcast(starts), ["path", "block"])
    in_order = Window.partitionBy("path").orderBy("block", "kind")
    begins = F.when((F.col("kind") == "tail") & (~F.col("inside") | (F.lag("block").over(in_order) == F.col("block"))), 1).otherwise(0)
    joined = (cut.withColumn("begins", begins).withColumn("number", F.sum("begins").over(in_order)).groupBy("path", "number")
              .agg(F.sort_array(F.collect_list(F.struct("block", "kind", "record"))).alias("pieces"))
              .select("path", F.array_join("pieces.record", "\n").alias("record")))
    return pieces.where("kind = 'whole'").select("path", "record").unionByName(joined)


def read_day_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read day files into the 23 declared columns plus ``log_file`` (the file's base name).

    A line that does not fit the declared columns is flagged in ``_malformed``; the file checks
    of :mod:`auditlens.operators.ingest` then refuse the whole file.
    """
    if not paths:
        empty = StructType(SERVER_LOG_LINE.fields + [StructField("log_file", StringType()),
                                                     StructField("_malformed", BooleanType())])
        return spark.createDataFrame([], empty)
    parsed = log_records(spark, paths).where(F.col("record") != "").select(
        F.from_csv("record", ", ".join(f"{name} string" for name in DAY_FILE_SCHEMA.fieldNames()), CSV_OPTIONS).alias("line"), day_file_of(F.col("path")).alias("log_file"))
    return typed_lines(parsed.select("line.*", "log_file"))


def stream_day_files(spark: SparkSession, folder: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Streaming read of day files as they arrive in ``folder``; a file is never split across batches."""
    reader = (spark.readStream.options(**CSV_OPTIONS).schema(DAY_FILE_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).option("pathGlobFilter", "*.{csv,txt}"))
    return typed_lines(reader.csv(folder).withColumn("log_file", day_file_of(F.col("_metadata.file_path"))))


def existing_day_files(spark: SparkSession, folder: str, names: list[str]) -> list[str]:
    """Paths of the named day files that exist in ``folder``, each once, from one listing."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    present = {st.getPath().getName(): st.getPath().toString() for st in fs.listStatus(path) if st.isFile()}
    return [present[n] for n in sorted(set(names)) if n in present]


def write_day_files(lines: DataFrame, folder: str) -> None:
    """Write log lines (with ``log_file``) as one headerless CSV file per day file name, as the server does.

    Texts stand in quotes, with quotes inside doubled; null is nothing between commas. Each output folder
    ``log_file=<name>`` holds exactly one part file with all lines of that day, so a streaming reader never sees half a day.
    """
    def written(field: StructField) -> F.Column:
        value = F.col(field.name).cast("string")
        if isinstance(field.dataType, StringType):
            value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(value, F.lit(""))

    (lines.select(F.concat_ws(",", *(written(f) for f in SERVER_LOG_LINE.fields)).alias("value"), "log_file")
     .repartition("log_file").write.partitionBy("log_file").option("lineSep", "\n").text(folder))

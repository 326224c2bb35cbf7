"""Versions of a set of tables, switched together.

A published folder holds data folders that are never changed and numbered version files. A version file names, for
every table, the folders that make it up. New data is written first; then one rename adds the next version file,
and from that moment readers see all its tables. A stop at any point before leaves the former version in force.
Appending to a log adds a folder to its list, so the stored history is neither copied nor touched.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

VERSIONS = "_versions"


@dataclass(frozen=True)
class Version:
    """Where each table is; a table that is not listed lies in ``base`` as ``<name>.parquet``."""

    folder: str
    number: int
    base: str
    tables: dict[str, list[str]] = field(default_factory=dict)

    def paths(self, name: str) -> list[str]:
        return self.tables.get(name, [f"{self.base}/{name}.parquet"])


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def current_version(spark: SparkSession, folder: str) -> Version:
    """The version in force; a folder that nothing was published to is its own base."""
    folder = folder.rstrip("/")
    fs, path = _file_system(spark, folder)
    numbers = [int(f.getPath().getName()[:-5]) for f in fs.globStatus(path(f"{folder}/{VERSIONS}/*.json")) or []]
    if not numbers:
        return Version(folder, -1, folder)
    text = spark.read.text(f"{folder}/{VERSIONS}/{max(numbers)}.json", wholetext=True).first()[0]
    return Version(folder, max(numbers), **json.loads(text))


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame], source: Version | None = None,
            appended: dict[str, DataFrame] | None = None) -> None:
    """Publish new versions of ``tables``, and ``appended`` rows of others, all together or not at all.

    Every other table stays as it is in ``source``, the version the job has read (by default the one in force in
    ``folder``), so what is published is a complete set of tables that the next job can read. If another job has
    published to ``folder`` since the source was read, publishing fails and changes nothing.
    """
    former = current_version(spark, folder)
    folder = former.folder
    before = source or former
    number = (before if before.folder == folder else former).number + 1
    data = f"{folder}/data-{uuid.uuid4().hex}"
    paths = dict(before.tables)
    for name, rows in tables.items():
        rows.write.parquet(f"{data}/{name}")
        paths[name] = [f"{data}/{name}"]
    for name, rows in (appended or {}).items():
        rows.write.parquet(f"{data}/{name}")
        paths[name] = [*before.paths(name), f"{data}/{name}"]
    _switch(spark, folder, Version(folder, number, before.base, paths))


def _switch(spark: SparkSession, folder: str, version: Version) -> None:
    fs, path = _file_system(spark, folder)
    draft, final = path(f"{folder}/{VERSIONS}/draft-{uuid.uuid4().hex}"), path(f"{folder}/{VERSIONS}/{version.number}.json")
    out = fs.create(draft, False)
    out.write(json.dumps({"base": version.base, "tables": version.tables}).encode())
    out.close()
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    # this rename fails if the version exists already
    hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(draft), fs.makeQualified(final), sc._gateway.new_array(hadoop.Options.Rename, 0))

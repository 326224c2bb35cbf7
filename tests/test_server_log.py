"""Reading CSV day files in small blocks, wherever quotes and line breaks lie."""

import csv
import random

import pytest

from auditlens import schemas
from auditlens.sources.server_log import log_records, read_day_files, write_day_files

COLUMNS = schemas.SERVER_LOG.fieldNames()


@pytest.fixture
def small_blocks(spark):
    """Files are split every few dozen bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_records_across_blocks_stay_whole(spark, tmp_path, small_blocks):
    rng = random.Random(4)
    expected = []
    for name in ("a.csv", "b.csv"):
        rows = [[rng.choice(["x", 'say ""', "\n", '"', "é", "\r", "a\n\nb", "", "word " * 9, '","', "\n" * 150]) * rng.randrange(3) for _ in range(3)]
                for _ in range(60)]
        text = "\n".join(",".join('"' + v.replace('"', '""') + '"' for v in row) for row in rows)
        (tmp_path / name).write_bytes(text.encode() + (b"\n" if name == "a.csv" else b""))
        expected += rows
    records = log_records(spark, [str(tmp_path)])
    assert records.select("path").distinct().count() == 2
    found = [next(csv.reader([r.record], strict=True)) if "\n" not in r.record and "\r" not in r.record
             else [v[1:-1].replace('""', '"') for v in split_quoted(r.record)] for r in records.collect()]
    assert sorted(found) == sorted(expected)


def split_quoted(record):
    """Fields of a record whose every field is quoted."""
    fields, inside, start = [], False, 0
    for i, c in enumerate(record):
        if c == '"':
            inside = not inside
        elif c == "," and not inside:
            fields.append(record[start:i])
            start = i + 1
    return [*fields, record[start:]]


def test_texts_come_back_unchanged(spark, tmp_path, small_blocks):
    # made-up log lines for the test
    texts = ["plain", "", None, ' "quoted" ', "two\nlines\n", "\r\n", "comma, and \"\n\", too", "#é\t\\ ", "\n" * 300, "\\\""]
    rows = []
    for number, text in enumerate(texts):
        line = dict.fromkeys(COLUMNS) | {"log_time": "2024-01-09 10:00:00.125 EST", "session_id": "s.1", "session_line_num": number, "process_id": 7,
                                         "message": text, "query": text, "application_name": text, "log_file": f"postgresql-01.0{number % 2}.csv"}
        rows.append(tuple(line[c] for c in COLUMNS))
    written = spark.createDataFrame(rows, schemas.SERVER_LOG)
    write_day_files(written, str(tmp_path / "days"))
    lines = read_day_files(spark, [str(tmp_path / "days")])
    assert lines.where("_malformed").count() == 0
    assert sorted(map(tuple, lines.select(*COLUMNS).collect()), key=str) == sorted(rows, key=str)


def test_an_unbalanced_quote_makes_a_malformed_line(spark, tmp_path):
    (tmp_path / "postgresql-01.09.csv").write_text('"2024-01-09 10:00:00 EST","ada\nnever closed\n')
    assert [r._malformed for r in read_day_files(spark, [str(tmp_path)]).collect()] == [True]

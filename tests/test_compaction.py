"""A compacted table holds the rows it had, also when the job fails or the stream goes on."""

import datetime as dt

import pytest

from feelstream.sources import files
from feelstream.streaming.sinks import read_batches, write_batch

DDL = "text string, timestamp timestamp"
DAYS = [dt.datetime(2024, 3, 1, 23, 59, 59), dt.datetime(2024, 3, 2), None]


def _write(spark, table, batch_id, rows):
    write_batch(spark.createDataFrame(rows, DDL).repartition(3), table, batch_id)


def _rows(spark, table):
    return sorted(map(repr, read_batches(spark, table, DDL).collect()))


@pytest.fixture
def table(spark, tmp_path):
    table = str(tmp_path / "table")
    for n in range(4):
        _write(spark, table, n, [(f"{n}" if i else "same", DAYS[i % 3]) for i in range(7)] + [(None, None)])
    return table


def test_folders_of_others_are_never_removed(spark, tmp_path):
    folder = tmp_path / "theirs"
    folder.mkdir()
    assert not files.remove_if_made_here(spark, str(folder)) and folder.exists()

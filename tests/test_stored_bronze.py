"""The stored bronze table: every message file is decoded once."""

import os
import shutil
from collections import Counter

import pytest

from thermostream.session import work_root
from thermostream.sources.tables import STORED_FORMAT, Telemetry


def _stored(spark):
    root = f"{work_root(spark).removeprefix('file:')}/stored/bronze-{STORED_FORMAT}"
    return {name: sorted(os.listdir(f"{root}/{name}")) for name in os.listdir(root) if name != "lists"}


def _rows(df):
    return Counter(tuple(row) for row in df.selectExpr("partition_id", "sequence_number", "cast(temperature as string)").collect())


@pytest.fixture
def folder(spark, data_root, tmp_path):
    """A data folder whose messages lie in four files."""
    messages = spark.read.parquet(f"{data_root}/sf0.001/messages.parquet")
    messages.repartition(4).write.parquet(f"{tmp_path}/all")
    os.makedirs(f"{tmp_path}/data/messages.parquet")
    return tmp_path


def test_new_files_are_decoded_alone(spark, folder):
    files = sorted(folder.glob("all/*.parquet"))
    data = folder / "data"

    def check(new_files):
        before = _stored(spark)
        now = Telemetry(spark, str(data))
        assert _rows(now.bronze_envelope) == _rows(now.decode_bronze())
        added = [names for name, names in _stored(spark).items() if name not in before]
        assert [sum(name.startswith("file_key=") for name in names) for names in added] == [new_files] * bool(new_files)

    for file in files[:2]:
        shutil.copy(file, data / "messages.parquet" / file.name)
    Telemetry(spark, str(data)).bronze_envelope.count()
    check(0)
    shutil.copy(files[2], data / "messages.parquet" / files[2].name)
    check(1)
    shutil.copy(files[3], data / "messages.parquet" / files[0].name)  # a changed file
    check(1)
    os.remove(data / "messages.parquet" / files[1].name)
    check(0)

"""Test shuffle partition tuning based on input size."""

import pytest

from tillroll.session import (
    MAX_SHUFFLE_PARTITIONS,
    SHUFFLE_PARTITIONS_SETTING,
    get_shuffle_partitions,
    tune_shuffle_partitions,
)
from tillroll.sources.files import total_bytes


@pytest.mark.parametrize(
    ("size", "tasks"), [(1 << 40, 16_384), (100 << 40, MAX_SHUFFLE_PARTITIONS)]
)
def test_shuffle_partitions_scale_with_input_size(spark, size, tasks):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_SETTING)
    tune_shuffle_partitions(session, size)
    assert get_shuffle_partitions(session) == tasks


def test_explicit_shuffle_partitions_are_preserved(spark):
    configured_partitions = get_shuffle_partitions(spark)
    tune_shuffle_partitions(spark, 1 << 40)
    assert get_shuffle_partitions(spark) == configured_partitions


def test_total_bytes_handles_nested_directories_and_globs(spark, tmp_path):
    (tmp_path / "later").mkdir()
    for name, size in ("a.csv", 3), ("b.txt", 40), ("later/c.csv", 500):
        (tmp_path / name).write_bytes(b"x" * size)
    sizes = [
        total_bytes(spark, f"{tmp_path}/{pattern}")
        for pattern in ("", "*.csv", "absent")
    ]
    assert sizes == [543, 3, 0]

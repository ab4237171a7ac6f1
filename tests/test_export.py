from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col
from barlake.sources import lake
from barlake.sources.inputs import read_table
from barlake.sources.lake import Snapshots, write_snapshot
from tests.rows import values


def test_failed_publish_preserves_previous_snapshot_and_is_cleaned_up(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    with mock.patch.object(Snapshots, "_commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        snapshots.publish(spark.range(2))
    assert not snapshots.exists()
    snapshots.publish(spark.range(3))
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        snapshots.publish(failing_df.coalesce(1), lake.Contents.of(spark.range(100)))
    with mock.patch.object(Snapshots, "_commit", side_effect=OSError), pytest.raises(
        OSError
    ):
        snapshots.publish(spark.range(100))
    assert spark.read.parquet(snapshots.files()).count() == 3

    for row_count in (4, 5):
        snapshots.publish(spark.range(row_count), keep=1)
    assert [
        pq.read_table(folder).num_rows
        for folder in sorted(tmp_path.glob("_snapshots/*"))
    ] == [4, 5]


def test_snapshots_from_other_applications_are_listed_as_expired_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    snapshots = Snapshots(spark, str(tmp_path))
    snapshots.publish(spark.range(1))
    previous_path = snapshots.files()
    monkeypatch.setattr(lake, "_own_folders", {})
    snapshots.publish(spark.range(2), keep=0)
    assert (
        snapshots.expired_folders(keep=0) == [previous_path]
        and Path(previous_path).exists()
    )
    assert snapshots.expired_folders(keep=1) == []


def test_snapshot_is_rewritten_only_when_data_changes(spark, tmp_path):
    def publish(*rows) -> bool:
        return write_snapshot(
            spark.sql(f"SELECT int(a), int(b) FROM VALUES {', '.join(rows)} t(a, b)"),
            str(tmp_path),
        )

    assert publish("(1, NULL)", "(2, 2)")
    assert not publish("(2, 2)", "(1, NULL)")
    assert publish("(2, 2)", "(NULL, 1)")
    assert publish("(2, 2)", "(2, 2)", "(2, 2)", "(NULL, 1)")

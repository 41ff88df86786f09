from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollbook.sources.outputs import MAX_FOLDERS, Outputs, Release
from tests.support import collect_rows


def ids(release: Release, table_name: str) -> list[int]:
    return sorted(row[0] for row in collect_rows(release.read(table_name)))


@pytest.fixture
def outputs(spark, output_dir) -> Outputs:
    """Publish an initial release with table ``a`` and return a writer for the next release."""
    initial_outputs = Outputs(spark, output_dir)
    initial_outputs.write("a", spark.range(2))
    initial_outputs.publish(counter=1)
    return Outputs(spark, output_dir)


def test_publish_is_atomic_and_existing_readers_keep_their_snapshot(spark, outputs):
    outputs.write_all({"a": outputs.read("a").filter("id > 0"), "b": spark.range(1)})
    before = Release(spark, str(outputs.folder))
    outputs.publish(counter=2)
    after = Release(spark, str(outputs.folder))
    assert (before.table_names, ids(before, "a"), before.notes) == (
        ["a"],
        [0, 1],
        {"counter": 1},
    )
    assert (after.table_names, ids(after, "a"), after.notes) == (
        ["a", "b"],
        [1],
        {"counter": 2},
    )
    assert after.unused_paths() == [str(Path(before.paths("a")[0]).parent)]


def test_failed_write_leaves_release_intact(spark, outputs):
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        outputs.write_all({"b": spark.range(1), "a": failing_df})
    release = Release(spark, str(outputs.folder))
    assert (release.table_names, ids(release, "a")) == (["a"], [0, 1])


def test_concurrent_writer_cannot_overwrite_release(spark, outputs):
    Outputs(spark, str(outputs.folder)).publish(counter=5)
    with pytest.raises(FileExistsError):
        outputs.publish(counter=6)
    assert Release(spark, str(outputs.folder)).notes == {"counter": 5}


def test_append_overwrites_only_specified_partitions(spark, outputs):
    def create_range_df(start: int, end: int):
        return spark.range(start, end).withColumn("part", F.col("id") % 3)

    outputs.write("p", create_range_df(0, 6), partition_by="part")
    unchanged_path = outputs.paths("p")[0]
    outputs.append("p", create_range_df(6, 8), partition_by="part", replacing=[1, 2])
    assert sorted(collect_rows(outputs.read("p"))) == [(0, 0), (3, 0), (6, 0), (7, 1)]
    assert unchanged_path in outputs.paths("p")


def test_write_split_applies_each_table_schema_even_when_empty(spark, outputs):
    df = spark.range(3).withColumn("note", F.lit("n"))
    columns = {"low": ["id"], "high": ["id", "note"], "none": ["note"]}
    written_df = outputs.write_split(
        df, F.when(df.id < 2, "low").otherwise("high"), columns
    )
    assert sorted(collect_rows(written_df)) == collect_rows(df)
    assert {name: outputs.read(name).columns for name in columns} == columns
    assert {
        name: spark.read.parquet(*outputs.paths(name)).columns for name in columns
    } == columns
    assert [ids(outputs, name) for name in columns] == [[0, 1], [2], []]


def test_tables_with_same_schema_share_one_write(spark, outputs):
    df = spark.range(3).withColumn(
        "table", F.when(F.col("id") < 2, "low").otherwise("high")
    )
    outputs.write_alike(df, ["low", "high", "a"])
    assert [ids(outputs, name) for name in ("low", "high", "a")] == [[0, 1], [2], []]
    [low_path], [high_path] = outputs.paths("low"), outputs.paths("high")
    assert Path(low_path).parent == Path(high_path).parent
    assert spark.read.parquet(low_path).columns == ["id"]


def test_tables_are_plain_parquet_folders(spark, outputs):
    assert sorted(collect_rows(spark.read.parquet(*outputs.paths("a")))) == [(0,), (1,)]


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_small_appends_are_compacted_to_limit_folder_count(
    spark, outputs, partition_by
):
    def append_range(start: int, end: int) -> None:
        df = spark.range(start, end, numPartitions=1).withColumn("part", F.lit(0))
        outputs.append("p", df, partition_by)

    append_range(0, 5000)
    large_folder = outputs.paths("p")[0]
    for row_id in range(5000, 5030):
        append_range(row_id, row_id + 1)
        assert len(outputs.paths("p")) <= MAX_FOLDERS
    assert ids(outputs, "p") == list(range(5030))
    assert large_folder in outputs.paths("p")


def test_latest_release_lookup_handles_rollover_and_skips_empty_folder(spark, outputs):
    outputs.number = 998
    outputs.publish(counter=2)
    outputs.publish(counter=3)
    Path(str(outputs.folder), "_releases", "0000002").mkdir()
    latest = Release(spark, str(outputs.folder))
    assert (latest.number, latest.notes) == (1000, {"counter": 3})

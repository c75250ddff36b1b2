"""Tables remain consistent when a write fails, is retried or is interrupted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pingtally.sinks.files import Folder
from pingtally.sinks.scratch import (
    checkpointed,
    create_scratch_folder,
    get_shared_folder,
)
from pingtally.sinks.tables import (
    DatedTable,
    LandingTable,
    SnapshotTable,
    write_new_table,
)
from pingtally.sinks.upserts import UpsertTable
from tests.support.failures import INJECTED_FAILURE_MESSAGE, stopping
from tests.support.results import rows
from tests.support.tables import get_data_file_mtimes, day

SCHEMA = "date date, name string, number int"
MONDAY = day("02-03")
TUESDAY = day("02-04")
WEDNESDAY = day("02-05")


@pytest.fixture
def frame(spark):
    return lambda *records: spark.createDataFrame(list(records), SCHEMA).coalesce(2)


def with_injected_failure(df):
    return df.withColumn(
        "number", F.raise_error(F.lit(INJECTED_FAILURE_MESSAGE)).cast("int")
    )


@pytest.mark.parametrize("kind", [SnapshotTable, DatedTable, LandingTable])
def test_unwritten_table_is_empty(spark, output, kind):
    df = kind(spark, output, SCHEMA).read()
    assert df.dtypes[:3] == [("date", "date"), ("name", "string"), ("number", "int")]
    assert rows(df) == []


def test_failed_replace_preserves_previous_snapshot(spark, output, frame):
    table = SnapshotTable(spark, output, SCHEMA)
    table.replace(frame((MONDAY, "old", 1)), batch=1)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace(with_injected_failure(frame((MONDAY, "broken", 2))), batch=2)
    with stopping(Folder, "write_text"):
        table.replace(frame((MONDAY, "uncommitted", 3)), batch=3)

    reopened = SnapshotTable(spark, output, SCHEMA)
    assert rows(reopened.read(), "name") == [("old",)]
    assert reopened.versions.notes() == {"batch": 1}
    reopened.replace(frame())
    assert rows(table.read()) == []


def test_existing_reader_keeps_its_snapshot_after_replace(spark, output, frame):
    table = SnapshotTable(spark, output, SCHEMA)
    table.replace(frame((MONDAY, "a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("number", F.col("number") + 1))
    assert rows(snapshot_df, "number") == [(1,)]
    assert rows(table.read(), "number") == [(2,)]


def test_cleanup_removes_only_versions_written_by_current_run(spark, output, frame):
    SnapshotTable(spark, output, SCHEMA).replace(frame())
    table = SnapshotTable(spark, output, SCHEMA)
    for _ in range(4):
        table.replace(frame())
    assert [Path(path).name for path in table.versions.superseded()] == [
        "v00000001",
        "v00000004",
    ]


def test_replace_dates_overwrites_or_clears_only_target_partitions(
    spark, output, frame
):
    table = DatedTable(spark, output, SCHEMA)
    dates = [MONDAY, TUESDAY, WEDNESDAY]
    table.replace_dates(frame(*((date, "old", 1) for date in dates)), dates)
    table.mark(dict.fromkeys(dates, "first"))
    monday_mtimes = get_data_file_mtimes(f"{output}/date={MONDAY}")

    table.replace_dates(
        frame((MONDAY, "stray", 2), (TUESDAY, "new", 2)), [TUESDAY, WEDNESDAY]
    )
    assert rows(table.read()) == [(MONDAY, "old", 1), (TUESDAY, "new", 2)]
    assert rows(table.read([TUESDAY, day("03-01")])) == [(TUESDAY, "new", 2)]
    assert get_data_file_mtimes(f"{output}/date={MONDAY}") == monday_mtimes
    assert table.loads() == {MONDAY: "first"}


def test_failed_load_leaves_partition_unchanged(spark, output, frame):
    table = DatedTable(spark, output, SCHEMA)
    table.replace_dates(frame((MONDAY, "old", 1)), [MONDAY])
    table.mark({MONDAY: "first"})
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        table.replace_dates(
            with_injected_failure(frame((MONDAY, "broken", 2))), [MONDAY]
        )
    assert rows(table.read()) == [(MONDAY, "old", 1)]
    assert table.loaded_by("first") == [MONDAY]


def test_write_batch_is_idempotent(spark, output, frame):
    table = LandingTable(spark, output, SCHEMA)
    table.write_batch(frame((MONDAY, "a", 1)), 1)
    for _ in range(2):
        dates = table.write_batch(frame((MONDAY, "b", 2), (TUESDAY, "c", 3)), 10)
        assert dates == [MONDAY, TUESDAY]
    assert rows(table.read(), "name", "batch") == [("a", "1"), ("b", "10"), ("c", "10")]


def test_upsert_keeps_latest_row_per_key_across_compactions_and_replays(
    spark, output, frame
):
    expected = {}
    for batch_id, names in [
        (0, "ab"),
        (1, "bc"),
        (2, "a"),
        (2, "a"),
        (3, ""),
        (4, "cd"),
        (4, "cd"),
    ]:
        table = UpsertTable(spark, output, SCHEMA, key="name", compact_every=3)
        table.upsert(frame(*((MONDAY, name, batch_id) for name in names)), batch_id)
        expected |= dict.fromkeys(names, batch_id)
        assert rows(table.read(), "name", "number") == sorted(expected.items())
    assert Path(table.versions.current()).name == "v00000002"


def test_uncommitted_upsert_is_not_visible(spark, output, frame):
    table = UpsertTable(spark, output, SCHEMA, key="name")
    table.upsert(frame((MONDAY, "a", 0)), 0)
    with stopping(Folder, "touch"):
        table.upsert(frame((MONDAY, "a", 1)), 1)
    assert rows(table.read()) == [(MONDAY, "a", 0)]


def test_write_new_table_fails_if_table_exists(output, frame):
    write_new_table(frame((MONDAY, "a", 1)), output, "date")
    with pytest.raises(Exception, match="already exists"):
        write_new_table(frame(), output)


def test_scratch_folders_and_checkpoints_use_shared_folder(spark):
    shared_path = Folder(spark, get_shared_folder(spark)).path
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert (
        first != second
        and first.startswith(shared_path)
        and second.startswith(shared_path)
    )
    assert rows(checkpointed(spark.range(2))) == [(0,), (1,)]
    assert any(Path(shared_path.removeprefix("file:")).rglob("rdd-*"))


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert (
        [get_shared_folder(configured_spark)] == checkpoint_dirs == ["hdfs:///shared"]
    )

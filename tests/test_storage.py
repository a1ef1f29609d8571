"""Test that tables are plain Parquet, survive a crash at any step and lose no data on rerun."""

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from skytally.sources.parquet_table import ParquetTable, save_table
from skytally.sources.workspace import (
    CHECKPOINT_DIR_CONF_KEY,
    new_scratch_path,
    ensure_checkpoint_dir,
)
from tests.comparing import assert_rows, read_raw_table
from tests.stopping import SimulatedCrash, stop_at_rename

INITIAL_ROWS = [
    (1, 2008, "a"),
    (2, 2009, "b"),
    (3, None, "c"),
    (None, 2009, "d"),
    (5, -1, ""),
]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "id int, Year int, text string"
    )


@pytest.fixture
def table(spark, rows, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), rows().schema, ["Year"])
    table.replace(rows(*INITIAL_ROWS))
    return table


def assert_table_rows(table, expected):
    assert_rows(table.read(), expected)
    assert_rows(read_raw_table(table.spark, table.path, table.schema.names), expected)
    assert duckdb.sql(f"FROM '{table.path}/**/*.parquet'").shape[0] == len(expected)


def list_partition_files(table, partition):
    return sorted(Path(table.path, partition).glob("*.parquet"))


def test_overwrite_retains_previous_version_and_unrelated_files(rows, table, tmp_path):
    (tmp_path / "note.txt").write_text("someone else's file")
    save_table(rows((9, 2010, "z")), table.path)

    assert_table_rows(table, [(9, 2010, "z")])
    (backup_path,) = tmp_path.glob("table.changes/done/*/replaced")
    assert_rows(
        read_raw_table(table.spark, str(backup_path), table.schema.names), INITIAL_ROWS
    )
    assert (tmp_path / "note.txt").exists()


def test_upsert_neither_reads_nor_writes_other_partitions(rows, table):
    (unaffected_file,) = list_partition_files(table, "Year=2008")
    original_bytes = unaffected_file.read_bytes()
    # Deliberately corrupt the file so that any attempt to read it fails.
    unaffected_file.write_bytes(bytes(len(original_bytes)))
    changes = [(3, None, "C"), (None, 2009, "D"), (6, 2011, "new")]
    table.upsert(rows(*changes), ["id", "Year"])

    unaffected_file.write_bytes(original_bytes)
    assert_table_rows(
        table, [INITIAL_ROWS[0], INITIAL_ROWS[1], INITIAL_ROWS[4], *changes]
    )


@pytest.mark.parametrize("rename", [1, 2, 3, 4, 6])
def test_interrupted_write_is_discarded_or_completed_on_reopen(rows, table, rename):
    with stop_at_rename(rename), pytest.raises(SimulatedCrash):
        table.replace_beside(rows(*INITIAL_ROWS[:2]), rows((7, 2009, "only")))
    reopened = ParquetTable(table.spark, table.path, table.schema, ["Year"])
    assert_table_rows(
        reopened,
        (
            INITIAL_ROWS
            if rename == 1
            else [INITIAL_ROWS[2], INITIAL_ROWS[4], (7, 2009, "only")]
        ),
    )


def test_failed_write_leaves_table_unchanged_and_can_be_retried(rows, table):
    new_df = rows((7, 2008, "x"), (8, 2012, "y"))
    failing_expr = when(col("id") == 8, raise_error(lit("stop"))).otherwise(col("text"))
    with pytest.raises(PySparkException, match="stop"):
        table.append(new_df.withColumn("text", failing_expr))
    assert_table_rows(table, INITIAL_ROWS)

    table.append(new_df)
    assert_table_rows(table, [*INITIAL_ROWS, (7, 2008, "x"), (8, 2012, "y")])


def test_append_rejects_mismatched_columns(rows, table):
    with pytest.raises(ValueError, match="columns"):
        table.append(rows((7, 2008, "x")).drop("text"))


def test_scratch_and_checkpoint_paths_use_configured_dir(spark):
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY)
    assert new_scratch_path(spark, "table").startswith(f"{configured_dir}/table-")
    assert spark.sparkContext.getCheckpointDir().startswith(f"file:{configured_dir}/")


def stub_session_without_checkpoint_conf(master, recorded_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


def test_only_local_session_falls_back_to_temp_checkpoint_dir():
    recorded_dirs = []
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF_KEY):
        ensure_checkpoint_dir(
            stub_session_without_checkpoint_conf("yarn", recorded_dirs)
        )
    checkpoint_dir = ensure_checkpoint_dir(
        stub_session_without_checkpoint_conf("local[2]", recorded_dirs)
    )
    assert recorded_dirs == [checkpoint_dir]


def test_column_names_may_contain_special_characters(spark, tmp_path):
    column_names = ["meta.url", "back`tick", "two words"]
    saved_df = save_table(
        spark.createDataFrame([(1, 2, 3)], column_names), str(tmp_path / "table")
    )
    assert saved_df.columns == column_names
    assert_rows(saved_df, [(1, 2, 3)])

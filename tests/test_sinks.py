"""Tests for exports, the table store and the shared staging directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from balancete.operators.staging import stage
from balancete.sinks.background import in_background
from balancete.sinks.folders import shared_root
from balancete.sinks.outputs import REPLACED_FOLDER, Outputs
from balancete.sinks.store import MAX_UPSERT_FOLDERS
from tests.support import assert_same_rows, make_df

KEY_VALUE_SCHEMA = "key string, value int"

edge_case_text = (
    st.none()
    | st.sampled_from(["", "NA", "null", "\r\n"])
    | st.text('a,"\\#\r\n\t é€', max_size=5)
)


@given(
    rows=st.lists(
        st.tuples(edge_case_text, edge_case_text, edge_case_text),
        min_size=60,
        max_size=120,
    )
)
def test_csv_export_round_trips_arbitrary_text(spark, rows):
    outputs = Outputs(spark)
    df = make_df(spark, rows, "a string, b string, c string")
    outputs.write_csv("texts", df, compression="gzip")
    assert_same_rows(outputs.read_csv("texts", df.schema), rows)


def test_export_overwrites_only_its_previous_version(spark, out):
    outputs = Outputs(spark, out)
    outputs.write_csv(
        "export", make_df(spark, [("old", 1)], KEY_VALUE_SCHEMA), partition_by=["key"]
    )
    Path(out, "notes.txt").write_text("mine")
    outputs.write_csv(
        "export", make_df(spark, [("new", 2)], KEY_VALUE_SCHEMA), partition_by=["key"]
    )
    assert_same_rows(
        outputs.read_csv("export", KEY_VALUE_SCHEMA).select("key", "value"),
        [("new", 2)],
    )
    assert Path(out, "notes.txt").read_text() == "mine"


@pytest.mark.parametrize(
    "write", [Outputs.write_csv, Outputs.write_json, Outputs.write_table]
)
def test_failed_write_preserves_previous_output(spark, out, write):
    outputs = Outputs(spark, out)
    write(outputs, "export", spark.range(3))
    contents_before = {
        path: path.read_bytes() for path in Path(out, "export").iterdir()
    }
    with pytest.raises(Exception, match="stopped"):
        write(
            outputs,
            "export",
            spark.range(1).selectExpr("string(raise_error('stopped')) AS id"),
        )
    assert {
        path: path.read_bytes() for path in Path(out, "export").iterdir()
    } == contents_before


def test_overwrite_can_read_previous_version_and_keeps_backup(spark, out):
    outputs = Outputs(spark, out)
    original_df = outputs.write_table(
        "table", make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    )
    Path(out, "table", "_notes.txt").write_text("mine")
    assert_same_rows(
        outputs.write_table(
            "table", original_df.withColumn("value", original_df.value + 1)
        ),
        [("a", 2)],
    )
    (backup_dir,) = Path(out, REPLACED_FOLDER).iterdir()
    assert_same_rows(spark.read.parquet(str(backup_dir)), [("a", 1)])
    assert (backup_dir / "_notes.txt").read_text() == "mine"


def test_reading_missing_or_incomplete_export_raises(spark, tmp_path):
    (tmp_path / "unfinished").mkdir()
    (tmp_path / "unfinished" / "part-0.csv").write_text("key,value\na,1\n")
    for name in ("missing", "unfinished"):
        with pytest.raises(FileNotFoundError):
            Outputs(spark, str(tmp_path)).read_csv(name, KEY_VALUE_SCHEMA)


@pytest.mark.parametrize(
    "text", ["key,value\na,one\n", "value,key\n1,2\n", "key,value\na,1,x\n"]
)
def test_reading_malformed_export_raises(spark, tmp_path, text):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "part-0.csv").write_text(text)
    (tmp_path / "export" / "_SUCCESS").touch()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Outputs(spark, str(tmp_path)).read_csv("export", KEY_VALUE_SCHEMA).collect()


def test_changes_are_visible_only_after_commit(spark, out):
    outputs = Outputs(spark, out)
    store = outputs.open_store()
    store.append("table", make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    assert "table" not in outputs.open_store()
    store.commit()

    outputs.open_store().replace(
        "table", make_df(spark, [("abandoned", 2)], KEY_VALUE_SCHEMA)
    )
    store = outputs.open_store()
    store.append("table", make_df(spark, [("c", 3)], KEY_VALUE_SCHEMA))
    store.commit()
    assert_same_rows(outputs.open_store().read("table"), [("a", 1), ("c", 3)])
    assert_same_rows(spark.read.parquet(*store.unused_folders()), [("abandoned", 2)])


def test_stale_concurrent_writer_cannot_commit(spark, out):
    first_writer = Outputs(spark, out).open_store()
    second_writer = Outputs(spark, out).open_store()
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_latest_upsert_wins_before_and_after_compaction(spark, out):
    outputs, expected_values = Outputs(spark, out), {}
    for version in range(MAX_UPSERT_FOLDERS + 3):
        changes = {None: version, str(version % 4): version}
        store = outputs.open_store()
        store.upsert(
            "table", make_df(spark, changes.items(), KEY_VALUE_SCHEMA), ["key"]
        )
        store.commit()
        expected_values |= changes
        assert_same_rows(store.read("table"), expected_values.items())
    assert len({Path(path).parent for path in store.read("table").inputFiles()}) == 4


def test_replace_partitions_does_not_rewrite_other_partitions(spark, out):
    days = [date(2024, month, 1) for month in (1, 4, 7)]
    store = Outputs(spark, out).open_store()
    schema = "value int, day date"
    original_df = store.replace(
        "table", make_df(spark, enumerate([*days, None]), schema), partition_by="day"
    )
    store.replace_partitions(
        "table", make_df(spark, [(9, days[1])], schema), "day", days[1:]
    )
    assert_same_rows(store.read("table"), [(0, days[0]), (9, days[1]), (3, None)])
    assert (
        len(set(original_df.inputFiles()) & set(store.read("table").inputFiles())) == 2
    )


def test_stage_writes_to_shared_dir(spark):
    shared_dir = shared_root(spark).uri.removeprefix("file:")
    assert all(shared_dir in path for path in stage(spark.range(5)).inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_background_action_propagates_exception(spark):
    with pytest.raises(ZeroDivisionError), in_background(spark) as submit:
        submit(divmod, 1, 0)

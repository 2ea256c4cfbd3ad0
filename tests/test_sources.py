from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from marquee.queries.recommendations import serve_recommendations
from marquee.queries.training import holdout_recommendations
from marquee.queries.warehouse_sql import LOAD_RAW_RATINGS, LOAD_RAW_USERS
from marquee.queries.writes import signup_outcomes
from marquee.sources.files import Folder
from marquee.sources.scratch import materialize, new_scratch_path, scratch_space
from marquee.sources.store import TableStore


def test_snapshot_is_isolated_from_later_writes(spark, store):
    first = store.publish(
        {"a": spark.range(1), "b": spark.range(2), "c": spark.range(3)}
    )
    store.publish({"a": store.read("a").union(spark.range(4))}, drop=["c"])
    store.publish({"b": spark.range(5)}, append=True)

    latest = TableStore(spark, store.path).snapshot()
    assert {name: latest.read(name).count() for name in latest.names} == {
        "a": 5,
        "b": 7,
    }
    assert {name: first.read(name).count() for name in first.names} == {
        "a": 1,
        "b": 2,
        "c": 3,
    }
    assert store.superseded_folders() == [
        f"{store.path}/{first.folders[t][0]}" for t in "ac"
    ]
    with pytest.raises(LookupError, match="no table 'c'"):
        latest.read("c")


def test_new_reader_finds_latest_version(spark, store):
    for version in range(1, 20):
        store.publish({})
        assert TableStore(spark, store.path).snapshot().version == version


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_scratch_space_removes_only_its_own_tables(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_file_path(materialize(spark.range(3)))
    with scratch_space(spark):
        inner_path = get_file_path(materialize(spark.range(3)))
        assert inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_path.exists() and not inner_path.exists()


@pytest.mark.parametrize(
    "query", [signup_outcomes, serve_recommendations, holdout_recommendations]
)
def test_query_cleans_up_intermediate_files(odd, query):
    checkpoint_dir = Path(odd.spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    result_files = {
        Path(urlparse(file).path) for file in query(odd.spark, odd.folder).inputFiles()
    }
    assert set(checkpoint_dir.rglob("*.parquet")) - existing_files == result_files
    assert len({file.parent for file in result_files}) == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "scratch")

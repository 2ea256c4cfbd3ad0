import shlex

import pytest

from marquee.cli import build_parser, main, open_data_source
from marquee.queries.writes_sql import RECORD_WATCHES
from marquee.sources.model_store import ModelStore
from marquee.sources.store import TableStore
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def run(odd, tmp_path, capsys):
    def run_command(command: str) -> str:
        main(shlex.split(command.format(data=odd.folder, out=tmp_path)))
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end(spark, run, tmp_path):
    expected_outputs = {
        "load --source {data} --warehouse {out}/w": "watched_movies",
        "transform --warehouse {out}/w": "mart_movies",
        "train --warehouse {out}/w --components 2 --as-of 2026-01-08": "training_20260108",
        "warm-start --warehouse {out}/w --sweeps 1 --as-of 2026-01-09": "reconstruction_error",
        "recommend --source {data} --models {out}/w/model --target {out}/r": "ml_model_nmf",
        "dashboard --warehouse {out}/w --target {out}/d --genre Drama": "heatmap",
        "census --source {data} --warehouse {out}/w": "analytics",
        "sql --warehouse {out}/w 'SELECT count(*) FROM mart_users'": "25|",
    }
    for command, expected in expected_outputs.items():
        assert expected in run(command)
    assert len(ModelStore(spark, f"{tmp_path}/w/model").serving_run_ids(5)) == 2


def test_sequential_write_jobs_commit_to_same_store(spark, run, tmp_path):
    run("copy --source {data} --target {out}/db")
    input_args = " --source {out}/db --feeds {data}"
    for job in ("apply watch", "delete"):
        run(job + input_args + " --target {out}/db")
    assert TableStore(spark, f"{tmp_path}/db").snapshot().version == 3
    assert "verdict" in run("stream reject-monitor" + input_args + " --target {out}/s")


def test_batch_jobs_can_read_streaming_output_table(odd, run, tmp_path):
    run(
        "stream watches --source {data} --feeds {data} --target {out}/live --as-of 2026-01-08"
    )
    run("copy --source {data} --live {out}/live --target {out}/db")
    target_store = TableStore(odd.spark, f"{tmp_path}/db")
    assert_same_rows(
        target_store.read("watched_movies"), run_sql(odd.folder, RECORD_WATCHES)
    )
    assert_same_rows(target_store.read("ratings"), odd.read("ratings"))


def test_jdbc_settings_load_from_file_without_exposing_password(spark, tmp_path):
    # These are dummy credentials for the test.
    (tmp_path / "db.toml").write_text(
        'user = "reader"\npassword = "made-up"\nfetchsize = 50'
    )
    command = f"load --source jdbc:any --warehouse w --jdbc-settings {tmp_path}/db.toml"
    jdbc_source = open_data_source(
        spark, build_parser().parse_args(f"{command} --connections 3".split())
    )
    assert jdbc_source.properties == {
        "user": "reader",
        "password": "made-up",
        "fetchsize": "50",
    }
    assert jdbc_source.connections == 3 and "made-up" not in repr(jdbc_source)

import pyarrow.parquet as pq
import pytest

from fundamill import cli
from tests.builders import SOURCES, security


@pytest.fixture
def command(spark, inputs, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    inputs.put(
        index_base=SOURCES,
        stock_base=[security(1), security(2, index_id=2)],
        page_archive=[],
    )
    dir_args = [
        "--data-dir",
        str(inputs.data_dir),
        "--output-dir",
        str(inputs.output_dir),
    ]
    return lambda job, *options: cli.main([job, *dir_args, *options])


def test_cli_options_are_passed_to_job(command, inputs, tmp_path, capsys):
    command(
        "refresh_calendar",
        "--as-of",
        "2030-01-02T12:00",
        "--save",
        str(tmp_path / "saved"),
    )
    assert "2030-01-02" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "saved").num_rows == 2
    command("refresh_queue", "--source", "south")
    assert inputs.written("refresh_queue", "stock_id") == [(2,)]


def test_usage_error_is_reported_without_stack_trace(command, capsys):
    with pytest.raises(SystemExit):
        command("refresh_queue", "--source", "nowhere")
    assert "No listing source is named 'NOWHERE'" in capsys.readouterr().err

from datetime import timedelta

import pytest

from tests.builders import timestamp_at, order
from tests.support import to_tuples
from tillwake import cli
from tillwake.shop.schema import ORDERS


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_passes_options_to_job(spark, folder, out_dir):
    orders = [
        order(n, created_at=timestamp_at(time_str))
        for n, time_str in enumerate(["09:00", "10:00"])
    ]
    folder.store(ORDERS, [("c", row, 1, timestamp_at("10:00")) for row in orders])
    options = ["--now", "2024-02-01T17:10+07:00", "--span", "30m", "--save", out_dir]
    cli.main(["revenue_timeseries", str(folder), *options])
    assert to_tuples(spark.read.parquet(out_dir)) == [(timestamp_at("10:00"), 10, 1)]


def test_prints_result(folder, capsys):
    cli.main(["active_orders", str(folder)])
    assert "latest_orders" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command", ["order_funnel", "ingest_orders", "tables", "compact"]
)
def test_missing_directory_exits_with_path_in_message(tmp_path, command):
    with pytest.raises(SystemExit, match="nowhere"):
        cli.main([command, str(tmp_path / "nowhere")])


def test_parses_durations():
    assert cli.duration("90s") == timedelta(seconds=90)
    with pytest.raises(ValueError, match="1hour"):
        cli.duration("1hour")

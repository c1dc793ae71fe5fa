"""Tests for the command-line interface."""

import datetime as dt

import pytest

from tests.support import report
from tradeassay import cli
from tradeassay.plans import ledger, scoring, shipments, trade


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_lists_plans_with_descriptions(capsys):
    assert cli.main([]) == 0
    assert "Score every deal" in capsys.readouterr().out


def test_describe_prints_plan_and_settings(capsys, tmp_path):
    (tmp_path / "desk.args").write_text("--set=weights.pricing=0.3\n")
    assert cli.main(["score_ledger", "--describe", f"@{tmp_path}/desk.args"]) == 0
    stdout = capsys.readouterr().out
    assert "six detectors" in stdout
    assert "weights.pricing = 0.3" in stdout
    assert "detectors.benford.min_amounts = 20" in stdout


def test_overrides_are_cast_to_type_of_default():
    overrides = [
        "threshold=40",
        "weights.pricing=0.3",
        "detectors.screening.risk.Peru=0.2",
    ]
    settings = cli.parse_settings(scoring.score_ledger, overrides)
    assert (settings["threshold"], settings["weights"].pricing) == (40.0, 0.3)
    assert settings["detectors"].screening.risk["Peru"] == 0.2
    lookup_settings = cli.parse_settings(
        ledger.ledger_indexed_lookups, ["first_date=2022-01-31"]
    )
    assert lookup_settings["first_date"] == dt.date(2022, 1, 31)
    delay_settings = cli.parse_settings(
        shipments.route_expected_delay, ["settings.route_days.PER,JPN=33"]
    )
    assert delay_settings["settings"].route_days["PER", "JPN"] == 33
    request_override = 'requests=[{"reporter": "PER", "direction": "X"}]'
    extract_settings = cli.parse_settings(trade.trade_flow_extract, [request_override])
    assert extract_settings["requests"] == (trade.FlowRequest("PER", "X"),)


@pytest.mark.parametrize(
    "change",
    [
        "colour=red",
        "threshold",
        "threshold=high",
        "weights.luck=1",
        "weights.pricing=-1",
    ],
)
def test_invalid_setting_exits_with_usage_error(change):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["score_ledger", "--data", "anywhere", "--set", change])


def test_jobs_and_reports_write_to_output_dir(spark, small_data, tmp_path):
    dir_args = ["--data", small_data, "--output", str(tmp_path)]
    assert cli.main(["smurfing_screen", *dir_args, "--set", "threshold=1e12"]) == 0
    assert report(tmp_path, "smurfing_screen")["flagged_transfers"] == 0
    assert cli.main(["top_country_share", *dir_args, "--set", "count=2"]) == 0
    assert spark.read.parquet(str(tmp_path / "top_country_share")).count() == 2


def test_missing_input_exits_with_error_message(tmp_path, capsys):
    assert cli.main(["ledger_profile", "--data", str(tmp_path)]) == 1
    assert "Input not found" in capsys.readouterr().err

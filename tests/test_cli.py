from datetime import date

import pytest

from shoplens import cli
from shoplens.plans import ads_sql
from shoplens.session import session_settings
from shoplens.streaming.tables import CONSOLE_CONF_KEY
from tests.support import assert_matches_sql


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert "usage: shoplens" in capsys.readouterr().out


def test_option_types_follow_function_signature():
    args = cli.build_parser().parse_args(
        "hot-items-backfill in out --first-day 2025-03-10 --n 3".split()
    )
    assert (args.source.path, args.first_day, args.last_day) == (
        "in",
        date(2025, 3, 10),
        None,
    )
    assert args.n == 3


def test_job_reads_text_source_and_prints_to_console(spark, tmp_path, capsys):
    (tmp_path / "orders.csv").write_text("41,create,,0\n41,pay,tx,70\n")
    with session_settings(spark, {CONSOLE_CONF_KEY: "false"}):
        cli.main(
            [
                "--console",
                "order-pay-timeouts",
                f"text:{tmp_path}/orders.csv",
                f"{tmp_path}/out",
                "--timeout=60",
            ]
        )
    assert (
        "|41      |0         |0       |60        |timeout|NULL |"
        in capsys.readouterr().out
    )


def test_query_writes_parquet_output(spark, tmp_path, odd_dir):
    cli.main(["query", "click_blacklist", odd_dir, "--output", f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), odd_dir, ads_sql.CLICK_BLACKLIST
    )

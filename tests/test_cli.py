"""The command line builds, checks and runs jobs."""

import tempfile

from daymart.__main__ import main


def test_build_check_and_run(spark, sf_tiny, capsys):
    root = tempfile.mkdtemp(prefix="daymart-cli-")
    assert main(["build", "--input", sf_tiny, "--warehouse", f"{root}/wh"]) == 0
    built = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert len(built) == 10 and int(built["fct_daily_summary"]) > 0
    assert main(["check", "--warehouse", f"{root}/wh"]) == 0
    checks = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(checks.values()) == {"0"}
    assert main(["run", "--input", sf_tiny, "--job", "transport_type_coverage", "--output", f"{root}/report"]) == 0
    assert spark.read.parquet(f"{root}/report").count() > 0

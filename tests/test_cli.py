from riskstream import cli


def test_cli_lists_and_runs(spark, sf0001, scratch, capsys):
    assert cli.main(["--list"]) == 0
    assert "open_fraud_cases" in capsys.readouterr().out
    assert cli.main(["open_fraud_cases", sf0001, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == cli.jobs()["open_fraud_cases"](spark, sf0001).count()

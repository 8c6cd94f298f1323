from creditlake import cli


def test_cli_lands_one_month(spark, sf0001, capsys):
    cli.main(["bronze-loans", "--landing", sf0001, "--snapshotdate", "2024-06-01"])
    out = capsys.readouterr().out
    assert "loan_id" in out and "2024-06-01" in out
    assert cli.session("2") is spark

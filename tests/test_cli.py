from regflow.__main__ import main
from regflow.workspace import new_workspace


def test_run_writes_the_result(spark, sf0001, capsys):
    out = new_workspace(spark, "test_cli") + "/result"
    assert main(["run", "monthly_status_counts", "--data", sf0001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and "actifs" in written.columns
    assert main(["list"]) == 0
    assert "monthly_status_counts" in capsys.readouterr().out

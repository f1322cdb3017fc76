"""The command line lists the reports and writes a whole result."""

import pyarrow.parquet as pq

from laborstat.__main__ import jobs, main


def test_lists_reports(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "mean_income_matrix_trimmed" in listed and listed == sorted(jobs())


def test_writes_a_result(spark, sf0001, tmp_path):
    out = tmp_path / "occupation_counts"
    assert main(["occupation_counts", sf0001, "--out", str(out)]) == 0
    table = pq.read_table(str(out))
    assert table.column_names == ["ocupacion", "n"]
    assert sum(table.column("n").to_pylist()) == spark.read.parquet(f"{sf0001}/survey_responses.parquet").count()

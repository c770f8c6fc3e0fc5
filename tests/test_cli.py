"""The command-line runner."""

from tradeflow.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert {"clearing_summary", "clearing_book_detail", "position_booking",
            "line_tokens", "message_chunks"} <= listed
    assert len(jobs()) >= 60


def test_runs_a_job_into_a_folder(spark, tiny_dir, scratch):
    assert main(["volume_by_security", tiny_dir, f"{scratch}/out"]) == 0
    out = spark.read.parquet(f"{scratch}/out")
    assert out.columns == ["securityId", "total_transaction_amount"] and out.count() > 0

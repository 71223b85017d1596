"""The command-line runner writes a job's result and the rejected views."""

from __future__ import annotations

import os
import tempfile

from pagepulse.__main__ import main


def test_runs_a_job_and_writes_rejects(spark, small_dir):
    out = tempfile.mkdtemp(prefix="pagepulse-cli-")
    assert main(["top_pages", "--input", small_dir, "--output", f"{out}/top",
                 "--rejects", f"{out}/rejects", "--partition-by", "gender"]) == 0
    assert os.path.exists(f"{out}/top/_SUCCESS") and os.path.exists(f"{out}/rejects/_SUCCESS")
    written = spark.read.parquet(f"{out}/top")
    assert set(written.columns) == {"window_start", "window_end", "gender", "pageid",
                                    "totalviewtime", "usercount", "rank"}
    assert written.count() > 0
    assert spark.read.parquet(f"{out}/rejects").where("reason = ''").count() == 0

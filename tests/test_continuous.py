"""A job that keeps running picks up what arrives."""

from __future__ import annotations

import tempfile
import threading
import time

from pagepulse.streaming.jobs import INTERVAL_KEY, user_profiles_stream
from tests.tables import at, write_table


def test_a_running_job_applies_changes_that_arrive(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-continuous-")
    write_table(folder, "user_changes", [(0, at(0), "u1", "FEMALE", "r", False)])
    result = []
    spark.conf.set(INTERVAL_KEY, "1 second")
    try:
        job = threading.Thread(target=lambda: result.extend(user_profiles_stream(spark, folder).collect()))
        job.start()

        def wait_for_rows(total: int) -> None:
            seen, until = 0, time.monotonic() + 90
            while seen < total:
                assert job.is_alive() and time.monotonic() < until
                seen = sum(p["numInputRows"] for query in spark.streams.active for p in query.recentProgress)
                time.sleep(0.2)

        wait_for_rows(1)
        write_table(folder, "user_changes", [(1, at(1), "u1", "MALE", "r", False), (2, at(1), "u2", None, "r", False)],
                    "user_changes-2")
        wait_for_rows(3)
        for query in spark.streams.active:
            query.stop()
        job.join(60)
    finally:
        spark.conf.unset(INTERVAL_KEY)
    assert {(r.userid, r.gender) for r in result} == {("u1", "MALE"), ("u2", None)}

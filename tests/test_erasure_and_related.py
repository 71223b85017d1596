"""Erasing deleted users' views, and pages with like viewers, on small tables made up for the test."""

from __future__ import annotations

import glob
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa

from pagepulse.plans import erasure
from tests.tables import at, write_table

DAY = 86_400


def test_erasing_empties_a_day_and_a_second_run_erases_nothing(spark):
    folder = tempfile.mkdtemp(prefix="pagepulse-erase-")
    views = [(0, at(0), "gone", "p", 1), (1, at(DAY), "gone", "p", 1), (2, at(DAY), "stays", "p", 1),
             (3, at(3 * DAY), "gone", "p", 1), (4, at(2 * DAY), "gone", "p", 1)]
    write_table(folder, "pageviews", views)
    write_table(folder, "user_changes", [(1, at(2 * DAY), "gone", None, None, True), (2, at(5), "gone", None, None, True),
                                         (3, at(2 * DAY + 1), "gone", "MALE", "r", False), (4, at(9 * DAY), None, None, None, True)])
    left = erasure.erase_deleted_users(spark, folder)
    assert sorted(r.offset for r in left.collect()) == [2, 3]
    table = left.inputFiles()[0].removeprefix("file://").split("/views/")[0]
    files = glob.glob(f"{table}/**/*.parquet", recursive=True)
    assert sorted(o for f in files for o in pd.read_parquet(f, columns=["offset"])["offset"]) == [2, 3]
    write_table(folder, "pageviews", [tuple(r) for r in left.collect()])
    assert sorted(r.offset for r in erasure.erase_deleted_users(spark, folder).collect()) == [2, 3]

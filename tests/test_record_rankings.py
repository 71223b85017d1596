"""Rankings straight from raw records, against a plain replay of the decoded records."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

from pagepulse.plans.records import decode_pageview_records, decode_user_records, undecodable_records
from pagepulse.streaming.record_rankings import quarantined_records, top_pages_from_records


def replayed(spark, folder: str) -> set[tuple]:
    """The expected ranks, view by view; times in seconds since the epoch."""
    profiles = defaultdict(list)
    for r in decode_user_records(spark, folder).collect():
        if r.key is not None:
            profiles[r.key].append(((r.timestamp, r.partition, r.offset), r.gender))
    stats = defaultdict(lambda: [0, set()])
    for r in decode_pageview_records(spark, folder).collect():
        if None in (r.userid, r.pageid, r.viewtime):
            continue
        known = [p for p in profiles[r.userid] if p[0][0] <= r.timestamp]
        gender = max(known, key=lambda p: p[0])[1] if known else None
        last = int(r.timestamp.timestamp()) // 10 * 10
        for start in range(last - 50, last + 1, 10):
            group = stats[start, gender, r.pageid]
            group[0] += r.viewtime
            group[1].add(r.userid)
    by_group = defaultdict(list)
    for (start, gender, page), (total, users) in stats.items():
        by_group[start, gender].append((-total, page, len(users)))
    return {(*group, page, -total, users, rank) for group, pages in by_group.items()
            for rank, (total, page, users) in enumerate(sorted(pages)[:10], 1)}


def ranks(df) -> list[tuple]:
    return [(int(r.window_start.timestamp()), r.gender, r.pageid, r.totalviewtime, r.usercount, r["rank"])
            for r in df.collect()]


def test_records_in_two_deliveries_rank_like_a_replay(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="pagepulse-records-")
    shutil.copy(f"{small_dir}/registry_schemas.parquet", folder)
    table = pq.read_table(f"{small_dir}/topic_records.parquet")
    # All views of the first part come before half of the profiles, which then change their genders.
    users = table.filter([t == "users" for t in table["topic"].to_pylist()])
    views = table.filter([t != "users" for t in table["topic"].to_pylist()])
    for name, part in (("topic_records", [users[:20], views[:150]]), ("topic_records-2", [users[15:], views[140:]])):
        pq.write_table(pa.concat_tables(part), os.path.join(folder, f"{name}.parquet"))
        found = ranks(top_pages_from_records(spark, folder))
        assert len(found) == len(set(found))
        assert set(found) == replayed(spark, folder)
    bad = {tuple(r) for r in quarantined_records(spark, folder).collect()}
    assert bad == {tuple(r) for r in undecodable_records(spark, folder).collect()} and bad

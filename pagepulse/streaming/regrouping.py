"""An updating table regrouped on a stream: a page's new revision takes its old one out of the group.

Two queries share the work. The first keeps each page's latest revision as
state, and writes by how much a newer one changes its group. The second adds
these changes up. Pages are handled by stretch of time and part, many at once,
so a micro-batch reads only the stretches and groups it touches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from pagepulse.operators.windows import PARTS
from pagepulse.session import job_folder
from pagepulse.sources.tables import read_stream
from pagepulse.streaming.jobs import keyed_table, run_available

_CHANGES = "window_start long, window_end long, gender string, pages long, totalviewtime long, usercount long"
_MEASURES = ("totalviewtime", "usercount")
STRETCH_SECONDS = 3600


_PAGE = ["window_start", "gender", "pageid"]
_REVISION = [*_PAGE, "window_end", "offset", *_MEASURES]
_LATEST = ("window_start array<long>, gender array<string>, pageid array<string>, window_end array<long>, "
           "offset array<long>, totalviewtime array<long>, usercount array<long>")


def _replace_revisions(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the newest revisions of some pages add to their groups and what the ones before take away."""
    new = pd.concat([frame[_REVISION] for frame in frames])
    old = pd.DataFrame(dict(zip(_REVISION, state.get))) if state.exists else new[:0]
    # Of equal offsets the known revision stays.
    latest = (pd.concat([old.assign(known=1), new.assign(known=0)]).sort_values(["offset", "known"])
              .drop_duplicates(_PAGE, keep="last"))
    state.update(tuple(latest[name].astype(object).where(latest[name].notna(), None).tolist() for name in _REVISION))
    added = latest[latest["known"] == 0]
    gone = old.merge(added[_PAGE], on=_PAGE)
    changes = pd.concat([added.assign(pages=1), gone.assign(pages=-1, **{name: -gone[name] for name in _MEASURES})])
    yield changes[["window_start", "window_end", "gender", "pages", *_MEASURES]]


def regroup_with_retraction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and gender, each page counted once at its latest revision, kept up to date from the revision stream."""
    folder = job_folder(spark, "regroup_with_retraction", data_dir)
    updates = read_stream(spark, data_dir, "page_stat_updates").select(
        F.unix_micros("window_start").alias("window_start"), F.unix_micros("window_end").alias("window_end"),
        "gender", "pageid", "offset", *_MEASURES)
    dealt = updates.withColumns({"stretch": F.floor(F.col("window_start") / F.lit(STRETCH_SECONDS * 1_000_000)),
                                 "part": F.pmod(F.xxhash64("pageid"), F.lit(PARTS)).cast("int")})
    changes = dealt.groupBy("stretch", "part").applyInPandasWithState(
        _replace_revisions, _CHANGES, _LATEST, "append", "NoTimeout")
    run_available(changes.writeStream.format("parquet").option("path", f"{folder}/changes"), f"{folder}/revisions")

    groups = (spark.readStream.schema(_CHANGES).parquet(f"{folder}/changes").groupBy("window_start", "window_end", "gender")
              .agg(*(F.sum(name) for name in ("pages", *_MEASURES))))
    pages, totalviewtime, usercount = (F.col(f"value._{place}") for place in range(3))
    return keyed_table(groups, folder).select(
        F.timestamp_micros("window_start").alias("window_start"), F.timestamp_micros("window_end").alias("window_end"),
        "gender", pages.alias("pages"), totalviewtime.alias("totalviewtime"), usercount.alias("usercount_sum"))

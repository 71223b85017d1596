"""Views joined on a stream to the gender in force when they happened.

Spark keeps the profile changes as state, so a micro-batch reads nothing but
its own views and changes. Users are dealt over a fixed number of groups, each
joined at once, because a call for every user would take far longer than the
join. A user may have a large share of all views: these are dealt over several
slices, each with its own copy of the user's few changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

SLICES = 4
GROUPS = 256

_VIEW, _PROFILE, _DELETION = range(3)
_HISTORY = "userids array<string>, times array<bigint>, offsets array<bigint>, genders array<string>"
_CHANGE = ["userid", "time", "offset", "gender"]
_JOINED = "offset bigint, time bigint, userid string, pageid string, viewtime bigint, gender string"


def _join_users(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Views of one group of users and slice with their genders; changes are applied first."""
    rows = pd.concat(list(frames))
    history = pd.DataFrame(dict(zip(_CHANGE, state.get if state.exists else ([], [], [], []))))
    history = history.astype({"userid": object, "time": "int64", "offset": "int64", "gender": object})
    changes = rows[rows["kind"] != _VIEW]
    if len(changes):
        new = changes[_CHANGE].assign(gender=changes["gender"].astype(object).where(changes["kind"] == _PROFILE, None))
        # By time, then offset; of a user's changes up to a view, the last one counts.
        history = (pd.concat([history, new]).drop_duplicates(["userid", "offset"], keep="last")
                   .sort_values(["time", "offset"]))
        state.update(tuple(history[name].tolist() for name in _CHANGE))
    views = rows[rows["kind"] == _VIEW].drop(columns="gender").sort_values("time")
    if len(views):
        joined = pd.merge_asof(views, history[["userid", "time", "gender"]], on="time", by="userid")
        genders = joined["gender"].astype(object)
        yield joined[["offset", "time", "userid", "pageid", "viewtime"]].assign(gender=genders.where(genders.notna(), None))


def with_gender_in_force(views: DataFrame, changes: DataFrame, slices: int = SLICES) -> DataFrame:
    """Add ``gender`` to a stream of valid views: that of the user's last change up to the view's ``ts``.

    Changes at one time go by offset; a deletion gives null, as does a user
    without changes. A change has to arrive in the view's micro-batch or before.
    """
    happened = views.select(
        "offset", F.unix_micros("ts").alias("time"), "userid", "pageid", "viewtime", F.lit(None).cast("string").alias("gender"),
        F.lit(_VIEW).alias("kind"), F.pmod(F.xxhash64("offset"), F.lit(slices)).cast("int").alias("slice"))
    changed = changes.where("userid IS NOT NULL").select(
        "offset", F.unix_micros("ts").alias("time"), "userid", F.lit("").alias("pageid"), F.lit(0).cast("long").alias("viewtime"),
        "gender", F.when(F.col("deleted"), _DELETION).otherwise(_PROFILE).alias("kind"),
        F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    rows = happened.union(changed).withColumn("group", F.pmod(F.xxhash64("userid"), F.lit(GROUPS)).cast("int"))
    joined = rows.groupBy("group", "slice").applyInPandasWithState(
        _join_users, _JOINED, _HISTORY, "append", "NoTimeout")
    return joined.select("offset", F.timestamp_micros("time").alias("ts"), "userid", "pageid", "viewtime", "gender")

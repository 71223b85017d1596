"""Clean page views: one row per record, views missing a needed field set aside.

A record redelivered by the broker keeps its offset, so rows sharing an
offset are copies of one record and count once. Rows with different offsets
are different views even when all other values agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fields every downstream step dereferences, in the order a reason lists them.
REQUIRED_FIELDS = ("userid", "pageid", "viewtime")
VIEW_COLUMNS = ("offset", "ts", "userid", "pageid", "viewtime")


def all_present() -> Column:
    """True when every field the jobs need is present."""
    cond = F.lit(True)
    for name in REQUIRED_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def complete_views(pageviews: DataFrame) -> DataFrame:
    """Views with userid, pageid and viewtime present, copies of one record included."""
    return pageviews.select(*VIEW_COLUMNS).where(all_present())


def valid_views(pageviews: DataFrame) -> DataFrame:
    """Views with userid, pageid and viewtime present, one per offset.

    The filter runs before the de-duplication so rejected rows never reach the
    shuffle. Rows sharing an offset are whole copies of one record, so
    de-duplicating on all columns keeps exactly one row per offset, and does
    it with a hash aggregate (no per-column buffers, no sort) that drops
    copies map-side before the exchange; offsets have no hot keys.
    """
    return complete_views(pageviews).distinct()


def reject_reason() -> Column:
    """The null required fields, comma-joined in their fixed order."""
    return F.concat_ws(",", *[F.when(F.col(n).isNull(), F.lit(n)) for n in REQUIRED_FIELDS])


def view_rejects(pageviews: DataFrame) -> DataFrame:
    """Views that cannot be processed, one per offset, with the reason."""
    return (pageviews.select(*VIEW_COLUMNS)
            .where(~all_present())
            .distinct()
            .withColumn("reason", reject_reason()))


def rekey_by_user(views: DataFrame) -> DataFrame:
    """Key each view by its userid, as stored, so views and users share a key."""
    return views.select(F.col("userid").alias("key"), *VIEW_COLUMNS)

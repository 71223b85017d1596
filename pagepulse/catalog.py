"""Every job by name, for the command line and for callers that pick jobs by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagepulse.plans import erasure, page_stats, quality, records, related, sessions, top_pages, users, words
from pagepulse.streaming import jobs as streaming
from pagepulse.streaming import live, record_rankings, regrouping

Job = Callable[[SparkSession, str], DataFrame]

BATCH_JOBS: dict[str, Job] = {
    "top_pages": top_pages.top_pages,
    "top_pages_wide": top_pages.top_pages_wide,
    "top_pages_tumbling": top_pages.top_pages_tumbling,
    "top_pages_as_of": top_pages.top_pages_as_of,
    "top_pages_as_of_wide": top_pages.top_pages_as_of_wide,
    "top_pages_as_emitted": top_pages.top_pages_as_emitted,
    "top_pages_corrections": top_pages.top_pages_corrections,
    "page_stats_final": top_pages.page_stats_final,
    "page_stats_revisions": top_pages.page_stats_revisions,
    "hopping_window_assign": top_pages.hopping_window_assign,
    "late_view_pairs": top_pages.late_view_pairs,
    "windowed_viewtime_sum": top_pages.windowed_viewtime_sum,
    "windowed_user_list": top_pages.windowed_user_list,
    "windowed_distinct_users": top_pages.windowed_distinct_users,
    "group_views_by_gender_page": top_pages.group_views_by_gender_page,
    "approx_distinct_users": top_pages.approx_distinct_users,
    "valid_pageviews": users.valid_pageviews,
    "pageview_rejects": users.pageview_rejects,
    "user_profiles": users.user_profiles,
    "user_changes_rejects": users.user_changes_rejects,
    "user_gender_table": users.user_gender_table,
    "compact_user_changelog": users.compact_user_changelog,
    "user_gender_intervals": users.user_gender_intervals,
    "rekey_views_by_user": users.rekey_views_by_user,
    "join_views_snapshot": users.join_views_snapshot,
    "join_views_as_of": users.join_views_as_of,
    "join_disagreements": users.join_disagreements,
    "unmatched_view_users": users.unmatched_view_users,
    "window_gender_conflicts": users.window_gender_conflicts,
    "user_sessions": sessions.user_sessions,
    "erase_deleted_users": erasure.erase_deleted_users,
    "related_pages": related.related_pages,
    "lateness_profile": quality.lateness_profile,
    "duplicate_views": quality.duplicate_views,
    "page_stats_latest": page_stats.page_stats_latest,
    "window_key_label": page_stats.window_key_label,
    "page_stats_until_close": page_stats.page_stats_until_close,
    "page_stats_rate_limited": page_stats.page_stats_rate_limited,
    "page_stats_late_updates": page_stats.page_stats_late_updates,
    "ranked_pages": page_stats.ranked_pages,
    "top_pages_from_updates": page_stats.top_pages_from_updates,
    "regroup_with_retraction": page_stats.regroup_with_retraction,
    "tokenize_lines": words.tokenize_lines,
    "word_count": words.word_count,
    "word_count_revisions": words.word_count_revisions,
    "decode_pageview_records": records.decode_pageview_records,
    "decode_user_records": records.decode_user_records,
    "undecodable_records": records.undecodable_records,
    "encode_page_stats": records.encode_page_stats,
    "top_pages_records": records.top_pages_records,
}

STREAMING_JOBS: dict[str, Job] = {
    "land_pageviews_stream": streaming.land_pageviews_stream,
    "user_profiles_stream": streaming.user_profiles_stream,
    "page_stats_upsert_stream": streaming.page_stats_upsert_stream,
    "page_stats_final_stream": streaming.page_stats_final_stream,
    "top_pages_stream": streaming.top_pages_stream,
    "regroup_with_retraction_stream": regrouping.regroup_with_retraction_stream,
    "top_pages_live": live.top_pages_live,
    "top_pages_every_minute": live.top_pages_every_minute,
    "pageviews_by_gender_stream": live.pageviews_by_gender_stream,
    "archive_topics_stream": streaming.archive_topics_stream,
    "top_pages_from_records": record_rankings.top_pages_from_records,
    "top_pages_records_stream": streaming.top_pages_records_stream,
    "word_count_stream": streaming.word_count_stream,
}

JOBS: dict[str, Job] = {**BATCH_JOBS, **STREAMING_JOBS}

# Batch jobs that also set aside the views they could not use.
WITH_REJECTS = {"top_pages", "top_pages_wide", "top_pages_tumbling", "top_pages_as_of",
                "top_pages_as_of_wide", "valid_pageviews"}

"""Pairs of (job, reference SQL) over the landed tables, for comparison in DuckDB."""

from __future__ import annotations

from parley import jobs
from parley.operators import conform, entities, history, keywords, messages, sequence, threads
from parley.plans import coverage, dimensions, drift, erasure, loads, reports, suggestions, transcripts, views
from parley.sources import audit, pages
from parley.streaming import loads as streaming

CASES = {
    "channel_daily_activity": (jobs.channel_daily_activity, reports.CHANNEL_DAILY_ACTIVITY_SQL),
    "member_monthly_activity": (jobs.member_monthly_activity, reports.MEMBER_MONTHLY_ACTIVITY_SQL),
    "channel_hourly_heatmap": (jobs.channel_hourly_heatmap, reports.CHANNEL_HOURLY_HEATMAP_SQL),
    "fiscal_quarter_activity": (jobs.fiscal_quarter_activity, reports.FISCAL_QUARTER_ACTIVITY_SQL),
    "top_reactions_per_channel": (jobs.top_reactions_per_channel, reports.TOP_REACTIONS_PER_CHANNEL_SQL),
    "member_engagement": (jobs.member_engagement, reports.MEMBER_ENGAGEMENT_SQL),
    "reaction_pairs": (jobs.reaction_pairs, reports.REACTION_PAIRS_SQL),
    "mention_pairs": (jobs.mention_pairs, reports.MENTION_PAIRS_SQL),
    "inactive_members": (jobs.inactive_members, reports.INACTIVE_MEMBERS_SQL),
    "stale_channels": (jobs.stale_channels, reports.STALE_CHANNELS_SQL),
    "channel_growth": (jobs.channel_growth, reports.CHANNEL_GROWTH_SQL),
    "bot_message_share": (jobs.bot_message_share, reports.BOT_MESSAGE_SHARE_SQL),
    "starred_message_authors": (jobs.starred_message_authors, reports.STARRED_MESSAGE_AUTHORS_SQL),
    "user_group_reach": (jobs.user_group_reach, reports.USER_GROUP_REACH_SQL),
    "reactions_per_message": (jobs.reactions_per_message, reports.REACTIONS_PER_MESSAGE_SQL),
    "holiday_activity": (jobs.holiday_activity, reports.HOLIDAY_ACTIVITY_SQL),
    "monthly_reaction_trends": (jobs.monthly_reaction_trends, reports.MONTHLY_REACTION_TRENDS_SQL),
    "channel_participation": (jobs.channel_participation, reports.CHANNEL_PARTICIPATION_SQL),
    "fact_message": (jobs.fact_message, views.FACT_MESSAGE_SQL),
    "dim_member": (jobs.dim_member, views.DIM_MEMBER_SQL),
    "dim_channel": (jobs.dim_channel, views.DIM_CHANNEL_SQL),
    "reactions_given": (jobs.reactions_given, views.REACTIONS_GIVEN_SQL),
    "reactions_received": (jobs.reactions_received, views.REACTIONS_RECEIVED_SQL),
    "fact_channel_member": (jobs.fact_channel_member, views.FACT_CHANNEL_MEMBER_SQL),
    "fact_message_compat": (jobs.fact_message_compat, views.FACT_MESSAGE_COMPAT_SQL),
    "load_members": (jobs.load_members, entities.LOAD_MEMBERS_SQL),
    "load_channels": (jobs.load_channels, entities.LOAD_CHANNELS_SQL),
    "load_channel_members": (jobs.load_channel_members, entities.LOAD_CHANNEL_MEMBERS_SQL),
    "load_user_groups": (jobs.load_user_groups, entities.LOAD_USER_GROUPS_SQL),
    "load_group_members": (jobs.load_group_members, entities.LOAD_GROUP_MEMBERS_SQL),
    "load_group_channels": (jobs.load_group_channels, entities.LOAD_GROUP_CHANNELS_SQL),
    "load_stars": (jobs.load_stars, entities.LOAD_STARS_SQL),
    "distinct_ids": (jobs.distinct_ids, entities.DISTINCT_IDS_SQL),
    "page_errors": (jobs.page_errors, pages.PAGE_ERRORS_SQL),
    "audit_history_paging": (jobs.audit_history_paging, audit.AUDIT_HISTORY_PAGING_SQL),
    "audit_star_paging": (jobs.audit_star_paging, audit.AUDIT_STAR_PAGING_SQL),
    "conform_messages": (jobs.conform_messages, conform.CONFORM_MESSAGES_SQL),
    "conform_reactions": (jobs.conform_reactions, conform.CONFORM_REACTIONS_SQL),
    "conform_members": (jobs.conform_members, conform.CONFORM_MEMBERS_SQL),
    "conform_channels": (jobs.conform_channels, conform.CONFORM_CHANNELS_SQL),
    "upsert_messages": (jobs.upsert_messages, messages.MESSAGE_TABLE_SQL),
    "upsert_reactions": (jobs.upsert_reactions, messages.REACTION_TABLE_SQL),
    "search_messages": (jobs.search_messages, messages.SEARCH_MESSAGES_SQL),
    "repair_text": (jobs.repair_text, messages.REPAIR_TEXT_SQL),
    "message_edits": (jobs.message_edits, history.MESSAGE_EDITS_SQL),
    "member_changes": (jobs.member_changes, history.MEMBER_CHANGES_SQL),
    "channel_membership_changes": (jobs.channel_membership_changes, history.CHANNEL_MEMBERSHIP_CHANGES_SQL),
    "late_messages": (jobs.late_messages, history.LATE_MESSAGES_SQL),
    "orphan_references": (jobs.orphan_references, history.ORPHAN_REFERENCES_SQL),
    "conversation_sessions": (jobs.conversation_sessions, sequence.CONVERSATION_SESSIONS_SQL),
    "first_reply_latency": (jobs.first_reply_latency, sequence.FIRST_REPLY_LATENCY_SQL),
    "reprocess_messages": (jobs.reprocess_messages, loads.REPROCESS_MESSAGES_SQL),
    "load_reactions": (jobs.load_reactions, loads.LOAD_REACTIONS_SQL),
    "replay_runs": (jobs.replay_runs, loads.REPLAY_RUNS_SQL),
    "incremental_window": (jobs.incremental_window, loads.INCREMENTAL_WINDOW_SQL),
    "load_incremental": (jobs.load_incremental, loads.LOAD_INCREMENTAL_SQL),
    "last_watermark": (jobs.last_watermark, loads.LAST_WATERMARK_SQL),
    "assign_surrogate_keys": (jobs.assign_surrogate_keys, loads.ASSIGN_SURROGATE_KEYS_SQL),
    "refetch_windows": (jobs.refetch_windows, coverage.REFETCH_WINDOWS_SQL),
    "forget_deleted_members": (jobs.forget_deleted_members, erasure.FORGET_DELETED_MEMBERS_SQL),
    "incremental_drift": (jobs.incremental_drift, drift.INCREMENTAL_DRIFT_SQL),
    "channel_keywords": (jobs.channel_keywords, keywords.CHANNEL_KEYWORDS_SQL),
    "thread_depth": (jobs.thread_depth, threads.THREAD_DEPTH_SQL),
    "vanished_messages": (jobs.vanished_messages, coverage.VANISHED_MESSAGES_SQL),
    "off_hours_messages": (jobs.off_hours_messages, reports.OFF_HOURS_MESSAGES_SQL),
    "member_retention": (jobs.member_retention, reports.MEMBER_RETENTION_SQL),
    "channel_suggestions": (jobs.channel_suggestions, suggestions.CHANNEL_SUGGESTIONS_SQL),
    "export_transcripts": (jobs.export_transcripts, transcripts.EXPORT_TRANSCRIPTS_SQL),
    "stream_unanswered_mentions": (jobs.stream_unanswered_mentions, streaming.STREAM_UNANSWERED_MENTIONS_SQL),
    "dim_time": (jobs.dim_time, dimensions.DIM_TIME_SQL),
    "dim_time_compat": (jobs.dim_time_compat, dimensions.DIM_TIME_COMPAT_SQL),
    "holidays": (jobs.holidays, dimensions.HOLIDAYS_SQL),
    "dim_date": (jobs.dim_date, dimensions.DIM_DATE_SQL),
    "fiscal_periods": (jobs.fiscal_periods, dimensions.FISCAL_PERIODS_SQL),
    "stream_messages": (jobs.stream_messages, messages.MESSAGE_TABLE_SQL),
    "stream_reactions": (jobs.stream_reactions, messages.REACTION_TABLE_SQL),
    "stream_page_errors": (jobs.stream_page_errors, streaming.STREAM_PAGE_ERRORS_SQL),
    "stream_channel_daily_counts": (jobs.stream_channel_daily_counts, streaming.STREAM_CHANNEL_DAILY_COUNTS_SQL),
    "stream_member_upserts": (jobs.stream_member_upserts, entities.LOAD_MEMBERS_SQL),
}

"""The named jobs by name, for the command line and schedulers."""

from roomflow.plans import batch, exports, stream

JOBS = {
    "parse_messages": batch.parse_messages_job,
    "validate_messages": stream.validate_messages,
    "quarantine_messages": stream.quarantine_messages,
    "normalize_event_types": batch.normalize_event_types,
    "batch_destination_stats": batch.batch_destination_stats,
    "destination_counts": batch.destination_counts,
    "top_destinations": batch.top_destinations,
    "report_top_booking_city": stream.report_top_booking_city,
    "report_top_search_city": stream.report_top_search_city,
    "stay_days": batch.stay_days,
    "report_average_stay": stream.report_average_stay,
    "stay_length_distribution": batch.stay_length_distribution,
    "booking_lead_time": batch.booking_lead_time,
    "destination_sales_rank": batch.destination_sales_rank,
    "search_to_booking_conversion": batch.search_to_booking_conversion,
    "window_top_destination": batch.window_top_destination,
    "daily_destination_summary": batch.daily_destination_summary,
    "user_activity": batch.user_activity,
    "room_type_prices": batch.room_type_prices,
    "hotel_view_counts": batch.hotel_view_counts,
    "payment_method_mix": batch.payment_method_mix,
    "arrival_lag_summary": batch.arrival_lag_summary,
    "dedup_messages": batch.dedup_messages,
    "duplicate_messages": batch.duplicate_messages,
    "message_count": batch.message_count,
    "session_context": batch.session_context,
    "session_flows": batch.session_flows,
    "funnel": batch.funnel,
    "funnel_by_destination": batch.funnel_by_destination,
    "session_summary": batch.session_summary,
    "cart_abandonment": batch.cart_abandonment,
    "stats_changelog": batch.stats_changelog,
    "latest_stats": batch.latest_stats,
    "upsert_current_stats": batch.upsert_current_stats,
    "stats_for_range": batch.stats_for_range,
    "late_dropped_events": batch.late_dropped_events,
    "watermark_progress": batch.watermark_progress,
    "stream_destination_stats": stream.stream_destination_stats,
    "stream_current_stats": stream.stream_current_stats,
    "stream_raw_archive": stream.stream_raw_archive,
    "archive_scan_by_range": stream.archive_scan_by_range,
    "stream_message_count": stream.stream_message_count,
    "message_backfill": stream.message_backfill,
    "stream_console_stats": stream.stream_console_stats,
    "stream_fanout": stream.stream_fanout,
    "session_context_hot_session": batch.session_context_hot_session,
    "hotels_viewed_together": batch.hotels_viewed_together,
    "booked_nights_calendar": batch.booked_nights_calendar,
    "campaign_conversion": batch.campaign_conversion,
    "booking_ledger": batch.booking_ledger,
    "destination_spellings": batch.destination_spellings,
    "user_retention": batch.user_retention,
    "erase_users": stream.erase_users,
    "correct_late_stats": stream.correct_late_stats,
    "reports_for_many_ranges": stream.reports_for_many_ranges,
    "stream_stats_with_late": stream.stream_stats_with_late,
    "stream_to_document_store": stream.stream_to_document_store,
    "replay_to_stats": stream.replay_to_stats,
    "blanks_to_null": exports.blanks_to_null,
    "earliest_event_time": exports.earliest_event_time,
    "rebase_time": exports.rebase_time,
    "replay_ticks": exports.replay_ticks,
    "split_due": exports.split_due,
    "encode_events": exports.encode_events,
    "wire_roundtrip": exports.wire_roundtrip,
    "replay_publish": exports.replay_publish,
    "in_time_order": exports.in_time_order,
    "first_events": exports.first_events,
    "csv_roundtrip": exports.csv_roundtrip,
    "detail_keys": exports.detail_keys,
    "flatten_details": exports.flatten_details,
    "export_events_csv": exports.export_events_csv,
    "export_events_jsonl": exports.export_events_jsonl,
    "jsonl_roundtrip": exports.jsonl_roundtrip,
}

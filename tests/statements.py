"""Maps built-in queries to their reference SQL, for those that have one."""

from fleetlake.plans import (
    delays,
    feeds,
    files,
    lake,
    movement,
    quality,
    routes,
    sales_order,
    sales_rows,
    sales_totals,
    service,
    staff,
    streams,
    weather,
)

STATEMENTS = {
    feeds.land_vehicle_snapshots: feeds.LANDED_SNAPSHOTS_SQL,
    feeds.ingest_flatten_positions: feeds.FLAT_POSITIONS_SQL,
    feeds.quarantine_feed_records: feeds.REJECTED_RECORDS_SQL,
    feeds.feed_errors: feeds.FEED_ERRORS_SQL,
    feeds.feed_coverage_gaps: feeds.COVERAGE_GAPS_SQL,
    feeds.feed_lateness: feeds.FEED_LATENESS_SQL,
    feeds.feed_field_drift: feeds.FIELD_DRIFT_SQL,
    lake.ingest_pending_files: lake.PENDING_FILES_SQL,
    lake.audit_progress_markers: lake.MARKER_AUDIT_SQL,
    lake.store_usage_by_prefix: lake.STORE_USAGE_SQL,
    lake.find_lost_positions: lake.LOST_POSITIONS_SQL,
    lake.snapshot_route_counts: lake.SNAPSHOT_ROUTE_COUNTS_SQL,
    lake.archive_due_snapshots: lake.ARCHIVED_SNAPSHOTS_SQL,
    lake.ingest_catch_up: lake.CAUGHT_UP_LAKE_SQL,
    lake.ingest_rewritten_snapshots: lake.REPAIRED_LAKE_SQL,
    lake.ingest_merge_partitions: lake.MERGED_LAKE_SQL,
    lake.sink_replace_partitions: lake.RESTATED_LAKE_SQL,
    lake.scan_touched_partitions: lake.TOUCHED_HOURS_SQL,
    lake.purge_lake_rows: lake.PURGED_LAKE_SQL,
    lake.load_lake_to_warehouse: lake.LOADED_LAKE_SQL,
    lake.load_new_positions: lake.BACKFILLED_WAREHOUSE_SQL,
    delays.delay_transitions: delays.DELAY_TRANSITIONS_SQL,
    delays.delay_recovery_counts: delays.RECOVERY_COUNTS_SQL,
    delays.delay_duration_histogram: delays.DURATION_HISTOGRAM_SQL,
    delays.window_lag: delays.PREVIOUS_STATES_SQL,
    delays.delay_episodes: delays.DELAY_EPISODES_SQL,
    delays.build_delay_marts: delays.DELAY_MARTS_SQL,
    delays.refresh_marts_incremental: delays.REFRESHED_MARTS_SQL,
    delays.feed_to_marts: delays.MARTS_FROM_POLLS_SQL,
    quality.check_not_null: quality.POSITIONS_WITHOUT_VEHICLE_SQL,
    quality.check_accepted_values: quality.INVALID_FAT_LABELS_SQL,
    quality.check_relationships: quality.ORPHAN_LAKE_TIMESTAMPS_SQL,
    quality.check_suite: quality.CHECK_REPORT_SQL,
    quality.check_unique_key: quality.DUPLICATE_REPORTS_SQL,
    quality.reconcile_lake_warehouse: quality.HOURLY_RECONCILIATION_SQL,
    routes.land_route_lookup: routes.ROUTE_LOOKUP_SQL,
    routes.route_name_history: routes.ROUTE_NAME_HISTORY_SQL,
    routes.route_delay_report: routes.LATE_ROUTES_SQL,
    routes.route_scorecard: routes.ROUTE_SCORECARD_SQL,
    routes.route_rolling_delay_rate: routes.ROLLING_DELAY_RATE_SQL,
    routes.worst_vehicles_per_route: routes.WORST_VEHICLES_SQL,
    weather.land_weather_daily: weather.LANDED_WEATHER_SQL,
    weather.weather_hourly_merge: weather.HOURLY_TEMPERATURES_SQL,
    weather.delay_by_temperature: weather.DELAY_BY_TEMPERATURE_SQL,
    movement.vehicle_trips: movement.VEHICLE_TRIPS_SQL,
    movement.vehicle_daily_distance: movement.DAILY_DISTANCE_SQL,
    movement.shared_vehicle_ids: movement.SHARED_IDS_SQL,
    movement.bus_bunching: movement.BUNCHED_PAIRS_SQL,
    movement.delay_zones: movement.DELAY_ZONES_SQL,
    service.peak_vehicles_in_service: service.PEAK_VEHICLES_SQL,
    service.route_headways: service.HEADWAYS_SQL,
    streams.stream_latest_vehicle_state: streams.LATEST_VEHICLE_STATE_SQL,
    streams.stream_feed_health: streams.FEED_HEALTH_SQL,
    streams.stream_route_delay_windows: streams.DELAY_WINDOWS_SQL,
    streams.stream_delay_transitions: streams.KEYED_TRANSITIONS_SQL,
    streams.stream_service_sessions: streams.SERVICE_SESSIONS_SQL,
    files.scan_csv_inferred: files.EXPORT_PROFILE_SQL,
    files.csv_schema_drift: files.FILE_PROFILES_SQL,
    files.scan_csv_declared: files.TYPED_EXPORTS_SQL,
    files.retail_prepare_and_publish: files.PUBLISHED_SALES_SQL,
    files.scan_json_lines: files.ROSTER_SQL,
    files.sink_csv_save_modes: files.SAVED_SALES_SQL,
    sales_rows.reshape_columns: sales_rows.RESHAPED_SALES_SQL,
    sales_rows.filter_segments: sales_rows.SALES_SEGMENTS_SQL,
    sales_rows.sql_view_filters: sales_rows.SALES_SELECTIONS_SQL,
    sales_rows.case_labels: sales_rows.DIET_LABELS_SQL,
    sales_rows.drop_null_rows: sales_rows.COMPLETE_ROWS_SQL,
    sales_rows.fill_null_text: sales_rows.FILLED_TEXT_SQL,
    sales_rows.impute_item_weight: sales_rows.IMPUTED_WEIGHTS_SQL,
    sales_rows.normalise_labels: sales_rows.NORMALISED_LABELS_SQL,
    sales_rows.inline_lookup_labels: sales_rows.FAT_CODES_SQL,
    sales_rows.split_outlet_type: sales_rows.OUTLET_TYPE_WORDS_SQL,
    sales_rows.array_explode: sales_rows.OUTLET_WORD_ROWS_SQL,
    sales_rows.udf_scalar: sales_rows.SQUARED_PRICES_SQL,
    sales_totals.distinct_rows: sales_totals.DISTINCT_SALES_SQL,
    sales_totals.dedup_by_key: sales_totals.LAST_LINE_PER_TYPE_SQL,
    sales_totals.agg_price_by_type: sales_totals.PRICE_BY_TYPE_SQL,
    sales_totals.agg_price_by_type_and_size: sales_totals.PRICE_BY_TYPE_AND_SIZE_SQL,
    sales_totals.agg_collect_list: sales_totals.OUTLET_ITEM_LISTS_SQL,
    sales_totals.agg_pivot: sales_totals.PRICE_PIVOT_SQL,
    sales_totals.item_revenue_concentration: sales_totals.REVENUE_CONCENTRATION_SQL,
    sales_order.sort_single: sales_order.LINES_BY_VISIBILITY_SQL,
    sales_order.sort_multi: sales_order.LINES_BY_WEIGHT_SQL,
    sales_order.top_heaviest_rows: sales_order.HEAVIEST_LINES_SQL,
    sales_order.window_row_number: sales_order.LINE_NUMBERS_SQL,
    sales_order.window_ranks: sales_order.ITEM_RANKS_SQL,
    sales_order.window_cumsum_range: sales_order.RUNNING_PRICE_BY_TYPE_SQL,
    sales_order.window_cumsum_rows: sales_order.RUNNING_PRICE_BY_LINE_SQL,
    staff.join_inner: staff.MATCHED_EMPLOYEES_SQL,
    staff.join_left: staff.ALL_EMPLOYEES_SQL,
    staff.join_right: staff.ALL_DEPARTMENTS_SQL,
    staff.join_anti: staff.UNMATCHED_EMPLOYEES_SQL,
    staff.union_positional: staff.DIRECTORY_BY_POSITION_SQL,
    staff.union_by_name: staff.DIRECTORY_BY_NAME_SQL,
}

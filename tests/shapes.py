"""Expected output schema and unique key for each query."""

EXPECTED_SCHEMAS = {
    "approx_heavy_symbols": (
        "run_no int, symbol string, estimated_rows bigint, run_rows bigint",
        "run_no, symbol",
    ),
    "approx_return_quantiles": (
        "sector string, cal_year bigint, observations bigint, p01 double, p05 double, p50 double, p95 double, "
        "p99 double",
        "sector, cal_year",
    ),
    "approx_staging_cardinality": (
        "run_no int, row_count bigint, symbols bigint, weekly_keys bigint",
        "run_no",
    ),
    "assign_surrogate_keys": ("symbol string, company_id bigint", "symbol"),
    "backtest_momentum": (
        "week_start date, portfolio int, members bigint, entrants bigint, portfolio_return double, growth double",
        "week_start, portfolio",
    ),
    "build_initial_mart": (
        "company_id bigint, date_id bigint, symbol string, market_cap bigint, week_date timestamp_ntz, "
        "open_price double, high_price double, low_price double, close_price double, stock_volume bigint",
        "",
    ),
    "capped_index_weights": (
        "company_id bigint, sector string, weight_limit double, raw_weight double, capped_weight double",
        "company_id",
    ),
    "cast_failure_report": (
        "run_no int, field_name string, entries bigint, missing bigint, unreadable bigint, "
        "commonest_bad_text string",
        "run_no, field_name",
    ),
    "classify_sector": (
        "company_id bigint, row_role string, known_sector string, predicted_sector string",
        "company_id",
    ),
    "cluster_companies": (
        "company_id bigint, typical_move double, log_volume double, cluster_id int",
        "company_id",
    ),
    "compact_mart": (
        "company_id bigint, date_id bigint, symbol string, week_date timestamp_ntz, open_price double, "
        "high_price double, low_price double, close_price double, stock_volume bigint, rows_merged bigint",
        "company_id, date_id",
    ),
    "company_history": (
        "symbol string, version_no bigint, asset_type string, company_name string, description string, "
        "exchange_code string, currency string, country string, sector string, industry string, market_cap bigint, "
        "from_run int, until_run int, is_current boolean",
        "symbol, version_no",
    ),
    "company_stage_roundtrip": (
        "symbol string, asset_type string, company_name string, description string, exchange_code string, "
        "currency string, country string, sector string, industry string, market_cap bigint, run_no int",
        "",
    ),
    "copy_company_stage": (
        "file_path string, symbol string, asset_type string, company_name string, description string, "
        "exchange_code string, currency string, country string, sector string, industry string, market_cap bigint",
        "",
    ),
    "copy_price_stage": (
        "file_path string, symbol string, week_date timestamp_ntz, open_price double, high_price double, "
        "low_price double, close_price double, stock_volume bigint",
        "",
    ),
    "create_mart_from_stage": (
        "company_id bigint, date_id bigint, symbol string, company_name string, market_cap bigint, "
        "week_date timestamp_ntz, cal_year bigint, day_of_week bigint, open_price double, high_price double, "
        "low_price double, close_price double, stock_volume bigint",
        "",
    ),
    "dates_of_year": (
        "date_id bigint, week_date timestamp_ntz, cal_year bigint, cal_month bigint, cal_day bigint, "
        "day_of_week bigint, fact_rows bigint, companies bigint",
        "date_id",
    ),
    "dim_company_initial": (
        "company_id bigint, symbol string, asset_type string, company_name string, description string, "
        "exchange_code string, currency string, country string, sector string, industry string, market_cap bigint",
        "",
    ),
    "dim_date_initial": (
        "date_id bigint, week_date timestamp_ntz, cal_year bigint, cal_month bigint, cal_day bigint, "
        "day_of_week bigint",
        "week_date",
    ),
    "document_field_drift": (
        "run_no int, field_name string, documents bigint, present bigint, null_values bigint, drift string",
        "run_no, field_name",
    ),
    "documents_to_mart": (
        "company_id bigint, date_id bigint, symbol string, company_name string, market_cap bigint, "
        "week_date timestamp_ntz, open_price double, high_price double, low_price double, close_price double, "
        "stock_volume bigint",
        "",
    ),
    "duplicate_key_report": (
        "symbol string, week_date timestamp_ntz, row_count bigint, versions bigint, runs bigint, "
        "most_in_one_run bigint",
        "symbol, week_date",
    ),
    "exponential_trend": (
        "company_id bigint, week_start date, ema_12 double, ema_26 double, macd double, signal_line double",
        "company_id, week_start",
    ),
    "export_mart_by_year": (
        "company_id bigint, date_id bigint, symbol string, company_name string, exchange_code string, "
        "currency string, country string, sector string, industry string, week_date timestamp_ntz, cal_year bigint, "
        "cal_month bigint, open_price double, high_price double, low_price double, close_price double, "
        "stock_volume bigint",
        "",
    ),
    "extract_company_documents": (
        "object_key string, symbol string, asset_type string, company_name string, description string, "
        "exchange_code string, currency string, country string, sector string, industry string, market_cap bigint",
        "symbol",
    ),
    "extract_price_documents": (
        "object_key string, symbol string, week_date date, open_price double, high_price double, low_price double, "
        "close_price double, stock_volume bigint",
        "symbol, week_date",
    ),
    "fit_volatility_model": (
        "company_id bigint, observations bigint, base_variance double, alpha double, beta double, loss double, "
        "next_volatility double",
        "company_id",
    ),
    "forecast_volume": (
        "company_id bigint, week_start date, log_volume double, previous_log_volume double, "
        "predicted_log_volume double",
        "company_id, week_start",
    ),
    "high_low_52_weeks": (
        "company_id bigint, week_start date, close_price double, high_52 double, low_52 double, new_high boolean, "
        "new_low boolean",
        "company_id, week_start",
    ),
    "ignored_company_changes": (
        "company_id bigint, column_name string, symbol string, stored_value string, staged_value string, run_no int",
        "company_id, column_name",
    ),
    "industry_leader_correlation": (
        "company_id bigint, leader_id bigint, industry string, observations bigint, correlation double",
        "company_id, leader_id",
    ),
    "invalid_bars": (
        "symbol string, week_date timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, stock_volume bigint, run_no int, reason string",
        "",
    ),
    "link_company_listings": (
        "symbol string, issuer_symbol string, group_size bigint",
        "symbol",
    ),
    "load_increment": (
        "company_id bigint, date_id bigint, symbol string, market_cap bigint, week_date timestamp_ntz, "
        "open_price double, high_price double, low_price double, close_price double, stock_volume bigint, "
        "is_new boolean",
        "",
    ),
    "load_runs_in_order": (
        "run_no int, symbol string, market_cap bigint, week_date timestamp_ntz, open_price double, "
        "high_price double, low_price double, close_price double, stock_volume bigint",
        "",
    ),
    "market_beta": (
        "company_id bigint, observations bigint, beta double, alpha double, correlation double",
        "company_id",
    ),
    "market_cap_ranking": (
        "symbol string, sector string, market_cap bigint, cap_rank bigint, cap_share double, "
        "cumulative_share double",
        "symbol",
    ),
    "market_factor": (
        "week_start date, companies bigint, factor_value double, explained_share double",
        "week_start",
    ),
    "mart_checks": ("check_name string, check_count bigint", "check_name"),
    "max_drawdown": (
        "company_id bigint, max_drawdown double, peak_week date, trough_week date, recovery_week date",
        "company_id",
    ),
    "merge_dim_company": (
        "company_id bigint, symbol string, asset_type string, company_name string, description string, "
        "exchange_code string, currency string, country string, sector string, industry string, market_cap bigint, "
        "is_new boolean",
        "",
    ),
    "merge_dim_date": (
        "date_id bigint, week_date timestamp_ntz, cal_year bigint, cal_month bigint, cal_day bigint, "
        "day_of_week bigint, is_new boolean",
        "",
    ),
    "merge_preview": (
        "run_no int, staged_rows bigint, null_key bigint, no_company bigint, already_stored bigint, "
        "to_insert bigint, new_keys bigint",
        "run_no",
    ),
    "minimum_risk_portfolios": (
        "list_id bigint, symbol string, observations bigint, weight double, least_risk double, "
        "equal_weight_risk double",
        "list_id, symbol",
    ),
    "missing_weeks": (
        "company_id bigint, gap_start date, gap_end date, weeks_missing bigint",
        "company_id, gap_start",
    ),
    "monthly_bars": (
        "company_id bigint, month_start date, open_price double, high_price double, low_price double, "
        "close_price double, stock_volume bigint, week_count bigint",
        "company_id, month_start",
    ),
    "moving_average_crossovers": (
        "company_id bigint, week_start date, average_10 double, average_40 double, crossing string",
        "company_id, week_start",
    ),
    "null_key_split": (
        "kind string, reason string, symbol string, week_date timestamp_ntz, close_price double, "
        "company_name string, run_no int, loaded_at timestamp_ntz",
        "",
    ),
    "orphan_prices": (
        "symbol string, row_count bigint, dates bigint, first_week timestamp_ntz, last_week timestamp_ntz, "
        "likely_symbol string",
        "symbol",
    ),
    "prices_with_profile_as_of": (
        "symbol string, week_date timestamp_ntz, close_price double, run_no int, loaded_at timestamp_ntz, "
        "profile_loaded_at timestamp_ntz, sector string, market_cap bigint",
        "",
    ),
    "raw_quarantine": (
        "kind string, object_key string, run_no int, reason string, body string",
        "kind, object_key",
    ),
    "reclaim_storage": (
        "table_name string, live_rows bigint, stored_rows bigint, bytes_freed bigint",
        "table_name",
    ),
    "reconcile_weekly_with_daily": (
        "company_id bigint, symbol string, week_date timestamp_ntz, close_price double, stock_volume bigint, "
        "quote_days bigint, daily_close double, daily_volume bigint, status string",
        "",
    ),
    "redrive_orphans": (
        "symbol string, week_date timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, stock_volume bigint, run_no int, released_run int, status string",
        "",
    ),
    "restated_prices": (
        "company_id bigint, date_id bigint, symbol string, week_date timestamp_ntz, run_no int, "
        "stored_close double, staged_close double, stored_volume bigint, staged_volume bigint, "
        "changed_columns string",
        "",
    ),
    "resume_stopped_load": (
        "symbol string, company_rows bigint, fact_rows bigint, date_ids bigint, last_week timestamp_ntz",
        "symbol",
    ),
    "rolling_volatility": (
        "company_id bigint, week_start date, observations bigint, volatility double",
        "company_id, week_start",
    ),
    "run_gated_loads": (
        "run_no int, status string, missing_kind string, objects_converted bigint, objects_quarantined bigint, "
        "objects_waiting bigint, facts_inserted bigint",
        "run_no",
    ),
    "sector_index": (
        "sector string, week_start date, members bigint, sector_return double, index_level double",
        "sector, week_start",
    ),
    "sector_turnover_rollup": (
        "rollup_level int, cal_year bigint, sector string, industry string, bars bigint, companies bigint, "
        "turnover double",
        "rollup_level, cal_year, sector, industry",
    ),
    "stage_load_history": (
        "kind string, file_path string, run_no int, records_seen bigint, records_loaded bigint, status string, "
        "replay_of string",
        "kind, file_path",
    ),
    "stream_arrival_gate": (
        "run_no int, price_objects bigint, company_objects bigint, first_price_at timestamp_ntz, "
        "first_company_at timestamp_ntz, opened_at timestamp_ntz, status string",
        "run_no",
    ),
    "stream_company_ingest": (
        "file_path string, symbol string, asset_type string, company_name string, description string, "
        "exchange_code string, currency string, country string, sector string, industry string, market_cap bigint",
        "",
    ),
    "stream_distinct_prices": (
        "symbol string, week_date timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, stock_volume bigint",
        "",
    ),
    "stream_latest_quote": (
        "symbol string, trade_date date, close_price double, quote_id bigint, previous_date date, "
        "previous_close double, price_change double",
        "symbol",
    ),
    "stream_merge_dim_company": (
        "company_id bigint, symbol string, asset_type string, company_name string, description string, "
        "exchange_code string, currency string, country string, sector string, industry string, market_cap bigint, "
        "run_no int",
        "",
    ),
    "stream_merge_fact": (
        "company_id bigint, date_id bigint, symbol string, week_date timestamp_ntz, open_price double, "
        "high_price double, low_price double, close_price double, stock_volume bigint, run_no int",
        "",
    ),
    "stream_price_ingest": (
        "file_path string, symbol string, week_date timestamp_ntz, open_price double, high_price double, "
        "low_price double, close_price double, stock_volume bigint",
        "",
    ),
    "stream_stage_to_mart": (
        "symbol string, market_cap bigint, week_date timestamp_ntz, open_price double, high_price double, "
        "low_price double, close_price double, stock_volume bigint, run_no int, loaded_run int",
        "",
    ),
    "stream_transform_documents": (
        "object_key string, run_no int, symbol string, week_date date, open_price double, high_price double, "
        "low_price double, close_price double, stock_volume bigint",
        "",
    ),
    "stream_weekly_bars": (
        "symbol string, week_start date, week_date date, open_price double, high_price double, low_price double, "
        "close_price double, stock_volume bigint, quote_days bigint",
        "symbol, week_start",
    ),
    "top_movers": (
        "week_start date, direction string, place int, company_id bigint, symbol string, weekly_return double",
        "week_start, direction, place",
    ),
    "transform_and_consume": (
        "kind string, object_key string, outcome string, rows_written bigint",
        "kind, object_key",
    ),
    "transform_company_documents": (
        "object_key string, symbol string, asset_type string, company_name string, description string, "
        "exchange_code string, currency string, country string, sector string, industry string, market_cap bigint",
        "object_key",
    ),
    "transform_price_documents": (
        "object_key string, symbol string, week_date date, open_price double, high_price double, low_price double, "
        "close_price double, stock_volume bigint",
        "",
    ),
    "universe_filter": (
        "symbol string, week_date timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, stock_volume bigint, run_no int, loaded_at timestamp_ntz",
        "",
    ),
    "universe_freshness": (
        "symbol string, lists bigint, last_week timestamp_ntz, days_behind bigint, status string",
        "symbol",
    ),
    "upsert_company_profiles": (
        "company_id bigint, symbol string, asset_type string, company_name string, description string, "
        "exchange_code string, currency string, country string, sector string, industry string, market_cap bigint, "
        "outcome string",
        "",
    ),
    "upsert_restated_prices": (
        "company_id bigint, date_id bigint, week_date timestamp_ntz, open_price double, high_price double, "
        "low_price double, close_price double, stock_volume bigint, outcome string",
        "",
    ),
    "volume_spikes": (
        "company_id bigint, week_start date, stock_volume bigint, median_volume double, volume_ratio double",
        "company_id, week_start",
    ),
    "weekly_bars": (
        "symbol string, week_date date, open_price double, high_price double, low_price double, close_price double, "
        "stock_volume bigint, quote_days bigint",
        "symbol, week_date",
    ),
    "weekly_returns": (
        "company_id bigint, week_start date, close_price double, weekly_return double, yearly_return double",
        "company_id, week_start",
    ),
}

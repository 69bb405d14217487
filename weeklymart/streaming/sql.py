"""DuckDB reference queries for each stream's expected final output, over the same tables. Generated ids are omitted."""

from weeklymart.operators.sql import (
    COMPANY_RECORDS,
    MEASURES,
    PRICE_DOCUMENT_ROWS,
    PRICE_RECORDS,
    PROFILE,
    QUOTE_BARS,
)
from weeklymart.plans.sql import COPY_COMPANY_STAGE, COPY_PRICE_STAGE

STREAM_ARRIVAL_GATE = """
WITH prices AS (
    SELECT run_no, count(*) AS objects, min(landed_at) AS first_price_at FROM price_documents
    WHERE starts_with(object_key, 'raw_data/stock_info/') AND ends_with(object_key, '.json') GROUP BY run_no),
companies AS (
    SELECT run_no, count(*) AS objects, min(landed_at) AS first_company_at FROM company_documents
    WHERE starts_with(object_key, 'raw_data/company_info/') AND ends_with(object_key, '.json') GROUP BY run_no)
SELECT run_no, coalesce(prices.objects, 0) AS price_objects, coalesce(companies.objects, 0) AS company_objects,
    first_price_at, first_company_at,
    CASE first_price_at < first_company_at
        WHEN true THEN first_company_at WHEN false THEN first_price_at END AS opened_at,
    CASE WHEN opened_at IS NULL THEN 'waiting'
        WHEN abs(epoch_us(first_price_at) - epoch_us(first_company_at)) <= 360000000 THEN 'open'
        ELSE 'late' END AS status
FROM prices FULL JOIN companies USING (run_no)"""

STREAM_TRANSFORM_DOCUMENTS = f"""
WITH {PRICE_DOCUMENT_ROWS} SELECT object_key, run_no, symbol, week_date, {MEASURES} FROM price_rows"""

STREAM_PRICE_INGEST = COPY_PRICE_STAGE

STREAM_COMPANY_INGEST = COPY_COMPANY_STAGE

STREAM_DISTINCT_PRICES = (
    f"SELECT DISTINCT symbol, week_date, {MEASURES} FROM stock_info"
)

STREAM_MERGE_DIM_COMPANY = f"""
SELECT {PROFILE}, NULL AS run_no FROM dim_company
UNION ALL
SELECT DISTINCT {PROFILE}, run_no FROM company_info ANTI JOIN dim_company USING (symbol) WHERE symbol IS NOT NULL
QUALIFY run_no = min(run_no) OVER (PARTITION BY symbol)"""

STREAM_MERGE_FACT = f"""
SELECT company_id, symbol, week_date, {MEASURES}, run_no
FROM stock_info JOIN dim_company USING (symbol) LEFT JOIN dim_date USING (week_date)
ANTI JOIN fact_weekly_price USING (company_id, date_id) WHERE week_date IS NOT NULL
QUALIFY run_no = min(run_no) OVER (PARTITION BY symbol, week_date)"""

STREAM_STAGE_TO_MART = f"""
WITH {PRICE_RECORDS}, {COMPANY_RECORDS},
companies AS (
    SELECT DISTINCT {PROFILE}, run_no AS profile_run FROM company_records
    QUALIFY run_no = min(run_no) OVER (PARTITION BY symbol)),
prices AS (
    SELECT DISTINCT symbol, week_date, {MEASURES}, run_no FROM price_records WHERE week_date IS NOT NULL
    QUALIFY run_no = min(run_no) OVER (PARTITION BY symbol, week_date))
SELECT symbol, market_cap, week_date, {MEASURES}, run_no, greatest(run_no, profile_run) AS loaded_run
FROM prices JOIN companies USING (symbol)"""

STREAM_WEEKLY_BARS = f"WITH {QUOTE_BARS} SELECT * FROM quote_bars"

STREAM_LATEST_QUOTE = """
SELECT symbol, trade_date, close_price, quote_id, lag(trade_date) OVER by_day AS previous_date,
    lag(close_price) OVER by_day AS previous_close, close_price / previous_close - 1 AS price_change
FROM (
    FROM daily_quotes WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND close_price > 0 AND isfinite(close_price)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC, quote_id DESC) = 1)
WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY lead(trade_date) OVER by_day IS NULL"""

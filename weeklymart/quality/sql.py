"""Reference DuckDB queries that compute the expected quality reports from the same input tables."""

from weeklymart.operators.sql import (
    ATTRIBUTES,
    COMPANY_DOCUMENT_ROWS,
    COMPANY_RECORDS,
    MEASURES,
    LATEST_PRICES,
    LATEST_PROFILES,
    PRICE_DOCUMENT_ROWS,
    PRICE_RECORDS,
    QUOTE_BARS,
    WEEKLY_SERIES,
)

_KNOWN_SYMBOLS = (
    "known AS (SELECT symbol FROM dim_company UNION SELECT symbol FROM company_info)"
)

_STAGE_RECORDS = f"""{PRICE_RECORDS}, {COMPANY_RECORDS},
records AS (
    SELECT 'price' AS kind, file_path, run_no, reason, record FROM judged_price_records
    UNION ALL SELECT 'company', file_path, run_no, reason, record FROM judged_company_records)"""

RAW_QUARANTINE = f"""
WITH {PRICE_DOCUMENT_ROWS}, {COMPANY_DOCUMENT_ROWS}
SELECT 'price' AS kind, object_key, run_no, reason, body FROM judged_price_objects WHERE reason IS NOT NULL
UNION ALL SELECT 'company', object_key, run_no, reason, body FROM company_rows WHERE reason IS NOT NULL"""

CAST_FAILURE_REPORT = f"""
WITH {PRICE_DOCUMENT_ROWS},
readings AS (
    SELECT run_no, unnest(['date', '1. open', '2. high', '3. low', '4. close', '5. volume']) AS field_name,
        unnest([date_text, open_text, high_text, low_text, close_text, volume_text]) AS text,
        unnest([epoch(week_date), {MEASURES}]) IS NULL AS is_lost
    FROM price_rows),
commonest AS (
    SELECT run_no, field_name, text AS bad_text FROM readings WHERE is_lost AND text IS NOT NULL
    GROUP BY run_no, field_name, text
    QUALIFY row_number() OVER (PARTITION BY run_no, field_name ORDER BY count(*) DESC, text) = 1)
SELECT run_no, field_name, count(*) AS entries, count(*) - count(text) AS missing,
    count(text) FILTER (is_lost) AS unreadable, any_value(bad_text) AS commonest_bad_text
FROM readings LEFT JOIN commonest USING (run_no, field_name) GROUP BY run_no, field_name"""

DOCUMENT_FIELD_DRIFT = f"""
WITH {COMPANY_DOCUMENT_ROWS},
expected AS (
    SELECT run_no, documents, unnest((SELECT list(DISTINCT name) FROM company_members)) AS name
    FROM (SELECT run_no, count(*) AS documents FROM company_objects WHERE doc IS NOT NULL GROUP BY run_no)),
counts AS (
    SELECT run_no, name AS field_name, documents, count(object_key) AS present,
        count(object_key) - count(text) AS null_values
    FROM expected LEFT JOIN company_members USING (run_no, name) GROUP BY ALL)
SELECT *, CASE
    WHEN present > 0 AND lag(present) OVER runs = 0 THEN 'added'
    WHEN present = 0 AND lag(present) OVER runs > 0 THEN 'dropped' END AS drift
FROM counts WINDOW runs AS (PARTITION BY field_name ORDER BY run_no)"""

STAGE_LOAD_HISTORY = f"""
WITH {_STAGE_RECORDS},
files AS (
    SELECT *, first_value(file_path) OVER (PARTITION BY kind, body ORDER BY landed_at, file_path) AS original
    FROM (SELECT 'price' AS kind, * FROM price_stage_files UNION ALL SELECT 'company', * FROM company_stage_files))
SELECT kind, file_path, files.run_no, count(record) AS records_seen, count(record) - count(reason) AS records_loaded,
    CASE WHEN records_seen = 0 THEN 'empty' WHEN records_loaded = records_seen THEN 'loaded'
    WHEN records_loaded = 0 THEN 'failed' ELSE 'partly_loaded' END AS status,
    CASE WHEN records_seen > 0 AND original <> file_path THEN original END AS replay_of
FROM files LEFT JOIN records USING (kind, file_path) GROUP BY kind, file_path, files.run_no, original"""

REJECTED_STAGE_RECORDS = (
    f"WITH {_STAGE_RECORDS} SELECT * FROM records WHERE reason IS NOT NULL"
)

NULL_KEY_SPLIT = """
SELECT 'price' AS kind,
    CASE WHEN symbol IS NOT NULL THEN 'null_date' WHEN week_date IS NULL THEN 'null_both'
        ELSE 'null_symbol' END AS reason,
    symbol, week_date, close_price, NULL AS company_name, run_no, loaded_at
FROM stock_info WHERE symbol IS NULL OR week_date IS NULL
UNION ALL
SELECT 'company', 'null_symbol', symbol, NULL, NULL, company_name, run_no, loaded_at
FROM company_info WHERE symbol IS NULL"""

INVALID_BARS = f"""
SELECT symbol, week_date, {MEASURES}, run_no, CASE
    WHEN list_count([{MEASURES}]) < 5 THEN 'missing_measure'
    WHEN least(open_price, high_price, low_price, close_price) <= 0
        OR NOT isfinite(greatest(open_price, high_price, low_price, close_price)) THEN 'bad_price'
    WHEN stock_volume < 0 THEN 'negative_volume'
    WHEN high_price < low_price THEN 'high_below_low'
    WHEN greatest(open_price, close_price) > high_price OR least(open_price, close_price) < low_price
        THEN 'outside_range'
    END AS reason
FROM stock_info WHERE reason IS NOT NULL"""

DUPLICATE_KEY_REPORT = f"""
SELECT symbol, week_date, count(*) AS row_count, count(DISTINCT ({MEASURES})) AS versions,
    count(DISTINCT run_no) AS runs, max(in_run) AS most_in_one_run
FROM (SELECT *, count(*) OVER (PARTITION BY symbol, week_date, run_no) AS in_run FROM stock_info)
WHERE symbol IS NOT NULL AND week_date IS NOT NULL GROUP BY symbol, week_date HAVING count(*) > 1"""

ORPHAN_PRICES = f"""
WITH {_KNOWN_SYMBOLS},
spellings AS (
    SELECT symbol, translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling
    FROM (FROM known UNION SELECT symbol FROM stock_info))
SELECT symbol, count(*) AS row_count, count(DISTINCT week_date) AS dates, min(week_date) AS first_week,
    max(week_date) AS last_week,
    (SELECT min(symbol) FROM known JOIN spellings other USING (symbol)
        WHERE other.spelling = own.spelling) AS likely_symbol
FROM stock_info ANTI JOIN known USING (symbol) JOIN spellings own USING (symbol) GROUP BY symbol, own.spelling"""

MERGE_PREVIEW = f"""
WITH {_KNOWN_SYMBOLS},
stored AS (FROM fact_weekly_price JOIN dim_company USING (company_id) JOIN dim_date USING (date_id)),
judged AS (
    SELECT *, CASE
        WHEN symbol IS NULL OR week_date IS NULL THEN 'null_key'
        WHEN NOT EXISTS (FROM known WHERE known.symbol = price.symbol) THEN 'no_company'
        WHEN EXISTS (FROM stored WHERE stored.symbol = price.symbol AND stored.week_date = price.week_date)
        THEN 'already_stored' ELSE 'to_insert' END AS fate
    FROM stock_info price)
SELECT run_no, count(*) AS staged_rows, count(*) FILTER (fate = 'null_key') AS null_key,
    count(*) FILTER (fate = 'no_company') AS no_company, count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'to_insert') AS to_insert,
    count(DISTINCT (symbol, week_date)) FILTER (fate = 'to_insert') AS new_keys
FROM judged GROUP BY run_no"""

_CHANGED_MEASURES = ", ".join(
    f"CASE WHEN fact.{column} IS DISTINCT FROM staged.{column} THEN '{column}' END"
    for column in MEASURES.split(", ")
)
RESTATED_PRICES = f"""
WITH {LATEST_PRICES}
SELECT company_id, date_id, symbol, week_date, run_no, fact.close_price AS stored_close,
    staged.close_price AS staged_close, fact.stock_volume AS stored_volume, staged.stock_volume AS staged_volume,
    concat_ws(',', {_CHANGED_MEASURES}) AS changed_columns
FROM fact_weekly_price fact JOIN dim_company USING (company_id) JOIN dim_date USING (date_id)
JOIN newest_prices staged USING (symbol, week_date) WHERE changed_columns <> ''"""

IGNORED_COMPANY_CHANGES = f"WITH {LATEST_PROFILES}" + " UNION ALL ".join(
    f"""
    SELECT company_id, '{column}' AS column_name, symbol, CAST(kept.{column} AS VARCHAR) AS stored_value,
        CAST(staged.{column} AS VARCHAR) AS staged_value, run_no
    FROM dim_company kept JOIN newest_profiles staged USING (symbol)
    WHERE kept.{column} IS DISTINCT FROM staged.{column}"""
    for column in ATTRIBUTES.split(", ")
)

MART_CHECKS = """
SELECT 'date_rows' AS check_name, count(*) AS check_count FROM dim_date
UNION ALL SELECT 'company_rows', count(*) FROM dim_company
UNION ALL SELECT 'fact_rows', count(*) FROM fact_weekly_price
UNION ALL SELECT 'null_dates', count(*) FROM dim_date WHERE week_date IS NULL
UNION ALL SELECT 'null_symbols', count(*) FROM dim_company WHERE symbol IS NULL
UNION ALL SELECT 'repeated_dates', count(*) FROM (SELECT 1 FROM dim_date GROUP BY week_date HAVING count(week_date) > 1)
UNION ALL SELECT 'repeated_symbols', count(*) FROM (SELECT 1 FROM dim_company GROUP BY symbol HAVING count(symbol) > 1)
UNION ALL SELECT 'repeated_fact_keys', count(*)
    FROM (SELECT 1 FROM fact_weekly_price GROUP BY company_id, date_id HAVING count(*) > 1)
UNION ALL SELECT 'facts_without_company', count(*) FROM fact_weekly_price ANTI JOIN dim_company USING (company_id)
UNION ALL SELECT 'facts_without_date', count(*) FROM fact_weekly_price ANTI JOIN dim_date USING (date_id)
UNION ALL SELECT 'companies_without_facts', count(*) FROM dim_company ANTI JOIN fact_weekly_price USING (company_id)"""

DATES_OF_YEAR = """
SELECT dim_date.*, count(company_id) AS fact_rows, count(DISTINCT company_id) AS companies
FROM dim_date LEFT JOIN fact_weekly_price USING (date_id) WHERE cal_year = 2024 GROUP BY ALL"""

UNIVERSE_FRESHNESS = f"""
WITH {WEEKLY_SERIES}
SELECT symbol, count(DISTINCT list_id) AS lists, max(week_date) AS last_week,
    CAST((SELECT max(week_date) FROM dated_facts) AS DATE) - CAST(last_week AS DATE) AS days_behind, CASE
    WHEN count(company_id) = 0 THEN 'no_company' WHEN last_week IS NULL THEN 'no_prices'
    WHEN CAST(last_week AS DATE) + 7 <= (SELECT max(week_date) FROM dated_facts) THEN 'stale'
        ELSE 'current' END AS status
FROM symbol_universe LEFT JOIN dim_company USING (symbol) LEFT JOIN dated_facts USING (company_id) GROUP BY symbol"""

MISSING_WEEKS = f"""
WITH {WEEKLY_SERIES}, covered AS (SELECT DISTINCT company_id, week_start FROM dated_facts)
SELECT now.company_id, past.week_start + 7 AS gap_start, now.week_start - 7 AS gap_end,
    (gap_end - gap_start) // 7 + 1 AS weeks_missing
FROM covered now ASOF JOIN covered past ON past.company_id = now.company_id AND now.week_start > past.week_start
WHERE gap_start <= gap_end"""

RECONCILE_WEEKLY_WITH_DAILY = f"""
WITH {WEEKLY_SERIES}, {QUOTE_BARS},
facts AS (SELECT row_number() OVER () AS fact_no, * FROM dated_facts JOIN dim_company USING (company_id)),
daily AS (
    SELECT fact_no, count(*) AS quote_days, arg_max(quote.close_price, trade_date) AS daily_close,
        try_cast(sum(quote.stock_volume) AS BIGINT) AS daily_volume
    FROM facts JOIN counting_quotes quote USING (symbol, week_start) WHERE trade_date <= week_date GROUP BY fact_no)
SELECT company_id, symbol, week_date, close_price, stock_volume, quote_days, daily_close, daily_volume, CASE
    WHEN list_count([close_price, daily_close, stock_volume, daily_volume]) < 4 THEN 'incomplete'
    WHEN close_price = daily_close AND stock_volume = daily_volume THEN 'match' ELSE 'mismatch' END AS status
FROM facts JOIN daily USING (fact_no)"""

EXACT_STAGING_CARDINALITY = """
SELECT run_no, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
    count(DISTINCT (symbol, week_date)) AS weekly_keys
FROM stock_info WHERE symbol IS NOT NULL AND week_date IS NOT NULL GROUP BY ROLLUP (run_no)"""

EXACT_ROWS_PER_SYMBOL = """
SELECT run_no, symbol, count(*) AS symbol_rows, sum(count(*)) OVER (PARTITION BY run_no) AS run_rows
FROM stock_info WHERE symbol IS NOT NULL GROUP BY run_no, symbol"""

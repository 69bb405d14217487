"""DuckDB reference queries for each batch job's expected output over the same tables, excluding generated ids."""

from weeklymart.operators.sql import (
    ATTRIBUTES,
    COMPANY_DOCUMENT_ROWS,
    COMPANY_RECORDS,
    ATTRIBUTES_DESC,
    MEASURES_DESC,
    MEASURES,
    LATEST_PRICES,
    LATEST_PROFILES,
    PRICE_DOCUMENT_ROWS,
    PRICE_RECORDS,
    PROFILE,
    QUOTE_BARS,
)

_IS_WATCHED = "symbol IN (SELECT symbol FROM symbol_universe)"


def _nullify_stage_markers(*columns: str) -> str:
    return ", ".join(
        f"CASE WHEN {name} NOT IN ('', 'NULL', 'null') THEN {name} END AS {name}"
        for name in columns
    )


_STAGED_PROFILE = f"{_nullify_stage_markers(*PROFILE.split(', ')[:-1])}, market_cap"

# Merges the `prices` and `profiles` relations as one batch. New dimension rows have null ids, so they match no fact.
_INSERTED_FACTS = f"""
merged_dates AS (
    SELECT date_id, week_date FROM dim_date
    UNION ALL SELECT DISTINCT NULL, week_date FROM prices ANTI JOIN dim_date USING (week_date)),
merged_companies AS (
    SELECT company_id, {PROFILE} FROM dim_company
    UNION ALL SELECT DISTINCT NULL, {PROFILE} FROM profiles ANTI JOIN dim_company USING (symbol)),
inserted AS (
    SELECT symbol, company_name, market_cap, week_date, {MEASURES}
    FROM prices JOIN merged_companies USING (symbol) JOIN merged_dates USING (week_date)
    ANTI JOIN fact_weekly_price USING (company_id, date_id))"""

_MERGED_FACT = f"""
prices AS (FROM stock_info), profiles AS (FROM company_info), {_INSERTED_FACTS},
merged_fact AS (
    SELECT symbol, market_cap, week_date, {MEASURES}, false AS is_new
    FROM fact_weekly_price LEFT JOIN dim_company USING (company_id) LEFT JOIN dim_date USING (date_id)
    UNION ALL SELECT symbol, market_cap, week_date, {MEASURES}, true FROM inserted)"""

WEEKLY_BARS = f"WITH {QUOTE_BARS} SELECT * EXCLUDE (week_start) FROM quote_bars"

UNIVERSE_FILTER = f"SELECT * FROM stock_info WHERE {_IS_WATCHED}"

EXTRACT_PRICE_DOCUMENTS = f"WITH {QUOTE_BARS} SELECT symbol, week_date, {MEASURES} FROM quote_bars WHERE {_IS_WATCHED}"

EXTRACT_COMPANY_DOCUMENTS = (
    f"WITH {LATEST_PROFILES} SELECT {PROFILE} FROM newest_profiles WHERE {_IS_WATCHED}"
)

TRANSFORM_PRICE_DOCUMENTS = f"""
WITH {PRICE_DOCUMENT_ROWS} SELECT object_key, symbol, week_date, {MEASURES} FROM price_rows"""

TRANSFORM_COMPANY_DOCUMENTS = f"""
WITH {COMPANY_DOCUMENT_ROWS} SELECT object_key, {PROFILE} FROM company_rows WHERE reason IS NULL"""

TRANSFORM_AND_CONSUME = f"""
WITH {PRICE_DOCUMENT_ROWS}, {COMPANY_DOCUMENT_ROWS},
objects AS (
    SELECT 'price' AS kind, object_key FROM price_documents
    UNION ALL SELECT 'company', object_key FROM company_documents),
judged AS (
    SELECT 'price' AS kind, object_key, reason,
        (SELECT count(*) FROM price_entries entry WHERE entry.object_key = document.object_key) AS records
    FROM judged_price_objects document
    UNION ALL SELECT 'company', object_key, reason, CAST(reason IS NULL AS BIGINT) FROM company_rows)
SELECT kind, object_key,
    CASE WHEN records IS NULL THEN 'skipped' WHEN reason IS NULL THEN 'converted' ELSE 'quarantined' END AS outcome,
    coalesce(records, 0) AS rows_written
FROM objects LEFT JOIN judged USING (kind, object_key)"""

COPY_PRICE_STAGE = f"WITH {PRICE_RECORDS} SELECT file_path, symbol, week_date, {MEASURES} FROM price_records"

COPY_COMPANY_STAGE = (
    f"WITH {COMPANY_RECORDS} SELECT file_path, {PROFILE} FROM company_records"
)

COMPANY_STAGE_ROUNDTRIP = f"SELECT {_STAGED_PROFILE}, run_no FROM company_info"

PRICE_STAGE_ROUNDTRIP = f"SELECT {_nullify_stage_markers('symbol')}, week_date, {MEASURES}, run_no FROM stock_info"

DIM_DATE_INITIAL = """
SELECT DISTINCT week_date, year(week_date) AS cal_year, month(week_date) AS cal_month, day(week_date) AS cal_day,
    dayofweek(week_date) AS day_of_week
FROM stock_info"""

DIM_COMPANY_INITIAL = f"SELECT DISTINCT {PROFILE} FROM company_info"

BUILD_INITIAL_MART = f"""
SELECT symbol, market_cap, week_date, {MEASURES}
FROM stock_info JOIN ({DIM_COMPANY_INITIAL}) USING (symbol) WHERE week_date IS NOT NULL"""

CREATE_MART_FROM_STAGE = f"""
WITH {PRICE_RECORDS}, {COMPANY_RECORDS}
SELECT symbol, company_name, market_cap, week_date, year(week_date) AS cal_year, dayofweek(week_date) AS day_of_week,
    {MEASURES}
FROM price_records JOIN (SELECT DISTINCT {PROFILE} FROM company_records) USING (symbol) WHERE week_date IS NOT NULL"""

ASSIGN_SURROGATE_KEYS = """
SELECT symbol,
    (SELECT coalesce(max(company_id), 0) FROM dim_company) + row_number() OVER (ORDER BY symbol) AS company_id
FROM (SELECT symbol FROM stock_info UNION SELECT symbol FROM company_info EXCEPT SELECT symbol FROM dim_company)
WHERE symbol IS NOT NULL"""

MERGE_DIM_DATE = f"""
SELECT * EXCLUDE (date_id), false AS is_new FROM dim_date
UNION ALL SELECT *, true FROM ({DIM_DATE_INITIAL}) ANTI JOIN dim_date USING (week_date)"""

MERGE_DIM_COMPANY = f"""
SELECT {PROFILE}, false AS is_new FROM dim_company
UNION ALL SELECT *, true FROM ({DIM_COMPANY_INITIAL}) ANTI JOIN dim_company USING (symbol)"""

LOAD_INCREMENT = f"WITH {_MERGED_FACT} SELECT * FROM merged_fact"

LOAD_SCREENED_INCREMENT = f"""
WITH {LATEST_PROFILES},
companies AS (
    SELECT company_id, symbol, market_cap FROM dim_company
    UNION ALL SELECT NULL, symbol, market_cap FROM newest_profiles ANTI JOIN dim_company USING (symbol)),
prices AS (
    FROM stock_info
    WHERE week_date IS NOT NULL AND stock_volume >= 0 AND low_price > 0 AND isfinite(high_price)
        AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
    QUALIFY row_number() OVER (
        PARTITION BY symbol, week_date ORDER BY run_no DESC, loaded_at DESC, {MEASURES_DESC}) = 1)
SELECT symbol, market_cap, week_date, {MEASURES}, run_no
FROM prices JOIN companies USING (symbol) LEFT JOIN dim_date USING (week_date)
ANTI JOIN fact_weekly_price USING (company_id, date_id)"""

LOAD_RUNS_IN_ORDER = f"""
WITH new_companies AS (
    SELECT DISTINCT {PROFILE}, run_no FROM company_info ANTI JOIN dim_company USING (symbol)
    QUALIFY run_no = min(run_no) OVER (PARTITION BY symbol)),
companies AS (
    SELECT company_id, symbol, market_cap, NULL AS from_run FROM dim_company
    UNION ALL SELECT NULL, symbol, market_cap, run_no FROM new_companies)
SELECT run_no, symbol, market_cap, week_date, {MEASURES}
FROM stock_info JOIN companies USING (symbol) LEFT JOIN dim_date USING (week_date)
ANTI JOIN fact_weekly_price USING (company_id, date_id)
WHERE week_date IS NOT NULL AND (from_run IS NULL OR from_run <= run_no)
QUALIFY run_no = min(run_no) OVER (PARTITION BY symbol, week_date)"""

RESUME_STOPPED_LOAD = f"""
WITH {_MERGED_FACT},
date_rows AS (
    SELECT symbol, date_id, week_date
    FROM fact_weekly_price JOIN dim_company USING (company_id) LEFT JOIN dim_date USING (date_id)
    UNION SELECT symbol, date_id, week_date FROM prices JOIN merged_dates USING (week_date))
SELECT symbol, count(*) AS company_rows,
    (SELECT count(*) FROM merged_fact fact WHERE fact.symbol = company.symbol) AS fact_rows,
    (SELECT count(*) FROM date_rows WHERE date_rows.symbol = company.symbol) AS date_ids,
    (SELECT max(week_date) FROM merged_fact fact WHERE fact.symbol = company.symbol) AS last_week
FROM merged_companies company WHERE symbol IS NOT NULL GROUP BY symbol"""

DOCUMENTS_TO_MART = f"""
WITH {PRICE_DOCUMENT_ROWS}, {COMPANY_DOCUMENT_ROWS},
prices AS (SELECT {_nullify_stage_markers("symbol")}, CAST(week_date AS TIMESTAMP) AS week_date, {MEASURES} FROM price_rows),
profiles AS (SELECT {_STAGED_PROFILE} FROM company_rows WHERE reason IS NULL),
{_INSERTED_FACTS}
SELECT * FROM inserted WHERE EXISTS (FROM company_objects)"""

WATCH_LIST_TO_MART = f"""
WITH {QUOTE_BARS}, {LATEST_PROFILES},
prices AS (
    SELECT {_nullify_stage_markers("symbol")}, CAST(week_date AS TIMESTAMP) AS week_date,
        CASE WHEN isfinite(COLUMNS('.*_price')) THEN COLUMNS('.*_price') END, stock_volume
    FROM quote_bars WHERE {_IS_WATCHED}),
profiles AS (
    SELECT {_STAGED_PROFILE} FROM newest_profiles
    WHERE {_IS_WATCHED} AND greatest(length(symbol), length(asset_type), length(exchange_code), length(currency),
        length(company_name) - 50, length(country) - 20) <= 50),
{_INSERTED_FACTS}
SELECT * FROM inserted WHERE EXISTS (FROM newest_profiles WHERE {_IS_WATCHED})"""

RUN_GATED_LOADS = f"""
WITH RECURSIVE {PRICE_DOCUMENT_ROWS}, {COMPANY_DOCUMENT_ROWS},
runs AS (
    SELECT run_no, row_number() OVER (ORDER BY run_no) AS turn, min(landed_at) + INTERVAL 360 SECOND AS deadline
    FROM (FROM price_documents UNION ALL FROM company_documents) GROUP BY run_no),
objects AS (
    SELECT 'price' AS kind, run_no, turn, landed_at, reason FROM judged_price_objects JOIN runs USING (run_no)
    UNION ALL SELECT 'company', run_no, turn, landed_at, reason
    FROM company_rows JOIN company_objects USING (object_key, run_no) JOIN runs USING (run_no)),
gates AS (
    SELECT 0::BIGINT AS turn, 0::BIGINT AS last_loaded, NULL::VARCHAR AS missing_kind
    UNION ALL
    SELECT turn, CASE WHEN has_price AND has_company THEN turn ELSE last_loaded END,
        CASE WHEN NOT (has_price OR has_company) THEN 'both' WHEN NOT has_price THEN 'price'
            WHEN NOT has_company THEN 'company' END
    FROM (
        SELECT runs.turn, last_loaded, count(*) FILTER (kind = 'price') > 0 AS has_price,
            count(*) FILTER (kind = 'company') > 0 AS has_company
        FROM gates JOIN runs ON runs.turn = gates.turn + 1
        LEFT JOIN objects ON objects.turn > last_loaded AND objects.turn <= runs.turn AND landed_at <= deadline
        GROUP BY ALL)),
loads AS (
    SELECT run_no, missing_kind, min(run_no) FILTER (missing_kind IS NULL) OVER (ORDER BY run_no DESC) AS loaded_in
    FROM runs JOIN gates USING (turn)),
prices AS (
    SELECT {_nullify_stage_markers("symbol")}, CAST(week_date AS TIMESTAMP) AS week_date, loaded_in
    FROM price_rows JOIN loads USING (run_no)),
new_companies AS (
    FROM (SELECT DISTINCT {_STAGED_PROFILE}, loaded_in FROM company_rows JOIN loads USING (run_no) WHERE reason IS NULL)
    ANTI JOIN dim_company USING (symbol) QUALIFY loaded_in = min(loaded_in) OVER (PARTITION BY symbol)),
companies AS (
    SELECT company_id, symbol, NULL::INT AS from_run FROM dim_company
    UNION ALL SELECT NULL, symbol, loaded_in FROM new_companies),
inserted AS (
    SELECT loaded_in FROM prices JOIN companies USING (symbol) LEFT JOIN dim_date USING (week_date)
    ANTI JOIN fact_weekly_price USING (company_id, date_id)
    WHERE week_date IS NOT NULL AND (from_run IS NULL OR from_run <= loaded_in)
    QUALIFY loaded_in = min(loaded_in) OVER (PARTITION BY symbol, week_date)),
fates AS (SELECT run_no AS landed_in, loaded_in, reason FROM objects JOIN loads USING (run_no))
SELECT run_no, CASE WHEN missing_kind IS NULL THEN 'loaded' ELSE 'failed' END AS status, missing_kind,
    (SELECT count(*) FROM fates WHERE fates.loaded_in = run_no AND reason IS NULL) AS objects_converted,
    (SELECT count(reason) FROM fates WHERE fates.loaded_in = run_no) AS objects_quarantined,
    (SELECT count(*) FROM fates WHERE landed_in <= run_no AND (fates.loaded_in <= run_no) IS NOT TRUE)
        AS objects_waiting,
    (SELECT count(*) FROM inserted WHERE inserted.loaded_in = run_no) AS facts_inserted
FROM loads"""

RECLAIM_STORAGE = f"""
WITH {LATEST_PRICES}, {_MERGED_FACT},
changes AS (FROM newest_prices JOIN merged_companies USING (symbol) JOIN merged_dates USING (week_date)),
facts AS (
    SELECT 1 FROM changes UNION ALL SELECT 1 FROM fact_weekly_price ANTI JOIN changes USING (company_id, date_id))
SELECT *, live_rows AS stored_rows FROM (
    SELECT 'stock_info' AS table_name, count(*) AS live_rows FROM stock_info
    UNION ALL SELECT 'company_info', count(*) FROM company_info
    UNION ALL SELECT 'dim_date', count(*) FROM merged_dates
    UNION ALL SELECT 'dim_company', count(*) FROM merged_companies
    UNION ALL SELECT 'fact_weekly_price', count(*) FROM facts)"""

UPSERT_RESTATED_PRICES = f"""
WITH {LATEST_PRICES},
changes AS (FROM newest_prices JOIN dim_company USING (symbol) LEFT JOIN dim_date USING (week_date))
SELECT company_id, week_date, {MEASURES}, CASE
    WHEN EXISTS (
        FROM fact_weekly_price fact WHERE fact.company_id = changes.company_id AND fact.date_id = changes.date_id)
    THEN 'replaced' ELSE 'inserted' END AS outcome
FROM changes
UNION ALL
SELECT company_id, week_date, {MEASURES}, 'kept'
FROM fact_weekly_price ANTI JOIN changes USING (company_id, date_id) LEFT JOIN dim_date USING (date_id)"""

UPSERT_COMPANY_PROFILES = f"""
WITH {LATEST_PROFILES},
offered AS (SELECT {PROFILE}, ({ATTRIBUTES}) AS attributes FROM newest_profiles),
known AS (SELECT symbol, ({ATTRIBUTES}) AS attributes FROM dim_company)
SELECT {PROFILE}, CASE
    WHEN known.symbol IS NULL THEN 'inserted'
    WHEN offered.attributes IS DISTINCT FROM known.attributes THEN 'updated' ELSE 'kept' END AS outcome
FROM offered LEFT JOIN known USING (symbol)
UNION ALL SELECT {PROFILE}, 'kept' FROM dim_company ANTI JOIN offered USING (symbol)"""

COMPANY_HISTORY = f"""
WITH per_run AS (
    SELECT *, ({PROFILE}) AS profile FROM company_info WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, run_no ORDER BY loaded_at DESC, {ATTRIBUTES_DESC}) = 1),
starts AS (FROM per_run QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY symbol ORDER BY run_no))
SELECT symbol, row_number() OVER runs AS version_no, {ATTRIBUTES}, run_no AS from_run,
    lead(run_no) OVER runs AS until_run, lead(run_no) OVER runs IS NULL AS is_current
FROM starts WINDOW runs AS (PARTITION BY symbol ORDER BY run_no)"""

PRICES_WITH_PROFILE_AS_OF = """
SELECT price.symbol, week_date, close_price, price.run_no, price.loaded_at, profile.loaded_at AS profile_loaded_at,
    sector, market_cap
FROM stock_info price ASOF LEFT JOIN (
    FROM company_info QUALIFY row_number() OVER (
        PARTITION BY symbol, loaded_at ORDER BY run_no DESC, market_cap DESC NULLS LAST, sector DESC NULLS LAST) = 1
) profile ON profile.symbol = price.symbol AND price.loaded_at >= profile.loaded_at"""

REDRIVE_ORPHANS = f"""
WITH held AS (
    SELECT *, (SELECT min(run_no) FROM company_info profile WHERE profile.symbol = price.symbol) AS released_run
    FROM stock_info price ANTI JOIN dim_company USING (symbol) WHERE symbol IS NOT NULL AND week_date IS NOT NULL)
SELECT symbol, week_date, {MEASURES}, run_no, released_run, CASE
    WHEN released_run IS NULL THEN 'waiting'
    WHEN EXISTS (
        FROM stock_info sent
        WHERE sent.symbol = held.symbol AND sent.week_date = held.week_date AND sent.run_no = held.released_run)
    THEN 'resent' ELSE 'recovered' END AS status
FROM held WHERE released_run IS NULL OR released_run > run_no"""

COMPACT_MART = f"""
SELECT kept_id AS company_id, date_id, symbol, week_date, {MEASURES}, count(*) OVER weeks AS rows_merged
FROM fact_weekly_price
JOIN (SELECT *, min(company_id) OVER (PARTITION BY symbol) AS kept_id FROM dim_company) USING (company_id)
JOIN dim_date USING (date_id)
WHERE symbol IS NOT NULL AND week_date IS NOT NULL
WINDOW weeks AS (PARTITION BY symbol, date_trunc('week', week_date))
QUALIFY row_number() OVER (weeks ORDER BY week_date DESC, {MEASURES_DESC}, date_id) = 1"""

EXPORT_MART_BY_YEAR = f"""
SELECT company_id, date_id, symbol, company_name, exchange_code, currency, country, sector, industry,
    week_date, cal_year, cal_month, {MEASURES}
FROM fact_weekly_price JOIN dim_company USING (company_id) JOIN dim_date USING (date_id)"""

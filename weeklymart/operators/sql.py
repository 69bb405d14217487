"""The shared operators restated as DuckDB common table expressions, from which the other `sql` modules start.

The SQL is written for plainness, not speed. No job runs it; the tests hold the queries to it.
"""

MEASURES = "open_price, high_price, low_price, close_price, stock_volume"
ATTRIBUTES = "asset_type, company_name, description, exchange_code, currency, country, sector, industry, market_cap"
PROFILE = f"symbol, {ATTRIBUTES}"

MEASURES_DESC = ", ".join(
    f"{column} DESC NULLS LAST" for column in MEASURES.split(", ")
)
ATTRIBUTES_DESC = ", ".join(
    f"{column} DESC NULLS LAST" for column in ATTRIBUTES.split(", ")
)

_DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_WHITESPACE_PATTERN = r"\s*"
_IS_TOO_LONG = """(greatest(length(symbol), length(asset_type), length(exchange_code), length(currency)) > 50
    OR length(company_name) > 100 OR length(country) > 70)"""


def _cast_date(text: str) -> str:
    is_date = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    return f"CASE WHEN {is_date} THEN try_cast({text} AS DATE) END"


def _cast_double(text: str, blanks: str = "") -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{blanks}{_DECIMAL_PATTERN}{blanks}') AND isfinite({value}) THEN {value} END"


def _cast_bigint(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '[+-]?\d+') THEN try_cast({text} AS BIGINT) END"


def _truncate_to_bigint(text: str) -> str:
    value = f"try_cast(trunc(try_cast({text} AS DECIMAL(38, 18))) AS BIGINT)"
    return rf"CASE WHEN regexp_full_match({text}, '\s*{_DECIMAL_PATTERN}\s*') THEN {value} END"


def _json_objects(table: str, prefix: str) -> str:
    return f"""
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
    FROM {table} WHERE starts_with(object_key, '{prefix}') AND ends_with(object_key, '.json')"""


_FIELDS = """list_transform(
    list_transform(
        regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END),
    lambda text: CASE WHEN text NOT IN ('', 'NULL', 'null') THEN text END)"""

PRICE_DOCUMENT_ROWS = rf"""
price_objects AS ({_json_objects("price_documents", "raw_data/stock_info/")}),
judged_price_objects AS (
    SELECT *, doc ->> '$."Meta Data"."2. Symbol"' AS symbol, CASE
        WHEN regexp_full_match(body, '\s*') THEN 'empty_file'
        WHEN doc IS NULL THEN 'malformed'
        WHEN symbol IS NULL OR json_type(doc, '$."Weekly Time Series"') IS DISTINCT FROM 'OBJECT' THEN 'missing_keys'
        WHEN len(json_keys(doc, '$."Weekly Time Series"')) = 0 THEN 'empty_series' END AS reason
    FROM price_objects),
price_entries AS (
    SELECT object_key, run_no, symbol, entry.key AS date_text,
        entry.value ->> '$."1. open"' AS open_text, entry.value ->> '$."2. high"' AS high_text,
        entry.value ->> '$."3. low"' AS low_text, entry.value ->> '$."4. close"' AS close_text,
        entry.value ->> '$."5. volume"' AS volume_text
    FROM (FROM judged_price_objects WHERE reason IS NULL), json_each(doc, '$."Weekly Time Series"') entry
    QUALIFY row_number() OVER (PARTITION BY object_key, entry.key ORDER BY entry.id DESC) = 1),
price_rows AS (
    SELECT *, {_cast_date("date_text")} AS week_date,
        {_cast_double("open_text", _WHITESPACE_PATTERN)} AS open_price, {_cast_double("high_text", _WHITESPACE_PATTERN)} AS high_price,
        {_cast_double("low_text", _WHITESPACE_PATTERN)} AS low_price, {_cast_double("close_text", _WHITESPACE_PATTERN)} AS close_price,
        {_truncate_to_bigint("volume_text")} AS stock_volume
    FROM price_entries)"""

COMPANY_DOCUMENT_ROWS = rf"""
company_objects AS ({_json_objects("company_documents", "raw_data/company_info/")}),
company_members AS (
    SELECT object_key, run_no, member.key AS name, member.value ->> '$' AS text
    FROM company_objects, json_each(doc) member
    QUALIFY row_number() OVER (PARTITION BY object_key, member.key ORDER BY member.id DESC) = 1),
company_rows AS (
    SELECT object_key, run_no, body, members['Symbol'] AS symbol, members['AssetType'] AS asset_type,
        members['Name'] AS company_name, members['Description'] AS description, members['Exchange'] AS exchange_code,
        members['Currency'] AS currency, members['Country'] AS country, members['Sector'] AS sector,
        members['Industry'] AS industry, {_truncate_to_bigint("members['MarketCapitalization']")} AS market_cap, CASE
        WHEN regexp_full_match(body, '\s*') THEN 'empty_file'
        WHEN doc IS NULL THEN 'malformed'
        WHEN symbol IS NULL OR NOT list_has_all(json_keys(doc), ['Symbol', 'AssetType', 'Name', 'Description',
            'Exchange', 'Currency', 'Country', 'Sector', 'Industry', 'MarketCapitalization']) THEN 'missing_keys'
        WHEN {_IS_TOO_LONG} THEN 'too_long' END AS reason
    FROM company_objects
    LEFT JOIN (SELECT object_key, map(list(name), list(text)) AS members FROM company_members GROUP BY ALL)
        USING (object_key))"""

PRICE_RECORDS = rf"""
price_lines AS (
    SELECT file_path, run_no, record, {_FIELDS} AS f
    FROM (SELECT *, unnest(string_split_regex(body, '\r?\n')[2:]) AS record FROM price_stage_files)
    WHERE record <> ''),
judged_price_records AS (
    SELECT file_path, run_no, record, f[1] AS symbol, CAST({_cast_date("f[2]")} AS TIMESTAMP) AS week_date,
        {_cast_double("f[3]")} AS open_price, {_cast_double("f[4]")} AS high_price, {_cast_double("f[5]")} AS low_price,
        {_cast_double("f[6]")} AS close_price, {_cast_bigint("f[7]")} AS stock_volume, CASE
        WHEN len(f) <> 7 THEN 'field_count'
        WHEN list_count(f[2:]) <> list_count([epoch(week_date), {MEASURES}]) THEN 'unreadable_value' END AS reason
    FROM price_lines),
price_records AS (FROM judged_price_records WHERE reason IS NULL)"""

COMPANY_RECORDS = rf"""
company_lines AS (
    SELECT file_path, run_no, regexp_replace(line, '\r$', '') AS record, {_FIELDS} AS f
    FROM (
        SELECT *, unnest(regexp_extract_all(
            body, '\n((?:"(?:[^"]|"")*"?)?[^,\n]*(?:,(?:"(?:[^"]|"")*"?)?[^,\n]*)*)', 1)) AS line
        FROM company_stage_files)
    WHERE record <> ''),
judged_company_records AS (
    SELECT file_path, run_no, record, f[1] AS symbol, f[2] AS asset_type, f[3] AS company_name, f[4] AS description,
        f[5] AS exchange_code, f[6] AS currency, f[7] AS country, f[8] AS sector, f[9] AS industry,
        {_cast_bigint("f[10]")} AS market_cap, CASE
        WHEN len(f) <> 10 THEN 'field_count'
        WHEN f[10] IS NOT NULL AND market_cap IS NULL THEN 'unreadable_value'
        WHEN {_IS_TOO_LONG} THEN 'too_long' END AS reason
    FROM company_lines),
company_records AS (FROM judged_company_records WHERE reason IS NULL)"""

QUOTE_BARS = """
counting_quotes AS (
    SELECT *, CAST(date_trunc('week', trade_date) AS DATE) AS week_start
    FROM daily_quotes WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC, quote_id DESC) = 1),
quote_bars AS (
    SELECT symbol, week_start, max(trade_date) AS week_date, arg_min(open_price, trade_date) AS open_price,
        max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
        try_cast(sum(stock_volume) AS BIGINT) AS stock_volume, count(*) AS quote_days
    FROM counting_quotes GROUP BY symbol, week_start)"""

LATEST_PRICES = f"""
newest_prices AS (
    FROM stock_info WHERE symbol IS NOT NULL AND week_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, week_date ORDER BY run_no DESC, loaded_at DESC, {MEASURES_DESC}) = 1)"""

LATEST_PROFILES = f"""
newest_profiles AS (
    FROM company_info WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY run_no DESC, loaded_at DESC, {ATTRIBUTES_DESC}) = 1)"""

WEEKLY_SERIES = """
dated_facts AS (
    SELECT fact_weekly_price.*, week_date, CAST(date_trunc('week', week_date) AS DATE) AS week_start
    FROM fact_weekly_price JOIN dim_date USING (date_id) WHERE week_date IS NOT NULL),
priced_facts AS (FROM dated_facts WHERE close_price > 0 AND isfinite(close_price)),
closes AS (
    SELECT company_id, week_start, close_price FROM priced_facts
    QUALIFY row_number() OVER (PARTITION BY company_id, week_start ORDER BY week_date DESC, close_price DESC) = 1),
returns AS (
    SELECT now.company_id, now.week_start, now.close_price / past.close_price - 1 AS weekly_return
    FROM closes now JOIN closes past ON past.company_id = now.company_id AND past.week_start = now.week_start - 7),
volumes AS (
    SELECT company_id, week_start, max(stock_volume) AS stock_volume
    FROM dated_facts WHERE stock_volume > 0 GROUP BY ALL)"""

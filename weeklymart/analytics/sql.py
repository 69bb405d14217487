"""DuckDB reference queries that define the expected analytics results over the same tables."""

from weeklymart.operators.sql import MEASURES_DESC, WEEKLY_SERIES

MONTHLY_BARS = f"""
WITH {WEEKLY_SERIES},
bars AS (
    FROM dated_facts
    QUALIFY row_number() OVER (PARTITION BY company_id, week_start ORDER BY week_date DESC, {MEASURES_DESC}) = 1)
SELECT company_id, CAST(date_trunc('month', week_date) AS DATE) AS month_start,
    arg_min(open_price, week_date) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price, arg_max(close_price, week_date) AS close_price,
    try_cast(sum(stock_volume) AS BIGINT) AS stock_volume, count(*) AS week_count
FROM bars GROUP BY company_id, month_start"""

WEEKLY_RETURNS = f"""
WITH {WEEKLY_SERIES}
SELECT now.*, weekly_return, now.close_price / past.close_price - 1 AS yearly_return
FROM closes now LEFT JOIN returns USING (company_id, week_start)
LEFT JOIN closes past ON past.company_id = now.company_id AND past.week_start = now.week_start - 7 * 52"""

HIGH_LOW_52_WEEKS = f"""
WITH {WEEKLY_SERIES}
SELECT now.*, max(other.close_price) AS high_52, min(other.close_price) AS low_52,
    count(*) > 1 AND count(*) FILTER (other.close_price >= now.close_price) = 1 AS new_high,
    count(*) > 1 AND count(*) FILTER (other.close_price <= now.close_price) = 1 AS new_low
FROM closes now JOIN closes other USING (company_id)
WHERE other.week_start BETWEEN now.week_start - 7 * 51 AND now.week_start
GROUP BY now.company_id, now.week_start, now.close_price"""

TOP_MOVERS = f"""
WITH {WEEKLY_SERIES}
SELECT week_start, CASE WHEN weekly_return > 0 THEN 'gain' ELSE 'loss' END AS direction,
    CAST(row_number() OVER (PARTITION BY week_start, weekly_return > 0
        ORDER BY abs(weekly_return) DESC, company_id) AS INT) AS place,
    company_id, symbol, weekly_return
FROM returns LEFT JOIN dim_company USING (company_id) WHERE weekly_return <> 0 QUALIFY place <= 10"""

MOVING_AVERAGE_CROSSOVERS = f"""
WITH {WEEKLY_SERIES},
averages AS (
    SELECT company_id, week_start,
        CASE WHEN count(*) OVER last_10 = 10 THEN avg(close_price) OVER last_10 END AS average_10,
        CASE WHEN count(*) OVER last_40 = 40 THEN avg(close_price) OVER last_40 END AS average_40
    FROM closes
    WINDOW last_10 AS (PARTITION BY company_id ORDER BY week_start ROWS 9 PRECEDING),
        last_40 AS (PARTITION BY company_id ORDER BY week_start ROWS 39 PRECEDING))
SELECT * EXCLUDE (above),
    CASE above - lag(above) OVER (PARTITION BY company_id ORDER BY week_start) WHEN 1 THEN 'up' WHEN -1 THEN 'down' END
    AS crossing
FROM (SELECT *, CAST(average_10 > average_40 * 1.000000001 AS INT) AS above FROM averages)"""

EXPONENTIAL_TREND = f"""
WITH {WEEKLY_SERIES},
averages AS (
    SELECT company_id, week_start,
        list_reduce(list(close_price) OVER so_far, lambda mean, x: mean + 2 / 13 * (x - mean)) AS ema_12,
        list_reduce(list(close_price) OVER so_far, lambda mean, x: mean + 2 / 27 * (x - mean)) AS ema_26
    FROM closes WINDOW so_far AS (PARTITION BY company_id ORDER BY week_start))
SELECT *, ema_12 - ema_26 AS macd,
    list_reduce(list(ema_12 - ema_26) OVER so_far, lambda mean, x: mean + 2 / 10 * (x - mean)) AS signal_line
FROM averages WINDOW so_far AS (PARTITION BY company_id ORDER BY week_start)"""

ROLLING_VOLATILITY = f"""
WITH {WEEKLY_SERIES}
SELECT company_id, now.week_start, count(*) AS observations,
    CASE WHEN count(*) >= 13 THEN stddev_samp(other.weekly_return) * sqrt(52) END AS volatility
FROM returns now JOIN returns other USING (company_id)
WHERE other.week_start BETWEEN now.week_start - 7 * 25 AND now.week_start GROUP BY company_id, now.week_start"""

MAX_DRAWDOWN = f"""
WITH {WEEKLY_SERIES},
troughs AS (
    SELECT company_id, week_start AS trough, peak, 1 - close_price / peak AS max_drawdown
    FROM (SELECT *, max(close_price) OVER (PARTITION BY company_id ORDER BY week_start) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY max_drawdown DESC, week_start) = 1)
SELECT company_id, max_drawdown,
    min(week_start) FILTER (max_drawdown > 0 AND week_start <= trough AND close_price = peak) AS peak_week,
    min(trough) FILTER (max_drawdown > 0) AS trough_week,
    min(week_start) FILTER (max_drawdown > 0 AND week_start > trough AND close_price >= peak) AS recovery_week
FROM troughs JOIN closes USING (company_id) GROUP BY company_id, max_drawdown"""

MARKET_BETA = f"""
WITH {WEEKLY_SERIES}
SELECT company_id, count(*) AS observations,
    CASE WHEN count(DISTINCT market) > 1 THEN covar_pop(weekly_return, market) / var_pop(market) END AS beta,
    avg(weekly_return) - beta * avg(market) AS alpha,
    CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT weekly_return) > 1 THEN corr(weekly_return, market) END
    AS correlation
FROM (SELECT *, avg(weekly_return) OVER (PARTITION BY week_start) AS market FROM returns)
GROUP BY company_id HAVING count(*) >= 26"""

INDUSTRY_LEADER_CORRELATION = f"""
WITH {WEEKLY_SERIES},
leaders AS (
    SELECT company_id AS leader_id, industry FROM dim_company WHERE market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY industry ORDER BY market_cap DESC, company_id) <= 5)
SELECT own.company_id, leader_id, industry, count(*) AS observations,
    CASE WHEN count(DISTINCT own.weekly_return) > 1 AND count(DISTINCT led.weekly_return) > 1
    THEN corr(own.weekly_return, led.weekly_return) END AS correlation
FROM returns own JOIN dim_company USING (company_id) JOIN leaders USING (industry)
JOIN returns led ON led.company_id = leader_id AND led.week_start = own.week_start
WHERE own.company_id <> leader_id GROUP BY own.company_id, leader_id, industry HAVING count(*) >= 26"""

VOLUME_SPIKES = f"""
WITH {WEEKLY_SERIES}
SELECT now.*, median(CAST(other.stock_volume AS DOUBLE)) AS median_volume,
    now.stock_volume / median_volume AS volume_ratio
FROM volumes now JOIN volumes other USING (company_id)
WHERE other.week_start BETWEEN now.week_start - 7 * 26 AND now.week_start - 7
GROUP BY now.company_id, now.week_start, now.stock_volume
HAVING count(*) >= 13 AND now.stock_volume > 3 * median_volume"""

SECTOR_TURNOVER_ROLLUP = """
SELECT CAST(grouping(cal_year) + grouping(sector) + grouping(industry) AS INT) AS rollup_level,
    cal_year, sector, industry, count(*) AS bars, count(DISTINCT company_id) AS companies, sum(turnover) AS turnover
FROM (
    SELECT company_id, date_id, max(close_price * stock_volume) AS turnover FROM fact_weekly_price
    WHERE close_price > 0 AND isfinite(close_price) AND stock_volume >= 0 GROUP BY company_id, date_id)
JOIN dim_company USING (company_id) JOIN dim_date USING (date_id)
GROUP BY ROLLUP (cal_year, sector, industry) HAVING count(*) > 0"""

MARKET_CAP_RANKING = """
SELECT symbol, sector, market_cap, rank() OVER largest_first AS cap_rank,
    market_cap / sum(market_cap) OVER whole_sector AS cap_share,
    sum(market_cap) OVER largest_first / sum(market_cap) OVER whole_sector AS cumulative_share
FROM (
    FROM dim_company WHERE symbol IS NOT NULL AND market_cap > 0
    QUALIFY company_id = min(company_id) OVER (PARTITION BY symbol))
WINDOW whole_sector AS (PARTITION BY sector), largest_first AS (PARTITION BY sector ORDER BY market_cap DESC)"""

CAPPED_INDEX_WEIGHTS = """
WITH RECURSIVE members AS (
    SELECT company_id, sector, 5 / count(*) OVER whole_sector AS weight_limit,
        market_cap / sum(market_cap) OVER whole_sector AS raw_weight
    FROM dim_company WHERE sector IS NOT NULL AND market_cap > 0 WINDOW whole_sector AS (PARTITION BY sector)),
passes (sector, capped, factor) AS (
    SELECT DISTINCT sector, CAST(0 AS BIGINT), CAST(1 AS DOUBLE) FROM members
    UNION ALL
    SELECT sector, count(*) FILTER (is_over),
        (1 - sum(weight_limit) FILTER (is_over)) / sum(raw_weight) FILTER (NOT is_over)
    FROM (SELECT *, raw_weight * factor > weight_limit AS is_over FROM members JOIN passes USING (sector))
    GROUP BY sector, capped HAVING count(*) FILTER (is_over) > capped)
SELECT members.*, least(weight_limit, raw_weight * factor) AS capped_weight
FROM members JOIN (SELECT sector, arg_max(factor, capped) AS factor FROM passes GROUP BY sector) USING (sector)"""

SECTOR_INDEX = f"""
WITH {WEEKLY_SERIES}
SELECT *, 100 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY week_start) AS index_level
FROM (
    SELECT sector, week_start, count(*) AS members, sum(weekly_return * market_cap) / sum(market_cap) AS sector_return
    FROM returns JOIN dim_company USING (company_id) WHERE sector IS NOT NULL AND market_cap > 0 GROUP BY ALL)"""

LINK_COMPANY_LISTINGS = """
WITH RECURSIVE names AS (
    SELECT DISTINCT symbol, lower(trim(company_name, ' ')) AS name
    FROM (SELECT symbol, company_name FROM dim_company UNION SELECT symbol, company_name FROM company_info)
    WHERE symbol IS NOT NULL),
reached (symbol, other) AS (
    SELECT symbol, symbol FROM names
    UNION
    SELECT reached.symbol, sharer.symbol
    FROM reached JOIN names held ON held.symbol = other JOIN names sharer USING (name)
    WHERE name NOT IN ('', 'none', 'null'))
SELECT symbol, min(other) AS issuer_symbol, count(*) AS group_size FROM reached GROUP BY symbol"""

RETURNS_WITH_SECTOR = f"""
WITH {WEEKLY_SERIES} SELECT returns.*, sector FROM returns LEFT JOIN dim_company USING (company_id)"""

BACKTEST_MOMENTUM = f"""
WITH {WEEKLY_SERIES},
members AS (
    SELECT company_id, last.week_start + 7 AS week_start,
        1 + 5 * (row_number() OVER (week ORDER BY recent.close_price / old.close_price, company_id) - 1)
            // count(*) OVER week AS portfolio
    FROM closes last JOIN closes recent USING (company_id) JOIN closes old USING (company_id)
    WHERE recent.week_start = last.week_start - 7 * 4 AND old.week_start = last.week_start - 7 * 52
    WINDOW week AS (PARTITION BY last.week_start)),
earlier AS (SELECT company_id, week_start + 7 AS week_start, portfolio, true AS stayed FROM members),
weeks AS (
    SELECT week_start, CAST(portfolio AS INT) AS portfolio, count(*) AS members, count(*) - count(stayed) AS entrants,
        avg(coalesce(weekly_return, 0)) AS portfolio_return
    FROM members LEFT JOIN returns USING (company_id, week_start)
    LEFT JOIN earlier USING (company_id, week_start, portfolio)
    GROUP BY ALL HAVING count(weekly_return) > 0)
SELECT *, product(1 + portfolio_return) OVER (PARTITION BY portfolio ORDER BY week_start) AS growth FROM weeks"""

# The minimum risk is omitted: it requires solving a quadratic program, which SQL cannot express.
MINIMUM_RISK_PORTFOLIOS = f"""
WITH {WEEKLY_SERIES},
members AS (
    SELECT *, count(*) OVER (PARTITION BY list_id) AS list_size
    FROM (SELECT DISTINCT list_id, symbol FROM symbol_universe)
    JOIN (SELECT symbol, min(company_id) AS company_id FROM dim_company GROUP BY ALL) USING (symbol)
    WHERE company_id IN (SELECT company_id FROM returns GROUP BY ALL HAVING count(*) >= 26)),
full_weeks AS (
    SELECT list_id, week_start, avg(weekly_return) AS mean_return FROM members JOIN returns USING (company_id)
    GROUP BY ALL HAVING count(*) = max(list_size)),
lists AS (
    SELECT list_id, count(*) AS observations, stddev_samp(mean_return) * sqrt(52) AS equal_weight_risk
    FROM full_weeks GROUP BY ALL HAVING observations >= 26)
SELECT list_id, symbol, observations, equal_weight_risk FROM members JOIN lists USING (list_id)"""

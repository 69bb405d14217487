"""DuckDB SQL over the same tables for the model output columns that do not depend on model fitting."""

from weeklymart.operators.sql import MEASURES_DESC, MEASURES, WEEKLY_SERIES

CLASSIFY_SECTOR = """
SELECT company_id, nullif(nullif(sector, ''), 'None') AS known_sector,
    CASE WHEN known_sector IS NULL THEN 'unlabelled' WHEN company_id % 5 = 0 THEN 'test' ELSE 'train' END AS row_role
FROM dim_company WHERE description IS NOT NULL"""

FORECAST_VOLUME = f"""
WITH {WEEKLY_SERIES}
SELECT company_id, now.week_start, ln(now.stock_volume) AS log_volume,
    ln(arg_max(past.stock_volume, past.week_start)) AS previous_log_volume
FROM volumes now JOIN volumes past USING (company_id)
WHERE now.week_start >= DATE '2024-01-01' AND past.week_start BETWEEN now.week_start - 28 AND now.week_start - 7
GROUP BY ALL HAVING count(*) = 4"""

FIT_VOLATILITY_MODEL = f"""
WITH {WEEKLY_SERIES}
SELECT company_id, count(*) AS observations, avg(weekly_return * weekly_return) AS base_variance
FROM returns GROUP BY company_id HAVING observations >= 52 AND base_variance > 0"""

CLUSTER_COMPANIES = f"""
WITH {WEEKLY_SERIES}
SELECT company_id, typical_move, log_volume
FROM (SELECT company_id, median(abs(weekly_return)) AS typical_move FROM returns GROUP BY ALL HAVING count(*) >= 26)
JOIN (SELECT company_id, avg(ln(stock_volume)) AS log_volume FROM priced_facts WHERE stock_volume > 0 GROUP BY ALL)
    USING (company_id)"""

SCORE_PRICE_ANOMALIES = f"SELECT symbol, week_date, {MEASURES}, run_no FROM stock_info"

INFER_SHARE_SPLITS = f"""
WITH {WEEKLY_SERIES}
SELECT company_id, week_start, week_date, {MEASURES} FROM dated_facts
QUALIFY row_number() OVER (PARTITION BY company_id, week_start ORDER BY week_date DESC, {MEASURES_DESC}) = 1"""

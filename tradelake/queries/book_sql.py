"""DuckDB SQL reference implementations of the queries in ``book``."""

from tradelake.queries.rules_sql import TODAY

EXPOSURE_ROLLUP = """
    SELECT (3 - grouping(counterparty) - grouping(trade_status))::INT AS depth, currency, counterparty, trade_status,
           count(*) AS trades, count(*) FILTER (version > 1) AS amended_trades,
           sum(notional) AS total_notional, max(notional) AS max_notional
    FROM valid_trades GROUP BY currency, ROLLUP (counterparty, trade_status)"""

MATURITY_LADDER = f"""
    WITH active AS (
        SELECT currency, notional, maturity_date - {TODAY} AS days,
               CASE WHEN days <= 7 THEN 1 WHEN days <= 30 THEN 2 WHEN days <= 90 THEN 3 WHEN days <= 365 THEN 4
                    WHEN days <= 1825 THEN 5 ELSE 6 END AS bucket_no
        FROM valid_trades WHERE trade_status = 'ACTIVE' AND maturity_date >= {TODAY})
    SELECT *, sum(total_notional) OVER (PARTITION BY currency ORDER BY bucket_no) AS cumulative_notional
    FROM (
        SELECT currency, bucket_no, count(notional) AS trades, coalesce(sum(notional), 0) AS total_notional
        FROM (SELECT currency, unnest([1, 2, 3, 4, 5, 6]) AS bucket_no FROM (SELECT DISTINCT currency FROM active))
        LEFT JOIN active USING (currency, bucket_no)
        GROUP BY ALL)"""

OUTSTANDING_NOTIONAL_BY_DAY = """
    WITH days AS (
        SELECT currency, DATE '2024-08-01' + unnest(range(DATE '2031-08-01' - DATE '2024-08-01'))::INT AS book_date
        FROM (SELECT DISTINCT currency FROM valid_trades)),
    sound AS (SELECT * FROM valid_trades WHERE maturity_date >= execution_date),
    moves AS (
        SELECT currency, execution_date AS day, count(*) AS trades, sum(notional) AS total FROM sound GROUP BY ALL
        UNION ALL SELECT currency, maturity_date + 1, -count(*), -sum(notional) FROM sound GROUP BY 1, 2),
    live AS (
        SELECT d.currency, book_date, coalesce(sum(trades), 0)::BIGINT AS live_trades,
               coalesce(sum(total), 0) AS live_notional
        FROM days d LEFT JOIN moves m ON m.currency = d.currency AND m.day <= d.book_date GROUP BY ALL)
    SELECT l.*, count(notional) AS maturing_trades, coalesce(sum(notional), 0) AS maturing_notional
    FROM live l LEFT JOIN sound s ON s.currency = l.currency AND s.maturity_date = l.book_date GROUP BY ALL"""

LARGEST_ACTIVE_TRADES = f"""
    SELECT counterparty, currency,
           row_number() OVER (PARTITION BY counterparty, currency ORDER BY notional DESC, trade_id)::INT AS size_rank,
           trade_id, notional, maturity_date, sum(notional) OVER (PARTITION BY counterparty, currency) AS pair_notional,
           notional::DOUBLE / pair_notional::DOUBLE AS pair_share
    FROM valid_trades WHERE trade_status = 'ACTIVE' AND maturity_date >= {TODAY} AND notional > 0
    QUALIFY size_rank <= 10"""

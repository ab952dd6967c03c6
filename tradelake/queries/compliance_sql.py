"""DuckDB SQL equivalents of the queries in ``compliance``."""

from tradelake.queries.rules_sql import CURRENCIES, REASON_CODE, TERM_COLUMNS, TODAY

REJECTION_REASON_SUMMARY = f"""
    WITH months AS (
        SELECT date_trunc('month', etl_date)::DATE AS batch_month, {REASON_CODE} AS reason_code, count(*) AS rejections,
               count(DISTINCT trade_id) AS trades, count(DISTINCT counterparty) AS counterparties
        FROM rejected_trades GROUP BY ALL)
    SELECT m.*, m.rejections / sum(m.rejections) OVER (PARTITION BY m.batch_month) AS month_share,
           coalesce(p.rejections, 0) AS previous_rejections
    FROM months m
    LEFT JOIN months p ON p.reason_code = m.reason_code AND p.batch_month + INTERVAL 1 MONTH = m.batch_month"""

REJECTION_RESOLUTION = f"""
    SELECT trade_id, r.version, r.counterparty, r.etl_date, {REASON_CODE} AS reason_code, v.version AS valid_version,
           CASE WHEN v.version IS NULL THEN 'NEVER_ACCEPTED' WHEN v.version = r.version THEN 'CORRECTED'
                WHEN v.version > r.version THEN 'SUPERSEDED' ELSE 'OPEN_AMENDMENT' END AS resolution,
           if(resolution IN ('CORRECTED', 'SUPERSEDED'), NULL, {TODAY} - r.etl_date)::INT AS days_open
    FROM rejected_trades r LEFT JOIN valid_trades v USING (trade_id)"""

COUNTERPARTY_SCORECARD = f"""
    SELECT *, rank() OVER (ORDER BY date_fault_rate DESC) AS fault_rank
    FROM (
        SELECT counterparty, count(*) - count(code) AS valid_rows, count(code) AS rejected_rows,
               count(*) FILTER (code = 'INVALID_MATURITY_DATE') AS invalid_maturity_rows,
               count(*) FILTER (code = 'MATURITY_BEFORE_EXECUTION') AS early_maturity_rows,
               count(*) FILTER (code = 'STALE_VERSION') AS stale_rows,
               (invalid_maturity_rows + early_maturity_rows) / count(*) AS date_fault_rate
        FROM (SELECT counterparty, {REASON_CODE} AS code FROM rejected_trades
              UNION ALL SELECT counterparty, NULL FROM valid_trades)
        GROUP BY counterparty)"""

AUDIT_SAMPLE = f"""
    SELECT *, stratum_rows / count(*) OVER (PARTITION BY reason_code, currency) AS weight
    FROM (
        SELECT *, row_number() OVER (PARTITION BY reason_code, currency ORDER BY ticket)::INT AS draw_no,
               count(*) OVER (PARTITION BY reason_code, currency) AS stratum_rows
        FROM (
            SELECT trade_id, version, {REASON_CODE} AS reason_code, currency, notional,
                   sha256('audit-2026|' || trade_id || '|' || version) AS ticket
            FROM rejected_trades))
    WHERE draw_no <= 50"""

SUSPECT_VALID_TRADES = " UNION ALL ".join(
    f"""
    SELECT trade_id, '{finding}' AS finding, version, counterparty, notional, currency, etl_date
    FROM valid_trades WHERE {condition}"""
    for finding, condition in {
        "UNKNOWN_ID": "trade_id = 'UNKNOWN'",
        "UNKNOWN_COUNTERPARTY": "counterparty = 'UNKNOWN'",
        "VERSION_NOT_POSITIVE": "version <= 0",
        "NOTIONAL_NOT_POSITIVE": "notional <= 0",
        "CURRENCY_NOT_ACCEPTED": f"currency NOT IN {CURRENCIES}",
        "EXECUTED_AFTER_BATCH": "execution_date > etl_date",
        "EXPIRED_EARLY": f"trade_status = 'EXPIRED' AND maturity_date >= {TODAY}",
    }.items()
)

DUPLICATE_BOOKINGS = f"""
    SELECT trade_id, {TERM_COLUMNS}, count(*) OVER (PARTITION BY {TERM_COLUMNS}) AS group_size,
           first(trade_id) OVER (PARTITION BY {TERM_COLUMNS} ORDER BY etl_date, trade_id) AS original_trade_id,
           trade_id = original_trade_id AS is_original
    FROM valid_trades WHERE counterparty <> 'UNKNOWN' AND notional <> 0
    QUALIFY group_size > 1"""

LATE_BOOKING_REPORT = """
    SELECT counterparty, count(*) AS bookings, count(*) FILTER (days > 1) AS late_bookings, avg(days) AS mean_lag,
           list(days ORDER BY days)[(count(*) + 1) // 2] AS median_lag,
           list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_lag, max(days) AS max_lag
    FROM (
        SELECT counterparty, (etl_date - execution_date)::INT AS days
        FROM (SELECT *, 1 AS source FROM valid_trades UNION ALL BY NAME SELECT *, 2 AS source FROM stg_trades)
        WHERE version = 1
        QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY etl_date, source) = 1)
    GROUP BY counterparty"""

NOTIONAL_OUTLIERS = """
    SELECT trade_id, version, counterparty, currency, notional, median_notional, history_trades,
           if(notional > median_notional, 'HIGH', 'LOW') AS direction,
           notional::DOUBLE / median_notional::DOUBLE AS ratio
    FROM stg_trades JOIN (
        SELECT counterparty, currency, list(notional ORDER BY notional)[(count(*) + 1) // 2] AS median_notional,
               count(*) AS history_trades
        FROM valid_trades WHERE notional > 0
        GROUP BY counterparty, currency HAVING count(*) >= 5) USING (counterparty, currency)
    WHERE notional > 0
        AND (notional > median_notional::DECIMAL(38,2) * 20 OR notional::DECIMAL(38,2) * 20 < median_notional)"""

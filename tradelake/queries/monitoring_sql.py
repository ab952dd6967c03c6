"""DuckDB SQL equivalents of the queries in ``monitoring``."""

from tradelake.queries.rules_sql import BATCH_DATE, CURRENCIES

_CHECKS = [
    ("not_null", "stg_trades", "trade_id", "value IS NULL"),
    ("not_null", "stg_trades", "version", "value IS NULL"),
    ("not_null", "valid_trades", "trade_id", "value IS NULL"),
    ("not_null", "valid_trades", "maturity_date", "value IS NULL"),
    ("unique", "valid_trades", "trade_id", "value IS NOT NULL AND row_count > 1"),
    ("accepted_values", "valid_trades", "currency", f"value NOT IN {CURRENCIES}"),
    (
        "accepted_values",
        "valid_trades",
        "trade_status",
        "value NOT IN ('ACTIVE', 'EXPIRED')",
    ),
    ("not_null", "rejected_trades", "trade_id", "value IS NULL"),
    ("not_null", "rejected_trades", "rejection_reason", "value IS NULL"),
]
_TYPED_TABLES = ["stg_trades", "valid_trades", "rejected_trades"]

FAILED_CHECK_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{check}' AS check_name, '{table}' AS table_name, '{column}' AS column_name,
           value AS failing_value, row_count
    FROM (SELECT {column}::VARCHAR AS value, count(*) AS row_count FROM {table} GROUP BY ALL) WHERE {fail_condition}"""
    for check, table, column, fail_condition in _CHECKS
)

QUALITY_GATE = f"""
    SELECT *, failures = 0 AS passed, max(failures) OVER () = 0 AS gate_passed
    FROM (
        SELECT check_name, table_name, column_name,
               if(check_name = 'not_null', coalesce(sum(row_count), 0), count(row_count))::BIGINT AS failures,
               coalesce(sum(row_count), 0)::BIGINT AS failing_rows
        FROM (VALUES {", ".join(str(check[:3]) for check in _CHECKS)}) checks (check_name, table_name, column_name)
        NATURAL LEFT JOIN ({FAILED_CHECK_VALUES})
        GROUP BY check_name, table_name, column_name)"""

DASHBOARD_COUNTS = """
    SELECT *, (sum(trades) OVER ())::BIGINT AS total_trades
    FROM (
        SELECT 1 AS sort_order, 'Active' AS status, count(*) AS trades FROM valid_trades WHERE trade_status = 'ACTIVE'
        UNION ALL SELECT 2, 'Expired', count(*) FROM valid_trades WHERE trade_status = 'EXPIRED'
        UNION ALL SELECT 3, 'Rejected', count(*) FROM rejected_trades)"""

TRADE_STATE_COUNTS = """
    SELECT coalesce(v.trade_status, 'NEVER_ACCEPTED') AS trade_state, r.version IS NOT NULL AS has_rejections,
           count(DISTINCT trade_id) AS trades, count(r.version) AS rejected_versions
    FROM valid_trades v FULL JOIN rejected_trades r USING (trade_id)
    GROUP BY ALL"""

LAYER_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT trade_id) AS trade_count,
           count(DISTINCT etl_date) AS batch_count, min(etl_date) AS first_etl_date, max(etl_date) AS last_etl_date,
           {"max(last_updated_date)" if table in _TYPED_TABLES else "NULL::TIMESTAMP"} AS last_updated_date
    FROM {table}""" for table in ["raw_trades", *_TYPED_TABLES])

CURRENCY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, currency, count(*) AS row_count, count(DISTINCT trade_id) AS trade_count,
           count(DISTINCT counterparty) AS counterparty_count,
           min(etl_date) AS first_etl_date, max(etl_date) AS last_etl_date
    FROM {table} WHERE currency NOT IN {CURRENCIES} GROUP BY currency"""
    for table in _TYPED_TABLES
)

MISSING_BATCHES = """
    SELECT batch_date,
           (SELECT count(DISTINCT file_path) FROM landing_files WHERE contains(file_path, 'trades_' || batch_date))
               AS waiting_files,
           (SELECT max(etl_date) FROM raw_trades WHERE etl_date < batch_date) AS previous_batch,
           (SELECT min(etl_date) FROM raw_trades WHERE etl_date > batch_date) AS next_batch
    FROM (SELECT DATE '2026-08-01' + range::INT AS batch_date FROM range(15))
    WHERE NOT EXISTS (SELECT * FROM raw_trades WHERE etl_date = batch_date)"""

UNJUDGED_BATCHES = f"""
    SELECT s.etl_date, count(*) AS unjudged_versions,
           count(*) FILTER (sound AND v.version IS NULL) AS unbooked_versions,
           count(*) FILTER (sound AND v.version <= s.version) AS unapplied_amendments,
           count(*) FILTER (NOT sound OR v.version > s.version) AS unrecorded_rejections
    FROM (SELECT *, coalesce(maturity_date >= execution_date, false) AS sound FROM stg_trades) s
    LEFT JOIN valid_trades v ON v.trade_id = s.trade_id
    LEFT JOIN rejected_trades r ON r.trade_id = s.trade_id AND r.version = s.version
    WHERE s.etl_date < {BATCH_DATE} - 1
      AND (r.etl_date >= s.etl_date OR sound AND v.version >= s.version AND v.etl_date >= s.etl_date) IS NOT TRUE
    GROUP BY s.etl_date"""

BATCH_VOLUME_ANOMALIES = """
    WITH days AS (
        SELECT batch_date, count(etl_date) AS row_count
        FROM (SELECT DATE '2024-08-01' + range::INT AS batch_date FROM range(730))
        LEFT JOIN (SELECT etl_date FROM valid_trades UNION ALL SELECT etl_date FROM rejected_trades)
            ON etl_date = batch_date
        GROUP BY ALL)
    SELECT *, CASE WHEN usual_count IS NULL THEN 'NO_BASELINE' WHEN row_count < usual_count / 2 THEN 'LOW'
                   WHEN row_count > usual_count * 2 THEN 'HIGH' ELSE 'NORMAL' END AS verdict
    FROM (
        SELECT *, (SELECT if(count(*) = 5, median(e.row_count), NULL) FROM days e
                   WHERE d.batch_date - e.batch_date IN (7, 14, 21, 28, 35))::BIGINT AS usual_count
        FROM days d)"""

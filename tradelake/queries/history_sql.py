"""DuckDB SQL equivalents of the queries in ``history``."""

from datetime import date

from tradelake.queries.rules_sql import (
    BATCH_DATE,
    FIELDS,
    TERM_COLUMNS,
    TODAY,
    merge_book_sql,
    literals_of,
    refused,
    filter_window_sql,
)
from tradelake.runs import scheduled_runs

_RECORDS = f"""(
    SELECT {FIELDS}, etl_date, 'stg_trades' AS source_table FROM stg_trades
    UNION ALL SELECT {FIELDS}, etl_date, 'valid_trades' FROM valid_trades)"""

_ACCEPTED_RECORDS = f"""(
    SELECT s.* FROM {filter_window_sql("stg_trades", BATCH_DATE)} s LEFT JOIN valid_trades v USING (trade_id)
    WHERE s.maturity_date >= s.execution_date AND s.version >= coalesce(v.version, s.version)
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY s.version DESC) = 1)"""

BOOK_AS_OF_DATE = f"""
    SELECT * FROM {_RECORDS}
    WHERE etl_date <= DATE '2026-08-07' AND maturity_date >= execution_date
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY version DESC, source_table) = 1
        AND DATE '2026-08-07' BETWEEN execution_date AND maturity_date"""

TRADE_VERSION_HISTORY = f"""
    WITH counting AS (
        SELECT * FROM {_RECORDS} WHERE source_table = 'valid_trades' OR maturity_date >= execution_date
        QUALIFY row_number() OVER (PARTITION BY trade_id, etl_date ORDER BY version DESC, source_table) = 1)
    SELECT {FIELDS}, etl_date AS valid_from,
           lead(etl_date) OVER (PARTITION BY trade_id ORDER BY etl_date) AS valid_to, valid_to IS NULL AS is_current
    FROM counting c
    WHERE NOT EXISTS (
        SELECT * FROM counting e WHERE e.trade_id = c.trade_id AND e.etl_date < c.etl_date AND e.version > c.version)"""

TRADE_AUDIT_TRAIL = f"""
    SELECT trade_id, row_number() OVER w AS entry_no, count(*) OVER (PARTITION BY trade_id) AS entry_count, layer,
           version, counterparty, notional, currency, etl_date, detail,
           (etl_date - lag(etl_date) OVER w)::INT AS days_since_previous
    FROM (
        SELECT {FIELDS}, etl_date, 1 AS layer_no, 'staged' AS layer, NULL::VARCHAR AS detail FROM stg_trades
        UNION ALL SELECT {FIELDS}, etl_date, 2, 'rejected', rejection_reason FROM rejected_trades
        UNION ALL SELECT {FIELDS}, etl_date, 3, 'valid', trade_status FROM valid_trades)
    WINDOW w AS (PARTITION BY trade_id ORDER BY etl_date, version, layer_no)"""

AMENDMENT_FIELD_CHANGES = f"""
    WITH versions AS (
        SELECT * FROM {_RECORDS} QUALIFY row_number() OVER (PARTITION BY trade_id, version ORDER BY source_table) = 1)
    """ + " UNION ALL ".join(
    f"""(
    SELECT trade_id, version, lag(version) OVER w AS previous_version, '{name}' AS field_name,
           (lag({name}) OVER w)::VARCHAR AS old_value, {name}::VARCHAR AS new_value
    FROM versions WINDOW w AS (PARTITION BY trade_id ORDER BY version)
    QUALIFY previous_version IS NOT NULL AND old_value IS DISTINCT FROM new_value)"""
    for name in TERM_COLUMNS.split(", ")
)

VERSION_SEQUENCE_FAULTS = f"""
    SELECT trade_id, version, etl_date, max(version) OVER lower AS previous_version,
           coalesce(version - previous_version - 1, 0)::BIGINT AS missing_versions,
           if(max(version) OVER earlier > version, max(version) OVER earlier, NULL) AS overtaken_by
    FROM {_RECORDS} WHERE version >= 1
    WINDOW lower AS (PARTITION BY trade_id ORDER BY version RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           earlier AS (
               PARTITION BY trade_id ORDER BY etl_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY source_table = 'stg_trades' AND (missing_versions > 0 OR overtaken_by IS NOT NULL)"""

MERGE_CHANGE_FEED = f"""
    SELECT trade_id,
           CASE WHEN w.version IS NULL THEN 'EXPIRE' WHEN v.version IS NULL THEN 'INSERT'
                WHEN w.version > v.version THEN 'AMEND' ELSE 'REPLACE' END AS change_type,
           v.version AS old_version, coalesce(w.version, v.version) AS new_version,
           v.notional AS old_notional, coalesce(w.notional, v.notional) AS new_notional,
           v.maturity_date AS old_maturity_date, coalesce(w.maturity_date, v.maturity_date) AS new_maturity_date,
           v.trade_status AS old_status, if(new_maturity_date < {TODAY}, 'EXPIRED', 'ACTIVE') AS new_status
    FROM valid_trades v FULL JOIN {_ACCEPTED_RECORDS} w USING (trade_id)
    WHERE w.version IS NOT NULL OR (v.maturity_date < {TODAY} AND v.trade_status <> 'EXPIRED')"""

EXPOSURE_CHANGE_BY_RUN = f"""
    WITH winners AS {_ACCEPTED_RECORDS}
    SELECT counterparty, currency,
           coalesce(sum(notional) FILTER (fate <> 'added'), 0) AS opening_notional,
           coalesce(sum(notional) FILTER (fate = 'replaced'), 0) AS replaced_notional,
           coalesce(sum(notional) FILTER (fate = 'expired'), 0) AS expired_notional,
           coalesce(sum(notional) FILTER (fate = 'added'), 0) AS added_notional,
           opening_notional - replaced_notional - expired_notional + added_notional AS closing_notional
    FROM (
        SELECT counterparty, currency, notional,
               CASE WHEN trade_id IN (SELECT trade_id FROM winners) THEN 'replaced'
                    WHEN maturity_date < {TODAY} THEN 'expired' ELSE 'kept' END AS fate
        FROM valid_trades WHERE trade_status = 'ACTIVE'
        UNION ALL SELECT counterparty, currency, notional, 'added' FROM winners WHERE maturity_date >= {TODAY})
    GROUP BY counterparty, currency"""


def _status_trend_sql(start_date: date, end_date: date) -> str:
    ctes, count_queries = [], []
    book_table = "valid_trades"
    rejected_table = "rejected_trades"
    for run_index, (batch_date, run_time) in enumerate(
        map(literals_of, scheduled_runs(start_date, end_date))
    ):
        staged_sql = filter_window_sql("stg_trades", batch_date)
        ctes.append(
            f"book_{run_index} AS MATERIALIZED {merge_book_sql(staged_sql, book_table, run_time)}"
        )
        book_table = f"book_{run_index}"
        ctes.append(
            f"""refusals_{run_index} AS MATERIALIZED (
                SELECT trade_id, version FROM {rejected_table} UNION SELECT trade_id, version FROM {refused(staged_sql, book_table)})"""
        )
        rejected_table = f"refusals_{run_index}"
        count_queries.append(
            f"""SELECT {batch_date} AS batch_date, count(*) FILTER (trade_status = 'ACTIVE') AS active_trades,
                       count(*) FILTER (trade_status = 'EXPIRED') AS expired_trades,
                       (SELECT count(*) FROM {rejected_table}) AS rejected_trades
                FROM {book_table}"""
        )
    return f"""
        WITH {", ".join(ctes)}
        SELECT *, active_trades + expired_trades + rejected_trades AS total_trades
        FROM ({" UNION ALL ".join(count_queries)})"""


STATUS_TREND_BY_RUN = _status_trend_sql(date(2026, 8, 1), date(2026, 8, 15))

"""DuckDB SQL equivalents of the queries in ``streams``, giving their results once all input is processed."""

from datetime import date

from tradelake.queries.loading_sql import RELOAD_RAW_ARCHIVE
from tradelake.queries.rules_sql import (
    FIELDS,
    REASON_CODE,
    merge_book_sql,
    union_layers_sql,
    deduplicate_sql,
    empty_table_sql,
    literals_of,
    loaded,
    path_in_window_sql,
    parse_number_sql,
    sequential_runs_sql,
    refused,
    upsert_sql,
)
from tradelake.runs import scheduled_runs

_FINAL_BOOK = merge_book_sql("stg_trades", "valid_trades")

STREAM_LOAD_LANDING_FILES = f"SELECT * EXCLUDE (line_no) FROM ({RELOAD_RAW_ARCHIVE})"

STREAM_STAGE_TRADES = (
    f"SELECT * EXCLUDE (last_updated_date) FROM {deduplicate_sql('raw_trades')}"
)

STREAM_ACCEPT_TRADES = f"SELECT * EXCLUDE (last_updated_date) FROM {_FINAL_BOOK}"

STREAM_REJECT_TRADES = f"""
    SELECT {FIELDS}, etl_date, {REASON_CODE} AS reason_code FROM {refused("stg_trades", _FINAL_BOOK)}"""

STREAM_DASHBOARD_COUNTS = f"""
    WITH book AS {_FINAL_BOOK}
    SELECT count(*) FILTER (trade_status = 'ACTIVE') AS active_trades,
           count(*) FILTER (trade_status = 'EXPIRED') AS expired_trades,
           count(*) FILTER (layer = 'rejected') AS rejected_trades,
           active_trades + expired_trades + rejected_trades AS total_trades
    FROM ({union_layers_sql("book", upsert_sql("rejected_trades", refused("stg_trades", "book")))})"""

STREAM_BATCH_TOTALS = f"""
    SELECT etl_date, coalesce(nullif(trim(currency, ' '), ''), 'USD') AS currency, count(*) AS records,
           coalesce(sum({parse_number_sql("notional", "DECIMAL(18,2)")}), 0) AS total_notional,
           count(*) FILTER (coalesce(trim(trade_id, ' '), '') = '') AS missing_ids
    FROM (SELECT DISTINCT * FROM raw_trades WHERE etl_date IS NOT NULL) GROUP BY 1, 2"""

_DAILY_RUNS = sequential_runs_sql(
    [
        (
            batch_date,
            run_time,
            f"(SELECT * FROM lines JOIN loads USING (file_path) WHERE run_date <= {batch_date})",
        )
        for batch_date, run_time in map(
            literals_of, scheduled_runs(date(2026, 8, 1), date(2026, 8, 14))
        )
    ],
    empty_table_sql("stg_trades"),
    "valid_trades",
    "rejected_trades",
)

STREAM_DAILY_RUNS = f"""
    WITH lines AS MATERIALIZED {loaded("true")},
    loads AS MATERIALIZED (
        SELECT file_path, min(run_date) AS run_date
        FROM lines JOIN (SELECT DATE '2026-08-01' + range::INT AS run_date FROM range(14))
            ON {path_in_window_sql("run_date")} AND arrived_at < run_date + INTERVAL 30 HOUR
        GROUP BY ALL)
    SELECT * FROM ({_DAILY_RUNS})"""

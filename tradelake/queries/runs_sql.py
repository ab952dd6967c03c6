"""DuckDB SQL equivalents of the queries in ``runs``. Consecutive runs are unrolled into chained CTEs."""

from datetime import date

from tradelake.queries.cleaning_sql import REPAIRED_RAW_TRADES
from tradelake.queries.rules_sql import (
    BATCH_DATE,
    FIELDS,
    RESEND_DATE,
    RESEND_TIME,
    RUN_TIME,
    TODAY,
    merge_book_sql,
    union_layers_sql,
    deduplicate_sql,
    empty_table_sql,
    literals_of,
    loaded,
    path_in_window_sql,
    sequential_runs_sql,
    refused,
    upsert_sql,
    filter_window_sql,
)
from tradelake.runs import scheduled_runs

_WINDOW_FILES = loaded(path_in_window_sql(BATCH_DATE))
_STAGED_IN_WINDOW = filter_window_sql("stg_trades", BATCH_DATE)
_WAS_DELIVERED = (
    "EXISTS (SELECT * FROM landing_files WHERE file_path = 'trades_2026-08-14.csv')"
)
_RAW_AFTER_LOAD = f"(SELECT * FROM raw_trades UNION ALL SELECT {FIELDS}, etl_date FROM {_WINDOW_FILES})"
_AFTER_RUN = sequential_runs_sql(
    [(BATCH_DATE, RUN_TIME, _RAW_AFTER_LOAD)],
    "stg_trades",
    "valid_trades",
    "rejected_trades",
)

DAILY_TRADE_RUN = f"""
    SELECT * FROM ({_AFTER_RUN}) WHERE {_WAS_DELIVERED}
    UNION ALL
    SELECT * FROM ({union_layers_sql("valid_trades", "rejected_trades")}) WHERE NOT {_WAS_DELIVERED}"""

_RAW_WITH_REPAIRS = rf"""(
    FROM raw_trades
    UNION ALL
    SELECT nullif(nullif(COLUMNS(* EXCLUDE (etl_date)), ''), '\N'), etl_date FROM ({REPAIRED_RAW_TRADES})
    WHERE NOT regexp_matches(concat({FIELDS}), '[\r\n]'))"""
RESEND_REPAIRED_TRADES = sequential_runs_sql(
    [(RESEND_DATE, RESEND_TIME, _RAW_WITH_REPAIRS)],
    "stg_trades",
    "valid_trades",
    "rejected_trades",
)

FULL_REFRESH_RUN = sequential_runs_sql(
    [(BATCH_DATE, RUN_TIME, _WINDOW_FILES)],
    empty_table_sql("stg_trades"),
    empty_table_sql("valid_trades"),
    empty_table_sql("rejected_trades"),
)

STAGE_TRADES = f"SELECT * FROM {upsert_sql('stg_trades', deduplicate_sql(filter_window_sql('raw_trades', BATCH_DATE)))}"

ACCEPT_TRADES = f"SELECT * FROM {merge_book_sql(_STAGED_IN_WINDOW, 'valid_trades')}"

REJECT_TRADES = f"SELECT * FROM {upsert_sql('rejected_trades', refused(_STAGED_IN_WINDOW, merge_book_sql(_STAGED_IN_WINDOW, 'valid_trades')))}"

EXPIRE_MATURED_TRADES = f"""
    SELECT * REPLACE (if(newly_expired, 'EXPIRED', trade_status) AS trade_status)
    FROM (SELECT *, maturity_date < {TODAY} AND trade_status <> 'EXPIRED' AS newly_expired FROM valid_trades)"""

REBUILD_FROM_HISTORY = f"""
    WITH staged AS {deduplicate_sql("raw_trades")}, book AS {merge_book_sql("staged", empty_table_sql("valid_trades"))}
    SELECT * EXCLUDE (last_updated_date) FROM ({union_layers_sql("book", refused("staged", "book"))})"""

REPLAY_DAILY_RUNS = sequential_runs_sql(
    [
        (*literals_of(run), "raw_trades")
        for run in scheduled_runs(date(2026, 8, 1), date(2026, 8, 15))
    ],
    empty_table_sql("stg_trades"),
    "valid_trades",
    "rejected_trades",
)

"""DuckDB SQL fragments for the load, cleaning, acceptance and rejection rules, used by the ``*_sql`` modules."""

from __future__ import annotations

from collections.abc import Sequence

from tradelake.runs import Run

TODAY = "DATE '2026-08-15'"
RUN_TIME = "TIMESTAMP '2026-08-15 06:00:00'"
BATCH_DATE = "DATE '2026-08-14'"
RESEND_DATE = "DATE '2026-08-16'"
RESEND_TIME = "TIMESTAMP '2026-08-17 06:00:00'"

TERM_COLUMNS = "counterparty, notional, currency, maturity_date, execution_date"
FIELDS = f"trade_id, version, {TERM_COLUMNS}"
CURRENCIES = "('USD', 'EUR', 'GBP', 'JPY', 'AUD', 'CAD', 'CHF')"
REASON_CODE = "split_part(rejection_reason, ':', 1)"
LATEST_FIRST = """etl_date DESC, notional DESC, counterparty DESC, currency DESC,
    maturity_date DESC NULLS LAST, execution_date DESC"""

_CSV_FIELD = r'("([^"\r\n]|"")*"|[^",\r\n]*)'
IS_DATA_LINE = "line_no <> 1 AND trim(line_text, ' ') <> ''"
IS_WELL_FORMED = f"regexp_full_match(line_text, '{_CSV_FIELD}(,{_CSV_FIELD})*')"
QUOTED_FIELDS = f"regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1)"
BATCH_NAME_PATTERN = r"'trades_(\d{4}-\d{2}-\d{2})'"

FIRST_DELIVERIES = """
    SELECT * FROM landing_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at, delivery_id) = 1"""


def parse_number_sql(expr: str, decimal_type: str) -> str:
    pattern = r"^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS {decimal_type})"


def parse_date_sql(expr: str) -> str:
    trimmed = f"trim({expr}, ' ')"
    is_iso = rf"regexp_full_match({trimmed}, '\d{{4}}-\d\d?-\d\d?') AND NOT starts_with({trimmed}, '0000')"
    return f"CASE WHEN {is_iso} THEN TRY_CAST({trimmed} AS DATE) END"


FILE_DATE = parse_date_sql(f"regexp_extract(file_path, {BATCH_NAME_PATTERN}, 1)")


def path_in_window_sql(batch_date: str) -> str:
    return f"(contains(file_path, 'trades_' || ({batch_date} - 1)) OR contains(file_path, 'trades_' || {batch_date}))"


def filter_window_sql(table: str, batch_date: str) -> str:
    return f"(SELECT * FROM {table} WHERE etl_date BETWEEN {batch_date} - 1 AND {batch_date})"


def loaded(condition: str) -> str:
    """Build SQL that parses first deliveries matching ``condition`` into raw rows, with file metadata and line_no."""
    field_exprs = ", ".join(
        rf"""nullif(nullif(replace(regexp_replace(fields[{position}], '^"(.*)"$', '\1'), '""', '"'), ''), '\N')
            AS {name}"""
        for position, name in enumerate(FIELDS.split(", "), 1)
    )
    return f"""(
        SELECT delivery_id, file_path, arrived_at, line_no, {field_exprs}, {FILE_DATE} AS etl_date
        FROM (
            SELECT *, {QUOTED_FIELDS} AS fields
            FROM ({FIRST_DELIVERIES}) JOIN landing_lines USING (delivery_id)
            WHERE {condition} AND {IS_DATA_LINE} AND {IS_WELL_FORMED}))"""


def clean_sql(raw: str, today: str = TODAY, others: str = "r.etl_date") -> str:
    return f"""(
        SELECT coalesce(nullif(trim(r.trade_id, ' '), ''), 'UNKNOWN') AS trade_id,
               coalesce({parse_number_sql("r.version", "DECIMAL(10,0)")}, 0)::DECIMAL(10,0) AS version,
               coalesce(nullif(trim(r.counterparty, ' '), ''), 'UNKNOWN') AS counterparty,
               coalesce({parse_number_sql("r.notional", "DECIMAL(18,2)")}, 0)::DECIMAL(18,2) AS notional,
               coalesce(nullif(trim(r.currency, ' '), ''), 'USD') AS currency,
               {parse_date_sql("r.maturity_date")} AS maturity_date,
               coalesce({parse_date_sql("r.execution_date")}, {today}) AS execution_date,
               {others}
        FROM {raw} r)"""


def deduplicate_sql(raw: str, run_time: str = RUN_TIME) -> str:
    return f"""(
        SELECT *, {run_time} AS last_updated_date FROM {clean_sql(raw, f"({run_time})::DATE")}
        WHERE etl_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY trade_id, version ORDER BY {LATEST_FIRST}) = 1)"""


def upsert_sql(target: str, changes: str) -> str:
    return f"""(
        WITH changes AS {changes}
        SELECT * FROM {target} ANTI JOIN changes USING (trade_id, version) UNION ALL SELECT * FROM changes)"""


def merge_book_sql(staged: str, book: str, run_time: str = RUN_TIME) -> str:
    return f"""(
        WITH winners AS (
            SELECT s.* FROM {staged} s LEFT JOIN {book} b USING (trade_id)
            WHERE s.maturity_date >= s.execution_date AND (b.version IS NULL OR s.version >= b.version)
            QUALIFY row_number() OVER (PARTITION BY s.trade_id ORDER BY s.version DESC) = 1)
        SELECT * REPLACE (if(maturity_date < ({run_time})::DATE, 'EXPIRED', trade_status) AS trade_status)
        FROM (
            SELECT * FROM {book} ANTI JOIN winners USING (trade_id)
            UNION ALL SELECT {FIELDS}, 'ACTIVE', etl_date, {run_time} FROM winners))"""


def refused(staged: str, merged_book: str, run_time: str = RUN_TIME) -> str:
    return f"""(
        SELECT {FIELDS}, etl_date,
               CASE WHEN maturity_date IS NULL THEN 'INVALID_MATURITY_DATE: NULL or unparseable date'
                    WHEN maturity_date < execution_date THEN printf(
                        'MATURITY_BEFORE_EXECUTION: maturity_date (%s) < execution_date (%s)',
                        maturity_date::VARCHAR, execution_date::VARCHAR)
                    WHEN version < held THEN printf(
                        'STALE_VERSION: incoming version (%s) < existing version (%s)', version::VARCHAR, held::VARCHAR)
               END AS rejection_reason,
               {run_time} AS last_updated_date
        FROM {staged} LEFT JOIN (SELECT trade_id, version AS held FROM {merged_book}) USING (trade_id)
        WHERE rejection_reason IS NOT NULL)"""


def union_layers_sql(book: str, rejected: str) -> str:
    return f"""
        SELECT 'valid' AS layer, {FIELDS}, trade_status, etl_date, NULL AS rejection_reason, last_updated_date
        FROM {book}
        UNION ALL
        SELECT 'rejected', {FIELDS}, NULL, etl_date, rejection_reason, last_updated_date FROM {rejected}"""


def empty_table_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE false)"


def literals_of(run: Run) -> tuple[str, str]:
    return f"DATE '{run.batch_date}'", f"TIMESTAMP '{run.run_time}'"


def sequential_runs_sql(
    runs: Sequence[tuple[str, str, str]], staged: str, book: str, rejected: str
) -> str:
    """Build SQL for the valid and rejected tables after ``runs``, each a (batch date, run time, raw input) tuple."""
    ctes = []
    for run_index, (batch_date, run_time, raw) in enumerate(runs):
        staged_in_window = filter_window_sql(f"staged_{run_index}", batch_date)
        tables = {
            f"staged_{run_index}": upsert_sql(
                staged, deduplicate_sql(filter_window_sql(raw, batch_date), run_time)
            ),
            f"book_{run_index}": merge_book_sql(staged_in_window, book, run_time),
            f"rejected_{run_index}": upsert_sql(
                rejected, refused(staged_in_window, f"book_{run_index}", run_time)
            ),
        }
        ctes += [f"{name} AS MATERIALIZED {query}" for name, query in tables.items()]
        staged, book, rejected = tables
    return f"WITH {', '.join(ctes)} {union_layers_sql(book, rejected)}"

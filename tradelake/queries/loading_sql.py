"""DuckDB SQL equivalents of the queries in ``loading``."""

from tradelake.queries.rules_sql import (
    BATCH_DATE,
    BATCH_NAME_PATTERN,
    FIELDS,
    FILE_DATE,
    FIRST_DELIVERIES,
    IS_DATA_LINE,
    IS_WELL_FORMED,
    LATEST_FIRST,
    QUOTED_FIELDS,
    REASON_CODE,
    RUN_TIME,
    merge_book_sql,
    clean_sql,
    loaded,
    path_in_window_sql,
    refused,
    upsert_sql,
    filter_window_sql,
)

UPLOAD_LANDING_FILES = """
    SELECT delivery_id, file_path, outcome,
           if(outcome = 'UPLOADED', file_path || '.gz', NULL) AS uploaded_name,
           if(outcome = 'UPLOADED', (SELECT count(*) FROM landing_lines l WHERE l.delivery_id = f.delivery_id), NULL)
               AS uploaded_lines
    FROM (
        SELECT *, CASE WHEN NOT regexp_full_match(file_path, 'trades_[^/]*[.]csv') THEN 'IGNORED'
                       WHEN row_number() OVER (PARTITION BY file_path ORDER BY arrived_at, delivery_id) > 1
                           THEN 'SKIPPED'
                       ELSE 'UPLOADED' END AS outcome
        FROM landing_files) f"""

LOAD_RAW_TRADES = f"""
    SELECT * FROM raw_trades UNION ALL SELECT {FIELDS}, etl_date FROM {loaded(path_in_window_sql(BATCH_DATE))}"""

RELOAD_RAW_ARCHIVE = f"""
    SELECT * EXCLUDE (delivery_id, arrived_at) FROM {loaded(f"regexp_matches(file_path, {BATCH_NAME_PATTERN})")}"""

RAW_LOAD_HISTORY = f"""
    WITH loads AS (
        SELECT file_path, delivery_id, min(run_date) AS run_date
        FROM ({FIRST_DELIVERIES}) JOIN (SELECT DATE '2026-08-01' + range::INT AS run_date FROM range(14))
            ON {path_in_window_sql("run_date")} AND arrived_at < run_date + INTERVAL 30 HOUR
        GROUP BY ALL)
    SELECT file_path, delivery_id, run_date, count(line_no) AS rows_parsed,
           count(line_no) FILTER (NOT {IS_WELL_FORMED}) AS errors_seen,
           count(line_no) FILTER ({IS_WELL_FORMED}) AS rows_loaded
    FROM loads LEFT JOIN (SELECT * FROM landing_lines WHERE {IS_DATA_LINE}) USING (delivery_id)
    GROUP BY ALL"""

QUARANTINE_BAD_LINES = f"""
    SELECT delivery_id, line_no, file_path,
           CASE WHEN fields IS NULL THEN 'MALFORMED'
                WHEN len(fields) < 7 THEN 'TOO_FEW_FIELDS'
                WHEN len(fields) > 7 THEN 'TOO_MANY_FIELDS'
                WHEN fields[1] IN ('TRADE_ID', '"TRADE_ID"') THEN 'REPEATED_HEADER' END AS problem,
           len(fields)::INT AS field_count, line_text
    FROM (SELECT *, if({IS_WELL_FORMED}, {QUOTED_FIELDS}, NULL) AS fields FROM landing_lines WHERE {IS_DATA_LINE})
    LEFT JOIN landing_files USING (delivery_id)
    WHERE problem IS NOT NULL"""

LANDING_FILE_MANIFEST = f"""
    SELECT delivery_id, file_path, etl_date, delivery_no, (arrived_at::DATE - etl_date)::INT AS days_late,
           CASE WHEN delivery_no > 1 THEN 'REDELIVERED' WHEN etl_date IS NULL THEN 'UNDATED'
                WHEN days_late <= 0 THEN 'ON_TIME' WHEN days_late = 1 THEN 'LATE' ELSE 'MISSED' END AS verdict,
           (SELECT count(*) FROM landing_lines l WHERE l.delivery_id = f.delivery_id AND {IS_DATA_LINE}) AS data_lines
    FROM (
        SELECT *, {FILE_DATE} AS etl_date,
               row_number() OVER (PARTITION BY file_path ORDER BY arrived_at, delivery_id)::INT AS delivery_no
        FROM landing_files) f"""

DUPLICATE_FILES = f"""
    SELECT delivery_id, file_path, first(delivery_id) OVER w AS original_delivery_id,
           first(file_path) OVER w AS original_path, len(content) AS data_lines,
           file_path = first(file_path) OVER w AS same_path
    FROM landing_files JOIN (
        SELECT delivery_id, list(line_text ORDER BY line_text) AS content
        FROM landing_lines WHERE {IS_DATA_LINE} GROUP BY ALL) USING (delivery_id)
    WINDOW w AS (PARTITION BY content ORDER BY arrived_at, delivery_id)
    QUALIFY row_number() OVER w > 1"""

EXPORT_BATCH_FILES = f"""
    SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in FIELDS.split(", "))}, etl_date
    FROM raw_trades WHERE etl_date IS NOT NULL"""

TRACE_DELIVERED_LINES = f"""
    WITH records AS MATERIALIZED {clean_sql(loaded(path_in_window_sql(BATCH_DATE)), others="etl_date, delivery_id, line_no")},
    kept AS MATERIALIZED (
        FROM {filter_window_sql(f"(FROM records UNION ALL SELECT *, NULL, NULL FROM {clean_sql('raw_trades')})", BATCH_DATE)}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY trade_id, version ORDER BY {LATEST_FIRST}, delivery_id NULLS FIRST, line_no)),
    judged AS {filter_window_sql(upsert_sql("stg_trades", f"(SELECT {FIELDS}, etl_date, {RUN_TIME} FROM kept)"), BATCH_DATE)},
    verdicts AS (
        SELECT delivery_id, line_no, {REASON_CODE} AS reason_code, true AS is_kept
        FROM kept LEFT JOIN {refused("judged", merge_book_sql("judged", "valid_trades"))} USING (trade_id, version))
    SELECT delivery_id, line_no, file_path,
           CASE WHEN delivery_id NOT IN (SELECT delivery_id FROM ({FIRST_DELIVERIES}) WHERE {path_in_window_sql(BATCH_DATE)})
                    THEN 'NOT_LOADED'
                WHEN NOT ({IS_DATA_LINE}) THEN 'SKIPPED'
                WHEN trade_id IS NULL THEN 'MALFORMED'
                WHEN (etl_date BETWEEN {BATCH_DATE} - 1 AND {BATCH_DATE}) IS NOT TRUE THEN 'OUTSIDE_WINDOW'
                WHEN is_kept IS NULL THEN 'DUPLICATE'
                WHEN reason_code IS NOT NULL THEN 'REJECTED'
                ELSE 'ACCEPTED'
           END AS fate,
           trade_id, version, reason_code
    FROM landing_lines
    LEFT JOIN landing_files USING (delivery_id)
    LEFT JOIN records USING (delivery_id, line_no)
    LEFT JOIN verdicts USING (delivery_id, line_no)"""

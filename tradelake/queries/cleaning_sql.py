"""DuckDB SQL equivalents of the queries in ``cleaning``."""

from tradelake.queries.rules_sql import (
    FIELDS,
    LATEST_FIRST,
    RESEND_DATE,
    TERM_COLUMNS,
    TODAY,
    clean_sql,
    parse_date_sql,
    parse_number_sql,
)

_READERS = {
    "version": parse_number_sql("version", "DECIMAL(10,0)"),
    "notional": parse_number_sql("notional", "DECIMAL(18,2)"),
    "maturity_date": parse_date_sql("maturity_date"),
    "execution_date": parse_date_sql("execution_date"),
}
_VALUES = " UNION ALL ".join(f"""
    SELECT etl_date, '{name}' AS column_name, trim({name}, ' ') AS raw_text, coalesce(raw_text, '') = '' AS is_missing,
           NOT is_missing AND {_READERS.get(name, name)} IS NULL AS is_unreadable
    FROM raw_trades""" for name in FIELDS.split(", "))
_BATCH_RECORDS = f"(SELECT * FROM {clean_sql('raw_trades')} WHERE etl_date IS NOT NULL)"

CLEAN_TRADES = f"SELECT * FROM {clean_sql('raw_trades')}"

RAW_COLUMN_PROFILE = " UNION ALL ".join(f"""(
    WITH top AS (
        SELECT {name} AS value, count(*) AS n FROM raw_trades WHERE {name} IS NOT NULL
        GROUP BY ALL ORDER BY n DESC, value LIMIT 1)
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER (trim({name}, ' ') = '') AS blank_count,
           count(*) FILTER (trim({name}, ' ') <> '' AND ({name} LIKE ' %' OR {name} LIKE '% ')) AS padded_count,
           count(DISTINCT {name}) AS distinct_count, max(length({name}))::INT AS max_length,
           (SELECT value FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count
    FROM raw_trades)""" for name in FIELDS.split(", "))

DEFAULTED_FIELD_REPORT = f"""
    SELECT etl_date, column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS missing_count,
           count(*) FILTER (is_unreadable) AS unreadable_count,
           (missing_count + unreadable_count) / row_count AS defaulted_share
    FROM ({_VALUES}) GROUP BY etl_date, column_name"""

UNREADABLE_VALUE_SHAPES = f"""
    SELECT column_name, regexp_replace(regexp_replace(raw_text, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
           count(*) AS row_count, count(DISTINCT raw_text) AS distinct_values, min(raw_text) AS example
    FROM ({_VALUES}) WHERE is_unreadable GROUP BY ALL"""

RECOVER_UNREADABLE_DATES = rf"""
    WITH texts AS (
        SELECT column_name, raw_text, count(*) AS row_count,
               CASE WHEN regexp_full_match(raw_text, '\d\d/\d\d/\d\d\d\d') THEN 'MM/dd/yyyy'
                    WHEN regexp_full_match(raw_text, '\d{{8}}') THEN 'yyyyMMdd'
                    WHEN regexp_full_match(raw_text, '\d{{4}}-\d\d-\d\d[T ]\d\d:[0-5]\d:[0-5]\d')
                         AND raw_text[12:13] < '24' THEN 'timestamp' END AS fits
        FROM ({_VALUES}) WHERE is_unreadable AND ends_with(column_name, '_date') GROUP BY ALL),
    reordered AS (
        SELECT *, CASE fits WHEN 'MM/dd/yyyy' THEN concat_ws('-', raw_text[7:10], raw_text[1:2], raw_text[4:5])
                            WHEN 'yyyyMMdd' THEN concat_ws('-', raw_text[1:4], raw_text[5:6], raw_text[7:8])
                            WHEN 'timestamp' THEN raw_text[1:10] END AS iso
        FROM texts)
    SELECT column_name, raw_text, row_count, if({parse_date_sql("iso")} IS NULL, NULL, fits) AS layout,
           {parse_date_sql("iso")} AS recovered_date
    FROM reordered"""

REPAIRED_RAW_TRADES = f"""
    WITH days AS (
        SELECT DISTINCT raw_text, recovered_date::VARCHAR AS iso FROM ({RECOVER_UNREADABLE_DATES})
        WHERE layout IS NOT NULL),
    offers AS (
        SELECT r.*, m.iso IS NOT NULL OR e.iso IS NOT NULL AS is_broken,
               [trade_id, version, counterparty, notional, currency,
                coalesce(m.iso, maturity_date), coalesce(e.iso, execution_date)] AS repair
        FROM raw_trades r
        LEFT JOIN days m ON m.raw_text = trim(maturity_date, ' ')
        LEFT JOIN days e ON e.raw_text = trim(execution_date, ' ')),
    winning AS (
        SELECT is_broken, repair FROM {clean_sql("offers", f"{RESEND_DATE} + 1", "r.etl_date, is_broken, repair")}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY trade_id, version
            ORDER BY {LATEST_FIRST}, is_broken, {", ".join(f"repair[{index}] NULLS FIRST" for index in range(1, 8))}))
    SELECT {", ".join(f"repair[{index}] AS {name}" for index, name in enumerate(FIELDS.split(", "), 1))},
           {RESEND_DATE} AS etl_date
    FROM winning WHERE is_broken"""

EXECUTION_DATE_DRIFT = f"""
    SELECT *, maturity_date >= etl_date AS valid_on_batch_date, maturity_date >= {TODAY} AS valid_today,
           valid_on_batch_date <> valid_today AS flips, ({TODAY} - etl_date)::INT AS drift_days
    FROM (
        SELECT coalesce(nullif(trim(trade_id, ' '), ''), 'UNKNOWN') AS trade_id,
               coalesce({_READERS["version"]}, 0)::DECIMAL(10,0) AS version, etl_date,
               {_READERS["maturity_date"]} AS maturity_date, execution_date AS execution_text
        FROM raw_trades WHERE {_READERS["execution_date"]} IS NULL)
    WHERE etl_date IS NOT NULL AND maturity_date IS NOT NULL"""

TRADE_ID_VARIANTS = r"""
    SELECT trade_id, normal_id, count(*) OVER (PARTITION BY normal_id) AS spelling_count, raw_rows, in_book
    FROM (
        SELECT trade_id, count(*) FILTER (NOT stored) AS raw_rows, bool_or(stored) AS in_book,
               translate(regexp_replace(trade_id, '[ \t\r\n\x{A0}]', '', 'g'),
                         'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_id
        FROM (SELECT trim(trade_id, ' ') AS trade_id, false AS stored FROM raw_trades
              UNION ALL SELECT trade_id, true FROM valid_trades)
        GROUP BY trade_id)
    WHERE normal_id <> ''
    QUALIFY spelling_count > 1"""

BATCH_RECONCILIATION = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY trade_id, version ORDER BY {LATEST_FIRST}) = 1 AS kept
        FROM {_BATCH_RECORDS}),
    judged AS (
        SELECT etl_date,
               CASE WHEN NOT kept THEN 'duplicate' WHEN maturity_date IS NULL THEN 'invalid'
                    WHEN maturity_date < execution_date THEN 'early'
                    WHEN version < held OR version < max(version) FILTER (kept AND maturity_date >= execution_date)
                         OVER (PARTITION BY trade_id) THEN 'stale'
                    ELSE 'accepted' END AS outcome
        FROM ranked LEFT JOIN (SELECT trade_id, version AS held FROM valid_trades) USING (trade_id))
    SELECT etl_date, count(*) AS raw_rows, count(*) FILTER (outcome = 'duplicate') AS duplicate_rows,
           count(*) FILTER (outcome = 'invalid') AS invalid_maturity_rows,
           count(*) FILTER (outcome = 'early') AS early_maturity_rows,
           count(*) FILTER (outcome = 'stale') AS stale_rows, count(*) FILTER (outcome = 'accepted') AS accepted_rows
    FROM judged GROUP BY ALL"""

REDELIVERY_CONFLICTS = f"""
    SELECT trade_id, version, count(*) AS deliveries, count(DISTINCT row({TERM_COLUMNS})) AS variants,
           min(etl_date) AS first_etl_date, max(etl_date) AS last_etl_date,
           min(notional) AS min_notional, max(notional) AS max_notional,
           count(DISTINCT row({TERM_COLUMNS})) FILTER (etl_date = latest) > 1 AS undecided
    FROM (SELECT *, max(etl_date) OVER (PARTITION BY trade_id, version) AS latest FROM {_BATCH_RECORDS})
    GROUP BY trade_id, version HAVING variants > 1"""

UNKNOWN_ID_LOSSES = f"""
    SELECT *, row_number() OVER (PARTITION BY version ORDER BY {LATEST_FIRST}) = 1 AS survives
    FROM (
        SELECT version, {TERM_COLUMNS}, etl_date, count(*) AS copies FROM {_BATCH_RECORDS}
        WHERE trade_id = 'UNKNOWN' GROUP BY ALL)"""

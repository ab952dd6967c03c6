"""Table schemas and the constants used in their columns."""

from __future__ import annotations

from dataclasses import dataclass

# Defaults that cleaning applies to a missing ID, counterparty or currency.
UNKNOWN = "UNKNOWN"
DEFAULT_CURRENCY = "USD"

# Currencies allowed in the book.
ACCEPTED_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "AUD", "CAD", "CHF")

# Statuses of an accepted trade.
ACTIVE = "ACTIVE"
EXPIRED = "EXPIRED"
# Reporting status for a trade that has only rejected versions.
NEVER_ACCEPTED = "NEVER_ACCEPTED"

# Codes that prefix a rejection reason.
INVALID_MATURITY_DATE = "INVALID_MATURITY_DATE"
MATURITY_BEFORE_EXECUTION = "MATURITY_BEFORE_EXECUTION"
STALE_VERSION = "STALE_VERSION"

VERSION_TYPE = "decimal(10,0)"
NOTIONAL_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# The seven fields of a trade record in file order, with their data types after cleaning.
TRADE_FIELDS = {
    "trade_id": "string",
    "version": VERSION_TYPE,
    "counterparty": "string",
    "notional": NOTIONAL_TYPE,
    "currency": "string",
    "maturity_date": "date",
    "execution_date": "date",
}
VERSION_KEY = ("trade_id", "version")
TERM_COLUMNS = tuple(name for name in TRADE_FIELDS if name not in VERSION_KEY)
RECORD_COLUMNS = (*TRADE_FIELDS, "etl_date")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. New rows are upserted by ``key``, or appended if there is no key.

    ``is_bulky`` marks a table too large to rewrite during regular writes, so only ``compact`` merges its directories.
    ``is_bucketed`` marks a table whose base is bucketed by key, so reads shuffle only the changes written since.
    """

    name: str
    layer: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ()
    is_bulky: bool = False
    is_bucketed: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


LANDING_FILES = Table(
    "landing_files",
    "landing",
    {"delivery_id": "bigint", "file_path": "string", "arrived_at": "timestamp_ntz"},
)
LANDING_LINES = Table(
    "landing_lines",
    "landing",
    {"delivery_id": "bigint", "line_no": "bigint", "line_text": "string"},
    is_bulky=True,
)
QUARANTINE = Table(
    "quarantined_lines",
    "landing",
    {
        "delivery_id": "bigint",
        "line_no": "bigint",
        "file_path": "string",
        "problem": "string",
        "field_count": "int",
        "line_text": "string",
    },
    key=("delivery_id", "line_no"),
)

# The lineage columns file_path, line_no and run_date record a row's source and the run that loaded it.
# They are null for rows that were loaded externally.
RAW = Table(
    "raw_trades",
    "raw",
    {
        **dict.fromkeys(TRADE_FIELDS, "string"),
        "etl_date": "date",
        "file_path": "string",
        "line_no": "bigint",
        "run_date": "date",
    },
    partitioned_by=("etl_date",),
    is_bulky=True,
)
LOAD_HISTORY = Table(
    "load_history",
    "raw",
    {
        "file_path": "string",
        "delivery_id": "bigint",
        "run_date": "date",
        "rows_parsed": "bigint",
        "errors_seen": "bigint",
        "rows_loaded": "bigint",
        "compression": "string",
    },
)
# The latest unreadable delivery per file path. The row is retained after a replacement has been loaded.
LOAD_FAILURES = Table(
    "load_failures",
    "raw",
    {
        "file_path": "string",
        "delivery_id": "bigint",
        "arrived_at": "timestamp_ntz",
        "error_text": "string",
    },
    key=("file_path",),
)
# The distinct raw records included in the batch totals.
COUNTED_RECORDS = Table(
    "counted_records",
    "raw",
    {
        "digest_0": "bigint",
        "digest_1": "bigint",
        "currency": "string",
        "notional": NOTIONAL_TYPE,
        "lacks_id": "boolean",
        "etl_date": "date",
    },
    partitioned_by=("etl_date",),
)
BATCH_TOTALS = Table(
    "batch_totals",
    "raw",
    {
        "etl_date": "date",
        "currency": "string",
        "records": "bigint",
        "total_notional": TOTAL_TYPE,
        "missing_ids": "bigint",
    },
    key=("etl_date", "currency"),
)

STAGED = Table(
    "stg_trades",
    "staging",
    {**TRADE_FIELDS, "etl_date": "date", "last_updated_date": "timestamp_ntz"},
    key=VERSION_KEY,
    partitioned_by=("etl_date",),
)
# Each trade's highest streamed version so far, kept so that it can be rejected once it is superseded.
LEADING_VERSIONS = Table(
    "leading_versions",
    "staging",
    {**TRADE_FIELDS, "etl_date": "date"},
    key=("trade_id",),
)

VALID = Table(
    "valid_trades",
    "book",
    {
        **TRADE_FIELDS,
        "trade_status": "string",
        "etl_date": "date",
        "last_updated_date": "timestamp_ntz",
    },
    key=("trade_id",),
    is_bucketed=True,
)
VERSION_HISTORY = Table(
    "trade_version_history",
    "book",
    {**TRADE_FIELDS, "valid_from": "date", "valid_to": "date", "is_current": "boolean"},
)
STATUS_COUNTS = Table(
    "status_counts",
    "book",
    dict.fromkeys(
        ("active_trades", "expired_trades", "rejected_trades", "total_trades"), "bigint"
    ),
)

REJECTED = Table(
    "rejected_trades",
    "compliance",
    {
        **TRADE_FIELDS,
        "etl_date": "date",
        "rejection_reason": "string",
        "last_updated_date": "timestamp_ntz",
    },
    key=VERSION_KEY,
    is_bucketed=True,
)

TABLES = {
    table.name: table
    for table in (
        LANDING_FILES,
        LANDING_LINES,
        QUARANTINE,
        RAW,
        LOAD_HISTORY,
        LOAD_FAILURES,
        COUNTED_RECORDS,
        BATCH_TOTALS,
        STAGED,
        LEADING_VERSIONS,
        VALID,
        VERSION_HISTORY,
        STATUS_COUNTS,
        REJECTED,
    )
}

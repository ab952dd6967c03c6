"""Generate small tables with frequent edge-case values and key collisions.

All IDs, names and malformed lines are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tradelake.functions.csv_lines import HEADER_LINE
from tradelake.schema import LANDING_FILES, LANDING_LINES, RAW, REJECTED, STAGED, VALID

IDS = [f"T{number:02d}" for number in range(45)]
IDS += ["UNKNOWN", "t01", "T01\t", "T 02", "T03\N{NO-BREAK SPACE}", "é", "É"]
COUNTERPARTIES = (
    ["CP_001"] * 6
    + ["CP_002"] * 3
    + ["UNKNOWN", "cp_001", 'A, "B"', "\N{GRINNING FACE}", "～", "a\\b"]
)
CURRENCIES = ["USD"] * 6 + ["EUR"] * 2 + ["usd", "XXX"]
VERSIONS = [1] * 5 + [2, 2, 3, 3, 4, 7, 0, -1, -20_001, 25_000, 9_999_999_999]
NOTIONALS = ["100.00"] * 4 + [
    "5.00",
    "4.99",
    "2000.00",
    "2000.01",
    "101.50",
    "0.00",
    "-7.25",
    "9999999999999999.99",
]
STATUSES = ["ACTIVE"] * 5 + ["EXPIRED", "EXPIRED", "active"]
REASONS = [
    "STALE_VERSION: a: b",
    "INVALID_MATURITY_DATE: c",
    "MATURITY_BEFORE_EXECUTION: d",
    "no colon",
    "",
]

MISSING_TEXTS = [None, "", "  "]
EDGE_CASE_NUMBERS = [
    " 2 ",
    "\t3",
    "2.5",
    "-2.5",
    "+2",
    "02",
    ".5",
    "5.",
    "1e1",
    "1.005",
    "v2",
    "1,000",
    "NaN",
    "$5",
    "1 2",
]
EDGE_CASE_NUMBERS += [
    "\N{ARABIC-INDIC DIGIT THREE}",
    "9999999999.5",
    "12345678901",
    "99999999999999999",
]
EDGE_CASE_DATES = [
    " 2027-1-5 ",
    "2026-02-30",
    "0000-01-01",
    "2027",
    "2027-01",
    "2027-01-01\t",
    "+2027-01-01",
    "12027-01-01",
]
EDGE_CASE_DATES += [
    "02/03/2027",
    "13/01/2027",
    "20270203",
    "2027-02-03T10:00:00",
    "2027-02-03 24:00:00",
    "TBD",
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    ",,,,,,",
    HEADER_LINE,
    '"TRADE_ID",a,b,c,d,e,f',
    "TRADE_ID",
    "T01,1",
    "a;b;c",
    '"open,1',
]
EDGE_CASE_LINES += [
    'T01,1,a"b,1,USD,,',
    '"T01"x,1,,,,,',
    'T02,"1","\\N","",\\N,,',
    "T03,1,a\nb,1,USD,,",
    "T04,1,,,,,\r",
]
EDGE_CASE_PATHS = [
    "trades_2026-08-14.csv",
    "trades_2026-08-13 [a]+b%20*.csv",
    "old/trades_2026-08-10/trades_2026-08-14.csv",
    "new/trades_2026-08-12/trades_2026-08-11.csv",
    "trades_2026-02-30_trades_2026-08-13.csv",
    "../_hidden:trades_2026-08-13.csv.bz2",
    "TRADES_2026-08-14.CSV",
    "trades_latest.csv",
]
FIXED_TIMESTAMP = datetime(2026, 8, 1, 5, 0, 0, 123456)


def generate_edge_case_tables(seed):
    rng = random.Random(seed)

    def generate_date(min_offset, max_offset):
        return date(2026, 8, 1) + timedelta(days=rng.randint(min_offset, max_offset))

    def generate_maturity_date():
        outlier_dates = [
            date(9999, 12, 31),
            date(1582, 10, 10),
            date(1, 1, 1),
            generate_date(20, 2500),
            generate_date(20, 100),
        ]
        return rng.choice(
            [generate_date(0, 22)] * 6 + [date(2027, 1, 1)] * 5 + outlier_dates
        )

    def generate_trade_terms():
        execution_date = rng.choice(
            [date(2026, 7, 20), generate_date(-40, 15), generate_date(-800, 15)]
        )
        counterparty, notional, currency = map(
            rng.choice, (COUNTERPARTIES, NOTIONALS, CURRENCIES)
        )
        return (
            counterparty,
            Decimal(notional),
            currency,
            generate_maturity_date(),
            execution_date,
        )

    def generate_trade_versions(max_rows):
        keys = sorted(
            {(rng.choice(IDS), Decimal(rng.choice(VERSIONS))) for _ in range(max_rows)}
        )
        records = [(*key, *generate_trade_terms()) for key in keys]
        return [
            (*record[:5], None, record[6]) if rng.random() < 0.1 else record
            for record in records
        ]

    def generate_raw_fields():
        values = map(
            str, (rng.choice(IDS), rng.choice(VERSIONS), *generate_trade_terms())
        )
        edge_case_names = [" CP_001", "two\r\nlines", "\\N"]
        fields = zip(
            values,
            (
                [" T01 "],
                EDGE_CASE_NUMBERS,
                edge_case_names,
                EDGE_CASE_NUMBERS,
                [" EUR "],
                EDGE_CASE_DATES,
                EDGE_CASE_DATES,
            ),
        )
        return [
            rng.choice(edge_cases + MISSING_TEXTS) if rng.random() < 0.15 else text
            for text, edge_cases in fields
        ]

    def generate_csv_line():
        fields = [text or "" for text in generate_raw_fields()] + ["extra"] * (
            rng.random() < 0.05
        )
        quoted = [
            '"' + field.replace('"', '""') + '"' if set(field) & set('",') else field
            for field in fields
        ]
        return rng.choice(EDGE_CASE_LINES) if rng.random() < 0.15 else ",".join(quoted)

    raw_rows = [
        (*generate_raw_fields(), None if rng.random() < 0.03 else generate_date(-2, 16))
        for _ in range(700)
    ]
    raw_rows = [
        row for row in raw_rows + raw_rows[:40] if row[-1] != date(2026, 8, 9)
    ] + [(*[None] * 7, date(2026, 8, 14))]

    arrivals = [(path, generate_date(11, 14)) for path in EDGE_CASE_PATHS]
    for _ in range(30):
        batch_date = generate_date(-1, 14)
        name = rng.choice(
            ["trades_{}.csv", "emea/trades_{}.csv.gz", "amer/trades_{}/part-0.csv"]
        ).format(batch_date)
        arrivals.append(
            (name, batch_date + timedelta(days=rng.choice([-1, 0, 0, 0, 1, 1, 2, 3])))
        )
    files, lines = [], []
    for delivery_id, (path, arrival_date) in enumerate(arrivals + arrivals[:3]):
        files.append(
            (
                delivery_id,
                path,
                datetime(*arrival_date.timetuple()[:3], rng.choice([5, 6, 6, 21])),
            )
        )
        line_numbers = sorted(
            {rng.choice([1, 1, 1, 1, 3, -2]), *rng.sample(range(1, 90), 15)}
        )
        lines += [
            (delivery_id, line_number, generate_csv_line())
            for line_number in line_numbers
        ]
    original_lines = [
        text
        for delivery_id, line_number, text in lines
        if delivery_id == 1 and line_number != 1
    ]
    extra_deliveries = {
        100: original_lines[::-1],
        101: original_lines + ["T01,1", "T01,1"],
        102: [],
        999: ["unknown delivery"],
    }
    for delivery_id, content in extra_deliveries.items():
        lines += [
            (delivery_id, line_number, text)
            for line_number, text in enumerate(content, 2)
        ]
    files += [
        (delivery_id, f"trades_2026-08-13_{delivery_id}.csv", datetime(2026, 8, 14))
        for delivery_id in (100, 101, 102)
    ]

    return {
        LANDING_FILES: files,
        LANDING_LINES: lines,
        RAW: raw_rows,
        STAGED: [
            (
                *record,
                rng.choice([generate_date(-2, 15), generate_date(12, 13)]),
                FIXED_TIMESTAMP,
            )
            for record in generate_trade_versions(330)
        ],
        VALID: [
            (
                trade_id,
                Decimal(rng.choice(VERSIONS)),
                *generate_trade_terms(),
                rng.choice(STATUSES),
                generate_date(-45, 10),
                FIXED_TIMESTAMP,
            )
            for trade_id in IDS[5:] + IDS[1:2] + [f"B{number}" for number in range(150)]
        ],
        REJECTED: [
            (*record, generate_date(-150, 10), rng.choice(REASONS), FIXED_TIMESTAMP)
            for record in generate_trade_versions(90)
        ],
    }

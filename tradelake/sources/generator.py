"""Synthetic trades in the raw format, for trial runs and load tests of any size."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.amounts import from_cents
from tradelake.functions.csv_lines import HEADER_LINE
from tradelake.functions.file_names import batch_file_name
from tradelake.schema import ACCEPTED_CURRENCIES, TRADE_FIELDS
from tradelake.sources.location import Location
from tradelake.sources.text_files import write_files

# Inclusive ranges for generated values.
COUNTERPARTY_NUMBER_RANGE = (1, 20)
NOTIONAL_CENTS_RANGE = (10_000_00, 10_000_000_00)
SINGLE_VERSION_RANGE = (1, 3)
VERSIONS_PER_AMENDED_TRADE = (2, 3)
DAYS_TO_MATURITY = (30, 1825)
DAYS_TO_INVALID_MATURITY = (-30, -1)

_ID_SPACE = 16**8
# Multiplying by an odd number permutes the ID space, so IDs look random but never collide within a day.
_ID_STRIDE = 1_640_531_527


def generate_trades(
    spark: SparkSession,
    day: date,
    num_regular: int = 1000,
    num_amended: int = 50,
    num_invalid: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Generate one day of raw trades: regular, amended (multiple versions) and invalid (maturity before execution).

    Values are derived by hashing the seed, day and row key, so the result does not depend on partitioning.
    """
    if num_regular + num_amended + num_invalid > _ID_SPACE:
        raise ValueError(f"eight hex digits allow at most {_ID_SPACE} trades a day")

    def randint(bounds: tuple[int, int], salt: str, *key_cols: str) -> Column:
        low, high = bounds
        return (
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit(day), F.lit(salt), *key_cols),
                F.lit(high - low + 1),
            )
            + low
        )

    is_amended = F.col("id").between(num_regular, num_regular + num_amended - 1)
    is_invalid = F.col("id") >= num_regular + num_amended
    versions = F.when(
        is_amended,
        F.sequence(F.lit(1), randint(VERSIONS_PER_AMENDED_TRADE, "versions", "id")),
    ).otherwise(F.array(randint(SINGLE_VERSION_RANGE, "version", "id")))
    key_cols = ("id", "version_no")
    invalid_term, valid_term = (
        randint(days, "term", *key_cols)
        for days in (DAYS_TO_INVALID_MATURITY, DAYS_TO_MATURITY)
    )
    term = F.when(is_invalid, invalid_term).otherwise(valid_term)
    currency_index = randint(
        (0, len(ACCEPTED_CURRENCIES) - 1), "currency", *key_cols
    ).cast("int")
    values = {
        "trade_id": F.format_string(
            "%08X",
            (F.col("id") * _ID_STRIDE + randint((0, _ID_SPACE - 1), "ids")) % _ID_SPACE,
        ),
        "version": F.col("version_no"),
        "counterparty": F.format_string(
            "CP_%03d", randint(COUNTERPARTY_NUMBER_RANGE, "counterparty", *key_cols)
        ),
        "notional": from_cents(randint(NOTIONAL_CENTS_RANGE, "notional", *key_cols)),
        "currency": F.get(F.lit(list(ACCEPTED_CURRENCIES)), currency_index),
        "maturity_date": F.date_add(F.lit(day), term.cast("int")),
        "execution_date": F.lit(day),
    }
    records = spark.range(num_regular + num_amended + num_invalid).withColumn(
        "version_no", F.explode(versions)
    )
    string_cols = (value.cast("string").alias(name) for name, value in values.items())
    return records.select(*string_cols, F.lit(day).alias("etl_date"))


def write_landing_file(trades: DataFrame, day: date, folder: Location) -> Location:
    """Write generated trades in pseudo-random order as the day's main landing file. Fails if the file exists."""
    target = folder / batch_file_name(day)
    if target.exists():
        raise FileExistsError(str(target))
    # IDs are pseudo-random, so deriving line numbers from them randomizes row order without a global sort.
    version = F.col("version").cast("bigint")
    sort_key = (
        F.conv("trade_id", 16, 10).cast("bigint") + version * _ID_STRIDE
    ) % _ID_SPACE
    line_no = (
        1 + sort_key * max(*SINGLE_VERSION_RANGE, *VERSIONS_PER_AMENDED_TRADE) + version
    )
    records = trades.select(
        line_no.alias("line_no"), F.concat_ws(",", *TRADE_FIELDS).alias("line_text")
    )
    single_row = trades.sparkSession.range(1, 2, numPartitions=1)
    lines = records.union(single_row.select("id", F.lit(HEADER_LINE)))
    write_files(
        single_row.select("id", F.lit(batch_file_name(day)), F.lit(False)).toDF(
            "delivery_id", "target", "is_gzip"
        ),
        lines.selectExpr(
            "1L AS delivery_id",
            "line_no AS position",
            r"concat(line_text, '\n') AS content",
        ),
        folder,
    )
    return target

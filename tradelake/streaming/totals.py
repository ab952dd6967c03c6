"""Running control totals that senders can reconcile against their own records.

Duplicates can arrive at any time, so every record must be tracked. Spark's streaming deduplication
would keep unbounded state on the executors and send all copies of a hot key to a single task.
Instead, duplicates are dropped before the shuffle, and seen records are tracked in a table by batch date.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.functions.amounts import sum_notional
from tradelake.functions.calendar import in_batch_dates
from tradelake.functions.parsing import is_blank, trim_or_default
from tradelake.operators.staging import parse_field
from tradelake.operators.upsert import is_small_batch, prefilter_by_keys
from tradelake.schema import (
    BATCH_TOTALS,
    COUNTED_RECORDS,
    DEFAULT_CURRENCY,
    TRADE_FIELDS,
)
from tradelake.sources.lake import Lake
from tradelake.streaming.options import StreamOptions, start

_DIGEST_COLUMNS = ["digest_0", "digest_1"]


def start_batch_totals(
    raw: DataFrame, lake: Lake, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Maintain record, notional and missing ID totals per batch and currency, counting exact duplicates once."""
    return start(
        "batch_totals",
        raw.filter("etl_date IS NOT NULL"),
        lake,
        partial(_update_batch_totals, lake),
        options,
    )


def _update_batch_totals(lake: Lake, raw: DataFrame) -> None:
    hashed_df = _hash_records(raw)
    counts_by_date = dict(raw.groupBy("etl_date").count().collect())
    seen_df = lake.read(COUNTED_RECORDS).filter(in_batch_dates(counts_by_date))
    if is_small_batch(sum(counts_by_date.values())):
        seen_df = prefilter_by_keys(seen_df, hashed_df, _DIGEST_COLUMNS)
    new_records_df = lake.add(
        COUNTED_RECORDS,
        hashed_df.dropDuplicates(_DIGEST_COLUMNS).join(
            seen_df, _DIGEST_COLUMNS, "left_anti"
        ),
    )

    increments_df = new_records_df.selectExpr(
        "etl_date", "currency", "1L", "notional", "bigint(lacks_id)"
    )
    grouped_totals = (
        lake.read(BATCH_TOTALS).union(increments_df).groupBy(*BATCH_TOTALS.key)
    )
    lake.replace(
        BATCH_TOTALS,
        grouped_totals.agg(
            F.sum("records").alias("records"),
            sum_notional(F.col("total_notional")).alias("total_notional"),
            F.sum("missing_ids").alias("missing_ids"),
        ),
    )


def _hash_records(raw: DataFrame) -> DataFrame:
    """Select the columns needed for the totals, plus a 128-bit hash as a fixed-size deduplication key."""
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    hash_inputs = ["etl_date", *TRADE_FIELDS, *map(F.isnull, TRADE_FIELDS)]
    return raw.select(
        *(
            F.xxhash64(F.lit(name), *hash_inputs).alias(name)
            for name in _DIGEST_COLUMNS
        ),
        trim_or_default(F.col("currency"), DEFAULT_CURRENCY).alias("currency"),
        parse_field("notional").alias("notional"),
        is_blank(F.col("trade_id")).alias("lacks_id"),
        "etl_date",
    )

"""Viterbi decoding, including for sequences distributed across any number of rows.

A *step* is a matrix of transition log-probabilities from the state before an observation to the state after it. The
steps of a page reduce to a single such matrix under max-plus multiplication. Running the same decoder on these
products gives the states at page boundaries, so pages can then be decoded independently, with the same result as
decoding the full sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.sources.executors import flat_map_rows
from tradelake.sources.scratch import materialize

START = 0
PAGES_PER_GROUP = 256


def find_best_path(
    steps: Iterable[np.ndarray], first: int = START, last: int | None = None
) -> list[int]:
    """Return the most likely state sequence, including the initial and final states.

    The path ends in ``last`` if that state is given and reachable.
    """
    scores, backpointers = None, []
    for step in steps:
        if scores is None:
            scores = np.where(np.arange(len(step)) == first, 0.0, -np.inf)
        candidate_scores = scores[:, None] + step
        backpointers.append(candidate_scores.argmax(axis=0).astype(np.uint8).tobytes())
        scores = candidate_scores.max(axis=0)
    path = [
        last if last is not None and scores[last] > -np.inf else int(scores.argmax())
    ]
    for prev_states in reversed(backpointers):
        path.append(prev_states[path[-1]])
    return path[::-1]


def product(steps: Iterable[np.ndarray]) -> bytes:
    """Return the max-plus product of the steps (the best score per state pair), serialised for a binary column."""
    return reduce(
        lambda left, right: (left[:, :, None] + right).max(axis=1), steps
    ).tobytes()


def find_page_boundary_states(pages_df: DataFrame) -> DataFrame:
    """Compute each page's ``first`` and ``last`` states and ``is_final`` flag from ``key``, ``page`` and ``product``.

    Pages are tree-reduced in groups of ``PAGES_PER_GROUP``, so no task has to process an entire long sequence.
    """
    pages_df, key_ddl = (
        materialize(pages_df),
        f"key {pages_df.schema['key'].dataType.simpleString()}",
    )
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", "product"))).alias(
        "members"
    )
    groups_df = pages_df.groupBy(
        "key", F.expr(f"page DIV {PAGES_PER_GROUP} AS part")
    ).agg(sorted_pages)

    def multiply(key: object, group_id: int, pages: list[dict]) -> Iterator[tuple]:
        yield key, group_id, product(map(_unpack_page_matrix, pages))

    def decode_group(
        key: object, pages: list[dict], first: int, last: int | None, is_final: bool
    ) -> Iterator[tuple]:
        path = find_best_path(map(_unpack_page_matrix, pages), first, last)
        for page, start_state, end_state in zip(pages, path, path[1:]):
            yield key, page["page"], start_state, end_state, is_final and page is pages[
                -1
            ]

    if pages_df.filter(F.col("page") >= PAGES_PER_GROUP).isEmpty():
        groups_df = groups_df.selectExpr(
            "*", f"{START} AS first", "CAST(NULL AS int) AS last", "true AS is_final"
        )
    else:
        states_df = find_page_boundary_states(
            flat_map_rows(
                groups_df, multiply, f"{key_ddl}, page bigint, product binary"
            )
        )
        groups_df = groups_df.join(
            states_df.withColumnRenamed("page", "part"), ["key", "part"]
        )
    resolved_df = groups_df.select("key", "members", "first", "last", "is_final")
    return flat_map_rows(
        resolved_df,
        decode_group,
        f"{key_ddl}, page bigint, first int, last int, is_final boolean",
    )


def _unpack_page_matrix(page: dict) -> np.ndarray:
    values = np.frombuffer(page["product"])
    return values.reshape(isqrt(len(values)), -1)

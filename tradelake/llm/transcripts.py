"""Parse chat transcripts in common layouts into turns and render them in one canonical format.

A single line is not enough to tell whether ``Note:`` starts a turn, or whether ``Sam:`` is the user or the assistant.
A hidden Markov model infers both from the whole transcript. Its hidden state is the role and the kind of line last
read, and its observations are each line's speaker marker, length and ending.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tradelake.llm.viterbi import (
    START,
    find_best_path,
    find_page_boundary_states,
    product,
)
from tradelake.llm.workers import as_bytes, map_texts, unique_column_name
from tradelake.sources.executors import flat_map_rows
from tradelake.sources.scratch import materialize, materialized

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Limits on model size. All lines are counted, but speakers outside the most frequent share one bucket.
MAX_ROLES, MAX_SPEAKERS = 16, 1000

# State kinds, by the line last read: marker only, a turn's first text, continuation text, and blank.
_STATE_KINDS = _HEAD, _OPEN, _BODY, _GAP = range(4)
_SEPARATORS = {_HEAD: "", _OPEN: "\n", _BODY: "\n", _GAP: "\n\n"}
_FEATURES = ("marker", "speaker", "length", "ending")
_OTHER = "*"
_SMOOTHING = 0.5

_NAME = r"\w[\w .'-]{0,23}?"
_MARKER = re.compile(
    rf"""(?:\[?\d{{1,2}}:\d\d(?::\d\d)?\]?[ ])?
    (?: \#{{1,4}}[ ]*(?P<heading>{_NAME})[ ]*(?::|$)
      | \*\*(?P<bold>{_NAME})(?::\*\*|\*\*:)
      | \[(?P<bracket>{_NAME})\]:?
      | <(?P<angle>{_NAME})>
      | (?P<colon>{_NAME}):(?=[ ]|$)
      | (?P<dash>)[-–—](?=[ ]|$)
    )[ ]?""",
    re.VERBOSE,
)
_TURNS = "array<struct<role: string, text: string, opens: boolean, closes: boolean>>"
_TURN = pa.struct(
    {
        "role": pa.string(),
        "text": pa.string(),
        "opens": pa.bool_(),
        "closes": pa.bool_(),
    }
)


class _Line(NamedTuple):
    """A line's raw text, content after the marker, and ``_FEATURES`` values. All are empty for a blank line."""

    text: str
    said: str
    features: tuple[str, ...]


class TranscriptModel:
    """Hidden Markov model that segments transcripts into turns.

    Log-probabilities are scaled by 1000 and rounded, so their sums do not depend on page boundaries.
    """

    def __init__(self, roles: Sequence[str], counts: Sequence[Row]):
        self.roles = tuple(roles)
        self._size = 1 + len(_STATE_KINDS) * len(roles)
        tables = {
            feature: {_OTHER: np.zeros(self._size)} for feature in (*_FEATURES, "next")
        }
        for state, feature, value, count in counts:
            tables[feature].setdefault(value, np.zeros(self._size))[state] += count
        self._emissions = {
            feature: dict(
                zip(
                    tables[feature],
                    _to_log_probabilities(
                        _smooth_with_backoff(np.stack([*tables[feature].values()], 1))
                    ).T,
                )
            )
            for feature in _FEATURES
        }

        states = np.arange(self._size)
        role, kind = np.divmod(states - 1, len(_STATE_KINDS))
        allowed = np.isin(kind, (_HEAD, _OPEN)) | (
            (kind == _BODY) & (role[:, None] == role)
        )
        transitions = np.stack(
            [
                tables["next"].get(str(dst), tables["next"][_OTHER])
                for dst in (*states, "blank")
            ],
            1,
        )
        transitions = _to_log_probabilities(
            (transitions + _SMOOTHING) * np.column_stack([allowed, np.ones(self._size)])
        )
        self._on_text = np.where(kind == _HEAD, -np.inf, transitions[:, :-1])
        self._on_marker_alone = np.where(kind == _OPEN, -np.inf, transitions[:, :-1])
        self._on_blank = np.full((self._size, self._size), -np.inf)
        self._on_blank[states, [_get_state_after_blank(state) for state in states]] = (
            transitions[:, -1]
        )

    @classmethod
    def fit(cls, labeled_df: DataFrame) -> TranscriptModel:
        """Fit the model by counting transitions and emissions in ``turns``, an array of ``role`` and ``text``.

        Each row is a transcript, or a prefix of one, split into turns whose texts still include their markers.
        Turns with a null role are ignored. If no turn has a role, the only role is ``user``.
        """
        roles_df = (
            labeled_df.select(F.explode("turns.role").alias("role"))
            .filter("role IS NOT NULL")
            .distinct()
        )
        roles = sorted(row.role for row in roles_df.limit(MAX_ROLES + 1).collect()) or [
            "user"
        ]
        if len(roles) > MAX_ROLES:
            raise ValueError(f"more than {MAX_ROLES} roles")
        events_df = flat_map_rows(
            labeled_df.selectExpr(
                "transform(turns, t -> struct(t.role, binary(coalesce(t.text, '')) AS text)) AS turns"
            ),
            lambda transcript: (
                (*event, count)
                for event, count in Counter(
                    _iter_training_events(transcript, roles)
                ).items()
            ),
            "state int, feature string, value string, count bigint",
        )
        with materialized(_sum_event_counts(events_df)) as counts_df:
            is_speaker = F.col("feature") == "speaker"
            speakers_df = (
                counts_df.filter(is_speaker)
                .groupBy("value")
                .agg(F.sum("count").alias("count"))
            )
            frequent = [
                row.value
                for row in speakers_df.orderBy(F.desc("count"), "value")
                .limit(MAX_SPEAKERS)
                .collect()
            ]
            value = F.when(
                is_speaker & ~F.col("value").isin(frequent), _OTHER
            ).otherwise(F.col("value"))
            return cls(
                roles, _sum_event_counts(counts_df.withColumn("value", value)).collect()
            )

    def parse(self, text: Column | str) -> Column:
        """Parse each complete transcript into turns with ``role`` and ``text``. Null or blank input has no turns.

        Markers are removed and line endings are normalized to LF. Blank lines are collapsed to one within a turn
        and stripped around it. Ties between roles are broken alphabetically.
        """
        return self._parse(
            text, F.lit(None).cast("struct<first: int, last: int, is_final: boolean>")
        )

    def parse_pages(self, pages_df: DataFrame) -> DataFrame:
        """Add ``turns`` to rows of ``conv_id``, ``page`` and ``text``, for transcripts too long for a single row.

        Pages contain complete lines and are numbered from 0. A turn may span pages: ``opens`` is set only on its
        first part and ``closes`` only on its last. A row with a null id, or a null or negative page, is parsed as a
        standalone transcript. Rows with a duplicate page number are each parsed at that page's position.
        """
        texts_df = pages_df.select(
            F.col("conv_id").alias("key"), F.col("page").cast("bigint"), "text"
        )
        texts_df = texts_df.withColumn("text", as_bytes("text"))
        later_pages_df = texts_df.filter("key IS NOT NULL AND page > 0")
        multipage_df = later_pages_df.union(
            texts_df.filter("page = 0").join(
                later_pages_df.select("key").distinct(), "key", "left_semi"
            )
        )
        products_df = flat_map_rows(
            multipage_df,
            lambda key, page, text: [
                (key, page, product(map(self._step, _lines(text))))
            ],
            f"key {texts_df.schema['key'].dataType.simpleString()}, page bigint, product binary",
        )
        states_col = unique_column_name(pages_df, "states")
        states_df = find_page_boundary_states(
            products_df.groupBy("key", "page").agg(F.min("product").alias("product"))
        )
        states_df = materialize(
            states_df.selectExpr(
                "key AS conv_id",
                "page",
                f"struct(first, last, is_final) AS {states_col}",
            )
        )
        joined_df = pages_df.join(states_df, ["conv_id", "page"], "left")
        return joined_df.withColumn(
            "turns", self._parse("text", F.col(states_col))
        ).drop(states_col)

    def _parse(self, text: Column | str, boundaries: Column) -> Column:
        def parse_batch(texts: pa.Array, states: pa.Array) -> pa.Array:
            pages = zip(texts.to_pylist(), states.to_pylist())
            return pa.array(
                [self._turns(_lines(page), **(bounds or {})) for page, bounds in pages],
                pa.list_(_TURN),
            )

        return map_texts(text, parse_batch, _TURNS, boundaries)

    def _step(self, line: _Line) -> np.ndarray:
        if not line.text:
            return self._on_blank
        emission = sum(
            table.get(value, table[_OTHER])
            for table, value in zip(self._emissions.values(), line.features)
        )
        return (self._on_text if line.said else self._on_marker_alone) + emission

    def _turns(
        self,
        lines: list[_Line],
        first: int = START,
        last: int | None = None,
        is_final: bool = True,
    ) -> list:
        path = find_best_path(map(self._step, lines), first, last)
        turns = [] if first == START else [(first, [], False)]
        for line, prev_state, state in zip(lines, path, path[1:]):
            if line.text and _get_state_kind(state) == _BODY:
                turns[-1][1].extend(
                    (_SEPARATORS[_get_state_kind(prev_state)], line.text)
                )
            elif line.text:
                turns.append((state, [line.said], True))
        return [
            (
                self.roles[(state - 1) // len(_STATE_KINDS)],
                "".join(parts),
                opens,
                is_final or turn_number < len(turns),
            )
            for turn_number, (state, parts, opens) in enumerate(turns, start=1)
        ]


def render(turns: Column | str) -> Column:
    """Render parsed turns as ChatML. Concatenating the rendered pages in order gives the full transcript.

    Control tokens in the text are escaped by inserting a space, so that content cannot start or end a turn.
    """

    def render_turn(turn: Column) -> Column:
        header = F.when(
            turn["opens"], F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))
        )
        text = F.replace(turn["text"], F.lit("<|im_"), F.lit("<| im_"))
        return F.concat_ws("", header, text, F.when(turn["closes"], f"{TURN_END}\n"))

    return F.array_join(F.transform(turns, render_turn), "")


def _lines(text: bytes) -> list[_Line]:
    return [
        _parse_line(line)
        for line in re.split(r"\r\n?|\n", text.decode(errors="replace"))
    ]


def _parse_line(line: str) -> _Line:
    if not line.strip():
        return _Line("", "", ())
    marker_type, speaker, content = "", "", line
    if marker := _MARKER.match(line):
        marker_type = marker.lastgroup
        speaker = marker[marker.lastgroup]
        content = line[marker.end() :]
    ending = content.rstrip()[-1:]
    features = (
        marker_type,
        speaker.lower(),
        str(len(content).bit_length()),
        ending if ending in ".?!:" else _OTHER,
    )
    return _Line(line, content if ending else "", features)


def _iter_training_events(
    turns: list[dict] | None, roles: list[str]
) -> Iterator[tuple[int, str, str]]:
    """Yield ``(state, feature, value)`` for each emission and transition (``next``) in a labeled transcript."""
    state = START
    for turn in (turn for turn in turns or () if turn["role"] is not None):
        role_offset = 1 + len(_STATE_KINDS) * roles.index(turn["role"])
        in_turn = False
        for line in _lines(turn["text"]):
            if not line.text:
                yield state, "next", "blank"
                state = _get_state_after_blank(state)
                continue
            next_state = role_offset + (
                _BODY if in_turn else _OPEN if line.said else _HEAD
            )
            yield state, "next", str(next_state)
            if not in_turn and _get_state_after_blank(state) != state:
                # The next speaker does not depend on whether the layout separates turns with blank lines.
                yield _get_state_after_blank(state), "next", str(next_state)
            state, in_turn = next_state, True
            yield from (
                (state, feature, value)
                for feature, value in zip(_FEATURES, line.features)
            )


def _get_state_kind(state: int) -> int:
    return (state - 1) % len(_STATE_KINDS)


def _get_state_after_blank(state: int) -> int:
    return (
        state
        if state == START or _get_state_kind(state) == _HEAD
        else state - _get_state_kind(state) + _GAP
    )


def _sum_event_counts(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("state", "feature", "value").agg(
        F.sum("count").alias("count")
    )


def _smooth_with_backoff(counts: np.ndarray) -> np.ndarray:
    """Smooth each state's counts with those of its kind pooled across roles, so rare roles cover every layout."""
    kinds = _get_state_kind(np.arange(len(counts)))
    pooled = (kinds[:, None] == kinds) @ counts + _SMOOTHING
    return (
        counts
        + pooled / pooled.sum(axis=1, keepdims=True) * _SMOOTHING * counts.shape[1]
    )


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.round(1000 * np.log(counts / counts.sum(axis=1, keepdims=True)))

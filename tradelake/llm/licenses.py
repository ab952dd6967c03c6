"""License scanning in pure Spark SQL, using a positional inverted index of rare words.

Each template is indexed by its words with the highest inverse document frequency (IDF) and their positions. Only
those words are looked up. Each posting votes for a template start position. When two votes agree, the template is
aligned with the text, its mandatory key phrases are verified, and the rest is scored by matched weight.

The corpus is read once. That pass writes to scratch storage each text's template words, for computing document
frequencies, and the candidate texts that contain all mandatory words of some template. No text is shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.license_notices import FAMILIES, NOTICES, Template
from tradelake.sources.scratch import materialize

MIN_SCORE = 0.7

# List separators individually: Java regex uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not re.match("[0-9a-z]", chr(code))
)
_WORD = f"[^{_SEPARATORS}]+"


class _TemplateWord(NamedTuple):
    """A weighted word in a template. Weights sum to 1 within each template."""

    position: int
    word: str
    weight: float
    mandatory: bool


class LicenseIndex:
    """Index of template word weights and postings. Its size depends only on the templates."""

    def __init__(
        self, docs: DataFrame, templates: Sequence[Template] = (*FAMILIES, *NOTICES)
    ):
        """Weight template words by their inverse document frequency in ``docs``."""
        self.templates = tuple(templates)
        vocabulary = _vocabulary(self.templates)
        # The empty string is never a word, so use it as a sentinel to count documents.
        doc_terms = F.array_append(
            _intersect_vocabulary(
                _tokenize_for_matching("text", self.templates), vocabulary
            ),
            "",
        )
        doc_freqs = dict(
            docs.select(F.explode(doc_terms).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
        idf = {
            word: 1
            + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
            for word in vocabulary
        }
        self._slots = [_slots(template, idf) for template in self.templates]

    def scan(self, text: Column | str, min_score: float = MIN_SCORE) -> Column:
        """Return a struct of ``n_words`` and all ``matches`` in the full text, in order. Null text has no words.

        Each match holds the ``template`` index, its ``label``, the zero-based ``start`` word offset, and a
        ``score`` giving the fraction of the template's weight matched at that alignment. Matches may overlap.
        """

        def scan_words(text_words: Column) -> Column:
            scored = F.transform(
                self._agreed(text_words, min_score),
                lambda vote: self._laid_over(text_words, vote),
            )
            matches = F.filter(scored, lambda match: match["score"] >= min_score)
            return F.struct(
                F.size(text_words).cast("bigint").alias("n_words"),
                matches.alias("matches"),
            )

        return _evaluate_once(_tokenize_for_matching(text, self.templates), scan_words)

    def _agreed(self, text_words: Column, min_score: float) -> Column:
        """Return the votes cast by at least two postings, encoded as ``start * num_templates + template_idx``."""
        num_templates = len(self.templates)
        postings = defaultdict(list)
        for template_idx, slots in enumerate(self._slots):
            for slot in _select_rarest_words(slots, min_score):
                postings[slot.word].append(
                    f"{template_idx - slot.position * num_templates}L"
                )
        entries_sql = ", ".join(
            f"'{word}', array({', '.join(votes)})" for word, votes in postings.items()
        )

        def lookup_votes(word: Column, position: Column) -> Column:
            votes = F.transform(
                F.expr(f"map({entries_sql})")[word],
                lambda vote: vote + position.cast("bigint") * num_templates,
            )
            return F.when(word.isin(*postings), votes).otherwise(F.array())

        def find_duplicates(votes: Column) -> Column:
            return F.array_distinct(
                F.filter(votes, lambda vote, idx: vote == F.get(votes, idx + 1))
            )

        return _evaluate_once(
            F.sort_array(F.flatten(F.transform(text_words, lookup_votes))),
            find_duplicates,
        )

    def _laid_over(self, text_words: Column, vote: Column) -> Column:
        """Score the candidate match encoded by ``vote``. The score is null if a key phrase does not match."""
        num_templates = len(self.templates)
        template_idx = F.pmod(vote, F.lit(num_templates)).cast("int")
        start = F.floor(vote / num_templates)
        start_idx = start.cast("int")
        slots = F.expr(
            f"array({', '.join(map(_template_words_literal, self._slots))})"
        )[template_idx]
        missing = F.filter(
            slots,
            lambda slot, pos: ~F.get(text_words, start_idx + pos).eqNullSafe(
                slot["word"]
            ),
        )
        score = F.aggregate(
            missing,
            F.lit(1.0),
            lambda acc, slot: F.when(~slot["mandatory"], acc - slot["weight"]),
        )
        label = F.lit([template.label for template in self.templates])[template_idx]
        return F.struct(
            template_idx.alias("template"),
            label.alias("label"),
            start.alias("start"),
            score.alias("score"),
        )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = (*FAMILIES, *NOTICES)
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` per row, including duplicates. See ``LicenseIndex.scan``."""
    prefiltered_df = materialize(_prefilter_candidates(docs, templates))
    index = LicenseIndex(
        prefiltered_df.select(F.array_join("template_words", " ").alias("text")),
        templates,
    )
    return prefiltered_df.select(
        "doc_id", "n_words", index.scan("candidate_text")["matches"].alias("matches")
    )


def words(text: Column | str) -> Column:
    """Tokenize text into runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _tokenize_for_matching(text: Column | str, templates: Sequence[Template]) -> Column:
    """Tokenize like ``words``, except that words which cannot appear in any template may differ in case.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters. Of those, only the Kelvin sign
    lowercases to plain ASCII, so the fast path is safe for ASCII templates and texts without that character.
    """
    if not all(template.text.isascii() for template in templates):
        return words(text)
    fast_path_words = F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)
    return F.when(
        ~F.contains(text, F.lit("\N{KELVIN SIGN}")), fast_path_words
    ).otherwise(words(text))


def _prefilter_candidates(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return ``n_words``, distinct ``template_words`` and ``candidate_text`` (null if it cannot match) per row."""
    required_words_sql = (
        _quote_words(
            [
                _split(template.text)[pos]
                for pos in sorted(_get_mandatory_positions(template))
            ]
        )
        for template in templates
    )
    required_words = F.array(
        *(F.expr(f"array({words_sql})") for words_sql in required_words_sql)
    )
    can_match = F.exists(
        required_words,
        lambda required: F.forall(
            required, lambda word: F.array_contains("template_words", word)
        ),
    )
    return (
        docs.select(
            "doc_id", "text", _tokenize_for_matching("text", templates).alias("words")
        )
        .withColumn("n_words", F.size("words").cast("bigint"))
        .withColumn(
            "template_words",
            _intersect_vocabulary(F.col("words"), _vocabulary(templates)),
        )
        .select(
            "doc_id",
            "n_words",
            "template_words",
            F.when(can_match, F.col("text")).alias("candidate_text"),
        )
    )


def _vocabulary(templates: Sequence[Template]) -> list[str]:
    return sorted({word for template in templates for word in _split(template.text)})


def _intersect_vocabulary(text_words: Column, vocabulary: Sequence[str]) -> Column:
    return F.array_intersect(text_words, F.expr(f"array({_quote_words(vocabulary)})"))


def _split(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _get_mandatory_positions(template: Template) -> set[int]:
    """Return the positions of the template words required in every match."""
    template_words = _split(template.text)
    positions = set()
    if len(template_words) < 2:
        raise ValueError(f"a template needs two words: {template.text!r}")
    for phrase in map(_split, template.key_phrases or (template.text,)):
        starts = [
            pos
            for pos in range(len(template_words))
            if template_words[pos : pos + len(phrase)] == phrase
        ]
        if not starts:
            raise ValueError(f"{' '.join(phrase)!r} is not in {template.text!r}")
        positions.update(range(starts[0], starts[0] + len(phrase)))
    return positions


def _slots(template: Template, idf: dict[str, float]) -> list[_TemplateWord]:
    template_words = _split(template.text)
    mandatory = _get_mandatory_positions(template)
    total_idf = sum(map(idf.get, template_words))
    return [
        _TemplateWord(pos, word, idf[word] / total_idf, pos in mandatory)
        for pos, word in enumerate(template_words)
    ]


def _select_rarest_words(
    slots: list[_TemplateWord], min_score: float
) -> list[_TemplateWord]:
    """Select just enough of the rarest words that every match includes two, so the index has no false negatives."""
    sorted_slots = sorted(slots, key=lambda slot: -slot.weight)
    for count in range(2, len(sorted_slots)):
        selected = sorted_slots[:count]
        if (
            sum(slot.mandatory for slot in selected) >= 2
            or sum(slot.weight for slot in selected[1:]) > 1 - min_score
        ):
            return selected
    return sorted_slots


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable and apply ``func``, so nested lambdas do not recompute it per element."""
    return F.transform(F.array(value), func)[0]


def _quote_words(template_words: Sequence[str]) -> str:
    """Format words as SQL string literals. Words contain no quotes or backslashes, so no escaping is needed."""
    return ", ".join(f"'{word}'" for word in template_words)


def _template_words_literal(slots: list[_TemplateWord]) -> str:
    struct_format = "named_struct('word', '{0.word}', 'weight', {0.weight!r}D, 'mandatory', {0.mandatory})"
    return f"array({', '.join(map(struct_format.format, slots))})"

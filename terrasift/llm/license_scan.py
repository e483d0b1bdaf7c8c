"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

The full text is split into normalised sentences, each sentence is mapped to the identifiers of the known patterns it
matches, and ordered rules are applied to that sequence. Documents are processed independently, so there is no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from terrasift.llm.documents import with_derived_columns
from terrasift.llm.license_rules import (
    RESTRICTIONS_PATTERN,
    KEYWORDS,
    LEGAL_TERMS_PATTERN,
    NEUTRAL_CLAUSES,
    RULES,
    SENTENCE_PATTERNS,
    TAG_PREFIX,
)
from terrasift.llm.workers import kernel_column

UNKNOWN, CONDITION = "unknown", "added-condition"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_STRING_LIST_TYPE = pa.list_(pa.string())
_SCAN_RESULT_TYPE = pa.struct(
    {
        "license_sentences": _STRING_LIST_TYPE,
        "licenses": _STRING_LIST_TYPE,
        "needs_review": pa.bool_(),
    }
)

_SPDX_ID = r"[ \t(]*+\w(?:[\w.:-]*\w)?\+?[ \t)]*+"
_SPDX_TAG = regex.compile(
    rf"(?i)spdx-licen[cs]e-identifier:({_SPDX_ID}(?:(?:,|/|(?:and|or|with)\b){_SPDX_ID})*+)"
)
# A sentence ends at terminal punctuation (except after an abbreviation) or at a line without letters or digits. A single
# line break is not a boundary, because notices are line-wrapped and embedded in code comments.
_SENTENCE_END = regex.compile(
    r"[.!?](?<!\b(?i:v|ver|inc|ltd)\.)[\"')]*+(?:\s|$)|\n[^\p{L}\p{N}\n]*+\n"
)
_NORMALISATION_RULES = [
    (regex.compile(pattern), replacement)
    for pattern, replacement in (
        ("licence", "license"),
        (r"n['’]t\b|(?<=\bcan)not\b", " not"),
        (r"creativecommons\.org/licenses/", " licensed under cc "),
        (r"(?<=\d)\+", " or later"),
        (r"(?<!\d)\.|\.(?!\d)", " "),
        (r"[^\p{L}\p{N}.]+", " "),
        (r"(?:\b|(?<=gpl))(?:v|ver) ?(?=\d)", " version "),
    )
]


class LicenseMatcher:
    """Detects licences using ``sentence_patterns`` and ``rules``. Each known sentence must contain one of ``keywords``."""

    def __init__(
        self,
        sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
        rules: Sequence[tuple[str, str]] = RULES,
        keywords: Sequence[str] = KEYWORDS,
    ):
        self._sentences = {
            name: _compile_whole_word_pattern(pattern)
            for name, pattern in sentence_patterns.items()
        }
        self._rules = [
            (name, _format_identifiers(required_ids.split()))
            for name, required_ids in rules
        ]
        self._keyword = regex.compile("|".join(keywords))
        self._legal_word = _compile_whole_word_pattern(LEGAL_TERMS_PATTERN)
        self._condition = _compile_whole_word_pattern(RESTRICTIONS_PATTERN)

    def scan(self, texts: pa.Array) -> pa.StructArray:
        keyword_mask = pc.match_substring_regex(
            texts, self._keyword.pattern, ignore_case=True
        )
        candidates = (
            text.as_py() if has_keyword else None
            for text, has_keyword in zip(texts, keyword_mask.to_pylist())
        )
        return pa.array(map(self.findings, candidates), _SCAN_RESULT_TYPE)

    def findings(self, text: str | None) -> tuple[list[str], list[str], bool]:
        """Return the text's licence sentence identifiers, its detected licences, and whether it needs review."""
        identifiers = list(self._identifiers(text)) if text else []
        if set(identifiers) <= {CONDITION}:
            return [], [], False
        remaining = _format_identifiers(identifiers)
        licenses = set()
        for name, required_ids in self._rules:
            if required_ids in remaining:
                licenses.add(name)
                remaining = remaining.replace(required_ids, " ")
        unmatched_ids = set(regex.findall("<(.*?)>", remaining))
        if not licenses:
            unmatched_ids.discard(CONDITION)
            licenses = (
                {ALL_RIGHTS_RESERVED}
                if "all-rights-reserved" in unmatched_ids
                else set()
            )
        return (
            identifiers,
            sorted(licenses),
            not unmatched_ids.issubset(NEUTRAL_CLAUSES),
        )

    def _identifiers(self, text: str) -> Iterator[str]:
        parts = _SPDX_TAG.split(text)
        for prose, spdx_expression in zip(parts[::2], [*parts[1::2], ""]):
            for sentence in _SENTENCE_END.split(prose):
                yield from self._identify(_normalise_sentence(sentence))
            tokens = regex.findall(r"[^\s(),/]+", spdx_expression.lower())
            yield from (
                TAG_PREFIX + token
                for token in tokens
                if token not in ("and", "or", "with")
            )

    def _identify(self, sentence: str) -> list[str]:
        """Return the identifiers matched in a sentence, sorted by position, then length, then name.

        There can be several, because a title or list item without a full stop merges with the next sentence.
        """
        candidates = self._sentences.items() if self._keyword.search(sentence) else ()
        known_matches = [
            (*match.span(), name)
            for name, pattern in candidates
            for match in pattern.finditer(sentence)
        ]
        if not known_matches and self._legal_word.search(sentence):
            return [UNKNOWN]
        covered_offsets = {
            offset for start, end, _ in known_matches for offset in range(start, end)
        }
        condition_spans = (match.span() for match in self._condition.finditer(sentence))
        added_conditions = [
            (*span, CONDITION)
            for span in condition_spans
            if covered_offsets.isdisjoint(range(*span))
        ]
        return [name for _, _, name in sorted(known_matches + added_conditions)]


def scan_licenses(docs: DataFrame, matcher: LicenseMatcher | None = None) -> DataFrame:
    """Add ``licenses`` (sorted SPDX identifiers), ``license_sentences`` (matches in text order) and ``needs_review``.

    "All rights reserved" is reported only if no licence is granted. ``needs_review`` is true if a sentence about licence
    terms or an SPDX identifier is unrecognised or not part of a complete licence, or if the text adds a condition to a
    licence. Such a sentence also prevents a rule from matching across it. Null or empty text has no licences and does
    not need review.
    """
    findings = kernel_column(
        docs.sparkSession, (matcher or LicenseMatcher()).scan, "text", _SCAN_RESULT_TYPE
    )
    return with_derived_columns(
        docs,
        findings,
        lambda result: {name: result[name] for name in _SCAN_RESULT_TYPE.names},
    )


def _compile_whole_word_pattern(pattern: str) -> regex.Pattern:
    return regex.compile(rf"\b(?:{pattern})\b")


def _format_identifiers(identifiers: Sequence[str]) -> str:
    return "".join(f"<{name}>" for name in identifiers)


def _normalise_sentence(sentence: str) -> str:
    sentence = sentence.lower()
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = pattern.sub(replacement, sentence)
    return " ".join(sentence.split())

"""Detect personal data (PII) by weak supervision, using only built-in DataFrame functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. One scan counts the votes
across the corpus, from which the labelers' reliabilities and a span classifier are learned. A second scan applies
that classifier. Each document is processed within its own row, so no text is shuffled.

Emails, IP addresses, cards and international phone numbers have exact rules, which always take precedence. Their
candidates are still used in training, where the rules calibrate the other labelers. The classifier handles the
kinds that have no exact rule.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    col,
    concat,
    explode_outer,
    flatten,
    format_string,
    get,
    greatest,
    inline_outer,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from forecourt.llm.expressions import let, prefix_scan
from forecourt.llm.frames import pack_row
from forecourt.llm.personal_kinds import NON_PII_CUES, PII_KINDS, PiiKind
from forecourt.llm.weak_supervision import SpanClassifier, fit_classifier

_CONTEXT_CHARACTERS = 24


def _matches(value: Column, pattern: str | None) -> Column:
    return value.rlike(pattern) if pattern else lit(False)


def _has_preceding_cue(context: Column, cues: str | None) -> Column:
    return _matches(
        context, cues and rf"(?i)(?<!\p{{L}})(?:{cues})(?!\p{{L}}).{{0,12}}$"
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


# Each labeler takes a candidate's kind, value and preceding context, and votes 1, -1, or 0 to abstain.
_LABELERS: dict[str, Callable[[PiiKind, Column, Column], Column]] = {
    "rule": lambda kind, value, context: (
        when(kind.rule(value), 1).otherwise(-1) if kind.rule else lit(0)
    ),
    "regex": lambda kind, value, context: _vote(
        _matches(value, kind.usual), _matches(value, kind.implausible)
    ),
    "gazetteer": lambda kind, value, context: _vote(
        _matches(value, kind.known), _matches(value, kind.impersonal)
    ),
    "context": lambda kind, value, context: _vote(
        _has_preceding_cue(context, kind.cues),
        _has_preceding_cue(context, NON_PII_CUES),
    ),
}
# Classifier features in addition to the votes, computed from a candidate's value and preceding context.
_FEATURE_FUNCTIONS: dict[str, Callable[[Column, Column], Column]] = {
    "assigned": lambda value, context: context.rlike(r"""[:=]\x20?["']?$"""),
    "inside_a_token": lambda value, context: context.rlike(r"[\p{L}\p{N}/#_]$"),
    "long": lambda value, context: F.length(value) >= 12,
    "monotonous": lambda value, context: value.rlike(r"(.)\1{5}"),
}


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit a classifier on the candidate spans of all documents. Falls back to the prior reliabilities if there are none."""
    candidates = documents.select(inline_outer(_find_candidates(col("text")))).where(
        "kind IS NOT NULL"
    )
    return fit_classifier(
        candidates, len(PII_KINDS), list(_LABELERS), len(_FEATURE_FUNCTIONS)
    )


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier, threshold: float = 0.6
) -> DataFrame:
    """Add or replace the ``personal_data`` column: each text's PII spans, sorted by start, then by kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the classifier's ``probability``,
    and a ``by_rule`` flag. Kinds without a rule need a probability of at least ``threshold``. Spans of the same
    kind never overlap; those of different kinds may. Null or empty texts have no spans, and duplicate rows are
    each annotated.
    """
    kind_names = lit([kind.name for kind in PII_KINDS])
    rule_index = list(_LABELERS).index("rule")

    def classify_candidate(candidate: Column) -> Column:
        rule_vote = get(candidate["evidence"], rule_index)
        probability = classifier.probability(candidate["kind"], candidate["evidence"])
        span = struct(
            get(kind_names, candidate["kind"]).alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            probability.alias("probability"),
            (rule_vote > 0).alias("by_rule"),
        )
        return when(
            (rule_vote > 0) | ((rule_vote == 0) & (probability >= threshold)), span
        )

    spans = array_compact(
        transform(sort_array(_find_candidates(col("row.text"))), classify_candidate)
    )
    rows = documents.select(pack_row(documents, ["personal_data"]))
    # Wrap the spans in a generator so that they are computed once, however often downstream steps use them.
    return rows.select(
        "row", explode_outer(F.array(spans)).alias("personal_data")
    ).select("row.*", "personal_data")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets. Overlapping spans are merged; null stays null."""

    def build_redacted_text(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                transform(
                    sequence(start, end - 1), lambda index: get(characters, index)
                ),
                "",
            )

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, index - 1))
            label = format_string("[%s]", upper(span["kind"]))
            gap = when(
                span["start"] > prev_end, slice_text(prev_end, span["start"])
            ).when(span["start"] == prev_end, "")
            return concat(gap, label)

        return concat(
            array_join(transform(spans, build_segment), ""),
            substr(text, array_max(max_ends) + 1),
        )

    redacted = let(
        split(text, ""),
        lambda characters: let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: build_redacted_text(characters, max_ends),
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _find_candidates(text: Column) -> Column:
    """Return an array of candidates with ``start``, ``kind`` (an index), ``end`` and ``evidence`` (votes and features)."""
    # Prefilter in one pass over the text, so that most documents skip the patterns that require a digit or symbol.
    required_chars = "".join(sorted({kind.needs for kind in PII_KINDS if kind.needs}))
    matched_chars = array_join(
        regexp_extract_all(text, lit(f"[{required_chars}]+"), 0), ""
    )

    def find_for_all_kinds(present_chars: Column) -> Column:
        candidates_by_kind = (
            (
                when(
                    present_chars.rlike(f"[{kind.needs}]"),
                    _find_candidates_of_kind(text, kind_index),
                )
                if kind.needs
                else _find_candidates_of_kind(text, kind_index)
            )
            for kind_index, kind in enumerate(PII_KINDS)
        )
        return flatten(array_compact(F.array(*candidates_by_kind)))

    return let(matched_chars, find_for_all_kinds)


def _find_candidates_of_kind(text: Column, kind_index: int) -> Column:
    """Return the candidates of one kind, or null if there are none. Offsets are running sums of match and gap lengths."""
    kind = PII_KINDS[kind_index]

    def build_candidate(segment: Column, end: Column) -> Column:
        value = segment["value"]
        context = segment["before"]
        votes = [labeler(kind, value, context) for labeler in _LABELERS.values()]
        features = [
            feature(value, context).cast("int")
            for feature in _FEATURE_FUNCTIONS.values()
        ]
        start = (end - F.length(value)).alias("start")
        evidence = F.array(*votes, *features).alias("evidence")
        return struct(start, lit(kind_index).alias("kind"), end.alias("end"), evidence)

    def build_segment(value: Column, gap: Column) -> Column:
        context = right(gap, lit(_CONTEXT_CHARACTERS))
        length = F.length(gap) + F.length(value)
        return struct(
            value.alias("value"), context.alias("before"), length.alias("length")
        )

    def locate_matches(matches: Column) -> Column:
        segments = zip_with(
            matches, F.slice(split(text, kind.pattern), 1, size(matches)), build_segment
        )
        candidates = let(
            segments,
            lambda array: zip_with(
                array, prefix_scan(array["length"], lambda a, b: a + b), build_candidate
            ),
        )
        return when(size(matches) > 0, candidates)

    return let(regexp_extract_all(text, lit(kind.pattern), 0), locate_matches)

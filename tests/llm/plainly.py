"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import groupby

import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def runs(mask: Sequence[bool]) -> list[dict]:
    groups = (
        list(indices)
        for flag, indices in groupby(range(len(mask)), mask.__getitem__)
        if flag
    )
    return [{"start": indices[0], "stop": indices[-1] + 1} for indices in groups]


def mark_repeated_windows(
    sequences: Sequence[Sequence], length: int
) -> list[list[bool]]:
    """Return a mask per sequence marking the elements covered by a window that occurs more than once."""
    start_ranges = [range(len(sequence) - length + 1) for sequence in sequences]
    window_counts = Counter(
        sequence[i : i + length]
        for sequence, starts in zip(sequences, start_ranges)
        for i in starts
    )
    masks = [[False] * len(sequence) for sequence in sequences]
    for sequence, starts, mask in zip(sequences, start_ranges, masks):
        for i in starts:
            if window_counts[sequence[i : i + length]] > 1:
                mask[i : i + length] = [True] * length
    return masks


def simhash(text: str | None) -> int:
    tokens = words((text or "").translate(_LOWER))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join(
            str(int(2 * column.count("1") > len(bit_strings)))
            for column in zip(*bit_strings)
        )
        or "0",
        2,
    )


def group_by_hamming_distance(points: set[int], max_distance: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for point in points:
        adjacent_groups = [
            group
            for group in groups
            if any((point ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            {point}.union(*adjacent_groups)
        ]
    return groups


def find_near_duplicates(documents: Sequence[tuple]) -> list[tuple]:
    """Return each document's ID, its unsigned fingerprint and the minimum ID in its connected component."""
    fingerprints = [simhash(document[1]) for document in documents]
    component_ids = {}
    for group in group_by_hamming_distance(set(fingerprints), 3):
        doc_ids = [
            row[0]
            for row, fingerprint in zip(documents, fingerprints)
            if fingerprint in group and row[0] is not None
        ]
        component_ids |= dict.fromkeys(group, min(doc_ids, default=None))
    return [
        (document[0], fingerprint, component_ids[fingerprint])
        for document, fingerprint in zip(documents, fingerprints)
    ]


def find_contamination(
    texts: Sequence[str | None], items: Sequence[tuple], n: int
) -> list[tuple[list[bool], list[str]]]:
    """Return a mask of contaminated words and the matching benchmark item IDs for each text."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize(text):
            for i in range(max(len(tokens) - n + 1, 1)):
                ngram_index[tokens[i : i + n]].add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for tokens in map(tokenize, texts):
        mask, matched_ids = [False] * len(tokens), set()
        for length in lengths:
            for i in range(len(tokens) - length + 1):
                if tokens[i : i + length] in ngram_index:
                    mask[i : i + length] = [True] * length
                    matched_ids |= ngram_index[tokens[i : i + length]]
        results.append((mask, sorted(map(str, matched_ids - {None}))))
    return results


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets, remaining = {}, Fraction(budget) * sum(sizes.values())
    while active_weights := {
        source: weights[source]
        for source in sizes
        if source not in targets and weights[source]
    }:
        shares = {
            source: remaining * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped = {
            source: max_copies * sizes[source]
            for source in shares
            if shares[source] > max_copies * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return {source: float(targets.get(source, 0)) for source in sizes}


def find_rule_based_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the ``(kind, start, end)`` PII spans matched by the deterministic rules, sorted by start offset."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in string.digits]

    def is_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, match)
        for kind, (pattern, _) in rules.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if rules[kind][1](match[0])),
        key=lambda s: s[1],
    )

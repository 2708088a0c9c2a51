"""PII type definitions: the candidate pattern for each type and the patterns used by the labeling functions.

Patterns are Java regular expressions. They use possessive quantifiers and only match from the start of a character
run, which keeps matching linear in the text length and avoids stack overflows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

# Common given names.
_GIVEN_NAMES = (
    "Ahmed Alice Barbara Carlos Charles Daniel David Elizabeth Emily Emma Fatima Giulia Hans James Jane Jean Jennifer "
    "John José Joseph Juan Julia Karen Laura Linda Marco Maria Marie Mark Mary Michael Mohammed Olivia Patricia Paul "
    "Peter Pierre Priya Richard Robert Sarah Sofia Susan Thomas Wei William Yuki"
).split()
# Capitalised words that indicate an organisation, a location or a legal text.
_NON_PERSON_WORDS = (
    "Agreement Avenue Bank City Commons Company Corporation Foundation General Institute License Limited Public "
    "Reserved Rights Road School Software States Street United University Version"
).split()
# Titles and salutations that precede a person's name.
_TITLES = "Dear Dr Hello Miss Mr Mrs Ms Prof".split()
# Street name suffixes.
_STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way".split()

# Context keywords indicating that the following number or code is not PII.
NON_PII_CUES = (
    "build|checksum|commit|digest|invoice|isbn|licensed|order|release|sku|version"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection settings for one type of PII.

    ``pattern`` matches candidates, and only runs on texts that contain a character from the class ``needs``.
    If ``rule`` is set, it alone decides which candidates are accepted. The other fields are patterns for the
    labeling functions: ``usual`` and ``implausible`` formats, gazetteers of ``known`` and ``impersonal`` values,
    and the context keywords (``cues``) that precede a value.
    """

    name: str
    pattern: str
    usual: str | None = None
    implausible: str | None = None
    known: str | None = None
    impersonal: str | None = None
    cues: str | None = None
    needs: str | None = "0-9"
    rule: Callable[[Column], Column] | None = None


def _any_word_pattern(words: list[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        usual=r"\.[A-Za-z]{2,}$",
        implausible=r"\.[0-9]+$",
        known=r"(?i)\.(?:com|de|edu|es|fr|gov|it|net|org|uk)$",
        impersonal=r"(?i)^(?:admin|info|no-?reply|sales|support)@",
        cues="contact|e-?mail|mail|write",
        needs="@",
        rule=lambda value: lit(True),
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        usual=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        implausible=r"[0-9]{4}|\.0[0-9]",
        impersonal=r"^(?:0|127|255)\.",
        cues="client|host|ip|server",
        rule=_has_valid_octets,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        usual=r"^[0-9]{4}([\x20-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        implausible=r"^.{0,12}$",
        known=r"^(?:4[0-9]|5[1-5]|3[47]|6[05]).{12}",
        cues="amex|card|credit|mastercard|visa",
        rule=_passes_luhn,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        usual=r"^\+[0-9]{1,3}[\x20-].{8,16}$",
        implausible=r"^.{0,8}$",
        known=r"^\+(?:1|33|34|39|44|49|52|55|61|81|86|91)\b",
        cues="call|fax|mobile|phone|tel",
        needs="+",
        rule=lambda value: length(_extract_digits(value)).between(10, 15),
    ),
    PiiKind(
        "telephone",
        r"(?=[(0-9])(?<![0-9+][\x20.-]?)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        usual=r"^\(|-...-",
        implausible=r"^\(?[01]",
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)",
        cues="call|fax|mobile|phone|tel",
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        usual=r"^[0-8]",
        implausible=r"^(?:000|666|9)|-00-|-0000",
        cues="security|social|ssn|taxpayer",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?",
        usual=r"[0-9]{4}\x20?[0-9]{4}",
        known=r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
        cues="account|bank|iban|transfer",
    ),
    PiiKind(
        "secret",
        r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        usual=r"^(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})$|[0-9][a-z]{1,3}[A-Z]|[0-9][A-Z]{1,3}[a-z]",
        implausible=r"^[0-9_-]++$|^[A-Za-z_-]*+[0-9]++[A-Za-z_-]*+$",
        known=r"^(?:AIza|AKIA|gh[opsu]_|sk[_-]|xox[abp]-)",
        cues="api_?key|bearer|key|password|secret|token",
    ),
    PiiKind(
        "address",
        r"[0-9](?<![0-9.-].)[0-9]{0,4}(?:\x20\p{Lu}\p{Ll}++){2,4}",
        usual=rf"\x20(?:{'|'.join(_STREET_SUFFIXES)})$",
        implausible=r"\x20(\p{L}++)\x20\1(?!\p{L})",
        known=_any_word_pattern(_STREET_SUFFIXES),
        cues="address|deliver|lives|resides|ship",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!\b(?:{'|'.join(_TITLES)}))(?:\x20\p{{Lu}}\p{{Ll}}++){{1,2}}",
        implausible=r"(?:^|\x20)(\p{L}++)\x20\1(?!\p{L})",
        known=_any_word_pattern(_GIVEN_NAMES),
        impersonal=_any_word_pattern(_NON_PERSON_WORDS),
        cues="|".join([*_TITLES, "name", "regards", "signed", "sincerely"]),
        needs=None,
    ),
)

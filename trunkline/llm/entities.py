"""PII detection in text: names, contact details, account numbers and credentials."""

import ipaddress
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from trunkline.llm.names import (
    GIVEN_NAMES,
    TITLES,
    UNGENDERED,
    infer_family_name_gender,
)


class Mention(NamedTuple):
    """A text span. Mentions of the same entity share ``kind``, ``gender`` and ``value``, regardless of formatting."""

    start: int
    end: int
    kind: str
    value: str
    gender: str = UNGENDERED

    @property
    def entity(self) -> str:
        return f"{self.kind} {self.gender} {self.value}"


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is 0 when the final check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_checksum(iban: str) -> int:
    """Return the IBAN mod-97 checksum, which is 1 when the check digits are valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _normalise_card(written: str) -> str | None:
    # Skip the Luhn check for 16-digit numbers: a card number with a typo is still sensitive.
    digits = _strip_non_alphanumeric(written)
    return (
        digits
        if len(digits) == 16 or digits[0] in "3456" and luhn_checksum(digits) == 0
        else None
    )


def _normalise_iban(written: str) -> str | None:
    return (
        _strip_non_alphanumeric(written)
        if iban_checksum(_strip_non_alphanumeric(written)) == 1
        else None
    )


def _normalise_phone(written: str) -> str | None:
    return (
        _strip_non_alphanumeric(written)
        if 7 <= len(_strip_non_alphanumeric(written)) <= 14
        else None
    )


def _normalise_ip_address(written: str) -> str | None:
    try:
        return str(ipaddress.ip_address(regex.sub(r"\b0+\B", "", written)))
    except ValueError:
        return None


class _Detector(NamedTuple):
    """A regex-based PII detector.

    ``cue`` is a cheap prefilter that every match passes. The capture group in ``pattern``, if any, is the
    span to replace.
    """

    kind: str
    cue: str
    pattern: str
    value: Callable[[str], str | None]

    def next_mention(self, text: str, start: int) -> Mention | None:
        for match in regex.finditer(self.pattern, text, pos=start):
            if value := self.value(match[match.re.groups]):
                return Mention(*match.span(match.re.groups), self.kind, value)
        return None


_CREDENTIAL = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?[=:]"
)
_KEY_PREFIX = r"(?:AKIA|ASIA|gh[pousr]_|sk_live_|xox[abp]-|Bearer )"
# Overlapping matches are resolved by earliest start, then longest match, then order in this list.
_DETECTORS = (
    _Detector(
        "email",
        "@",
        r"(?<![\w.+-])[.+-]*+(\w[\w.%+-]{0,200}+@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})",
        str.lower,
    ),
    _Detector("secret", _CREDENTIAL, _CREDENTIAL + r""" ?["']([^\s"']{6,})["']""", str),
    _Detector(
        "secret",
        _CREDENTIAL,
        _CREDENTIAL + r"""(?:(?<==)| ?(?=\S{0,64}[0-9])) ?([^\s"',;&]{5,}\w)""",
        str,
    ),
    _Detector("secret", _KEY_PREFIX, rf"\b{_KEY_PREFIX}([\w.-]{{15,}}\w)", str),
    _Detector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _normalise_iban,
    ),
    _Detector(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        r"(?<![\w+]|[0-9]\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
        _normalise_card,
    ),
    _Detector(
        "national_id",
        "-[0-9]{2}-[0-9]{4}",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        _strip_non_alphanumeric,
    ),
    _Detector(
        "national_id",
        r"\.[0-9]{3}-[0-9]",
        r"\b[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\b",
        _strip_non_alphanumeric,
    ),
    _Detector(
        "ip",
        r"\.[0-9]+\.[0-9]",
        r"(?<!\w|[0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
        _normalise_ip_address,
    ),
    _Detector(
        "ip",
        ":[0-9a-fA-F]*:",
        r"(?i)(?<![\w:])[0-9a-f]{4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}\b",
        _normalise_ip_address,
    ),
    _Detector(
        "phone",
        "[0-9]{3}[ .-][0-9]{4}",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?((?:\([0-9]{2,3}\) ?|[0-9]{3}[ .-])[0-9]{3,5}[ .-][0-9]{4})(?![0-9])",
        _normalise_phone,
    ),
    _Detector(
        "phone",
        r"\+[0-9]",
        r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})(\(?[0-9](?:\)?[ .-]?[0-9]){6,12})(?![0-9@]|[.-][0-9])",
        _normalise_phone,
    ),
    _Detector(
        "phone",
        "0[1-9][ .][0-9]{2}",
        r"\b0([1-9](?:[ .][0-9]{2}){4})\b",
        _normalise_phone,
    ),
    _Detector(
        "phone",
        "[0-9][ /-][0-9]{6}",
        r"\b0([1-9][0-9]{1,3}[ /-][0-9]{6,8})\b",
        _normalise_phone,
    ),
)

_GENDER_BY_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_GENDER_BY_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_NAME_PREFILTER = rf"(?:{'|'.join([*_GENDER_BY_NAME, *_GENDER_BY_TITLE])})\.? \p{{Lu}}"
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}\p{L}*+(?:-\p{Lu}\p{Ll}++)?"
_FULL_NAME = regex.compile(
    rf"\b(?:(?:(?P<title>\L<titles>)\.? )++(?:(?P<given>{_NAME_WORD}) )?|(?P<given>\L<names>) )"
    rf"(?:(?P<given>\L<names>) |\p{{Lu}}\. ){{0,2}}(?P<family>{_NAME_WORD})",
    titles=list(_GENDER_BY_TITLE),
    names=list(_GENDER_BY_NAME),
)
_CAPITALISED_WORD = regex.compile(r"\b(?:\p{Lu}['’])?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)?")


def _names(text: str) -> Iterator[Mention]:
    """Yield every mention of a given or family name from a full name that starts with a title or known given name."""
    name_parts = {}
    for match in _FULL_NAME.finditer(text):
        title_gender = next(
            (_GENDER_BY_TITLE[title] for title in match.captures("title")), UNGENDERED
        )
        for given_name in match.captures("given"):
            name_parts.setdefault(
                given_name.lower(),
                ("given_name", _GENDER_BY_NAME.get(given_name, title_gender)),
            )
        family_name = match["family"].lower()
        name_parts.setdefault(
            family_name, ("family_name", infer_family_name_gender(family_name))
        )
    for word in _CAPITALISED_WORD.finditer(text) if name_parts else ():
        if (value := word[0].lower()) in name_parts:
            yield Mention(
                *word.span(), name_parts[value][0], value, name_parts[value][1]
            )


def _find_non_overlapping_mentions(
    text: str, detectors: Sequence[_Detector], name_mentions: Iterable[Mention]
) -> list[Mention]:
    """Return non-overlapping mentions from left to right.

    When a match is discarded as an overlap, its detector rescans from the end of the accepted mention.
    Otherwise a match starting in the last digits of one value would mask the next value.
    """
    candidates, accepted, end = [], [], 0

    def push_candidate(mention: Mention | None, priority: int) -> None:
        if mention:
            heappush(candidates, (mention.start, -mention.end, priority, mention))

    for priority, detector in enumerate(detectors):
        push_candidate(detector.next_mention(text, 0), priority)
    for name_mention in name_mentions:
        push_candidate(name_mention, len(detectors))
    while candidates:
        *_, priority, mention = heappop(candidates)
        if mention.start >= end:
            accepted.append(mention)
            end = mention.end
        if priority < len(detectors):
            push_candidate(detectors[priority].next_mention(text, end), priority)
    return accepted


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return the non-overlapping PII mentions in each full text, ordered by position."""

    def match_prefilter(prefilter: str) -> list[bool]:
        return pc.match_substring_regex(candidate_texts, prefilter).to_pylist()

    prefilters = [_NAME_PREFILTER, *(detector.cue for detector in _DETECTORS)]
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, "|".join(prefilters))
    )
    candidate_texts = texts.take(candidate_indices)
    mentions = [[] for _ in range(len(texts))]
    for row, text, may_have_name, *detector_mask in zip(
        candidate_indices.to_pylist(),
        candidate_texts.to_pylist(),
        *map(match_prefilter, prefilters),
    ):
        mentions[row] = _find_non_overlapping_mentions(
            text,
            list(compress(_DETECTORS, detector_mask)),
            _names(text) if may_have_name else (),
        )
    return mentions

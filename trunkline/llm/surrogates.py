"""Generate keyed, deterministic surrogates that preserve an entity's type, gender, script and format."""

import hashlib
import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Sequence

from trunkline.llm.entities import iban_checksum, luhn_checksum
from trunkline.llm.names import GIVEN_NAMES, NAME_ALPHABETS, get_unicode_script

# After this many collisions the format is considered exhausted, and each further attempt appends one more digit.
FORMAT_PRESERVING_ATTEMPTS = 12
_NUMBER_KINDS = ("card", "iban", "national_id", "phone")


class _KeyedRandom:
    """HMAC-seeded pseudorandom generator whose output is reproducible only with the secret key."""

    def __init__(self, key: bytes, subject: str):
        self._state = hmac.digest(key, subject.encode(), "sha256")

    def pick(self, options: Sequence):
        self._state = hashlib.sha256(self._state).digest()
        return options[int.from_bytes(self._state[:8]) % len(options)]


def _get_replacement_chars(char: str) -> str:
    """Return the candidate replacements for a character: digits, or letters of the same script and case."""
    if not char.isalnum():
        return char
    if char.isascii():
        return (
            string.digits
            if char.isdigit()
            else string.ascii_uppercase if char.isupper() else string.ascii_lowercase
        )
    nearby_chars = map(chr, range(ord(char) & ~0x1F, (ord(char) | 0x1F) + 1))
    char_class = get_unicode_script(char), unicodedata.category(char)
    return "".join(
        other
        for other in nearby_chars
        if (get_unicode_script(other), unicodedata.category(other)) == char_class
    )


def _randomise_chars(value: str, dice: _KeyedRandom) -> str:
    return "".join(dice.pick(_get_replacement_chars(char)) for char in value)


def _generate_secret(value: str, dice: _KeyedRandom) -> str:
    for alphabet in (string.digits, "0123456789abcdef", "0123456789ABCDEF"):
        if set(value) <= set(alphabet):
            return "".join(dice.pick(alphabet) for _ in value)
    return _randomise_chars(
        value if any(map(str.isalnum, value)) else "x" * len(value), dice
    )


def _generate_card(value: str, dice: _KeyedRandom) -> str:
    payload = value[0] + _randomise_chars(value[1:-1], dice)
    return payload + str(-luhn_checksum(payload + "0") % 10)


def _generate_iban(value: str, dice: _KeyedRandom) -> str:
    country = value[:2]
    account = _randomise_chars(value[4:], dice)
    return f"{country}{98 - iban_checksum(f'{country}00{account}'):02d}{account}"


def _generate_phone(value: str, dice: _KeyedRandom) -> str:
    return ("0" if value[0] == "0" else dice.pick("23456789")) + _randomise_chars(
        value[1:], dice
    )


def _generate_ip_address(value: str, dice: _KeyedRandom) -> str:
    """Generate an IPv6 address in the documentation range, or an IPv4 address that stays private or public."""
    original = ipaddress.ip_address(value)
    if original.version == 6:
        return str(ipaddress.ip_address("2001:db8::") + dice.pick(range(1, 2**62)))
    if original.is_private:
        return str(ipaddress.ip_address("10.0.0.0") + dice.pick(range(2**24)))
    while not (
        address := ipaddress.ip_address(dice.pick(range(1 << 24, 224 << 24)))
    ).is_global:
        pass
    return str(address)


def _generate_name(
    kind: str, gender: str, value: str, attempt: int, dice: _KeyedRandom
) -> str:
    script = get_unicode_script(value[0])
    if script not in NAME_ALPHABETS:
        return _randomise_chars(value, dice)
    if kind == "given_name" and attempt < 2 and (script, gender) in GIVEN_NAMES:
        return dice.pick(GIVEN_NAMES[script, gender]).lower()
    alphabet = NAME_ALPHABETS[script]
    stem = "".join(
        dice.pick(alphabet.consonants) + dice.pick(alphabet.vowels)
        for _ in range(2 + attempt // 2)
    )
    return (
        stem
        + (alphabet.given_endings if kind == "given_name" else alphabet.family_endings)[
            gender
        ]
    )


def surrogate(key: bytes, entity: str, attempt: int = 0) -> str:
    """Return the surrogate for an entity's value. Each ``attempt`` produces an independent candidate."""
    kind, gender, value = entity.split(" ", 2)
    rng = _KeyedRandom(key, f"{attempt} {entity}")
    if kind in ("given_name", "family_name"):
        replacement = _generate_name(kind, gender, value, attempt, rng)
    elif kind == "email":
        # Addresses with the same domain share a surrogate domain, under a reserved name that is undeliverable.
        local_part, _, domain = value.rpartition("@")
        host = _randomise_chars(domain.partition(".")[0], _KeyedRandom(key, domain))
        return f"{_randomise_chars(local_part + '0' * (attempt // 2), rng)}@{host}.example.org"
    else:
        generators = {
            "card": _generate_card,
            "iban": _generate_iban,
            "ip": _generate_ip_address,
            "phone": _generate_phone,
            "secret": _generate_secret,
        }
        replacement = generators.get(kind, _randomise_chars)(value, rng)
    return replacement + _randomise_chars(
        "0" * (attempt + 1 - FORMAT_PRESERVING_ATTEMPTS), rng
    )


def match_mention_format(mention: str, kind: str, replacement: str) -> str:
    """Format a replacement to match the digit grouping or letter case of a mention."""
    if kind in _NUMBER_KINDS:
        replacement_chars = iter(replacement)
        return "".join(
            next(replacement_chars) if char.isalnum() else char for char in mention
        ) + "".join(replacement_chars)
    if kind == "secret" or not mention[0].isupper():
        return replacement
    return replacement.upper() if mention.isupper() else replacement.capitalize()

"""Detect fixed-format personal identifiers (PII). All searches run in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = (string.ascii_letters + string.digits + "._%+-").encode()
_DOMAIN_PATTERN = re.compile(rb"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_BYTES = bytes(byte for byte in range(256) if chr(byte) not in string.digits)


class Identifier(NamedTuple):
    """An identifier's byte span and its normalised `value`, which is independent of formatting."""

    kind: str
    start: int
    end: int
    value: bytes


def _find_emails(text: bytes) -> Iterator[Identifier]:
    """Yield emails, matching the domain before the local part to avoid rescanning long words."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        at_pos, end = domain.span()
        start = min_start + len(text[min_start:at_pos].rstrip(_LOCAL_PART_CHARACTERS))
        if start < at_pos:
            yield Identifier("email", start, end, text[start:end].lower())
        min_start = end if start < at_pos else at_pos + 1


def _passes_luhn(digits: bytes) -> bool:
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def find_identifiers(text: bytes) -> Iterator[Identifier]:
    """Yield the leftmost non-overlapping matches of each kind, skipping any that fail validation.

    IP addresses need four octets up to 255, card numbers 14 to 19 digits that pass the Luhn check,
    and phone numbers a plus sign and 10 to 15 digits. Matches of different kinds may overlap.
    """
    if b"@" in text:
        yield from _find_emails(text)
    if len(text.translate(None, _NON_DIGIT_BYTES)) < 4:
        return
    for match in _IP_PATTERN.finditer(text):
        octets = [octet.lstrip(b"0") for octet in match[0].split(b".")]
        if all((len(octet), octet) <= (3, b"255") for octet in octets):
            yield Identifier("ip", *match.span(), b".".join(octets))
    for match in _CARD_PATTERN.finditer(text):
        digits = match[0].translate(None, _NON_DIGIT_BYTES)
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            yield Identifier("card", *match.span(), digits)
    for match in _PHONE_PATTERN.finditer(text):
        digits = match[0].translate(None, _NON_DIGIT_BYTES)
        if 10 <= len(digits) <= 15:
            yield Identifier("phone", *match.span(), digits)

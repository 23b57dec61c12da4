"""High-precision PII detection using regular expressions and validation of each match."""

import re
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also match their prefix alone, without the capture group, to avoid rescanning long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A half-open range of code points and the index of its kind in `PII_KINDS`. Spans sort in text order."""

    start: int
    kind: int
    end: int


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip(match: re.Match) -> bool:
    return bool(match[1]) and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
    )


def _is_card(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Returns the leftmost non-overlapping matches of each kind. If a match fails validation, its shorter substrings
    are not retried.
    """
    has_digit = any(digit in text for digit in "0123456789")
    detectors = (
        ("@" in text, _EMAIL, lambda match: match[1]),
        (has_digit, _IP, _is_ip),
        (has_digit, _CARD, _is_card),
        (has_digit, _PHONE, lambda match: 10 <= len(_extract_digits(match)) <= 15),
    )
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, (passes_prefilter, pattern, validator) in enumerate(detectors)
        if passes_prefilter
        for match in filter(validator, pattern.finditer(text))
    )

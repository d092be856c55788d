"""Pattern-based detection of structured PII. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Tie-break order for spans with the same start offset.
KINDS = ("email", "ip", "card", "phone")
# A text without any of these characters cannot contain an identifier.
PREFILTER_PATTERN = "[0-9@]"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """The location of an identifier. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted by start offset.

    Spans of different kinds may overlap.
    """
    spans = [Span("email", *span) for span in _find_emails(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def normalise_identifier(text: str, span: Span) -> str:
    """Return the canonical `kind:value` form: digits only for cards and phones, lowercase otherwise."""
    raw = text[span.start : span.end]
    return f"{span.kind}:{_NOT_DIGITS.sub('', raw) if span.kind in ('card', 'phone') else raw.lower()}"


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) offsets of each email address.

    Matches the domain first and scans backwards for the local part, because a forward search is quadratic on long
    words.
    """
    scan_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            scan_start = domain.end()
        else:
            scan_start = domain.start()


def _is_ip(written: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in written.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(written: str) -> bool:
    digits = _NOT_DIGITS.sub("", written)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(written: str) -> bool:
    return 10 <= len(_NOT_DIGITS.sub("", written)) <= 15

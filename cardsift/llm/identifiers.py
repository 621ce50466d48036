"""Detect direct identifiers (PII) in text: email addresses, IPv4 addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping, and a match that fails validation is not retried at a
later offset. Every search runs in linear time in the length of the text.
"""

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
# A card or phone number that runs into an adjacent number, so that the combined match fails validation.
RUN_ON_NUMBER = "number"

Span = tuple[str, int, int]

_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")


def extract_digits(number: str) -> str:
    return "".join(_DIGITS.findall(number))


def is_card_number(digits: str) -> bool:
    """Return whether ``digits`` is 13 to 19 digits long and passes the Luhn check."""
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid_octet(digits: str) -> bool:
    return len(value := digits.lstrip("0")) <= 3 and int(value or 0) <= 255


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans. Scanning backwards from each domain avoids trying a local part at every character."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_MAILBOX_CHARS))
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def find_identifiers(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` for each identifier, ordered by kind and then start; run-on numbers come last."""
    spans = list(_find_emails(text)) if "@" in text else []
    if first_digit := _DIGITS.search(text):
        start = max(first_digit.start() - 1, 0)
        cards = list(_CARD.finditer(text, start))
        phones = list(_PHONE.finditer(text, start))
        spans += [
            ("ip", *ip.span())
            for ip in _IP.finditer(text, start)
            if all(map(_is_valid_octet, ip[0].split(".")))
        ]
        spans += [
            ("card", *card.span())
            for card in cards
            if is_card_number(extract_digits(card[0]))
        ]
        spans += [
            ("phone", *phone.span())
            for phone in phones
            if 9 <= len(extract_digits(phone[0])) <= 15
        ]
        run_on_spans = [
            phone.span() for phone in phones if len(extract_digits(phone[0])) > 15
        ]
        for card in cards:
            if not is_card_number(extract_digits(card[0])):
                run_on_spans += [
                    run.span()
                    for run in _DIGITS.finditer(text, *card.span())
                    if is_card_number(run[0])
                ]
        spans += [(RUN_ON_NUMBER, *span) for span in sorted(run_on_spans)]
    return spans

"""PII span matching, candidate generation and feature extraction.

*Base* spans match strict patterns and checksums. *Candidates* come from generators tuned only for
recall and may overlap. All searches run in time linear in the text length.
"""

import ipaddress
import math
import re
import string
from collections import Counter, deque
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
EMAIL, IP, CARD, PHONE, SSN, IBAN, SECRET = PII_KINDS

# Context keywords that indicate each PII kind, followed by those that indicate a non-PII value.
CONTEXT_KEYWORDS = {
    EMAIL: "email mail contact write correo courriel",
    IP: "ip address host server client login",
    CARD: "card visa mastercard amex credit karte carte tarjeta",
    PHONE: "phone tel call mobile fax cell telefon téléphone teléfono",
    SSN: "ssn social security taxpayer",
    IBAN: "iban account bank konto compte cuenta",
    SECRET: "token key secret password passwd pwd bearer",
}
NON_PII_KEYWORDS = (
    "order invoice isbn serial tracking ticket part ref version build release section commit "
    "checksum sha total price date timestamp"
)

_SECRET_KEYWORD_PATTERN = "|".join(CONTEXT_KEYWORDS[SECRET].split())

# A text that does not match this pattern cannot contain a span of any kind.
PREFILTER_PATTERN = rf"(?i)[0-9@]|[\[(]at[\])]|[\[( ]dot[\]) ]|:[a-f]*:|(?:{_SECRET_KEYWORD_PATTERN})[\"']? ?[:=]"

_EMAIL_LOCAL_CHARS = frozenset(f"{string.ascii_letters}{string.digits}._%+-")
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_BASE_NUMBER_PATTERNS = {
    IP: re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])++"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_MAILBOX = r"[\w.%+-]{1,64}+"
_LABEL = r"[\w-]{1,63}+"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern, re.IGNORECASE))
    for kind, pattern in (
        (
            EMAIL,
            rf"\b({_MAILBOX} ?(?:@|[\[(]at[\])]) ?(?:{_LABEL}(?:\.|{_DOT})){{1,6}}\w+)",
        ),
        (EMAIL, rf"\b({_MAILBOX} at (?:{_LABEL}{_DOT}){{1,6}}\w+)"),
        (IP, r"(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
        (
            IBAN,
            r"\b(?-i:([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?))\b",
        ),
        (SECRET, r"(?<![\w+/-])(?=[a-z_+/-]*+[0-9])([a-z0-9_+/-]{20,}+={0,2})"),
        (
            SECRET,
            rf"(?:{_SECRET_KEYWORD_PATTERN})[\"']? ?[:=] ?[\"']?([^\s\"',;]{{6,}})",
        ),
    )
]

_DIGITS_PATTERN = re.compile(r"[0-9]+")
_DIGIT_SEPARATOR_PATTERN = re.compile(r"[ ()./-]{1,3}")
_MAX_DIGIT_GROUPS = 7
_DATE_PATTERN = re.compile(
    r"\b((19|20)\d\d[-/.][01]\d[-/.][0-3]\d|\d\d?[-/.]\d\d?[-/.](19|20)\d\d)"
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 32
_CONTEXT_WORDS = 3
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())


class Span(NamedTuple):
    """A PII kind and its text range, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches per kind, skipping those that fail validation."""
    previous_end = 0
    # Scanning back from the domain is equivalent to the full pattern but never rescans long words.
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = domain.start()
        while start > previous_end and text[start - 1] in _EMAIL_LOCAL_CHARS:
            start -= 1
        if start < domain.start():
            yield Span(EMAIL, start, previous_end := domain.end())
    for kind, pattern in _BASE_NUMBER_PATTERNS.items():
        for match in pattern.finditer(text):
            if is_valid(kind, match[0]):
                yield Span(kind, *match.span())


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans that loosely match the format of any PII kind."""
    for kind, pattern in _CANDIDATE_PATTERNS:
        for match in pattern.finditer(text):
            yield Span(kind, *match.span(1))
    yield from _find_number_candidates(text)


def is_valid(kind: str, value: str) -> bool:
    """Return whether the value passes its kind's checksum or range check; False if it has none."""
    groups = _DIGITS_PATTERN.findall(value)
    digits = "".join(groups)
    if kind == IP:
        return len(groups) == 4 and all(
            int(group.lstrip("0")[:4] or 0) <= 255 for group in groups
        )
    if kind == CARD:
        return 14 <= len(digits) <= 19 and luhn_checksum(digits) == 0
    if kind == PHONE:
        return 10 <= len(digits) <= 15
    return kind == IBAN and iban_checksum(value.replace(" ", "")) == 1


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10


def iban_checksum(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def features(text: str, span: Span) -> dict[str, float]:
    """Extract format and context features for a candidate span."""
    value = text[span.start : span.end]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    group_lengths = [len(group) for group in _DIGITS_PATTERN.findall(value)] or [0]
    char_counts = Counter(value)
    nearest_words = _WORD_PATTERN.findall(before.lower())[: -_CONTEXT_WORDS - 1 : -1]

    def score_proximity(keywords: frozenset[str]) -> int:
        return next(
            (
                _CONTEXT_WORDS - n
                for n, word in enumerate(nearest_words)
                if word in keywords
            ),
            0,
        )

    return {
        "kind_number": PII_KINDS.index(span.kind),
        "length": len(value),
        "digits": sum(group_lengths),
        "letters": sum(map(str.isalpha, value)),
        "groups": len(group_lengths),
        "first_group": group_lengths[0],
        "last_group": group_lengths[-1],
        "shortest_group": min(group_lengths),
        "longest_group": max(group_lengths),
        "blanks": char_counts[" "],
        "dots": char_counts["."],
        "dashes": char_counts["-"],
        "slashes": char_counts["/"],
        "colons": char_counts[":"],
        "brackets": char_counts["("],
        "unclosed_brackets": abs(char_counts["("] - char_counts[")"]),
        "leading_plus": value[0] == "+",
        "leading_zero": value[0] == "0",
        "entropy": -sum(
            n / len(value) * math.log2(n / len(value)) for n in char_counts.values()
        ),
        "is_valid": is_valid(span.kind, value)
        or (span.kind == IP and _is_ip_address(value)),
        "has_date": _DATE_PATTERN.search(value) is not None,
        "touches_word": before[-1:].isalnum() + after[:1].isalnum(),
        "digit_before": _DIGITS_PATTERN.search(before[-3:]) is not None,
        "digit_after": _DIGITS_PATTERN.search(after[:3]) is not None,
        "is_assigned": before.rstrip(" \"'").endswith(("=", ":")),
        "cue": score_proximity(_CONTEXT_KEYWORD_SETS[span.kind]),
        "harmless_cue": score_proximity(_NON_PII_KEYWORD_SET),
    }


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield short runs of adjacent digit groups, once for each kind that fits the digit count."""
    window: deque[tuple[int, int]] = deque(maxlen=_MAX_DIGIT_GROUPS)
    for group in _DIGITS_PATTERN.finditer(text):
        if window and not _DIGIT_SEPARATOR_PATTERN.fullmatch(
            text, window[-1][1], group.start()
        ):
            window.clear()
        window.append(group.span())
        digit_count, end = 0, group.end()
        for group_count, (start, stop) in enumerate(reversed(window), start=1):
            digit_count += stop - start
            if 7 <= digit_count <= 15:
                yield Span(PHONE, start - text.endswith(("+", "("), 0, start), end)
            if 13 <= digit_count <= 19:
                yield Span(CARD, start, end)
            if digit_count == 9 and group_count in (1, 3):
                yield Span(SSN, start, end)
            if (
                digit_count <= 12
                and group_count == 4
                and text.count(".", start, end) == 3
            ):
                yield Span(IP, start, end)


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


FEATURE_NAMES = tuple(features("0", Span(PHONE, 0, 1)))

"""Regex-based extraction of candidate PII spans.

Matches of the four base patterns are accepted whenever they pass validation. The other patterns are
deliberately loose, and a trained classifier filters their matches. Every pattern runs in linear time in
the text length.
"""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from tickwarden.llm.batches import matches_regex

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 4
_CONTEXT_WORD_PATTERN = regex.compile(r"\p{L}+")


def extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def is_card_number(value: str) -> bool:
    digits = extract_digits(value)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


def is_phone_number(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


class SpanPattern(NamedTuple):
    """The regex and optional validator for one kind of span.

    `trigger` is an RE2 prefilter used to skip texts. It must match every text that `pattern` matches.
    """

    kind: str
    trigger: str
    pattern: str
    check: Callable[[str], bool] | None = None


# The lookbehinds in the base patterns only skip start positions inside a run that has already failed to match.
BASE_PATTERNS = (
    SpanPattern(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanPattern("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ipv4),
    SpanPattern("card", "[0-9]", r"[0-9](?:[ -]?[0-9]++)++", is_card_number),
    SpanPattern("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number),
)
_MAILBOX = r"[A-Za-z0-9._%+-]"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?)"
LOOSE_PATTERNS = (
    SpanPattern(
        "masked_email",
        r"[\[({][Aa][Tt]",
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[\[({{](?i:at)[\])}}] ?[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    ),
    SpanPattern(
        "ipv6",
        "[=:]",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        is_ipv6,
    ),
    SpanPattern(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_iban,
    ),
    SpanPattern(
        "personal_number",
        "[0-9]",
        r"(?<![\w.(-])\(?[0-9](?:(?:\) ?|[ .-])?[0-9]){6,18}+(?![\w-])",
    ),
    SpanPattern(
        "secret", "[=:]", r"""[=:](?<=[\w"'] ?.) ?["']?\K(?!//)[^\s"',;]{6,}+"""
    ),
    SpanPattern(
        "key",
        "[0-9]",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
    ),
    SpanPattern("address", "[0-9]", r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}"),
    SpanPattern(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\b(\p{Lu}\p{Ll}++) (?!\1\b)\p{Lu}\p{Ll}++\b",
    ),
)
SPAN_PATTERNS = (*BASE_PATTERNS, *LOOSE_PATTERNS)
KINDS = tuple(pattern.kind for pattern in SPAN_PATTERNS)
BASE_KINDS = KINDS[: len(BASE_PATTERNS)]


class Candidate(NamedTuple):
    """A pattern match with its code point offsets, validation result and lowercased context words."""

    kind: str
    start: int
    end: int
    value: str
    is_valid: bool | None
    before: list[str]
    after: list[str]

    @property
    def is_base(self) -> bool:
        return self.kind in BASE_KINDS


def find_candidates(
    texts: pa.StringArray,
) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield (row index, text, candidates) for each text with candidates. Base matches that fail validation are dropped."""
    trigger_masks = {
        trigger: matches_regex(texts, trigger)
        for trigger in {pattern.trigger for pattern in SPAN_PATTERNS}
    }
    compiled = {pattern: regex.compile(pattern.pattern) for pattern in SPAN_PATTERNS}
    for row in np.flatnonzero(np.logical_or.reduce(list(trigger_masks.values()))):
        text, candidates = texts[row].as_py(), []
        in_base_span = bytearray(len(text))
        for pattern in (
            pattern for pattern in SPAN_PATTERNS if trigger_masks[pattern.trigger][row]
        ):
            # Names need overlapping matches: in "Dear Ann Lee", "Dear Ann" would otherwise hide "Ann Lee".
            for match in compiled[pattern].finditer(
                text, overlapped=pattern.kind == "name"
            ):
                is_valid, (start, end) = (
                    pattern.check and pattern.check(match[0]),
                    match.span(),
                )
                if pattern in BASE_PATTERNS:
                    if is_valid is False:
                        continue
                    in_base_span[start:end] = b"\1" * (end - start)
                elif any(in_base_span[start:end]):
                    continue
                candidates.append(
                    Candidate(
                        pattern.kind,
                        start,
                        end,
                        match[0],
                        is_valid,
                        *_extract_context(text, start, end),
                    )
                )
        if candidates:
            yield int(row), text, candidates


def _extract_context(text: str, start: int, end: int) -> tuple[list[str], list[str]]:
    before = _CONTEXT_WORD_PATTERN.findall(
        text[max(0, start - CONTEXT_CHARACTERS) : start].lower()
    )
    after = _CONTEXT_WORD_PATTERN.findall(text[end : end + CONTEXT_CHARACTERS].lower())
    return before[-CONTEXT_WORDS:], after[:CONTEXT_WORDS]

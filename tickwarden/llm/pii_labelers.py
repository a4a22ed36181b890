"""Labeling functions for weak supervision. Each checks one signal and votes FOR, AGAINST or ABSTAIN on a candidate."""

import re
from collections.abc import Callable

from tickwarden.llm.pii_candidates import Candidate

FOR, AGAINST, ABSTAIN = 1, -1, 0

Labeler = Callable[[Candidate], int]


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Gazetteers: common given and family names in English, Spanish, French and German.
GIVEN_NAMES = _word_set("""
    alice andreas anna antonio barbara camille carlos carmen charles daniel david elizabeth emma francisco hans
    isabel james jane javier jean jennifer john jose joseph juan julia klaus laura linda lukas manuel maria marie
    mary michael michel monika nathalie patricia paul peter philippe pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william""")
FAMILY_NAMES = _word_set("""
    becker bernard brown davis doe dubois durand fernandez fischer garcia gonzalez johnson jones laurent lopez
    martin martinez meyer miller moreau müller perez petit rodriguez sanchez schmidt schneider smith taylor wagner
    weber williams wilson""")
# Words indicating that a capitalised word pair is a place, organisation or title.
NON_PERSON_WORDS = _word_set("""
    bank city commons company east foundation inc license ltd new north public river school software south states
    street the united university west""")
STREET_TYPES = _word_set(
    "ave avenida avenue blvd boulevard calle court drive lane place road rue strasse street way"
)
# Card issuer prefixes and access key prefixes of well-known services.
ISSUER_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011")
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Context cues: words that typically precede each kind of PII, and words that precede non-PII numbers or codes.
_MAIL_CUES = _word_set("contact correo courriel email mail write")
_NETWORK_CUES = _word_set("address client host ip server")
_PHONE_CUES = _word_set("call fax mobile phone tel telefon teléfono téléphone")
_CARD_CUES = _word_set("amex card carte credit karte mastercard tarjeta visa")
_SECRET_CUES = _word_set(
    "apikey bearer contraseña key passwd password passwort pwd secret token"
)
CUES = {
    "email": _MAIL_CUES,
    "ip": _NETWORK_CUES,
    "card": _CARD_CUES,
    "phone": _PHONE_CUES,
    "masked_email": _MAIL_CUES,
    "ipv6": _NETWORK_CUES,
    "iban": _word_set("account compte cuenta iban konto"),
    "personal_number": _PHONE_CUES
    | _CARD_CUES
    | _word_set("account licence passport security ssn"),
    "secret": _SECRET_CUES,
    "key": _SECRET_CUES,
    "address": _word_set("address adresse dirección lives ship"),
    "name": _word_set(
        "author dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed"
    ),
}
NEGATIVE_CUES = _word_set(
    "build checksum commit doi hash invoice isbn order sha sku version"
)

# Common formats for each kind: plausible top-level domains, card digit groups, national phone and insurance numbers.
FORMAT_PATTERNS = {
    "email": re.compile(r".*\.[A-Za-z]{2,6}"),
    "masked_email": re.compile(r".*\W[A-Za-z]{2,6}"),
    "ip": re.compile(r"[1-9]\d{0,2}(\.\d{1,3}){3}"),
    "card": re.compile(r"\d{4}([ -]?)(\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})"),
    "phone": re.compile(r"\+\d{1,3}[ .-].*"),
    "personal_number": re.compile(
        r"(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\d{3}-\d\d-\d{4}|0\d([ .]\d\d){4}"
    ),
}
DATE_OR_AMOUNT = re.compile(
    r"\d{4}([.-]\d\d){2}( \d\d)?|(\d\d?[.-]){2}\d{4}|\d+\.\d+|\d{1,3}([ .]\d{3})*[ .]000"
)
PLACEHOLDER = re.compile(r"(?i)[<{$%].*|changeme|redacted|your[_-].*")


def by_checksum(span: Candidate) -> int:
    return {True: FOR, False: AGAINST, None: ABSTAIN}[span.is_valid]


def by_layout(span: Candidate) -> int:
    return (
        FOR
        if span.kind in FORMAT_PATTERNS
        and FORMAT_PATTERNS[span.kind].fullmatch(span.value)
        else ABSTAIN
    )


def by_date_or_amount(span: Candidate) -> int:
    return AGAINST if DATE_OR_AMOUNT.fullmatch(span.value) else ABSTAIN


def by_placeholder(span: Candidate) -> int:
    has_few_distinct_chars = len(set(filter(str.isalnum, span.value))) <= 2
    return (
        AGAINST
        if has_few_distinct_chars or PLACEHOLDER.fullmatch(span.value)
        else ABSTAIN
    )


def by_plain_word(span: Candidate) -> int:
    return (
        AGAINST
        if span.kind == "secret" and span.value.rstrip(".!?").isalpha()
        else ABSTAIN
    )


def by_given_name(span: Candidate) -> int:
    return FOR if re.split(r"[ ._@]", span.value.lower())[0] in GIVEN_NAMES else ABSTAIN


def by_family_name(span: Candidate) -> int:
    return (
        FOR
        if FAMILY_NAMES.intersection(re.split(r"[ ._@]", span.value.lower())[1:2])
        else ABSTAIN
    )


def by_place_or_body(span: Candidate) -> int:
    return (
        AGAINST
        if span.kind == "name"
        and NON_PERSON_WORDS.intersection(span.value.lower().split())
        else ABSTAIN
    )


def by_street_type(span: Candidate) -> int:
    if span.kind != "address":
        return ABSTAIN
    return FOR if STREET_TYPES.intersection(span.value.lower().split()) else AGAINST


def by_issuer(span: Candidate) -> int:
    return (
        FOR
        if span.value.startswith(
            ISSUER_PREFIXES if span.kind == "card" else KEY_PREFIXES
        )
        else ABSTAIN
    )


def by_cue(span: Candidate) -> int:
    # A title or config key directly precedes its value, so check only the previous word for names and secrets.
    context_words = span.before[-1:] if span.kind in ("name", "secret") else span.before
    return FOR if CUES[span.kind].intersection(context_words) else ABSTAIN


def by_counter_cue(span: Candidate) -> int:
    return AGAINST if NEGATIVE_CUES.intersection(span.before[-2:]) else ABSTAIN


REGEX_LABELERS = (
    by_checksum,
    by_layout,
    by_date_or_amount,
    by_placeholder,
    by_plain_word,
)
GAZETTEER_LABELERS = (
    by_given_name,
    by_family_name,
    by_place_or_body,
    by_street_type,
    by_issuer,
)
CONTEXT_LABELERS = (by_cue, by_counter_cue)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)

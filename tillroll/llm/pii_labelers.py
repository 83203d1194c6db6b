"""Weak labelers that vote on whether a span is PII: 1 for positive, -1 for negative, 0 to abstain.

Each labeler receives the span's kind, its value and a few preceding words in lowercase. Labelers
need not be highly accurate or calibrated: their reliability is estimated from their agreement.
"""

import ipaddress
import re

from tillroll.llm.pii_spans import extract_digits, passes_luhn


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Standard, unambiguous formats for each kind of PII.
STANDARD_FORMATS = {
    "email": re.compile(r".+"),
    "ip": re.compile(r"[0-9.]+"),
    "card": re.compile(r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}"),
    "phone": re.compile(r"\+.+|\(\d{3}\) ?\d{3}[ -]\d{4}|\d{3}([.-])\d{3}\1\d{4}"),
    "national_id": re.compile(r"\d{3}-\d{2}-\d{4}"),
}
# United States social security numbers that are never issued.
UNISSUED_ID_PATTERN = re.compile(r"(000|666|9..).{6}|...00....|.{5}0000")

# Gazetteers: common names, street types, payment card prefixes and API key prefixes.
GIVEN_NAMES = _words(
    """ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david
    elena elizabeth emily emma fatima francisco hans isabel james jane javier jean jennifer john
    jose josé joseph juan julia klaus laura linda lucia luis manuel maria maría marie mary michael
    michel mohammed nathalie olivia patricia paul peter philippe pierre priya richard robert sabine
    sarah sophie stefan susan thomas ursula wei william wolfgang"""
)
SURNAMES = _words(
    """anderson becker bernard brown chen davis dubois durand fernandez fernández fischer garcia
    garcía gonzalez gonzález hernandez hoffmann jackson johnson jones khan kim kumar lee lopez
    lópez martin martinez martínez meyer miller moore moreau müller nguyen patel petit rodriguez
    rodríguez sanchez sánchez schmidt schneider singh smith taylor thompson wagner wang weber
    williams wilson zhang"""
)
STREET_TYPES = _words(
    "avenue ave boulevard blvd court drive lane place road rd square street st terrace way"
)
CARD_PREFIXES = ("2", "30", "34", "35", "36", "37", "38", "4", "5", "6")
KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Capitalised words that start a sentence or appear in the names of places, organisations or works.
NAME_STOPWORDS = STREET_TYPES | _words(
    """airport an and apache ask at bank bridge by call center city college commons company contact
    corporation county creative dear east for foundation from general hello hi hospital hotel in
    inc institute island lake license ltd mount museum new north of on park public river saint san
    santa school software south states station thanks the this to united university version west
    with"""
)

# Context words that indicate each kind of PII, and those that indicate a non-PII value.
PII_CUES = {
    "email": _words("email mail contact write correo courriel"),
    "ip": _words("ip ipv4 ipv6 host client address"),
    "card": _words("card visa mastercard amex credit debit karte carte tarjeta"),
    "phone": _words(
        "phone telephone tel call mobile cell fax telefon téléphone teléfono"
    ),
    "national_id": _words("ssn social security"),
    "iban": _words("iban account konto compte cuenta"),
    "secret": _words("token key apikey secret password passwd bearer credential"),
    "birth_date": _words("born birth birthday dob geboren né née nacido nacida"),
    "address": _words("address lives living resides ship deliver"),
    "name": _words(
        "mr mrs ms mx dr prof dear name signed herr frau madame monsieur señor señora"
    ),
}
NON_PII_CUES = _words(
    "order invoice isbn sku serial tracking version build commit sha sha1 sha256 md5 checksum uuid"
)


def usual_form(kind: str, value: str, before: list[str]) -> int:
    """Regex labeler: vote 1 if the value matches the standard format for its kind."""
    return int(
        kind in STANDARD_FORMATS and bool(STANDARD_FORMATS[kind].fullmatch(value))
    )


def validity(kind: str, value: str, before: list[str]) -> int:
    """Regex and checksum labeler: vote -1 if invalid, 1 if valid and unlikely to pass by chance."""
    if kind == "card":
        return _to_vote(passes_luhn(extract_digits(value)))
    if kind == "iban":
        rotated = (value[4:] + value[:4]).replace(" ", "")
        return _to_vote(int("".join(str(int(char, 36)) for char in rotated)) % 97 == 1)
    if kind == "ip" and ":" in value:
        return _to_vote(_is_ipv6(value))
    if kind == "national_id":
        return -bool(UNISSUED_ID_PATTERN.fullmatch(extract_digits(value)))
    if kind == "secret":
        return -(len(set(value)) < 10 or len(re.findall("[_-][a-z]{3,}", value)) > 1)
    return 0


def known_start(kind: str, value: str, before: list[str]) -> int:
    """Gazetteer labeler: check for a known given name, API key prefix or card issuer prefix."""
    if kind == "name":
        first_word, *other_words = value.lower().split()
        return int(first_word in GIVEN_NAMES and NAME_STOPWORDS.isdisjoint(other_words))
    if kind == "secret":
        return int(value.startswith(KEY_PREFIXES))
    return -(kind == "card" and not value.startswith(CARD_PREFIXES))


def known_end(kind: str, value: str, before: list[str]) -> int:
    """Gazetteer labeler: check for a known street type or surname.

    Multi-word names with neither a known given name nor a known surname get a vote of -1.
    """
    words = value.lower().split()
    if kind == "address":
        return _to_vote(not STREET_TYPES.isdisjoint(words[2:]))
    if kind == "name" and words[-1] not in SURNAMES:
        return -(len(words) > 1 and words[0] not in GIVEN_NAMES)
    return int(kind == "name")


def ordinary_word(kind: str, value: str, before: list[str]) -> int:
    """Gazetteer labeler: vote -1 if a candidate name contains a stopword."""
    return -(kind == "name" and not NAME_STOPWORDS.isdisjoint(value.lower().split()))


def personal_cue(kind: str, value: str, before: list[str]) -> int:
    """Context labeler: vote 1 if a cue word for the span's kind precedes it.

    Without a cue, dates and digit-only phone numbers or national IDs get a vote of -1.
    """
    if not PII_CUES[kind].isdisjoint(before[-2:] if kind == "name" else before):
        return 1
    return -(
        kind == "birth_date" or (kind in ("phone", "national_id") and value.isdigit())
    )


def impersonal_cue(kind: str, value: str, before: list[str]) -> int:
    """Context labeler: vote -1 if either of the two preceding words is a non-PII cue."""
    return -(not NON_PII_CUES.isdisjoint(before[-2:]))


LABELERS = (
    usual_form,
    validity,
    known_start,
    known_end,
    ordinary_word,
    personal_cue,
    impersonal_cue,
)


def _to_vote(is_positive: bool) -> int:
    return 1 if is_positive else -1


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True

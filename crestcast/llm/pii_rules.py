"""Regex rules that generate candidate PII spans, and the labeling functions that vote on them."""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret", "name", "address")
FOR, ABSTAIN, AGAINST = 1, 0, -1

# Gazetteers: common values in each category for English, German, French and Spanish text.
GIVEN_NAMES = """
    Alejandro Alexander Alice Amanda Andrea Andreas Andrew Angela Anna Anthony Antonio Barbara Brian
    Camille Carlos Carmen Catherine Charles Christopher Claudia Daniel David Elena Elizabeth Emily
    Emma Francisco George Hannah Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer
    Jessica John Joseph Juan Julia Karen Kevin Klaus Laura Linda Lisa Lucas Luis Manuel Margaret
    Maria Marie Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivia Pablo
    Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan
    Steven Susan Thomas Ursula William Wolfgang
""".split()
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Mme Monsieur Madame Sr Sra".split()
STREET_TYPES = "Street Avenue Road Lane Drive Boulevard Court Place".split()
INSTITUTIONS = (
    "university college institute foundation museum airport hospital license".split()
)
MAIL_DOMAINS = "com org net edu gov io de fr es uk".split()
ROLE_MAILBOXES = ("noreply", "no-reply", "postmaster", "webmaster")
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
IBAN_LENGTHS = {
    "AT": 20,
    "BE": 16,
    "CH": 21,
    "DE": 22,
    "ES": 24,
    "FR": 27,
    "GB": 22,
    "NL": 18,
}
CARD_ISSUERS = r"4|5[1-5]|3[47]|6011|65"

# Context keywords that indicate each PII kind, and keywords that indicate a non-PII number or code.
CUES = {
    "email": "email mail contact write correo courriel",
    "ip": "ip ipv host client address login",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone call tel mobile cell fax telefon téléphone teléfono",
    "ssn": "ssn social security",
    "iban": "iban account transfer konto compte cuenta",
    "secret": "token key secret password bearer apikey",
    "name": "name dear signed regards patient " + " ".join(TITLES).lower(),
    "address": "address lives live living resides ship deliver",
}
NON_PII_CUES = (
    "version isbn order invoice serial tracking commit sha checksum hash uuid part"
)


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Rule:
    """A regex rule whose pattern behaves the same in Python and RE2.

    Matches of a `certain` rule only need to pass validation to be accepted.
    """

    kind: str
    pattern: str
    certain: bool = False
    # The pattern's leading character class, if it has an unbounded quantifier.
    run: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches in linear time.

        A match that fails at the start of a run also fails inside it, so those offsets are skipped.
        """
        regex = re.compile(self.pattern, re.ASCII)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}", re.ASCII)
            if self.run
            else regex
        )
        pos = 0
        while match := regex.match(text, pos) or search_regex.search(text, pos):
            yield Span(self.kind, match.start(), pos := match.end())


_MAILBOX = "[A-Za-z0-9._%+-]"
_AT = r"[\[(](?:at|AT)[\])]"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?)"
_HEX = "[0-9A-Fa-f]{1,4}"
_CAPITALISED = "[A-Z][a-zß-öø-ÿ]{1,30}"
_NAME_START = rf"(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(GIVEN_NAMES)})"

RULES = (
    Rule("email", rf"{_MAILBOX}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", True, _MAILBOX),
    Rule("ip", r"[0-9]+(?:\.[0-9]+){3}", True, "[0-9]"),
    Rule("card", "[0-9](?:[ -]?[0-9])+", True),
    Rule("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    Rule(
        "email",
        rf"{_MAILBOX}+ ?{_AT} ?[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+",
        run=_MAILBOX,
    ),
    Rule(
        "ip", rf"\b(?:(?:{_HEX}:){{7}}|(?:{_HEX}:){{2,6}}:(?:{_HEX}:){{0,4}}){_HEX}\b"
    ),
    Rule("card", r"\b(?:[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{15,16})\b"),
    Rule(
        "phone", r"(?:\+1 )?(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
    ),
    Rule("phone", r"\b0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}\b"),
    Rule("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    Rule("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    Rule("secret", r"\b[A-Za-z0-9_-]{20,}"),
    Rule("name", rf"\b{_NAME_START}(?: {_CAPITALISED}){{1,2}}"),
    Rule(
        "address",
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} (?:{'|'.join(STREET_TYPES)})\b",
    ),
)
# A text that does not match this pattern cannot contain a plausible candidate.
PREFILTER_PATTERN = rf"[0-9@]|{_AT}|{_NAME_START} [A-Z]"

_STANDARD_FORMATS = {
    "email": rf".*{_AT}.*",
    "ip": ".*:.*",
    "card": "[0-9]{4}([ .-])[0-9]{4}(?:\\1[0-9]{4}){2}",
    "phone": r"\+.*|\([0-9]{3}\).*|[0-9]{3}-[0-9]{3}-[0-9]{4}",
    "ssn": ".*",
    "name": rf"(?:{'|'.join(TITLES)})\.? .*",
    "address": "[1-9].*",
}


class Candidate(NamedTuple):
    """Labeler input: a span's kind and text, and its lowercased context words."""

    kind: str
    text: str
    before: list[str]
    after: list[str]


def build_candidate(text: str, span: Span) -> Candidate:
    """Build a candidate from a span, with up to five context words before it and two after."""
    before = text[max(0, span.start - 60) : span.start]
    after = text[span.end : span.end + 30]
    words = [re.findall(r"[^\W\d_]+", context.lower()) for context in (before, after)]
    return Candidate(
        span.kind, text[span.start : span.end], words[0][-5:], words[1][:2]
    )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return re.sub("[^0-9]", "", text)


def is_plausible(kind: str, text: str) -> bool:
    """Return whether a match has a valid digit count for its kind, making it a candidate."""
    min_digits, max_digits = {
        "card": (13, 19),
        "phone": (9, 15),
        "secret": (1, None),
    }.get(kind, (0, None))
    return min_digits <= len(extract_digits(text)) <= (max_digits or len(text))


def passes_validation(kind: str, text: str) -> bool | None:
    """Return whether a plausible match passes its checksum or range check; None if none applies."""
    if kind == "ip" and "." in text:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))
    if kind == "card":
        digits = [*map(int, reversed(extract_digits(text)))]
        return (
            sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
        ) % 10 == 0
    if kind == "iban":
        iban = text.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    if kind == "ssn":
        return not re.search("^(?:000|666|9)|-00-|0000$", text)
    return None


def customary_format(found: Candidate) -> int:
    """Regex labeler: vote for a span in a standard format that is distinctive of its kind."""
    pattern = _STANDARD_FORMATS.get(found.kind)
    return FOR if pattern and re.fullmatch(pattern, found.text) else ABSTAIN


def bare_number(found: Candidate) -> int:
    """Regex labeler: vote against a digits-only span, which is more likely a generic identifier."""
    return AGAINST if re.fullmatch("[0-9]+", found.text) else ABSTAIN


def check_digits(found: Candidate) -> int:
    """Regex labeler: vote for or against a span based on its checksum or range validation."""
    return {True: FOR, None: ABSTAIN, False: AGAINST}[
        passes_validation(found.kind, found.text)
    ]


def variety(found: Candidate) -> int:
    """Regex labeler: vote against placeholders like 0000 0000, and for random-looking secrets."""
    distinct_chars = set(found.text) - set(string.punctuation + " ")
    if len(distinct_chars) <= 2:
        return AGAINST
    transitions = len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", found.text))
    is_mixed_case = found.text not in (found.text.lower(), found.text.upper())
    return (
        FOR
        if found.kind == "secret" and is_mixed_case and transitions >= 4
        else ABSTAIN
    )


def listed(found: Candidate) -> int:
    """Gazetteer labeler: vote for a known TLD, issuer, country, key prefix, given name or street.

    Vote against cards with an unknown issuer and IBANs with the wrong length for their country.
    """
    kind, text = found.kind, found.text
    if kind == "card":
        return FOR if re.match(CARD_ISSUERS, text) else AGAINST
    if kind == "iban" and text[:2] in IBAN_LENGTHS:
        return FOR if len(text.replace(" ", "")) == IBAN_LENGTHS[text[:2]] else AGAINST
    words = re.findall(r"\w+", text)
    in_gazetteer = {
        "email": words[-1].lower() in MAIL_DOMAINS,
        "secret": text.startswith(KEY_PREFIXES),
        "name": any(word in GIVEN_NAMES for word in words[:2]),
        "address": words[-1] in STREET_TYPES,
    }
    return FOR if in_gazetteer.get(kind) else ABSTAIN


def impersonal(found: Candidate) -> int:
    """Gazetteer labeler: vote against role-based emails and names that are part of a place name."""
    if found.kind == "email":
        return AGAINST if found.text.lower().startswith(ROLE_MAILBOXES) else ABSTAIN
    words = {*found.text.lower().split(), *found.after[:1]}
    place_keywords = {*INSTITUTIONS, *map(str.lower, STREET_TYPES)}
    return AGAINST if found.kind == "name" and words & place_keywords else ABSTAIN


def announced(found: Candidate) -> int:
    """Context labeler: vote for a span preceded by a context keyword for its kind."""
    return FOR if set(found.before) & set(CUES[found.kind].split()) else ABSTAIN


def announced_otherwise(found: Candidate) -> int:
    """Context labeler: vote against a span with a non-PII keyword in the two preceding words."""
    return AGAINST if set(found.before[-2:]) & set(NON_PII_CUES.split()) else ABSTAIN


LABELERS: tuple[Callable[[Candidate], int], ...] = (
    customary_format,
    bare_number,
    check_digits,
    variety,
    listed,
    impersonal,
    announced,
    announced_otherwise,
)

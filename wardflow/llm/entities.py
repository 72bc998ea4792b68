"""Detect personally identifiable information (PII) in text and generate surrogate values of the same kind."""

import hmac
import random
import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import regex

from wardflow.llm.names import (
    FEMALE,
    GIVEN_NAMES,
    MALE,
    TITLES,
    infer_surname_gender,
    detect_script,
)

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_NAME = r"(?:\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}\p{L}++)?|\p{Lu}'\p{Lu}\p{L}++)"
_SECRET_LABELS = r"(?i:(?:api|access|secret)[_-]?key|secret|token|passw(?:or)?d)"
_SECRET_PREFIXES = "AKIA|gh[pousr]_|sk-|xox[bp]-"
_IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4})(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?"
_IP_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUPED_PHONE = r"(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
_COUNTRY_CODE = r"\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})"
_PHONE_DIGITS = r"[0-9](?:[ .-]?[0-9]){7,11}"
_CARD = r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}"
_NATIONAL_ID = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"

# Named groups capture entities by kind. Text matched outside the groups is context and is not replaced.
_ENTITY = regex.compile(
    "|".join(
        [
            r"(?<![\w.%+-])[.%+-]*+(?P<email>[\w.%+-]++@[\w-]++(?:\.[\w-]++)+)",
            rf"""{_SECRET_LABELS}["']? ?[=:] ?["']?(?P<secret>(?=[+/-]*[0-9A-Za-z])[\w+/-]{{8,}})""",
            rf"\b(?:{_SECRET_PREFIXES})(?P<secret>[0-9A-Za-z][\w-]{{15,}})",
            rf"\b(?P<iban>{_IBAN})\b",
            rf"(?<!\w|[0-9]\.)(?P<ip_address>{_IP_ADDRESS})(?!\w|\.[0-9])",
            rf"(?<!\w)(?:\+[0-9]{{1,3}}[ .-]?)?(?P<phone>{_GROUPED_PHONE})\b",
            rf"(?<!\w){_COUNTRY_CODE}(?P<phone>{_PHONE_DIGITS})\b",
            rf"(?<!\w|[0-9]\.)(?P<card>{_CARD})\b",
            rf"\b(?P<national_id>{_NATIONAL_ID})\b",
            rf"\b(?P<title>{'|'.join(TITLES)})\.? (?:(?:Dr|Prof)\.? )*+(?:(?P<given>{_NAME}) )?(?P<family>{_NAME})",
            rf"\b(?P<given>{'|'.join(GIVEN_NAMES)})\b(?: (?P<family>{_NAME}|\p{{Script=Devanagari}}{{4,}}+))?",
        ]
    )
)
_ENTITY_KINDS = [kind for kind in _ENTITY.groupindex if kind != "title"]
_NUMERIC_KINDS = ("phone", "card", "national_id", "iban")
_NAME_KINDS = ("given", "family")
_WORD = regex.compile(rf"\b(?:{_NAME}|\p{{Script=Devanagari}}++)")

# Linear-time prefilter: text that does not match this pattern contains no entities.
HINT_PATTERN = "|".join(
    [
        "[0-9@]",
        _SECRET_LABELS,
        _SECRET_PREFIXES,
        *(rf"{title}\.? " for title in TITLES),
        *GIVEN_NAMES,
    ]
)

# Stricter linear-time prefilter: matches every entity but rejects dates, prices and most other false positives.
SHAPE_PATTERN = "|".join(
    [
        r"\S@\S+\.\S",
        # The bare "key" covers "APİ_KEY", since Arrow does not case-fold the dotted capital I to "i".
        rf"""(?:{_SECRET_LABELS}|(?i:key))["']? ?[=:] ?\S{{8}}""",
        rf"(?:{_SECRET_PREFIXES})\S{{16}}",
        _IBAN,
        _IP_ADDRESS,
        _GROUPED_PHONE,
        _COUNTRY_CODE + _PHONE_DIGITS,
        _CARD,
        _NATIONAL_ID,
        *(rf"{title}\.? " for title in TITLES),
        *GIVEN_NAMES,
    ]
)

# Short values have few format-preserving surrogates, so stop preserving length after this many collisions.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


@dataclass(frozen=True, order=True)
class Mention:
    """A single occurrence of an entity. All spellings of an entity share the same ``kind`` and ``value``."""

    start: int
    spelling: str
    kind: str
    value: str
    gender: str | None


def find_mentions(text: str) -> list[Mention]:
    """Return non-overlapping entity mentions in text order, including other occurrences of any detected name."""
    matches = list(_ENTITY.finditer(text))
    mentions = [
        _build_mention(match, kind)
        for match in matches
        for kind in _ENTITY_KINDS
        if match[kind]
    ]
    names = {
        mention.value: mention for mention in mentions if mention.kind in _NAME_KINDS
    }
    if names:
        boundaries = [
            0,
            *(offset for match in matches for offset in match.span()),
            len(text),
        ]
        for start, end in zip(boundaries[0::2], boundaries[1::2], strict=True):
            repeats = (
                word
                for word in _WORD.finditer(text, start, end)
                if word[0].lower() in names
            )
            mentions += [
                replace(names[word[0].lower()], start=word.start(), spelling=word[0])
                for word in repeats
            ]
    return sorted(mentions)


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Generate a synthetic value of the same kind. The result is deterministic for the given arguments."""
    rng = random.Random(
        hmac.digest(key, f"{kind}\0{value}\0{attempt}".encode(), "sha256")
    )
    extra_length = attempt // _MAX_FORMAT_PRESERVING_ATTEMPTS
    if kind in _NAME_KINDS:
        return _generate_name(
            rng, kind, value, gender, syllables=1 + attempt // 2 + len(value) // 6
        )
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return (
            f"{_randomize_characters(rng, '0' * extra_length + address)}.{tld}".lower()
        )
    if kind == "ip_address":
        octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        return ".".join(
            str(rng.choice(range(1, 255) if extra_length else octet_ranges[len(octet)]))
            for octet in value.split(".")
        )
    if kind == "card":
        digits = value[0] + _randomize_characters(rng, value[1:-1])
        return digits + luhn_check_digit(digits)
    if kind == "iban":
        account = _randomize_characters(rng, value[4:])
        numeric_iban = int(
            "".join(str(int(character, 36)) for character in f"{account}{value[:2]}00")
        )
        return f"{value[:2]}{98 - numeric_iban % 97:02}{account}"
    if kind == "secret" and not value.isdigit() and set(value) <= set(string.hexdigits):
        return format(
            rng.getrandbits(4 * len(value)),
            f"0{len(value)}{'X' if value.isupper() else 'x'}",
        )
    return _randomize_characters(
        rng, value + "0" * (extra_length if kind == "secret" else 0)
    )


def match_formatting(spelling: str, kind: str, surrogate: str) -> str:
    """Apply the punctuation and capitalization of the original mention to the surrogate."""
    if kind in _NUMERIC_KINDS:
        characters = iter(surrogate)
        return "".join(next(characters) if old.isalnum() else old for old in spelling)
    if kind in _NAME_KINDS:
        return surrogate.upper() if spelling.isupper() else surrogate.capitalize()
    if kind == "email":
        case_template = spelling.rjust(len(surrogate))
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(case_template, surrogate, strict=False)
        )
    return surrogate


def luhn_check_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(product // 10 + product % 10 for product in weighted) % 10)


def _build_mention(match: "regex.Match", group: str) -> Mention:
    spelling = value = match[group]
    kind = "given" if group == "family" and spelling in GIVEN_NAMES else group
    if kind in _NUMERIC_KINDS:
        value = "".join(filter(str.isalnum, spelling))
    elif kind == "email" or kind in _NAME_KINDS:
        value = spelling.lower()
    gender = (
        GIVEN_NAMES.get(spelling.capitalize()) or TITLES.get(match["title"])
        if kind == "given"
        else None
    )
    return Mention(match.start(group), spelling, kind, value, gender)


def _generate_name(
    rng: random.Random, kind: str, value: str, gender: str | None, syllables: int
) -> str:
    if (script := detect_script(value)) is None:
        return _randomize_characters(rng, value + value[-1] * (syllables - 1))
    if kind == "family":
        endings = script.family_endings[infer_surname_gender(value)]
    else:
        endings = script.given_endings[gender or rng.choice([FEMALE, MALE])]
    stem = "".join(
        rng.choice(script.consonants) + rng.choice(script.vowels)
        for _ in range(syllables)
    )
    return stem + rng.choice(script.consonants) + rng.choice(endings.split())


def _randomize_characters(rng: random.Random, value: str) -> str:
    """Replace digits with random digits, and letters with random letters of the same script and case."""
    return "".join(
        rng.choice(_replacement_characters(character)) for character in value
    )


def _replacement_characters(character: str) -> str:
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if character in alphabet:
            return alphabet
    return (
        "".join(_neighbouring_letters(character)) if character.isalnum() else character
    )


def _neighbouring_letters(letter: str) -> Iterator[str]:
    def classify(character: str) -> tuple[str, str]:
        return (
            unicodedata.category(character),
            unicodedata.name(character, "").partition(" ")[0],
        )

    range_start = ord(letter) & ~0x7F
    return (
        other
        for other in map(chr, range(range_start, range_start + 0x80))
        if classify(other) == classify(letter)
    )

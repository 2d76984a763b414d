"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Each value is validated and then permuted among the valid values of its format by a keyed Feistel
network with cycle walking (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Equal
values get equal pseudonyms in every document, regardless of punctuation, and different values
never collide. No lookup table is needed, so there is no shuffle.

This is not anonymisation: pseudonyms preserve frequencies and can be reversed with the key.
"""

import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256, shake_256
from math import isqrt, prod

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chronomart.llm.shards import Columns, map_texts, unpack_passthrough_columns

FEISTEL_ROUNDS = 10

# Dates in this range count as valid and are permuted within it.
FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)

# Regex for each kind of PII. If several match, the first takes precedence.
_PII_PATTERNS = {
    "email": r"(?<![.+%-])(?u:[\w.+%-])+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    "ip": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    "date": r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
}
_ANY_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _PII_PATTERNS.items()
)

# A match must not be part of a longer word, although a date may have a time suffix.
_CANDIDATE_PATTERN = re.compile(rf"(?<!\w)(?a:{_ANY_PII_PATTERN})(?:(?!\w)|(?=T\d\d:))")

# Every PII match contains this pattern, so texts without it can be skipped.
_PREFILTER_PATTERN = r"@|[0-9]\.?[0-9]"

# Each character is replaced within its own alphabet: digits, Latin, Latin-1, Greek or Russian.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABET_BY_CHARACTER = {
    character: case_variant
    for alphabet in _ALPHABETS
    for case_variant in (alphabet, alphabet.upper())
    for character in case_variant
}

# Other letters and digits are replaced within their Unicode category and page of this size.
_PAGE_CHARACTERS = 128

# Maximum characters permuted together. Longer values are split into blocks to keep the cost linear.
_BLOCK_CHARACTERS = 256


def pseudonymise(docs: DataFrame, key: str | bytes, restore: bool = False) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Covers email and IPv4 addresses, IBANs, US social security numbers, phone numbers, dates (year
    first, DD.MM.YYYY or MM/DD/YYYY) and payment cards. A card-like number that fails the Luhn check
    may be an account number or a mistyped card, so it is replaced by another that fails and is
    reported as kind ``number``. Other values that fail validation are left unchanged. ``restore``
    reverses a run that used the same key.

    Text length is preserved, so span offsets (zero-based code points, end exclusive) apply to both
    input and output. Null text stays null. Every input row produces one output row, even if its id
    is null or duplicated.
    """
    if not key:
        raise ValueError("the key must not be empty")
    cipher = FeistelCipher(
        sha256(key.encode() if isinstance(key, str) else key).digest(), restore
    )

    def pseudonymise_shard(texts: pa.Array) -> Columns:
        candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        rewritten, spans = [], [()] * len(texts)
        for row_index in pc.indices_nonzero(candidate_mask).to_pylist():
            text, spans[row_index] = _pseudonymise_text(
                texts[row_index].as_py(), cipher
            )
            rewritten.append(text)
        return (
            pc.replace_with_mask(
                texts, candidate_mask, pa.array(rewritten, texts.type)
            ),
            spans,
        )

    schema_ddl = "text string, spans array<struct<kind string, start long, end long>>"
    return unpack_passthrough_columns(map_texts(docs, pseudonymise_shard, schema_ddl))


@dataclass(frozen=True)
class FeistelCipher:
    """Keyed permutations of ``range(size)``, independent for each ``size`` and ``tweak``."""

    key: bytes
    inverse: bool = False

    def permute(self, number: int, size: int, tweak: str) -> int:
        modulus = isqrt(size - 1) + 1
        keyed_hash = shake_256(self.key + f"{tweak}:{size:x}:".encode())

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hash.copy()
            hasher.update(b"%x:%x" % (round_index, half))
            return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 16))

        while True:
            left, right = divmod(number, modulus)
            if self.inverse:
                for round_index in reversed(range(FEISTEL_ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            else:
                for round_index in range(FEISTEL_ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if (number := left * modulus + right) < size:
                return number

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a tuple within the product of ``domains``; raise ValueError if out of domain."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.permute(rank, prod(map(len, domains)), tweak)
        fields = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            fields.append(domain[index])
        return fields[::-1]

    def permute_characters(self, value: str, tweak: str) -> str:
        """Permute the letters and digits of a value together, preserving case and punctuation."""
        characters = _strip_separators(value)
        permuted = []
        for start in range(0, len(characters), _BLOCK_CHARACTERS):
            block = characters[start : start + _BLOCK_CHARACTERS]
            permuted += self.permute_fields(
                block, [_get_alphabet(c) for c in block], tweak
            )
        return _restore_separators(value, permuted)


def luhn_residue(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_residue(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces; 1 means its check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _pseudonymise_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    spans = []

    def replace_match(match: re.Match) -> str:
        kind, value = match.lastgroup, match[0]
        try:
            pseudonym = _PSEUDONYMISERS[kind](value, cipher)
        except ValueError:
            return value
        fails_luhn = kind == "card" and luhn_residue(_strip_separators(value))
        spans.append(("number" if fails_luhn else kind, *match.span()))
        return pseudonym

    return _CANDIDATE_PATTERN.sub(replace_match, text), spans


def _pseudonymise_email(value: str, cipher: FeistelCipher) -> str:
    address, _, tld = value.rpartition(".")
    return f"{cipher.permute_characters(address, 'email')}.{tld}"


def _pseudonymise_iban(value: str, cipher: FeistelCipher) -> str:
    iban = _strip_separators(value)
    if iban_residue(iban) != 1 or not "02" <= iban[2:4] <= "98":
        raise ValueError("wrong check digits")
    country = iban[:2]
    account = cipher.permute_characters(iban[4:], "iban")
    check_digits = 98 - iban_residue(f"{country}00{account}")
    return _restore_separators(value, f"{country}{check_digits:02}{account}")


def _pseudonymise_ip(value: str, cipher: FeistelCipher) -> str:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    domain_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    octets = cipher.permute_fields(
        octets, [domain_by_width[len(str(octet))] for octet in octets], "ip"
    )
    return ".".join(str(octet).zfill(len(part)) for octet, part in zip(octets, parts))


def _pseudonymise_date(value: str, cipher: FeistelCipher) -> str:
    field_order = {".": ("day", "month", "year"), "/": ("month", "day", "year")}.get(
        value[2], ("year", "month", "day")
    )
    ordinal = date(
        **dict(zip(field_order, map(int, re.split(r"\D", value))))
    ).toordinal()
    valid_ordinals = range(FIRST_DAY.toordinal(), LAST_DAY.toordinal() + 1)
    permuted = date.fromordinal(
        *cipher.permute_fields([ordinal], [valid_ordinals], "date")
    )
    return _restore_separators(
        value, "".join(f"{getattr(permuted, part):02}" for part in field_order)
    )


def _pseudonymise_ssn(value: str, cipher: FeistelCipher) -> str:
    valid_ranges = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    fields = cipher.permute_fields(
        [int(part) for part in value.split("-")], valid_ranges, "ssn"
    )
    return "{:03}-{:02}-{:04}".format(*fields)


def _pseudonymise_phone(value: str, cipher: FeistelCipher) -> str:
    """Permute only the last ten digits, so they map the same with or without a country code."""
    digits = _strip_separators(value)
    return _restore_separators(
        value, digits[:-10] + cipher.permute_characters(digits[-10:], "phone")
    )


def _pseudonymise_card(value: str, cipher: FeistelCipher) -> str:
    digits = _strip_separators(value)
    payload = cipher.permute_characters(digits[:-1], "card")
    return _restore_separators(
        value, f"{payload}{(luhn_residue(digits) - luhn_residue(payload + '0')) % 10}"
    )


# Each function returns a value's pseudonym, or raises ValueError if the value is invalid.
_PSEUDONYMISERS: dict[str, Callable[[str, FeistelCipher], str]] = {
    "email": _pseudonymise_email,
    "iban": _pseudonymise_iban,
    "ip": _pseudonymise_ip,
    "date": _pseudonymise_date,
    "ssn": _pseudonymise_ssn,
    "phone": _pseudonymise_phone,
    "card": _pseudonymise_card,
}


def _get_alphabet(character: str) -> str:
    """Return a character's alphabet. Categories are pinned to Unicode 3.2 so they cannot change."""
    if character in _ALPHABET_BY_CHARACTER:
        return _ALPHABET_BY_CHARACTER[character]
    page_start = ord(character) - ord(character) % _PAGE_CHARACTERS
    page = _strip_separators(
        "".join(map(chr, range(page_start, page_start + _PAGE_CHARACTERS)))
    )
    category = unicodedata.ucd_3_2_0.category
    return "".join(
        c
        for c in page
        if category(c) == category(character) and c not in _ALPHABET_BY_CHARACTER
    )


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, characters: Sequence[str]) -> str:
    replacements = iter(characters)
    return "".join(next(replacements) if c.isalnum() else c for c in value)

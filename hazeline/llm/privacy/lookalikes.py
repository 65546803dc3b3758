"""Column expressions that generate keyed, format-preserving surrogates and format them to match a given mention."""

import hashlib
import hmac
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.llm.common.documents import bind_once
from hazeline.llm.privacy.entities import (
    CARD,
    COUNTRY_CODE_PATTERN,
    EMAIL,
    GIVEN_NAMES,
    IPV4,
    IPV6,
    NAME,
    NUMERIC_ENTITY_TYPES,
    SECRET,
)

# Replacement alphabets by character class; the first match applies. Vowels map to vowels to keep names pronounceable.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстш",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדזחטכלמנסקרש",
    r"\p{IsHan}": "山川田中林木石金水火天文明安",
    r"[\p{IsHiragana}\p{IsKatakana}]": "かきこさしたなのはまみもらり",
    r"\p{IsHangul}": "가나도리민수영재준지하현호희",
    r"\p{L}": "bcdfghklmnprstvz",
}
# Surrogates preserve a card's network digit, a key's known prefix and a name's gender-marking suffix.
PRESERVED_PREFIXES = {CARD: r"^\d", SECRET: "^(?:AKIA|gh[pos]_)"}
GENDER_SUFFIX_PATTERN = "(?<=..)(?:ski|ska|ová|[ое]ва?|ина?|ский|ская|ος|ης|ας|ου)$"

_HEX_LETTERS = "abcdef"
_HMAC_BLOCK_SIZE = 64


def build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Map each known given name to the next name of the same script and gender, in a keyed cyclic order."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            map(str.lower, names),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        mapping |= zip(shuffled, chain(shuffled[1:], shuffled))
    return mapping


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA-256 of ``message`` as a hex string."""
    padded_key = (
        hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK_SIZE else key
    ).ljust(_HMAC_BLOCK_SIZE, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def generate_surrogate(
    entity_type: Column,
    entity: Column,
    key: bytes,
    attempt: Column,
    extra_length: int = 0,
) -> Column:
    """Generate a deterministic surrogate of the same type, script and format, optionally ``extra_length`` longer."""

    def generate_from_seed(seed: Column) -> Column:
        prefixes = [
            F.when(entity_type == prefix_type, F.regexp_extract(entity, pattern, 0))
            for prefix_type, pattern in PRESERVED_PREFIXES.items()
        ]
        prefix = F.coalesce(*prefixes, F.lit(""))
        domain = F.regexp_extract(entity, "@.*", 0)
        suffix = F.when(
            entity_type == NAME, F.regexp_extract(entity, GENDER_SUFFIX_PATTERN, 0)
        ).otherwise(domain)
        body = F.lower(
            entity.substr(
                F.length(prefix) + 1,
                F.length(entity) - F.length(prefix) - F.length(suffix),
            )
        )
        body = F.concat(
            body,
            F.when(
                entity_type.isin(*NUMERIC_ENTITY_TYPES), "0" * extra_length
            ).otherwise(("ab" * extra_length)[:extra_length]),
        )
        is_hex = entity_type.isin(SECRET, IPV6) & entity.rlike(r"^[\p{XDigit}:]+$")
        randomized = F.concat(
            F.lower(prefix),
            bind_once(
                is_hex, lambda use_hex: _randomize_characters(body, seed, use_hex)
            ),
        )
        return (
            F.when(entity_type == IPV4, _surrogate_ipv4(entity, seed, extra_length))
            .when(entity_type == CARD, _match_luhn_validity(randomized, entity))
            .when(
                entity_type == EMAIL,
                F.concat(randomized, _surrogate_domain(domain, key)),
            )
            .otherwise(F.concat(randomized, suffix))
        )

    return bind_once(
        hmac_sha256(key, F.concat_ws("/", entity_type, attempt.cast("string"), entity)),
        generate_from_seed,
    )


def match_mention_format(
    mention: Column, entity_type: Column, surrogate: Column
) -> Column:
    """Apply the mention's formatting to the surrogate: separators and country code for numbers, otherwise casing."""

    def match_case(original: Column, character: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(character)).otherwise(
            character
        )

    separators = F.split(F.regexp_replace(mention, COUNTRY_CODE_PATTERN, ""), r"\d")
    formatted_number = F.concat(
        F.regexp_extract(mention, COUNTRY_CODE_PATTERN, 0),
        interleave(separators, _characters(surrogate)),
    )
    formatted_text = F.array_join(
        F.zip_with(_characters(mention), _characters(surrogate), match_case), ""
    )
    return F.when(entity_type.isin(*NUMERIC_ENTITY_TYPES), formatted_number).otherwise(
        formatted_text
    )


def interleave(separators: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(
            separators,
            values,
            lambda separator, value: F.concat_ws("", separator, value),
        ),
        "",
    )


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _seeded_randint(upper_bound: Column | int, seed: Column, index: Column) -> Column:
    return F.pmod(F.xxhash64(seed, index), F.lit(upper_bound)).cast("int")


def _randomize_characters(text: Column, seed: Column, is_hex: Column) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        candidates = [
            F.when(character.rlike(pattern), alphabet)
            for pattern, alphabet in ALPHABETS.items()
        ]
        alphabet = F.coalesce(
            F.when(is_hex & character.rlike(r"\p{L}"), _HEX_LETTERS),
            *candidates,
            character
        )
        return bind_once(
            alphabet,
            lambda letters: letters.substr(
                _seeded_randint(F.length(letters), seed, index) + 1, F.lit(1)
            ),
        )

    return F.array_join(F.transform(_characters(text), replace_character), "")


def _surrogate_domain(domain: Column, key: bytes) -> Column:
    """Generate a surrogate domain with the same TLD. Addresses that share a domain also share its surrogate."""
    name, tld = (F.regexp_extract(domain, r"(.*)(\..*)", group) for group in (1, 2))
    return F.concat(
        bind_once(
            hmac_sha256(key, domain),
            lambda seed: _randomize_characters(name, seed, F.lit(False)),
        ),
        tld,
    )


def _surrogate_ipv4(address: Column, seed: Column, extra_length: int) -> Column:
    """Generate an IPv4 surrogate that preserves the number of digits in each octet.

    To resolve collisions, a positive ``extra_length`` allows any octet, and a large one allows values above 255.
    """

    def generate_octet(original: Column, index: Column) -> Column:
        if extra_length:
            return _seeded_randint(max(256, 16 * extra_length), seed, index)
        min_value, max_value = (
            F.element_at(F.lit(bounds), F.length(original))
            for bounds in ([1, 10, 100], [9, 99, 254])
        )
        return min_value + _seeded_randint(max_value - min_value + 1, seed, index)

    return F.array_join(
        F.transform(F.split(address, r"\."), generate_octet).cast("array<string>"), "."
    )


def _match_luhn_validity(number: Column, original: Column) -> Column:
    """Set the check digit so that ``number`` passes the Luhn check if and only if ``original`` does."""

    def append_check_digit(body: Column) -> Column:
        return F.concat(
            body,
            F.pmod(
                _luhn_sum(original) - _luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)
            ),
        )

    return bind_once(F.regexp_replace(number, ".$", ""), append_check_digit)


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _characters(F.reverse(number)).cast("array<int>")
    return F.aggregate(
        F.transform(digits, weight_digit), F.lit(0), lambda total, value: total + value
    )

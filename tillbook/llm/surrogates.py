"""Format-preserving surrogate values, derived from a keyed hash using column expressions."""

import hashlib
import hmac
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    floor,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    split,
    str_to_map,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tillbook.llm.entities import GIVEN_NAMES
from tillbook.llm.expressions import let

ALPHANUMERIC = r"[\p{L}\p{N}]"


def _char_range(first: int, last: int, step: int = 1) -> str:
    return "".join(map(chr, range(first, last + 1, step)))


# Each character is replaced from the first alphabet whose pattern it matches. Vowels map to vowels to
# keep names pronounceable.
_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоуя"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхчш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιουω"),
    (r"\p{IsGreek}", "βγδζθκλμνξπρτφχ"),
    (r"\p{IsArabic}", _char_range(0x0628, 0x063A)),
    (r"\p{IsHebrew}", _char_range(0x05D0, 0x05EA)),
    (r"\p{IsDevanagari}", _char_range(0x0915, 0x0939)),
    (r"\p{IsThai}", _char_range(0x0E01, 0x0E2E)),
    (r"\p{IsHiragana}", _char_range(0x304B, 0x3093)),
    (r"\p{IsKatakana}", _char_range(0x30AB, 0x30F3)),
    (r"\p{IsHangul}", _char_range(0xAC00, 0xD788, 112)),
    (r"\p{IsHan}", _char_range(0x4E00, 0x4E7F)),
    (ALPHANUMERIC, "bcdfghjklmnprstvwz"),
)

_BASE64 = string.ascii_letters + string.digits + "+/"

# Entity types whose surrogates don't inherit each mention's separators and casing.
_FULLY_REPLACED_TYPES = ("ipv4", "given_name", "private_key")

# After this many collisions, treat the format's value space as saturated and allow longer surrogates.
_FORMAT_PRESERVING_ATTEMPTS = 8


def normalize_identity(entity_type: Column, mention: Column) -> Column:
    """Normalize a mention so that spacing, punctuation and case variants map to the same identity."""
    normalized = lower(regexp_replace(mention, r"[^\p{L}\p{N}]", ""))
    return when(entity_type.isin(*_FULLY_REPLACED_TYPES), mention).otherwise(normalized)


def generate_candidate(
    entity_type: Column, identity: Column, attempt: Column, key: bytes
) -> Column:
    """Generate the keyed surrogate for an identity and attempt. Card numbers and IBANs have valid check digits."""
    growth_steps = floor(attempt / _FORMAT_PRESERVING_ATTEMPTS).cast("int")

    def generate_from_seed(seed: Column) -> Column:
        is_hex = entity_type.isin("secret", "ipv6") & identity.rlike("^[0-9a-f]+$")
        return let(
            _randomize_chars(
                concat(identity, repeat(right(identity, lit(2)), growth_steps)),
                is_hex,
                seed,
            ),
            lambda randomized: when(
                entity_type == "given_name", _given_name_mapping(key)[identity]
            )
            .when(
                entity_type == "ipv4",
                _surrogate_ip_address(identity, seed, growth_steps > 0),
            )
            .when(entity_type == "private_key", _surrogate_key_body(identity, seed))
            .when(
                entity_type == "card",
                _append_luhn_check_digit(
                    concat(left(identity, lit(1)), substr(randomized, lit(3)))
                ),
            )
            .when(
                entity_type == "iban",
                _build_iban(left(identity, lit(2)), substr(randomized, lit(5))),
            )
            .otherwise(randomized),
        )

    return let(
        hmac_sha256(key, concat_ws(":", entity_type, attempt, identity)),
        generate_from_seed,
    )


def apply_mention_format(
    entity_type: Column, mention: Column, surrogate: Column
) -> Column:
    """Apply the original mention's separators and casing to its surrogate."""

    def format_segments(segments: Column, chars: Column) -> Column:
        def replace_first_char(segment: Column, char: Column) -> Column:
            cased = when(segment.rlike(r"^\p{Lu}"), upper(char)).otherwise(char)
            return concat_ws("", cased, substr(segment, lit(2)))

        return array_join(zip_with(segments, chars, replace_first_char), "")

    segments = regexp_extract_all(mention, lit(rf"{ALPHANUMERIC}[^\p{{L}}\p{{N}}]*"), 0)
    prefix = regexp_extract(mention, r"^[^\p{L}\p{N}]*", 0)
    formatted = concat(prefix, format_segments(segments, _split_chars(surrogate)))
    return when(entity_type.isin(*_FULLY_REPLACED_TYPES), surrogate).otherwise(
        formatted
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of a string column."""
    block = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(64, b"\0")
    inner, outer = (lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _seeded_index(seed: Column, position: Column, num_choices: Column) -> Column:
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _randomize_chars(original: Column, is_hex: Column, seed: Column) -> Column:
    def replace_char(char: Column, position: Column, use_hex: Column) -> Column:
        alphabets = (
            when(char.rlike(pattern), letters) for pattern, letters in _ALPHABETS
        )
        alphabet = coalesce(when(use_hex & (char >= "a"), "abcdef"), *alphabets)
        return let(
            alphabet,
            lambda letters: substr(
                letters, 1 + _seeded_index(seed, position, length(letters)), lit(1)
            ),
        )

    chars = _split_chars(original)
    return let(
        is_hex,
        lambda use_hex: array_join(
            transform(chars, lambda char, i: replace_char(char, i, use_hex)), ""
        ),
    )


def _given_name_mapping(key: bytes) -> Column:
    """Map each name to the next in a keyed ordering of its script and gender, so the mapping is one-to-one."""
    pairs = []
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        pairs += map(":".join, zip(shuffled, shuffled[1:] + shuffled[:1]))
    return str_to_map(lit(",".join(pairs)))


def _surrogate_ip_address(
    original: Column, seed: Column, allow_any_width: Column
) -> Column:
    def generate_octet(digits: Column, position: Column) -> Column:
        width = when(allow_any_width, 0).otherwise(length(digits))
        min_value = lit([0, 0, 10, 100])[width]
        num_choices = lit([256, 10, 90, 156])[width]
        return (min_value + _seeded_index(seed, position, num_choices)).cast("string")

    return array_join(transform(split(original, r"\."), generate_octet), ".")


def _surrogate_key_body(original: Column, seed: Column) -> Column:
    """Randomize all but line breaks and padding. Preserving case and digit positions would leak much of the key."""

    def replace_token(token: Column, position: Column) -> Column:
        replacement = substr(
            lit(_BASE64), 1 + _seeded_index(seed, position, lit(len(_BASE64))), lit(1)
        )
        return when(contains(lit(_BASE64), token), replacement).otherwise(token)

    return array_join(
        transform(regexp_extract_all(original, lit(r"(?s)\\?."), 0), replace_token), ""
    )


def _append_luhn_check_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).try_cast("int")

    terms = array_compact(transform(reverse(_split_chars(digits)), weight_digit))
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(digits, pmod(-total, lit(10)).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    values = transform(
        _split_chars(concat(account, country, lit("00"))),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    remainder = aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value > 9, 100).otherwise(10) + value) % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)

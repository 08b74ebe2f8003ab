"""PII entity types, with their detection patterns and format-preserving surrogate generators.

Patterns are Java regular expressions without capturing groups. All logic is built from column expressions.
"""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapwise.functions.text import bind
from lapwise.llm import names

# Each character is replaced with one from the same alphabet.
_DIGITS = "0123456789"
_HEX_ALPHABETS = (_DIGITS, "abcdef", "ABCDEF")
_ASCII_ALPHABETS = (_DIGITS, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_PHONETIC_ALPHABETS = (
    _DIGITS,
    "aeiou",
    "àáâäèéêíîóôöúü",
    "bcdfghjklmnpqrstvwxyz",
    "аеёиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)


@cache
def _build_letter_ranges() -> list[str]:
    """Return comma-separated range starts, alphabet starts and alphabet sizes for Unicode letters and numbers.

    A range is a contiguous block of code points with the same script and category. A range of at least eight
    characters is its own alphabet. A shorter one falls back to the first such range of its script and category, if any.
    """

    def get_script_key(code_point: int) -> tuple[str, str] | None:
        category = unicodedata.category(chr(code_point))
        return (
            (unicodedata.name(chr(code_point), "").partition(" ")[0], category)
            if category[0] in "LN"
            else None
        )

    ranges = [
        (key, list(codes))
        for key, codes in groupby(range(0x40000), get_script_key)
        if key
    ]
    default_alphabets = {
        key: codes for key, codes in reversed(ranges) if len(codes) >= 8
    }
    alphabets = [
        codes if len(codes) >= 8 else default_alphabets.get(key, codes)
        for key, codes in ranges
    ]
    columns = (
        [codes[0] for _, codes in ranges],
        [codes[0] for codes in alphabets],
        map(len, alphabets),
    )
    return [",".join(map(str, column)) for column in columns]


@dataclass(frozen=True)
class KeyedRandom:
    """Keyed pseudorandom source for one surrogate generation attempt.

    ``gender`` is the gender a generated name should have, if known. ``is_early`` marks attempts that may sample from
    fixed lists, which can be exhausted. ``growth`` is the extra length allowed once a format has no unused values left.
    """

    noise: Column
    growth: Column
    is_early: Column
    gender: Column

    def roll(self, position: Column | int, upper_bound: Column | int) -> Column:
        """Return a deterministic pseudorandom integer in ``[0, upper_bound)``."""
        return F.pmod(F.xxhash64(self.noise, F.lit(position)), F.lit(upper_bound)).cast(
            "int"
        )

    def _of_same_script(self, char: Column, position: Column) -> Column:
        range_starts, alphabet_starts, sizes = (
            F.split(F.lit(csv), ",").cast("array<int>")
            for csv in _build_letter_ranges()
        )
        range_index = (
            F.size(F.filter(range_starts, lambda start: start <= F.ascii(char))) - 1
        )
        code_point = bind(
            range_index,
            lambda i: F.get(alphabet_starts, i) + self.roll(position, F.get(sizes, i)),
        )
        return F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")

    def redraw(
        self, text: Column, alphabets: Sequence[str] = _PHONETIC_ALPHABETS
    ) -> Column:
        """Replace each character with a random one from the same alphabet.

        With the phonetic alphabets, any unlisted letter or number is replaced with one from the same script.
        """

        def replace_char(char: Column, position: Column) -> Column:
            char_alphabet = F.get(
                F.filter(
                    F.lit(list(alphabets)), lambda alphabet: alphabet.contains(char)
                ),
                0,
            )
            new_char = bind(
                char_alphabet,
                lambda alphabet: alphabet.substr(
                    self.roll(position, F.length(alphabet)) + 1, F.lit(1)
                ),
            )
            if alphabets is _PHONETIC_ALPHABETS:
                new_char = F.coalesce(
                    new_char,
                    F.when(
                        char.rlike(r"[\p{L}\p{N}]"),
                        self._of_same_script(char, position),
                    ),
                )
            return F.coalesce(new_char, char)

        padded = F.concat(F.repeat(F.left(text, F.lit(1)), self.growth), text)
        return F.array_join(F.transform(to_code_points(padded), replace_char), "")


def to_code_points(text: Column) -> Column:
    """Split a string into an array with one element per code point."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _make_affix_preserving_generator(
    prefix_pattern: str, suffix_pattern: str
) -> Callable[[Column, KeyedRandom], Column]:
    """Return a generator that preserves the matched prefix and suffix and randomises the text between them."""

    def generate(value: Column, dice: KeyedRandom) -> Column:
        prefix, middle, suffix = (
            F.regexp_extract(
                value, f"^({prefix_pattern})(.+?)({suffix_pattern})$", group
            )
            for group in (1, 2, 3)
        )
        return F.concat(prefix, dice.redraw(middle), suffix)

    return generate


def _generate_name(value: Column, dice: KeyedRandom) -> Column:
    """Generate a surrogate name, using a listed name of the same gender and script if the gender is known.

    Once the list is exhausted, later attempts append the suffix of a listed name to the randomised value instead.
    """

    def generate_gendered_name(candidates: Column) -> Column:
        name = F.get(candidates, dice.roll(-1, F.size(candidates)))
        return F.when(dice.is_early, name).otherwise(
            F.concat(dice.redraw(value), F.right(name, F.lit(3)))
        )

    generate_fallback = _make_affix_preserving_generator(
        "", f"(?<=..)(?:{names.GENDERED_SUFFIX})|"
    )
    return F.coalesce(
        bind(names.get_surrogate_names(value, dice.gender), generate_gendered_name),
        generate_fallback(value, dice),
    )


def _generate_secret(value: Column, dice: KeyedRandom) -> Column:
    return F.when(
        value.rlike(r"^\p{XDigit}+$"), dice.redraw(value, _HEX_ALPHABETS)
    ).otherwise(dice.redraw(value, _ASCII_ALPHABETS))


def _generate_phone(value: Column, dice: KeyedRandom) -> Column:
    first_digit = F.when(value.startswith("0"), "0").otherwise(
        (dice.roll(-1, 8) + 2).cast("string")
    )
    return F.concat(first_digit, dice.redraw(F.substr(value, F.lit(2)), _HEX_ALPHABETS))


def _generate_card(value: Column, dice: KeyedRandom) -> Column:
    """Generate a card number with the original network digit, random digits and a valid Luhn check digit."""
    payload = F.concat(
        F.left(value, F.lit(1)), dice.redraw(F.substr(value, F.lit(3)), _HEX_ALPHABETS)
    )
    candidates = bind(
        payload,
        lambda digits: F.transform(
            F.lit(list(_DIGITS)), lambda check_digit: F.concat(digits, check_digit)
        ),
    )
    return F.filter(candidates, _is_luhn_valid)[0]


def _is_luhn_valid(value: Column) -> Column:
    return F.call_function("luhn_check", value)


def _iban_remainder(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(
        to_code_points(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))),
        F.lit(0),
        update_remainder,
    )


def _generate_iban(value: Column, dice: KeyedRandom) -> Column:
    country = F.left(value, F.lit(2))

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
        return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)

    return bind(dice.redraw(F.substr(value, F.lit(5)), _ASCII_ALPHABETS), build_iban)


def _generate_ipv4(value: Column, dice: KeyedRandom) -> Column:
    def generate_octet(octet: Column, position: Column) -> Column:
        width = F.least(F.length(octet) + dice.growth, F.lit(3))
        min_value = F.element_at(F.lit([1, 10, 100]), width)
        n_values = F.element_at(F.lit([9, 90, 155]), width)
        return (min_value + dice.roll(position, n_values)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


@dataclass(frozen=True)
class EntityType:
    """A PII type, matched as a preserved ``lead`` prefix followed by the ``pattern`` to replace.

    The normalised value is the ``pattern`` match with ``separators`` removed, lowercased unless ``case_sensitive``.
    Mentions with the same type and value refer to the same entity.
    """

    name: str
    pattern: str
    draw: Callable[[Column, KeyedRandom], Column]
    lead: str = ""
    separators: str = ""
    case_sensitive: bool = False
    is_valid: Callable[[Column], Column] | None = None


_IPV4_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = r"\p{XDigit}{1,4}"
_KEY_NAME = (
    r"(?i:(?:access|api|auth|client)?(?:token|secret)|(?:access|api|secret)[_-]?key)"
)
_PASSWORD_NAME = r"(?i:pass(?:word|wd|phrase)|pwd)"
# An assigned or quoted value is a secret unless it is a call, subscript or null. After a bare colon it needs a digit.
_NON_SECRET_VALUE = r"[A-Za-z_.]*+[(\[]|(?:None|null)\b"
_ASSIGNMENT = rf"""["']?[ \t]*+(?:(?:=[ \t]*+["']?|:[ \t]*+["'])(?!{_NON_SECRET_VALUE})|[:=][ \t]*+["']?(?=[^\s"'\d]*+\d))"""
_MIN_LENGTH_LOOKAHEAD = r"""(?=[^\s"']{7,}[A-Za-z0-9])"""
_SECRET_PREFIXES = (
    f"{_KEY_NAME}{_ASSIGNMENT}{_MIN_LENGTH_LOOKAHEAD}",
    rf"{_PASSWORD_NAME}(?:{_ASSIGNMENT}|:[ \t]*+{_MIN_LENGTH_LOOKAHEAD})",
    r"BEGIN (?:[A-Z]+ )?PRIVATE KEY-----\r?\n",
    r"(?:Bearer |gh[oprsu]_|sk-|[rs]k_(?:live|test)_|xox[abprs]-|AIza)(?=[\w.-]{20})",
    r"A[KS]IA(?=[0-9A-Z]{16}\b)",
    r"""["'](?=\p{XDigit}{32})""",
)
# A secret extends to its closing quote, to the end of a multiline private key, or otherwise to the end of the word.
_SECRET_VALUE = r"""(?<=["'])(?=[^"'\n]*?[A-Za-z0-9])[^"'\n]++(?=["']|$)|(?:(?<=\n)[A-Za-z0-9+/\r\n]*|[^\s"']*)[A-Za-z0-9]"""
_NATIONAL_PHONE = r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
_ANY_PHONE = r"\(?\d(?:[ .()-]{0,2}\d){6,11}"
_PHONE_PREFIXES = (
    rf"(?:\+?1[ .-]?)?(?={_NATIONAL_PHONE})",
    r"\+(?:[17]|[2-9]\d)[ .-]?",
)

NAME = EntityType("name", names.NAME_WORD_PATTERN, _generate_name)
REGEX_ENTITY_TYPES = (
    EntityType(
        "secret",
        _SECRET_VALUE,
        _generate_secret,
        "|".join(_SECRET_PREFIXES),
        case_sensitive=True,
    ),
    EntityType(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}){0,8}\.\p{L}{2,24}",
        _make_affix_preserving_generator("", r"\.[^.]+"),
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
        _generate_iban,
        separators=" ",
        is_valid=lambda value: _iban_remainder(value) == 1,
    ),
    EntityType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _generate_card,
        separators=" -",
        is_valid=_is_luhn_valid,
    ),
    EntityType(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        _make_affix_preserving_generator(r"\d", ""),
        separators="-",
    ),
    EntityType(
        "phone",
        f"{_NATIONAL_PHONE}|{_ANY_PHONE}",
        _generate_phone,
        "|".join(_PHONE_PREFIXES),
        separators=" .()-",
    ),
    EntityType(
        "ipv4",
        rf"(?=\d)(?<!\d\.)(?:{_IPV4_OCTET}\.){{3}}{_IPV4_OCTET}(?!\.\d)",
        _generate_ipv4,
    ),
    EntityType(
        "ipv6",
        rf"\p{{XDigit}}{{4}}:(?:(?:{_IPV6_GROUP}:){{6}}{_IPV6_GROUP}|(?:{_IPV6_GROUP}:){{0,5}}(?::{_IPV6_GROUP}){{1,6}})",
        lambda value, dice: dice.redraw(value, _HEX_ALPHABETS),
    ),
)
ENTITY_TYPES = (*REGEX_ENTITY_TYPES, NAME)

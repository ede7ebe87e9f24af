"""PII formats: how each is detected, validated, encoded as mixed-radix digits and decoded."""

import datetime
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.expressions import let

# Dates from 1900 through 2099 are permuted. These 73,049 days map one-to-one to two-digit numbers in these bases.
MIN_DATE = datetime.date(1900, 1, 1)
DAY_BASES = (17, 4297)

# Alphabets are code point ranges, in ascending order. A symbol is replaced by one from the same range.
ASCII_ALPHABETS = ("0-9", "A-Z", "a-z")
NONZERO_HEX = ("1-9", "A-F", "a-f")

# Scripts written without spaces are excluded, since no boundary separates an address from the preceding text.
MAILBOX_ALPHABETS = (
    *ASCII_ALPHABETS,
    *("À-Ö", "Ø-Þ", "à-ö", "ø-þ"),  # Latin with accents
    *("Α-Ρ", "Σ-Ω", "α-ρ", "σ-ω"),  # Greek
    *("А-Я", "а-я"),  # Cyrillic
    "\N{HEBREW LETTER ALEF}-\N{HEBREW LETTER TAV}",
    "\N{ARABIC LETTER HAMZA}-\N{ARABIC LETTER GHAIN}",
    "\N{ARABIC LETTER FEH}-\N{ARABIC LETTER YEH}",
    "\N{HANGUL SYLLABLE GA}-\N{HANGUL SYLLABLE HIH}",
)


class PiiFormat(NamedTuple):
    """A text format for one type of PII.

    Attributes:
        pattern: Regex that matches candidate values.
        is_valid: Checks whether a candidate passes its checksum or range check.
        encode: Encodes the sensitive part of a valid value as an array of (digit, base).
        decode: Builds a valid value of the same format from the original value and any digits in the same bases.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    encode: Callable[[Column], Column]
    decode: Callable[[Column, Column], Column]


def _radix_digit(digit: Column, base: Column | int) -> Column:
    return F.struct(
        digit.cast("bigint").alias("digit"), F.lit(base).cast("bigint").alias("base")
    )


def _symbol_pattern(alphabets: Sequence[str]) -> str:
    return f"[{''.join(alphabets)}]"


def _extract_symbols(
    value: Column, alphabets: Sequence[str] = ASCII_ALPHABETS
) -> Column:
    """Extract the characters that belong to ``alphabets``. All others are treated as separators."""
    return F.regexp_extract_all(value, F.lit(_symbol_pattern(alphabets)), 0)


def _alphabet_range(symbol: Column, alphabets: Sequence[str]) -> tuple[Column, Column]:
    """Return the first code point and the length of the range containing ``symbol``."""
    ranges = [
        (ord(first), ord(last) - ord(first) + 1)
        for first, _, last in reversed(alphabets)
    ]
    cases = [(F.ascii(symbol) >= char_range[0], char_range) for char_range in ranges]
    first, length = (
        F.coalesce(*(F.when(in_range, char_range[i]) for in_range, char_range in cases))
        for i in (0, 1)
    )
    return first, length


def _symbols_to_digits(
    symbols: Column, alphabets: Sequence[str] = ASCII_ALPHABETS
) -> Column:
    def encode_symbol(symbol: Column) -> Column:
        first, length = _alphabet_range(symbol, alphabets)
        return _radix_digit(F.ascii(symbol) - first, length)

    return F.transform(symbols, encode_symbol)


def _digits_to_symbols(
    symbols: Column, digits: Column, alphabets: Sequence[str] = ASCII_ALPHABETS
) -> Column:
    """Decode digits into the same code point ranges as ``symbols``, preserving case and script."""

    def decode_digit(symbol: Column, digit: Column) -> Column:
        first, _ = _alphabet_range(symbol, alphabets)
        return F.decode(F.unhex(F.lpad(F.hex(first + digit), 4, "0")), "UTF-16BE")

    return F.zip_with(symbols, digits, decode_digit)


def interleave(separators: Column, values: Column) -> Column:
    """Concatenate alternating separators and values into a string, starting with a separator."""
    return F.array_join(
        F.zip_with(separators, values, lambda sep, value: F.concat_ws("", sep, value)),
        "",
    )


def _replace_symbols(
    value: Column, symbols: Column, alphabets: Sequence[str] = ASCII_ALPHABETS
) -> Column:
    """Replace the symbols in ``value``, preserving its separators."""
    return interleave(F.split(value, _symbol_pattern(alphabets)), symbols)


def _rewrite_from_digits(
    value: Column, digits: Column, alphabets: Sequence[str]
) -> Column:
    """Replace every symbol in ``value`` with one decoded from ``digits``."""
    return _replace_symbols(
        value,
        _digits_to_symbols(_extract_symbols(value, alphabets), digits, alphabets),
        alphabets,
    )


def _email_format() -> PiiFormat:
    """Build the email format. Only local-part characters in ``MAILBOX_ALPHABETS`` change; the domain is preserved."""

    def get_local_part(value: Column) -> Column:
        return F.substring_index(value, "@", 1)

    def decode(value: Column, digits: Column) -> Column:
        return F.concat_ws(
            "@",
            _rewrite_from_digits(get_local_part(value), digits, MAILBOX_ALPHABETS),
            F.substring_index(value, "@", -1),
        )

    return PiiFormat(
        "email",
        r"[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,24}",
        lambda value: get_local_part(value).rlike(_symbol_pattern(MAILBOX_ALPHABETS)),
        lambda value: _symbols_to_digits(
            _extract_symbols(get_local_part(value), MAILBOX_ALPHABETS),
            MAILBOX_ALPHABETS,
        ),
        decode,
    )


def _phone_format() -> PiiFormat:
    """Build the format for North American and international phone numbers.

    Country code 1 is preserved; for other country codes, the number's first two digits are preserved.
    """

    def get_prefix_length(value: Column) -> Column:
        return (
            F.when(value.rlike(r"^\+[2-9]"), 2)
            .when(value.rlike(r"^(\+1|1[ .-])"), 1)
            .otherwise(0)
        )

    def decode(value: Column, digits: Column) -> Column:
        return _replace_symbols(
            value,
            F.concat(
                F.slice(_extract_symbols(value), 1, get_prefix_length(value)),
                digits.cast("array<string>"),
            ),
        )

    return PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}(?![./-]\d)",
        lambda value: F.size(_extract_symbols(value)).between(8, 15),
        lambda value: _symbols_to_digits(
            F.slice(_extract_symbols(value), get_prefix_length(value) + 1, 15)
        ),
        decode,
    )


def _card_format() -> PiiFormat:
    """Build the format for Luhn-valid payment cards. The first digit, which identifies the network, is preserved."""

    def compute_check_digit(symbols: Column) -> Column:
        weighted_digits = F.transform(
            F.reverse(symbols), lambda symbol, i: symbol.cast("int") * (2 - i % 2)
        )
        total = F.aggregate(
            weighted_digits,
            F.lit(0),
            lambda acc, term: acc + term - F.when(term > 9, 9).otherwise(0),
        )
        return F.pmod(-total, F.lit(10)).cast("string")

    def get_payload(value: Column) -> Column:
        return F.slice(_extract_symbols(value), 1, F.size(_extract_symbols(value)) - 1)

    def decode(value: Column, digits: Column) -> Column:
        new_payload = F.array_prepend(
            digits.cast("array<string>"), F.substring(value, 1, 1)
        )
        return _replace_symbols(
            value, F.array_append(new_payload, compute_check_digit(new_payload))
        )

    return PiiFormat(
        "card",
        r"\d{14,19}|[2-9]\d{12}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        lambda value: value.endswith(compute_check_digit(get_payload(value))),
        lambda value: _symbols_to_digits(F.slice(get_payload(value), 2, 17)),
        decode,
    )


def _iban_format() -> PiiFormat:
    """Build the format for IBANs with valid check digits. The country code is preserved."""

    def with_check_digits(value: Column, account: Column) -> Column:
        country = _extract_symbols(F.substring(value, 1, 2))
        numbers = F.transform(
            F.concat(account, country),
            lambda symbol: F.conv(symbol, 36, 10).cast("int"),
        )
        remainder = F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        check_digits = _extract_symbols(
            F.lpad((98 - remainder * 100 % 97).cast("string"), 2, "0")
        )
        return _replace_symbols(value, F.concat(country, check_digits, account))

    def get_account(value: Column) -> Column:
        return F.slice(_extract_symbols(value), 5, 31)

    return PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        lambda value: value == with_check_digits(value, get_account(value)),
        lambda value: _symbols_to_digits(get_account(value)),
        lambda value, digits: with_check_digits(
            value, _digits_to_symbols(get_account(value), digits)
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the US SSN format. All parts must be nonzero, and the area cannot be 666 or above 899."""

    def encode(value: Column) -> Column:
        area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
        area -= (area > 666).cast("int")
        return F.array(
            _radix_digit(area - 1, 898),
            _radix_digit(group - 1, 99),
            _radix_digit(serial - 1, 9999),
        )

    def decode(value: Column, digits: Column) -> Column:
        area = digits[0] + 1 + (digits[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    return PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        encode,
        decode,
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 format. Each octet keeps its digit count and stays below 256."""

    def parse_octets(value: Column) -> Column:
        return F.split(value, r"\.").cast("array<int>")

    def get_lower_bound(octet: Column) -> Column:
        return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)

    def encode_octet(octet: Column) -> Column:
        return _radix_digit(
            octet - get_lower_bound(octet),
            F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )

    def decode(value: Column, digits: Column) -> Column:
        new_octets = F.zip_with(
            parse_octets(value),
            digits,
            lambda octet, digit: get_lower_bound(octet) + digit,
        )
        return F.array_join(new_octets.cast("array<string>"), ".")

    return PiiFormat(
        "ip",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
        lambda value: ~value.rlike(r"\b0\d") & (F.array_max(parse_octets(value)) < 256),
        lambda value: F.transform(parse_octets(value), encode_octet),
        decode,
    )


def _ipv6_format() -> PiiFormat:
    """Build the format for global and link-local IPv6 addresses.

    The first group and all zeros are preserved, so equivalent notations of an address get the same pseudonym.
    """

    def get_suffix(value: Column) -> Column:
        return F.substring(value, 5, 35)

    def decode(value: Column, digits: Column) -> Column:
        return F.concat(
            F.substring(value, 1, 4),
            _rewrite_from_digits(get_suffix(value), digits, NONZERO_HEX),
        )

    group = r"(?::\p{XDigit}{1,4})"
    groups = f"(?:{group}{{7}}|{group}{{0,5}}:{group}{{1,6}})"
    return PiiFormat(
        "ip",
        r"(?<!\p{XDigit}{4}:)(?:[23]\p{XDigit}{3}|[Ff][Ee]80)"
        + groups
        + r"(?!::?\p{XDigit}|\.\d)",
        lambda value: F.regexp_count(value, F.lit(":")) <= 7,
        lambda value: _symbols_to_digits(
            _extract_symbols(get_suffix(value), NONZERO_HEX), NONZERO_HEX
        ),
        decode,
    )


def date_format(order: str, separator: str) -> PiiFormat:
    """Build a format for zero-padded dates from 1900 through 2099, with a field order such as 'dmy'."""
    iso_indices = ["ymd".index(part) for part in order]
    input_indices = [order.index(part) for part in "ymd"]

    def to_day_offset(value: Column) -> Column:
        parts = F.split(value, r"\D")
        return F.datediff(
            F.concat_ws("-", *(parts[i] for i in input_indices)).try_cast("date"),
            F.lit(str(MIN_DATE)),
        )

    def encode(value: Column) -> Column:
        high_base, low_base = DAY_BASES
        return let(
            to_day_offset(value),
            lambda day: F.array(
                _radix_digit(F.floor(day / low_base), high_base),
                _radix_digit(day % low_base, low_base),
            ),
        )

    def decode(value: Column, digits: Column) -> Column:
        date = F.date_add(
            F.lit(str(MIN_DATE)), (digits[0] * DAY_BASES[1] + digits[1]).cast("int")
        )
        return F.concat_ws(
            separator, *(F.split(date.cast("string"), "-")[i] for i in iso_indices)
        )

    pattern = f"[{separator}]".join(
        r"\d{4}" if part == "y" else r"\d\d" for part in order
    )
    max_day_offset = DAY_BASES[0] * DAY_BASES[1] - 1
    return PiiFormat(
        "date",
        pattern,
        lambda value: to_day_offset(value).between(0, max_day_offset),
        encode,
        decode,
    )


# Where patterns overlap, the first match takes precedence.
FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _ipv4_format(),
    _ipv6_format(),
    _phone_format(),
    _ssn_format(),
    date_format("ymd", "-"),
    date_format("ymd", "/"),
    date_format("dmy", "."),
    date_format("mdy", "/"),
)

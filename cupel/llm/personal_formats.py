"""PII formats: how each is detected, validated, encoded as digits and decoded back to text.

A format encodes a valid match as mixed-radix digits, such that any combination of digit values
decodes to a valid match of the same shape. Encrypting the digits therefore preserves the format.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.columns import bind_once

# Cheap prefilter: every candidate of every format matches this pattern, but most texts do not.
PII_PREFILTER_PATTERN = r"[\d@]|A[KS]IA|:[A-Fa-f]"

_DIGIT = r"\d"
_HEX = "[A-Fa-f0-9]"
_ALPHANUMERIC = "[A-Za-z0-9]"
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# The years 1900 to 2099 have 73,049 days, which is the product of these two radices.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# Countries whose IBANs end in a full group of four, keyed by IBAN length. Only the length
# distinguishes a trailing uppercase word or number from another group of the IBAN.
_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII.

    Attributes:
        kind: the PII type. Formats of the same kind map equal values to equal pseudonyms.
        pattern: a regular expression that matches candidates.
        places: encodes a candidate as an array of ``value`` and ``radix`` structs; null if invalid.
        written: builds the replacement text from a valid candidate and new digit values.
    """

    kind: str
    pattern: str
    places: Callable[[Column], Column]
    written: Callable[[Column, Column], Column]


def build_pii_formats(day_first: bool) -> list[PiiFormat]:
    """Return all supported formats in order of matching priority."""
    email = r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
    assignment = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
    card = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
    iban_group = r"(?: ?[A-Z\d]{4})"
    fixed_length = [
        rf"(?:{codes})..{iban_group}{{{length // 4 - 1}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    ]
    iban = rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(fixed_length)}|.{{4}}{iban_group}{{2,7}}(?: ?[A-Z\d]{{1,3}})?)"
    hextet = f"(?::{_HEX}{{1,4}}+)"
    ipv6 = f"{_HEX}{{4}}(?:{hextet}{{7}}|{hextet}{{0,5}}:{hextet}{{1,6}})"
    north_american = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    international = r"\+1(?:[ .-]?\d){10}|\+[2-9](?:[ .-]?\d){7,14}"
    return [
        _spelled("email", email, f"{_ALPHANUMERIC}(?=.*@)"),
        _spelled(
            "secret",
            rf"{assignment}(?=[A-Za-z_-]*+\d)[\w-]{{8,256}}",
            r"[^\W_](?!.*[=:])",
        ),
        _spelled("secret", r"(?:AKIA|ASIA)[A-Z\d]{16}", f"(?<=.{{4}}){_ALPHANUMERIC}"),
        PiiFormat("iban", iban, _encode_iban, _decode_iban),
        PiiFormat("card", card, _encode_card, _decode_card),
        PiiFormat("ipv4", r"\d{1,3}(?:\.\d{1,3}){3}", _encode_ipv4, _decode_ipv4),
        _spelled("ipv6", ipv6, f"(?<=.{{4}}){_HEX}", letters=6),
        _spelled("mac", f"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}", _HEX, letters=6),
        PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _encode_ssn, _decode_ssn),
        _spelled(
            "phone", f"{north_american}|{international}", r"(?<!^\+)(?<!^\+[2-9])\d"
        ),
        _make_date_format(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
        _make_date_format(rf"{_YEAR}/\d\d/\d\d", "yyyy/MM/dd"),
        _make_date_format(rf"\d\d\.\d\d\.{_YEAR}", "dd.MM.yyyy"),
        _make_date_format(
            rf"\d\d/\d\d/{_YEAR}", "dd/MM/yyyy" if day_first else "MM/dd/yyyy"
        ),
        _make_date_format(rf"[1-9]\d? {_MONTH} {_YEAR}", "d MMMM yyyy"),
        _make_date_format(rf"{_MONTH} [1-9]\d?, {_YEAR}", "MMMM d, yyyy"),
    ]


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    gaps = F.split(text, pattern)
    replacements = replacements.cast("array<string>")
    return F.array_join(
        F.zip_with(gaps, replacements, lambda gap, new: F.concat_ws("", gap, new)), ""
    )


def _radix_digit(value: Column, radix: Column | int) -> Column:
    return F.struct(value.cast("int").alias("value"), F.lit(radix).alias("radix"))


def _extract_numbers(text: Column, pattern: str) -> Column:
    return extract_matches(text, pattern).cast("array<int>")


def _encode_decimal_digits(digits: Column) -> Column:
    return F.transform(digits, lambda digit: _radix_digit(digit, 10))


def _spelled(
    kind: str, pattern: str, char_pattern: str, letters: int = 26
) -> PiiFormat:
    """Build a format that replaces the characters matching ``char_pattern``.

    Digits map to digits, and letters to the first ``letters`` letters of the same case.
    """

    def base_code_point(character: Column) -> Column:
        letter_base = F.when(character <= "Z", ord("A")).otherwise(ord("a"))
        return F.when(character <= "9", ord("0")).otherwise(letter_base)

    def encode_char(character: Column) -> Column:
        radix = F.when(character <= "9", 10).otherwise(letters)
        return _radix_digit(F.ascii(character) - base_code_point(character), radix)

    def encode(text: Column) -> Column:
        return F.when(
            text.rlike(char_pattern),
            F.transform(extract_matches(text, char_pattern), encode_char),
        )

    def decode(text: Column, values: Column) -> Column:
        old_chars = extract_matches(text, char_pattern)
        new_chars = F.zip_with(
            old_chars, values, lambda char, value: F.char(base_code_point(char) + value)
        )
        return replace_matches(text, char_pattern, new_chars)

    return PiiFormat(kind, pattern, encode, decode)


def _make_date_format(pattern: str, date_format: str) -> PiiFormat:
    """Build a date format. A date maps to the same pseudonym regardless of how it is formatted."""
    high_radix, low_radix = _DAY_RADICES

    def encode_days(days: Column) -> Column:
        digits = F.array(
            _radix_digit(F.floor(days / low_radix), high_radix),
            _radix_digit(days % low_radix, low_radix),
        )
        return F.when(days.isNotNull(), digits)

    def encode(text: Column) -> Column:
        return bind_once(
            F.datediff(F.try_to_date(text, date_format), F.lit(_FIRST_DAY)), encode_days
        )

    def decode(_: Column, values: Column) -> Column:
        return F.date_format(
            F.date_add(F.lit(_FIRST_DAY), values[0] * low_radix + values[1]),
            date_format,
        )

    return PiiFormat("date", pattern, encode, decode)


def _luhn_digit(digits: Column) -> Column:
    """Compute the Luhn check digit for ``digits``."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 1, digit).otherwise(
            digit * 2 - (digit > 4).cast("int") * 9
        )

    terms = F.transform(F.reverse(digits), weight_digit)
    return F.pmod(
        -F.aggregate(terms, F.lit(0), lambda total, term: total + term), F.lit(10)
    )


def _encode_card(text: Column) -> Column:
    """Encode all digits except the first, which identifies the network, and the check digit."""
    is_valid = _luhn_digit(_extract_numbers(text, r"\d(?!$)")) == F.right(
        text, F.lit(1)
    ).cast("int")
    return F.when(
        is_valid, _encode_decimal_digits(_extract_numbers(text, r"(?<!^)\d(?!$)"))
    )


def _decode_card(text: Column, values: Column) -> Column:
    payload = F.concat(_extract_numbers(text, r"^\d"), values)
    return replace_matches(
        text, _DIGIT, F.concat(payload, F.array(_luhn_digit(payload)))
    )


def _iban_check_digits(text: Column) -> Column:
    """Compute the two ISO 7064 check digits for an IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10)
        return F.concat(remainder.cast("string"), number).cast("int") % 97

    rotated = extract_matches(
        F.regexp_replace(text, "^(..)..(.*)", "$2$1"), _ALPHANUMERIC
    )
    return F.format_string(
        "%02d", 98 - F.aggregate(rotated, F.lit(0), update_remainder) * 100 % 97
    )


def _encode_iban(text: Column) -> Column:
    is_valid = _iban_check_digits(text) == F.substring(text, 3, 2)
    return F.when(
        is_valid, _encode_decimal_digits(_extract_numbers(text, r"(?<=.{4})\d"))
    )


def _decode_iban(text: Column, values: Column) -> Column:
    replaced = replace_matches(text, r"(?<=.{4})\d", values)
    return bind_once(
        replaced, lambda iban: F.overlay(iban, _iban_check_digits(iban), 3)
    )


def _octet_lower_bound(octet: Column) -> Column:
    """Return the smallest value with the same number of digits as ``octet``."""
    return F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


def _encode_ipv4(text: Column) -> Column:
    """Encode each octet as its offset within the range of octets with the same digit count."""

    def encode_octet(octet: Column) -> Column:
        radix = F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
        return _radix_digit(octet - _octet_lower_bound(octet), radix)

    octets = _extract_numbers(text, r"\d+")
    is_valid = (F.array_max(octets) <= 255) & ~text.rlike(r"\b0\d")
    return F.when(is_valid, F.transform(octets, encode_octet))


def _decode_ipv4(text: Column, values: Column) -> Column:
    octets = F.zip_with(
        _extract_numbers(text, r"\d+"),
        values,
        lambda octet, offset: _octet_lower_bound(octet) + offset,
    )
    return replace_matches(text, r"\d+", octets)


def _encode_ssn(text: Column) -> Column:
    """Encode an SSN. It is invalid if any part is all zeros, or the area is 666 or at least 900."""
    area, group, serial = (_extract_numbers(text, r"\d+")[part] for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area_digit = _radix_digit(area - 1 - (area > 666).cast("int"), 898)
    return F.when(
        is_valid,
        F.array(
            area_digit, _radix_digit(group - 1, 99), _radix_digit(serial - 1, 9999)
        ),
    )


def _decode_ssn(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, values[1] + 1, values[2] + 1)

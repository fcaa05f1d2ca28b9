"""PII formats: how to match a value, parse it into numeric fields and render it back to text.

A pseudonym preserves the length and character classes (digit or letter) of the original value.
Patterns depend only on those classes, so they match the same spans before and after replacement.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    day,
    floor,
    left,
    length,
    lit,
    lpad,
    month,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    shiftright,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
    year,
    zip_with,
)

from hazeline.llm.expressions import bind
from hazeline.llm.feistel import field

# A number must not be part of a word, or of a longer number separated by dots or hyphens.
_BEFORE = r"(?<!\w)(?<!\d[.-])"
_AFTER = r"(?!\w|[.-]\d)"

# Dates from 1900 to 2099 are replaced, a range of 17 * 4297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_GROUPS, _DAYS_PER_GROUP = 17, 4297


@dataclass(frozen=True)
class Format:
    """A PII pattern with its parser and renderer.

    ``fields`` parses a match; the result is null or out of range if the match is invalid.
    ``write`` renders new field values in the layout of the original match.
    """

    kind: str
    pattern: str
    fields: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits of ``value`` with ``digits`` in order, preserving other characters."""
    segments = zip_with(
        split(value, r"\d"),
        split(digits, ""),
        lambda sep, digit: concat_ws("", sep, digit),
    )
    return array_join(segments, "")


def _zero_pad(number: Column, width: Column | int) -> Column:
    return lpad(number.cast("string"), lit(width), lit("0"))


def _range_field(value: Column, *ranges: tuple[int, int]) -> Column:
    """Build a field bounded by the first range containing ``value``, or null if there is none."""
    number = value.try_cast("long")
    return coalesce(
        *(when(number.between(*bounds), field(number, *bounds)) for bounds in ranges)
    )


def _split_halves(digits: Column) -> list[Column]:
    midpoint = shiftright(length(digits), 1)
    return [left(digits, midpoint), substr(digits, midpoint + 1)]


def _unconstrained_fields(parts: Sequence[Column]) -> list[Column]:
    """Build one field per digit string, ranging over all digit strings of the same length."""
    return [field(part, 0, repeat(lit("9"), length(part))) for part in parts]


def _format_parts(parts: Sequence[Column], field_values: Column) -> Column:
    return concat(
        *(_zero_pad(field_values[i], length(part)) for i, part in enumerate(parts))
    )


def _luhn_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        doubled = translate(digit, string.digits, "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(split(reverse(payload), ""), apply_weight)
    return pmod(aggregate(weighted_digits, lit(0), lambda acc, x: acc - x), 10).cast(
        "string"
    )


def _card_format() -> Format:
    """Build the card format: preserve the first (industry) digit and recompute the check digit."""

    def split_account(digits: Column) -> list[Column]:
        return _split_halves(substr(digits, lit(2), length(digits) - 2))

    def parse(digits: Column) -> Column:
        is_valid = digits.endswith(_luhn_digit(left(digits, length(digits) - 1)))
        return when(is_valid, array(*_unconstrained_fields(split_account(digits))))

    def render(value: Column, field_values: Column) -> Column:
        payload = concat(
            substring(value, 1, 1),
            _format_parts(split_account(_extract_digits(value)), field_values),
        )
        return _replace_digits(
            value, bind(payload, lambda digits: concat(digits, _luhn_digit(digits)))
        )

    layouts = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    pattern = f"{_BEFORE}(?:{layouts}){_AFTER}"
    return Format(
        "card", pattern, lambda value: bind(_extract_digits(value), parse), render
    )


def _iban_format() -> Format:
    """Build the IBAN format: preserve the country code and letters, and recompute check digits."""

    def split_account(value: Column) -> list[Column]:
        return _split_halves(substr(_extract_digits(value), lit(3)))

    def accumulate_mod97(acc: Column, digits: Column) -> Column:
        return concat(acc.cast("string"), digits).cast("int") % 97

    def compute_check_digits(value: Column) -> Column:
        rearranged = concat(substr(value, lit(5)), substring(value, 1, 2), lit("00"))
        chars = split(replace(rearranged, lit(" ")), "")
        char_values = transform(chars, lambda char: conv(char, 36, 10))
        return _zero_pad(98 - aggregate(char_values, lit(0), accumulate_mod97), 2)

    def parse(value: Column) -> Column:
        is_valid = substring(value, 3, 2) == compute_check_digits(value)
        return when(is_valid, array(*_unconstrained_fields(split_account(value))))

    def render(value: Column, field_values: Column) -> Column:
        without_checksum = _replace_digits(
            value, concat(lit("00"), _format_parts(split_account(value), field_values))
        )
        return bind(
            without_checksum, lambda iban: overlay(iban, compute_check_digits(iban), 3)
        )

    bban_pattern = r"[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?"
    return Format(
        "iban", rf"{_BEFORE}[A-Z]{{2}}\d\d(?:{bban_pattern}){_AFTER}", parse, render
    )


def _trailing_groups_format(
    kind: str, pattern: str, *group_ranges: Sequence[tuple[int, int]]
) -> Format:
    """Build a format that replaces trailing digit groups, keeping each in its original range."""
    widths = [len(str(ranges[-1][1])) for ranges in group_ranges]

    def split_groups(digits: Column) -> list[Column]:
        return [
            substring(digits, -sum(widths[i:]), width) for i, width in enumerate(widths)
        ]

    def parse(digits: Column) -> Column:
        groups_with_ranges = zip(split_groups(digits), group_ranges, strict=True)
        return array(
            *(_range_field(group, *ranges) for group, ranges in groups_with_ranges)
        )

    def render(value: Column, field_values: Column) -> Column:
        prefix = left(
            _extract_digits(value), length(_extract_digits(value)) - sum(widths)
        )
        new_groups = (
            _zero_pad(field_values[i], width) for i, width in enumerate(widths)
        )
        return _replace_digits(value, concat(prefix, *new_groups))

    return Format(
        kind,
        _BEFORE + pattern + _AFTER,
        lambda value: bind(_extract_digits(value), parse),
        render,
    )


def _international_phone_format() -> Format:
    """Build a phone format that preserves the first three digits, which cover the country code."""

    def split_subscriber(value: Column) -> list[Column]:
        return _split_halves(substr(_extract_digits(value), lit(4)))

    def render(value: Column, field_values: Column) -> Column:
        country_prefix = substring(_extract_digits(value), 1, 3)
        return _replace_digits(
            value,
            concat(
                country_prefix, _format_parts(split_subscriber(value), field_values)
            ),
        )

    pattern = _BEFORE + r"\+\d(?:[ -]?\d){7,14}" + _AFTER
    return Format(
        "phone",
        pattern,
        lambda value: array(*_unconstrained_fields(split_subscriber(value))),
        render,
    )


def _ip_address_format() -> Format:
    """Build the IPv4 format: preserve each octet's digit count. Leading zeros are invalid."""

    def parse_octet(digits: Column) -> Column:
        range_idx = length(digits) - 1
        return field(digits, lit([0, 10, 100])[range_idx], lit([9, 99, 255])[range_idx])

    return Format(
        "ip_address",
        _BEFORE + r"\d{1,3}(?:\.\d{1,3}){3}" + _AFTER,
        lambda value: transform(split(value, r"\."), parse_octet),
        lambda _, octets: array_join(octets.cast("array<string>"), "."),
    )


def _date_format(layout: str) -> Format:
    """Build a date format. A date maps to the same replacement date in every layout."""

    def extract_part(value: Column, token: str) -> Column:
        return substring(value, layout.index(token) + 1, len(token))

    def parse(value: Column) -> Column:
        iso_date = concat_ws(
            "-", *(extract_part(value, token) for token in ("yyyy", "MM", "dd"))
        )
        day_offset = datediff(iso_date.try_cast("date"), lit(_FIRST_DAY))
        return array(
            field(floor(day_offset / _DAYS_PER_GROUP), 0, _DAY_GROUPS - 1),
            field(day_offset % _DAYS_PER_GROUP, 0, _DAYS_PER_GROUP - 1),
        )

    def render(value: Column, field_values: Column) -> Column:
        new_date = date_add(
            lit(_FIRST_DAY),
            (field_values[0] * _DAYS_PER_GROUP + field_values[1]).cast("int"),
        )
        parts = {"yyyy": year(new_date), "MM": month(new_date), "dd": day(new_date)}
        tokens = sorted(parts, key=layout.index)
        return _replace_digits(
            value, concat(*(_zero_pad(parts[token], len(token)) for token in tokens))
        )

    date_pattern = "".join(r"\d" if char.isalpha() else f"[{char}]" for char in layout)
    return Format(
        "date", rf"{_BEFORE}{date_pattern}(?:(?=T\d\d:)|{_AFTER})", parse, render
    )


def _email_format() -> Format:
    """Build the email format: replace ASCII alphanumerics in the local part and keep the domain."""
    ascii_ranges = [(ord(first), ord(last)) for first, last in ("09", "AZ", "az")]

    def parse(value: Column) -> Column:
        chars = regexp_extract_all(
            substring_index(value, "@", 1), lit("[A-Za-z0-9]"), 0
        )
        return transform(chars, lambda char: _range_field(F.ascii(char), *ascii_ranges))

    def render(value: Column, char_codes: Column) -> Column:
        separators = split(value, lit("[A-Za-z0-9]"), size(char_codes) + 1)
        segments = zip_with(
            separators, char_codes, lambda sep, code: concat_ws("", sep, F.char(code))
        )
        return array_join(segments, "")

    local_char = r"[\p{L}\d._%+-]"
    domain_label = r"[A-Za-z\d-]{1,63}"
    pattern = rf"(?<!{local_char}){local_char}{{1,64}}+@{domain_label}(?:\.{domain_label}){{1,8}}"
    return Format("email", pattern, parse, render)


# NANP area codes and exchanges below 200 are unassigned, so they are permuted in a separate range.
_NORTH_AMERICAN_PREFIX = [(0, 199), (200, 999)]

# If several patterns match at the same position, the first takes precedence.
FORMATS = (
    _email_format(),
    _iban_format(),
    _trailing_groups_format(
        "phone",
        r"(?:\+1[ .-]?\d{10}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})",
        _NORTH_AMERICAN_PREFIX,
        _NORTH_AMERICAN_PREFIX,
        [(0, 9999)],
    ),
    _international_phone_format(),
    _card_format(),
    _trailing_groups_format(
        "ssn", r"\d{3}-\d{2}-\d{4}", [(1, 665), (667, 899)], [(1, 99)], [(1, 9999)]
    ),
    _ip_address_format(),
    _date_format("yyyy-MM-dd"),
    _date_format("MM/dd/yyyy"),
    _date_format("dd.MM.yyyy"),
)

"""Two parsers for free-text salaries.

The marts are defined on the *staging* parser, which extracts the digits on either side of a
hyphen and ignores units. The *USD* parser handles separators, ``k``, millions and currencies,
and should be used to compare salaries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

VND_PER_USD = 25_000

# USD amounts outside this monthly range are treated as annual salaries or errors.
PLAUSIBLE_USD_RANGE = (100, 10_000)

_MILLION = "triệu"
_AMOUNT_PATTERN = r"[0-9]++(?:[.,][0-9]++)*+k?"
# All but the last separator are thousands separators; so is the last if exactly three digits follow.
_THOUSANDS_SEPARATOR = r"[.,](?=[0-9]*+[.,]|[0-9]{3}k?$)"


def is_usd(salary: Column) -> Column:
    """Return whether the text contains ``USD`` (case-sensitive). A dollar sign does not count."""
    return F.coalesce(salary.contains("USD"), F.lit(False))


def min_estimate(salary: Column) -> Column:
    """Parse the digits before the first hyphen as an integer; null if absent or on 32-bit overflow."""
    return _extract_digits(_get_range_part(salary, 1)).try_cast("int")


def max_estimate(salary: Column) -> Column:
    """Parse the digits between the first and second hyphens, as in :func:`min_estimate`."""
    return _extract_digits(_get_range_part(salary, 2)).try_cast("int")


def parse_outcome(salary: Column) -> Column:
    """Classify the staging parser's result, such as ``no_number`` or a valid ``range``."""
    min_text = _get_range_part(salary, 1)
    max_text = _get_range_part(salary, 2)
    has_min_digits = _extract_digits(min_text).isNotNull()
    has_max_digits = _extract_digits(max_text).isNotNull()
    min_salary = min_estimate(salary)
    max_salary = max_estimate(salary)
    multiple_numbers_pattern = r"[0-9][.,]*+[^0-9]++[0-9]"
    return (
        F.when(~has_min_digits & ~has_max_digits, "no_number")
        .when(
            (has_min_digits & min_salary.isNull())
            | (has_max_digits & max_salary.isNull()),
            "overflow",
        )
        .when(
            min_text.rlike(multiple_numbers_pattern)
            | max_text.rlike(multiple_numbers_pattern),
            "fused",
        )
        .when(min_salary.isNull(), "max_only")
        .when(max_salary.isNull(), "min_only")
        .when(min_salary > max_salary, "inverted")
        .otherwise("range")
    )


def detect_currency(salary: Column) -> Column:
    """Detect ``VND`` or ``USD`` from keywords and symbols in the text; null if neither matches."""
    text = F.lower(salary)
    has_vnd_marker = text.contains(_MILLION) | text.contains("vnd")
    has_usd_marker = text.contains("usd") | text.contains("$")
    return F.when(has_vnd_marker, "VND").when(has_usd_marker, "USD")


def parse_usd_bounds(
    salary: Column, vnd_per_usd: float = VND_PER_USD
) -> tuple[Column, Column]:
    """Parse the lower and upper bounds in USD from the first two amounts in the text.

    A single amount is a lower bound unless the text starts with "up to" or a hyphen. Both bounds
    are null if the amount or currency is missing.
    """
    text = F.lower(salary)
    amounts = F.regexp_extract_all(text, F.lit(_AMOUNT_PATTERN), 0)
    multiplier = F.when(text.contains(_MILLION), 1e6).otherwise(1.0)
    currency = detect_currency(salary)
    rate = F.when(currency == "VND", float(vnd_per_usd)).when(currency == "USD", 1.0)
    first, second = (
        _parse_amount(F.get(amounts, index)) * multiplier / rate for index in (0, 1)
    )
    is_range = F.size(amounts) > 1
    is_upper_bound = text.rlike("^ *(?:up to|-)")
    return (
        F.when(is_range, F.least(first, second)).when(~is_upper_bound, first),
        F.when(is_range, F.greatest(first, second)).when(is_upper_bound, first),
    )


def _get_range_part(salary: Column, position: int) -> Column:
    return F.split_part(salary, F.lit("-"), F.lit(position))


def _extract_digits(text: Column) -> Column:
    return F.nullif(F.regexp_replace(text, "[^0-9]+", ""), F.lit(""))


def _parse_amount(amount: Column) -> Column:
    number = F.translate(F.regexp_replace(amount, _THOUSANDS_SEPARATOR, ""), ",k", ".")
    return number.cast("double") * F.when(amount.endswith("k"), 1000).otherwise(1)

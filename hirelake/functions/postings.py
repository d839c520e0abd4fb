"""Business key and field validation expressions for postings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.schemas import LENGTH_LIMITS, MISSING


def fill_missing(text: Column | str) -> Column:
    """Replace null with the crawler's missing-value placeholder."""
    return F.coalesce(text, F.lit(MISSING))


def is_known(text: Column | str) -> Column:
    """Return true unless the value is null or the crawler's placeholder. Empty strings are known."""
    return fill_missing(text) != MISSING


def business_key(
    title: Column | str = "job_title", company: Column | str = "company"
) -> Column:
    """Return the MD5 hex digest of ``<title>_<company>``.

    Null is hashed as the placeholder, so a card has the same key whether it is parsed from
    a page or loaded from a CSV file, where the placeholder is read as null.
    """
    return F.md5(F.concat(fill_missing(title), F.lit("_"), fill_missing(company)))


def coalesce_business_key() -> Column:
    """Return the existing ``job_hash`` without validating it, or the computed key if it is null."""
    return F.coalesce("job_hash", business_key())


def exceeds_length_limit() -> Column:
    """Return whether any field exceeds its warehouse length limit. Never null."""
    violations = (F.length(name) > limit for name, limit in LENGTH_LIMITS.items())
    return F.coalesce(reduce(or_, violations), F.lit(False))

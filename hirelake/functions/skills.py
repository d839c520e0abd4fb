"""Parsing and normalization of a posting's comma-separated skill tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.schemas import MISSING

# Minimum sample size: skill statistics based on fewer postings are treated as noise.
MIN_POSTINGS = 5


def skill_list(skills: Column | str) -> Column:
    """Return the distinct, trimmed, non-empty tags, or an empty array if there are none.

    Tags are case-sensitive. The placeholder means "no skills" only when it is the entire value.
    """
    trimmed = F.trim(skills)
    skills_text = F.when(trimmed != MISSING, trimmed).otherwise("")
    tags = F.transform(F.split(skills_text, ","), lambda tag: F.trim(tag))
    return F.array_remove(F.array_distinct(tags), "")


def spelling_key(skill: Column | str) -> Column:
    """Normalize a skill name so that ``NodeJS``, ``Node.js`` and ``node js`` share one key."""
    return F.regexp_replace(F.lower(skill), "[ \t\N{NO-BREAK SPACE}.-]", "")


def skill_keys(skills: Column | str) -> Column:
    """Return the distinct, non-empty normalized keys of a posting's tags."""
    return F.array_remove(
        F.array_distinct(F.transform(skill_list(skills), spelling_key)), ""
    )

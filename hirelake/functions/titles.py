"""Job title tokenization, and seniority and role classification using ordered keyword rules."""

from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}+#]+"


@dataclass(frozen=True)
class Rule:
    """A label and the lowercase literal patterns that map to it. Whitespace is significant."""

    label: str
    anywhere: tuple[str, ...] = ()
    at_start: tuple[str, ...] = ()


@dataclass(frozen=True)
class Taxonomy:
    """Rules in order of precedence, with a default label for unmatched titles."""

    rules: tuple[Rule, ...]
    default: str


# The seven seniority levels and their keywords. Keywords also match inside words.
LEVELS = Taxonomy(
    rules=(
        Rule("Intern", ("intern", "thực tập")),
        Rule("Fresher", ("fresher", "trainee")),
        Rule("Junior", ("junior", " jr"), ("jr ",)),
        Rule("Senior", ("senior", " sr"), ("sr ",)),
        Rule("Lead", ("lead", "principal")),
        Rule("Manager", ("manager", "director", "head")),
    ),
    default="All Levels",
)

# The twelve roles and their keywords.
ROLES = Taxonomy(
    rules=(
        Rule("Data Engineer", ("data engineer", " de ", "big data"), ("de ",)),
        Rule(
            "Data Analyst / BA",
            ("data analyst", " da ", "business analyst", " ba "),
            ("da ", "ba "),
        ),
        Rule(
            "Data Scientist / AI",
            ("data scientist", " ai ", " ml ", "machine learning"),
            ("ai ",),
        ),
        Rule(
            "Backend Engineer", ("backend", "back-end", "java ", "node", ".net", "php")
        ),
        Rule("Frontend Engineer", ("frontend", "front-end", "react", "vue", "angular")),
        Rule("Fullstack Engineer", ("fullstack", "full-stack")),
        Rule("Mobile Developer", ("mobile", "ios", "android", "flutter")),
        Rule("DevOps / Cloud", ("devops", "cloud", "aws", "sysadmin", "system")),
        Rule("QA / QC / Tester", ("qa ", " qc ", "tester", "automation"), ("qc ",)),
        Rule(
            "Product Manager / PO",
            ("product manager", " po ", "scrum master"),
            ("po ",),
        ),
        Rule("UI/UX Designer", ("ui", "ux", "design")),
    ),
    default="Software Engineer / Other",
)


def normalize_title(title: Column | str) -> Column:
    """Trim and lowercase a title for rule matching."""
    return F.lower(F.trim(title))


@cache
def classify(folded: str, taxonomy: Taxonomy) -> Column:
    """Return the first matching rule's label, or the taxonomy's default. Never null.

    ``folded`` names a column holding the output of :func:`normalize_title`. It is a column name
    because an expression would be re-evaluated for every pattern.
    """
    title = F.col(folded)
    case_expr = F.when(title.isNull(), taxonomy.default)
    for rule in taxonomy.rules:
        conditions = [
            *map(title.contains, rule.anywhere),
            *map(title.startswith, rule.at_start),
        ]
        case_expr = case_expr.when(reduce(or_, conditions), rule.label)
    return case_expr.otherwise(taxonomy.default)


def tokenize_title(title: Column | str) -> Column:
    """Split a title into ordered lowercase words, preserving ``c++`` and ``c#``; empty for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(title, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def title_words(title: Column | str) -> Column:
    """Return the distinct words in a title."""
    return F.array_distinct(tokenize_title(title))

"""Plain Spark SQL definitions of the two views, for consumers that do not use this library.

The definitions are stored as a script in the table directory: ``spark-sql -i <table>/views.sql``.
Each query resolves the table's latest commit, so it sees every completed load and no partial ones.
"""

from pyspark.sql import SparkSession

from hirelake.functions.titles import LEVELS, ROLES, Taxonomy
from hirelake.plans.models import CATEGORIZED, STAGING
from hirelake.plans.postings import POSTINGS, PostingsTable
from hirelake.schemas import POSTING_COLUMNS
from hirelake.sources.buckets import sql_string_literal
from hirelake.sources.files import Folder
from hirelake.sources.store import COMMITS_FOLDER, WRITE_ID

VIEWS_SCRIPT = "views.sql"

_STATEMENT_SEPARATOR = ";\n\n"

_STAGING_SQL = """\
WITH committed AS (
    SELECT from_json(max_by(value, _metadata.file_name),
                     'tables struct<{table}: struct<base: array<string>, patches: array<string>>>')
               .tables.{table} AS folders
    FROM text.`{location}/{commits}/*.json`
), written AS (
    SELECT {columns}, concat('{table}/{write_id}=', {write_id}) AS folder
    FROM parquet.`{location}/{table}`
), patched AS (
    SELECT max_by(struct({columns}), folder) AS posting
    FROM written
    WHERE array_contains((SELECT folders.patches FROM committed), folder)
    GROUP BY id
), postings AS (
    SELECT {columns}
    FROM written LEFT ANTI JOIN patched ON written.id = patched.posting.id
    WHERE array_contains((SELECT folders.base FROM committed), folder)
    UNION ALL
    SELECT posting.* FROM patched
)
SELECT id AS job_id,
       job_hash,
       trim(job_title) AS title,
       trim(company) AS company_name,
       salary AS raw_salary,
       coalesce(contains(salary, 'USD'), false) AS is_usd,
       try_cast(regexp_replace(split_part(salary, '-', 1), '[^0-9]+', '') AS int)
           AS min_salary_estimate,
       try_cast(regexp_replace(split_part(salary, '-', 2), '[^0-9]+', '') AS int)
           AS max_salary_estimate,
       trim(skills) AS raw_skills,
       scraped_at
FROM postings"""

_CATEGORIZED_SQL = """\
SELECT job_id, job_hash, title, company_name, min_salary_estimate, max_salary_estimate,
       {level} AS job_level,
       {role} AS job_role
FROM (SELECT *, lower(title) AS folded FROM {staging})"""


def publish_views(
    table: PostingsTable,
    database: str | None = None,
    levels: Taxonomy = LEVELS,
    roles: Taxonomy = ROLES,
) -> None:
    """Write the script that defines both views, replacing any existing script.

    If sessions share a metastore, pass ``database`` to also create persistent views there.
    """
    folder = table.store.folder
    staging_sql = _STAGING_SQL.format(
        location=folder.uri.replace("`", "``"),
        commits=COMMITS_FOLDER,
        table=POSTINGS,
        write_id=WRITE_ID,
        columns=", ".join(POSTING_COLUMNS),
    )

    def build_ddl(kind: str, prefix: str) -> list[str]:
        case_exprs = {
            "level": _build_case_expression(levels),
            "role": _build_case_expression(roles),
        }
        categorized_sql = _CATEGORIZED_SQL.format(
            staging=prefix + STAGING, **case_exprs
        )
        views = {STAGING: staging_sql, CATEGORIZED: categorized_sql}
        return [
            f"CREATE OR REPLACE {kind} {prefix}{name} AS\n{sql}"
            for name, sql in views.items()
        ]

    folder.set_aside(VIEWS_SCRIPT)
    folder.create_text(
        VIEWS_SCRIPT, _STATEMENT_SEPARATOR.join([*build_ddl("TEMPORARY VIEW", ""), ""])
    )
    if database:
        for statement in build_ddl("VIEW", f"{database}."):
            table.spark.sql(statement)


def create_views_session(spark: SparkSession, location: str) -> SparkSession:
    """Run the stored script in a new session that shares no temporary objects with ``spark``."""
    session = spark.newSession()
    for statement in (
        Folder(spark, location).read_text(VIEWS_SCRIPT).split(_STATEMENT_SEPARATOR)[:-1]
    ):
        session.sql(statement)
    return session


def _build_case_expression(taxonomy: Taxonomy) -> str:
    lines = ["CASE"]
    for rule in taxonomy.rules:
        conditions = [
            f"contains(folded, {sql_string_literal(pattern)})"
            for pattern in rule.anywhere
        ]
        conditions += [
            f"startswith(folded, {sql_string_literal(pattern)})"
            for pattern in rule.at_start
        ]
        lines.append(
            f"    WHEN {' OR '.join(conditions)} THEN {sql_string_literal(rule.label)}"
        )
    return "\n       ".join(
        [*lines, f"    ELSE {sql_string_literal(taxonomy.default)}", "END"]
    )

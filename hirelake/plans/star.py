"""Star schema for postings, so that a dashboard can filter any chart by any dimension.

::

    dim_employer ──┐
                   ├── fact_postings ── bridge_posting_skills ── dim_skill
    dim_role_level ┘
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.analytics.companies import company_key, merge_company_names
from hirelake.analytics.skills import build_normalized_skills_mart
from hirelake.functions.salary import parse_usd_bounds
from hirelake.functions.skills import skill_keys
from hirelake.operators.joins import join_totals
from hirelake.operators.merge import generate_id
from hirelake.plans.models import CATEGORY_COLUMNS, build_staging, with_classes
from hirelake.session import run_concurrently
from hirelake.sources.scratch import materialize
from hirelake.sources.store import Draft, TableStore
from hirelake.sources.tables import empty_dataframe, ensure_parallelism

FACTS = "fact_postings"
BRIDGE = "bridge_posting_skills"
EMPLOYERS = "dim_employer"
ROLE_LEVELS = "dim_role_level"
SKILLS = "dim_skill"

# All surrogate keys ever assigned, so a member keeps its id even across builds that omit it.
MEMBER_IDS = "member_ids"

# Dimension -> (natural key, surrogate key, referencing table).
_DIMENSIONS = {
    EMPLOYERS: ("company_key", "employer_id", FACTS),
    ROLE_LEVELS: ("class_key", "role_level_id", FACTS),
    SKILLS: ("skill_key", "skill_id", BRIDGE),
}


class ReferentialIntegrityError(RuntimeError):
    """A foreign key did not match exactly one row. Nothing was published."""


def build_star(postings: DataFrame, store: TableStore) -> None:
    """Rebuild the five tables, check referential integrity, and publish them in one commit.

    Postings without an employer reference the unknown member, whose ``display_name`` is null.
    """
    spark = store.spark
    draft = store.draft()
    staging = build_staging(ensure_parallelism(postings))
    min_usd, max_usd = parse_usd_bounds(F.col("raw_salary"))
    keyed_postings = materialize(
        with_classes(staging).select(
            "job_id",
            company_key("company_name").alias("company_key"),
            F.concat_ws("/", *CATEGORY_COLUMNS).alias("class_key"),
            *CATEGORY_COLUMNS,
            skill_keys("raw_skills").alias("skill_keys"),
            min_usd.alias("min_usd"),
            max_usd.alias("max_usd"),
            F.col("scraped_at").cast("date").alias("scraped_date"),
        )
    )
    unknown = spark.range(1).selectExpr("'' AS company_key")
    dimensions = {
        EMPLOYERS: merge_company_names(staging).unionByName(
            unknown, allowMissingColumns=True
        ),
        ROLE_LEVELS: keyed_postings.select("class_key", *CATEGORY_COLUMNS).distinct(),
        SKILLS: build_normalized_skills_mart(staging),
    }
    materialized = run_concurrently(
        spark, *(partial(materialize, df) for df in dimensions.values())
    )
    dimensions = dict(zip(dimensions, materialized))
    member_ids = _assign_ids(draft, dimensions)

    def with_surrogate_key(df: DataFrame, dimension: str) -> DataFrame:
        natural_key, surrogate_key, _ = _DIMENSIONS[dimension]
        dimension_ids = member_ids.filter(F.col("dimension") == dimension).select(
            "member", "id"
        )
        return join_totals(
            df, dimension_ids.toDF(natural_key, surrogate_key), natural_key
        )

    tables = {name: with_surrogate_key(df, name) for name, df in dimensions.items()}
    tables[FACTS] = reduce(
        with_surrogate_key, (EMPLOYERS, ROLE_LEVELS), keyed_postings
    ).select(
        "job_id", "employer_id", "role_level_id", "min_usd", "max_usd", "scraped_date"
    )
    posting_skills = keyed_postings.select(
        "job_id", F.explode("skill_keys").alias("skill_key")
    )
    tables[BRIDGE] = with_surrogate_key(posting_skills, SKILLS).drop("skill_key")
    run_concurrently(
        spark, *(partial(draft.replace, *table) for table in tables.items())
    )
    check_references(draft)
    draft.commit()


def check_references(snapshot: Draft) -> None:
    """Raise unless every foreign key in the fact and bridge tables matches exactly one row."""
    foreign_keys = [
        (parent, column, child) for parent, (_, column, child) in _DIMENSIONS.items()
    ]
    id_dfs = (
        snapshot.read(table).selectExpr(
            f"'{column}' AS name", f"{column} AS id", f"{weight} AS rows"
        )
        for parent, column, child in [*foreign_keys, (FACTS, "job_id", BRIDGE)]
        for table, weight in ((parent, 1), (child, 0))
    )
    counts = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("name", "id")
        .agg(F.sum("rows").alias("rows"))
    )
    if violation := counts.filter("rows != 1 OR id IS NULL").first():
        raise ReferentialIntegrityError(
            f"{violation.name} {violation.id} finds {violation.rows} rows"
        )


def denormalize_facts(snapshot: Draft) -> DataFrame:
    """Join each fact to its employer, role, level and skill names."""
    employers = snapshot.read(EMPLOYERS).selectExpr(
        "employer_id", "display_name AS employer_name"
    )
    skills = (
        join_totals(snapshot.read(BRIDGE), snapshot.read(SKILLS), "skill_id")
        .groupBy("job_id")
        .agg(
            F.count("*").alias("skill_count"),
            F.array_join(F.sort_array(F.collect_list("display_name")), ", ").alias(
                "skill_names"
            ),
        )
    )
    return (
        join_totals(snapshot.read(FACTS), employers, "employer_id")
        .transform(join_totals, snapshot.read(ROLE_LEVELS), "role_level_id")
        .join(skills, "job_id", "left")
        .fillna({"skill_count": 0, "skill_names": ""})
        .select(
            "job_id",
            *employers.columns,
            *CATEGORY_COLUMNS,
            "min_usd",
            "max_usd",
            "scraped_date",
            "skill_count",
            "skill_names",
        )
    )


def _assign_ids(draft: Draft, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Assign surrogate keys to new dimension members and return the full key mapping."""
    members = reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(name).alias("dimension"),
                F.col(_DIMENSIONS[name][0]).alias("member"),
            )
            for name, df in dimensions.items()
        ),
    )
    empty_df = empty_dataframe(
        draft.spark, "dimension string, member string, id bigint"
    )
    existing_ids = draft.read(MEMBER_IDS) if MEMBER_IDS in draft else empty_df
    new_id = generate_id(
        existing_ids.agg(F.max("id")).first()[0] or 0, *members.columns
    )
    new_members = members.join(existing_ids, members.columns, "left_anti")
    draft.append(MEMBER_IDS, new_members.withColumn("id", new_id))
    return draft.read(MEMBER_IDS)

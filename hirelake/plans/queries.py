"""Warehouse jobs exposed as named queries over a directory of input tables.

Each takes a session and the directory, and returns a DataFrame. Jobs that write use scratch
locations and a copy of ``raw_jobs``. The inputs are never modified, so these queries can be used
to dry-run a load before running it against the live tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.operators.checks import find_duplicate_values, run_checks
from hirelake.operators.dedup import deduplicate_runs
from hirelake.plans import (
    audits,
    daily,
    exports,
    lake_care,
    models,
    publishing,
    retention,
    star,
    views,
)
from hirelake.plans.postings import POSTINGS, changes_since, deduplicate_postings
from hirelake.plans.trial import (
    create_scratch_table,
    original_id,
    create_scratch_store,
    copy_to_scratch_table,
    with_original_ids,
)
from hirelake.sources import archive, lake, pages
from hirelake.sources.scratch import scratch_location
from hirelake.sources.tables import read_table

# Batch timestamp for file loads into scratch tables, fixed to keep results reproducible.
SCRATCH_BATCH_TIME = datetime(2025, 4, 1)

# Path prefix of manually created CSV exports.
EXPORT_FOLDER = "data/raw/"


def stg_jobs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return stored postings with columns renamed, text trimmed and salary bounds parsed."""
    return models.build_staging(read_table(spark, sf_dir, "raw_jobs"))


def int_jobs_categorized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each posting with its parsed salary, seniority level and role."""
    return models.build_categorized(stg_jobs(spark, sf_dir))


def job_skill_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per posting and listed skill."""
    return models.explode_skills(stg_jobs(spark, sf_dir))


def fct_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the skills mart: the posting count per skill."""
    mart = models.skill_mart(stg_jobs(spark, sf_dir))
    return create_scratch_store(spark).publish(models.SKILL_MART, mart)


def fct_salary_by_role_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the salary mart: posting count, average bounds and max salary per role and level."""
    mart = models.salary_mart(int_jobs_categorized(spark, sf_dir))
    return create_scratch_store(spark).publish(models.SALARY_MART, mart)


def build_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish both views and both marts, and return a summary of each model.

    ``job_total`` is the number of postings a model covers; the skills mart counts each per skill.
    """
    postings = read_table(spark, sf_dir, "raw_jobs")
    return publishing.summarize_models(
        publishing.build_models(postings, create_scratch_store(spark))
    )


def export_ordered_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export both marts as sorted CSV, then read the records back with their row positions.

    Skills are sorted by descending demand, then name; salaries by role and level.
    """
    model_dfs = models.all_models(read_table(spark, sf_dir, "raw_jobs"))
    location = scratch_location(spark, "exports")

    def round_trip(name: str) -> DataFrame:
        exports.export_model(name, model_dfs[name], location)
        records = exports.read_export(spark, name, location, model_dfs[name].schema)
        return records.select(F.lit(name).alias("mart"), "*")

    skills, salaries = map(round_trip, models.MARTS)
    return skills.unionByName(salaries, allowMissingColumns=True)


def build_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the postings as a fact table with employer, role-level and skill dimensions.

    Returns the denormalized facts. Spelling variants of an employer or skill map to one dimension
    member, whose surrogate key is stable across builds.
    """
    store = create_scratch_store(spark)
    star.build_star(read_table(spark, sf_dir, "raw_jobs"), store)
    return star.denormalize_facts(store.draft())


def quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the results of the four declared data quality checks.

    Keys must be unique, and keys, titles and skill names must be non-null. ``failures`` counts
    duplicated keys for the uniqueness check and rows for the others.
    """
    return run_checks(
        models.all_models(read_table(spark, sf_dir, "raw_jobs")), models.CHECKS
    )


def gated_mart_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the valid postings, then try all postings; return the live totals after each attempt.

    Demonstrates the quality gate: an attempt with failed checks leaves the previously published
    totals unchanged.
    """
    postings = read_table(spark, sf_dir, "raw_jobs")
    mart_store = create_scratch_store(spark)

    def attempt_publish(attempt_number: int, input_df: DataFrame) -> DataFrame:
        failed_count = publishing.publish_if_valid(input_df, mart_store)
        skill_total = (
            mart_store.read(models.SKILL_MART).agg(F.sum("job_count")).scalar()
        )
        salary_total = (
            mart_store.read(models.SALARY_MART).agg(F.sum("total_jobs")).scalar()
        )
        return input_df.agg(F.count("*").alias("input_rows")).select(
            F.lit(attempt_number).alias("attempt"),
            "input_rows",
            F.lit(failed_count).alias("failed_checks"),
            F.lit(not failed_count).alias("published"),
            F.coalesce(skill_total, F.lit(0)).alias("live_skill_total"),
            F.coalesce(salary_total, F.lit(0)).alias("live_salary_total"),
        )

    return attempt_publish(1, audits.valid_postings(postings)).union(
        attempt_publish(2, postings)
    )


def extract_job_cards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every job card from the fetched listing pages, with its business key.

    Failed pages produce no rows. A missing company, salary or skills field is set to ``N/A``.
    """
    return pages.explode_cards(
        pages.parse_pages(read_table(spark, sf_dir, "crawl_pages"))
    )


def truncate_at_first_empty_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cards to load from each crawl: those before its first empty page."""
    return pages.extract_crawled_cards(read_table(spark, sf_dir, "crawl_pages"))


def crawl_stop_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each crawl's stop page and the number of cards kept and ignored.

    ``stop_page`` is the first page that loaded but had no cards, or null. A high ``cards_ignored``
    suggests that the crawler was temporarily blocked and had not reached the end of the listing.
    """
    return pages.build_stop_report(read_table(spark, sf_dir, "crawl_pages"))


def daily_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load crawled pages, rebuild and validate the models, and return the salary mart.

    The marts are published even if checks fail; ``failed_checks`` holds the failure count.
    """
    crawl_pages = read_table(spark, sf_dir, "crawl_pages")
    mart_store = create_scratch_store(spark)
    table = copy_to_scratch_table(spark, sf_dir)
    result = daily.run_daily(
        crawl_pages, scratch_location(spark, "lake"), table, mart_store, retry_delay=0
    )
    return mart_store.read(models.SALARY_MART).withColumn(
        "failed_checks", F.lit(result.failed_checks)
    )


def rebuild_from_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the lake into an empty table and rebuild the marts; return the skills mart."""
    files = read_table(spark, sf_dir, "lake_files")
    mart_store = create_scratch_store(spark)
    daily.rebuild(files, create_scratch_table(spark), mart_store, SCRATCH_BATCH_TIME)
    return mart_store.read(models.SKILL_MART)


def quarantine_bad_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine unreadable lake files and return every file's status, record count and run time.

    ``status`` is ``ok``, ``bad_encoding``, ``empty``, ``open_quote`` or ``surplus_fields``.
    """
    return lake_care.quarantine_files(
        read_table(spark, sf_dir, "lake_files"), create_scratch_store(spark)
    )


def scan_csv_lake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return records from all readable lake files, regardless of header, with file and position.

    Missing columns and common null markers are read as null; keys are not backfilled.
    """
    return lake.scan_lake(read_table(spark, sf_dir, "lake_files")).drop("file_time")


def lake_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every run's cards as CSV and read them back.

    Text is preserved, except that CSV cannot distinguish an empty string from null.
    """
    location = scratch_location(spark, "lake")
    archive.archive_cards(read_table(spark, sf_dir, "scraped_jobs"), location)
    return archive.read_archive(spark, location)


def lake_header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift: each header in the lake, when it was in use and its missing columns."""
    return lake_care.summarize_headers(read_table(spark, sf_dir, "lake_files"))


def lake_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the lake into one Parquet table partitioned by date; return its counts per date."""
    files = read_table(spark, sf_dir, "lake_files")
    return lake_care.summarize_history(
        lake_care.compact_lake(files, create_scratch_store(spark))
    )


def lake_warehouse_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each posting's presence and offer details between the lake and the warehouse.

    A run writes to both and can fail between the two writes. ``status`` is ``lake_only``,
    ``warehouse_only``, ``same`` or ``different``; null, empty and ``N/A`` compare as equal.
    """
    files = read_table(spark, sf_dir, "lake_files")
    return lake_care.reconcile(files, read_table(spark, sf_dir, "raw_jobs"))


def dedup_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate cards within each run, keeping the first per posting.

    ``copies`` is the number of distinct cards with that key in the run.
    """
    return deduplicate_runs(read_table(spark, sf_dir, "scraped_jobs"))


def dedup_keep_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each posting's last version in the lake, flagged where its first version differs."""
    return lake_care.get_latest_versions(read_table(spark, sf_dir, "lake_files"))


def retire_stale_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a backlog of runs and archive postings not seen for 30 days.

    Returns both active and archived postings. A relisted posting is restored with its original id.
    """
    table = copy_to_scratch_table(spark, sf_dir)
    archive_store = create_scratch_store(spark)
    cards = read_table(spark, sf_dir, "scraped_jobs")
    retention.load_and_retire(cards, table, archive_store, create_scratch_store(spark))
    return retention.all_postings(table, archive_store).select(original_id(table), "*")


def job_hash_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each scraped card's business key, backfilling missing keys."""
    return audits.card_keys(read_table(spark, sf_dir, "scraped_jobs"))


def job_hash_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find business keys that do not match their title and company, or collide across postings.

    The underscore delimiter is ambiguous: ``A_B`` at ``C`` collides with ``A`` at ``B_C``.
    """
    return audits.find_invalid_keys(read_table(spark, sf_dir, "scraped_jobs"))


def repair_stored_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the postings deduplicated by business key, with the number of rows each replaces.

    For tables that predate the key: the lowest id keeps its name and gets the latest offer details.
    """
    deduplicated = deduplicate_postings(read_table(spark, sf_dir, "raw_jobs"))
    return create_scratch_store(spark).publish(POSTINGS, deduplicated)


def dq_unique_job_hash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate business keys in the stored postings, with their row counts."""
    return find_duplicate_values(read_table(spark, sf_dir, "raw_jobs"), "job_hash")


def dq_failing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored postings that fail each staging check.

    ``check_name`` is ``job_hash_not_null``, ``title_not_null`` or ``job_hash_unique``; only the
    last populates ``copies``.
    """
    return audits.failing_postings(read_table(spark, sf_dir, "raw_jobs"))


def dq_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scraped values that exceed the warehouse's column length limits."""
    return audits.overlong_values(read_table(spark, sf_dir, "scraped_jobs"))

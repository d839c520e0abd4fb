"""Extract job cards from fetched listing pages and determine each crawl's stop page."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.postings import business_key, fill_missing
from hirelake.schemas import POSTING_FIELDS
from hirelake.session import limit_arrow_batches
from hirelake.sources import markup
from hirelake.sources.helpers import per_row
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import ensure_parallelism

_CARDS_TYPE = pa.list_(
    pa.struct(
        {
            "job_title": pa.string(),
            "company": pa.string(),
            "salary": pa.string(),
            "skills": pa.list_(pa.string()),
        }
    )
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into a row of ``run_ts``, ``page_no``, ``failed`` and a ``cards`` array.

    A page is marked failed on a connection error, an HTTP error status or a null body. Failed pages
    have no cards, regardless of their body. Supports batch and streaming DataFrames.
    """
    limit_arrow_batches(pages.sparkSession)
    is_success = F.coalesce(
        (F.col("http_status") < 400) & F.col("html").isNotNull(), F.lit(False)
    )
    body = F.when(is_success, F.make_valid_utf8("html")).otherwise("").alias("body")
    bodies = ensure_parallelism(
        pages.select("run_ts", "page_no", (~is_success).alias("failed"), body)
    )
    cards = per_row(markup.find_cards, _CARDS_TYPE, F.col("body"))
    return bodies.withColumn("cards", cards).drop("body")


def card_fields(card: Column) -> dict[str, Column]:
    """Return a parsed card's four text columns, filling missing values with the placeholder."""
    skills = F.when(F.size(card.skills) > 0, F.array_join(card.skills, ", "))
    return {
        "job_title": card.job_title,
        "company": fill_missing(card.company),
        "salary": fill_missing(card.salary),
        "skills": fill_missing(skills),
    }


def explode_cards(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per card, with its position and business key."""
    return (
        parsed_pages.select(
            "run_ts", "page_no", F.posexplode("cards").alias("index", "card")
        )
        .withColumns(card_fields(F.col("card")))
        .withColumns({"card_no": F.col("index") + 1, "job_hash": business_key()})
        .select("run_ts", "page_no", "card_no", *POSTING_FIELDS)
    )


def extract_crawled_cards(pages: DataFrame) -> DataFrame:
    """Return the cards that precede each run's first empty page.

    A page without cards means the listing ended or the crawler was blocked, so later pages are
    unreliable. Failed pages are skipped and do not end the crawl.
    """
    parsed_pages = materialize(
        parse_pages(pages).withColumn("card_count", F.size("cards"))
    )
    return explode_cards(_with_stop_page(parsed_pages).filter("is_kept"))


def build_stop_report(pages: DataFrame) -> DataFrame:
    """Report each run's stop page, page counts, and the number of cards kept and ignored."""
    card_counts = (
        parse_pages(pages).withColumn("card_count", F.size("cards")).drop("cards")
    )
    card_count = F.col("card_count")
    is_kept = F.col("is_kept")
    return (
        _with_stop_page(materialize(card_counts))
        .groupBy("run_ts")
        .agg(
            F.min("stop_page").alias("stop_page"),
            F.count("*").alias("page_count"),
            F.count_if("failed").alias("failed_pages"),
            F.sum(F.when(is_kept, card_count).otherwise(0)).alias("cards_kept"),
            F.sum(F.when(is_kept, 0).otherwise(card_count)).alias("cards_ignored"),
        )
    )


def _with_stop_page(parsed_pages: DataFrame) -> DataFrame:
    empty_pages = parsed_pages.filter(~F.col("failed") & (F.col("card_count") == 0))
    stop_pages = materialize(
        empty_pages.groupBy("run_ts").agg(F.min("page_no").alias("stop_page"))
    )
    is_kept = F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page"))
    return parsed_pages.join(stop_pages, "run_ts", "left").withColumn(
        "is_kept", is_kept
    )

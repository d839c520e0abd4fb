"""Table schemas and the terminology used throughout the library.

A *run* is one crawl, identified by its start time. A *card* is one job ad as scraped in a run. A
*posting* is the vacancy that cards describe, identified by ``job_hash``. A *sighting* is the first
card of a posting within one run. All timestamps are timezone-naive wall-clock times.
"""

# Placeholder that the crawler writes for a missing card field.
MISSING = "N/A"

POSTING_FIELDS = ("job_hash", "job_title", "company", "salary", "skills")
POSTING_COLUMNS = ("id", *POSTING_FIELDS, "scraped_at")

# Maximum lengths of the warehouse's text columns, in code points.
LENGTH_LIMITS = {"job_title": 255, "company": 255, "salary": 100}

_POSTING_FIELDS_DDL = ", ".join(f"{name} string" for name in POSTING_FIELDS)

TABLE_SCHEMAS = {
    "crawl_pages": "run_ts timestamp_ntz, page_no bigint, url string, http_status int, html string",
    "scraped_jobs": f"run_ts timestamp_ntz, row_no bigint, {_POSTING_FIELDS_DDL}, landed_at timestamp_ntz",
    "lake_files": "object_key string, modified_at timestamp_ntz, body binary",
    "raw_jobs": f"id bigint, {_POSTING_FIELDS_DDL}, scraped_at timestamp_ntz",
    "role_labels": "job_id bigint, reviewed_role string",
    "title_rules": (
        "rule_id bigint, taxonomy string, priority int, label string, pattern string, "
        "at_start boolean"
    ),
}

"""Load job postings, publish their marts and report on the market.

Locations are paths or URIs on any file system that Spark is configured for. The exit status is 0
on success, 3 if the job ran but data checks failed, and 1 if the job itself failed.
"""

import argparse
import inspect
import json
import logging
import os
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import demand, history
from hirelake.catalog import discover_queries
from hirelake.plans import daily as daily_jobs
from hirelake.plans import (
    database_sync,
    exports,
    lake_care,
    loads,
    models,
    publishing,
    retention,
    star,
    views,
)
from hirelake.plans.postings import PostingsTable
from hirelake.session import get_session
from hirelake.sources.archive import archive_cards
from hirelake.sources.database import Database
from hirelake.sources.lake import RAW_PREFIX, filter_files_in_folder, list_files
from hirelake.sources.store import TableStore
from hirelake.sources.tables import read_parquet, stream_parquet
from hirelake.streaming import feeds, ingest
from hirelake.streaming import marts as live_marts

EXIT_CHECKS_FAILED = 3
MAX_DISPLAY_ROWS = 100

_CARD_STREAMING_JOBS = {
    "skill-mart": live_marts.follow_skill_mart,
    "salary-mart": live_marts.follow_salary_mart,
    "role-demand": live_marts.follow_role_demand,
    "salary-changes": feeds.follow_salary_changes,
}


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


# A command's options are the parameters of its function; those without a default are required.
_OPTIONS = {
    "table": {"help": "location of the postings table"},
    "marts": {"help": "location of the marts and their check reports"},
    "store": {"help": "location of stored tables"},
    "lake": {"help": "location of the CSV lake, the parent of raw/"},
    "pages": {"help": "Parquet folder of crawled listing pages"},
    "cards": {"help": "Parquet folder of scraped cards"},
    "postings": {"help": "Parquet folder of existing postings"},
    "folder": {"help": "folder of exported CSV files"},
    "tables": {"help": "folder of Parquet input tables"},
    "output": {
        "help": "new folder to write the result to as Parquet; without it, rows are shown"
    },
    "name": {"help": "name of the stored table, or of a query that list-queries shows"},
    "model": {
        "choices": [*models.VIEWS, *models.MARTS],
        "help": "view or mart to export",
    },
    "to": {
        "help": "folder in which the export gets the model's name; without it, rows are shown"
    },
    "database": {
        "help": "database of a shared metastore in which to create the views as well"
    },
    "archive": {"help": "location of the retired postings"},
    "days": {
        "type": float,
        "help": "how long a posting may go unseen before it is retired",
    },
    "statement": {"help": "Spark SQL over the four models"},
    "url": {
        "help": "JDBC URL; HIRELAKE_DB_USER and HIRELAKE_DB_PASSWORD give the login"
    },
    "job": {"choices": list(_CARD_STREAMING_JOBS), "help": "what to keep current"},
    "every": {
        "help": 'keep running at this interval, such as "5 minutes", instead of catching up'
    },
    "max_files": {"type": int, "help": "most files to take per increment"},
    "batch_time": {
        "type": datetime.fromisoformat,
        "help": "time to store; default: now in UTC",
    },
    "first_month": {"type": _month, "help": "first month of the span, as YYYY-MM"},
    "last_month": {"type": _month, "help": "last month of the span, as YYYY-MM"},
    "retry_delay": {
        "type": float,
        "help": "seconds before a failed stage is tried again",
    },
    "keep_known": {
        "action": "store_true",
        "help": "never let a missing value erase a known one",
    },
    "keep_changes": {"action": "store_true", "help": "record what each merge changes"},
}

_COMMANDS: dict[str, Callable[..., int | None]] = {}


def _command(function: Callable[..., int | None]) -> Callable[..., int | None]:
    """Register a CLI command. Commands may return the number of failed checks."""
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def daily(spark, pages, lake, table, marts, retry_delay=daily_jobs.RETRY_DELAY_SECONDS):
    """Load crawled pages, rebuild the models and check them."""
    crawled_pages = read_parquet(spark, pages, "crawl_pages")
    target = _get_or_create_table(spark, table)
    store = TableStore(spark, marts)
    return _print_report(
        daily_jobs.run_daily(crawled_pages, lake, target, store, retry_delay)
    ).failed_checks


@_command
def rebuild(spark, lake, table, marts, batch_time=None):
    """Recreate the postings and marts from the lake."""
    files = list_files(spark, lake, RAW_PREFIX)
    batch_time = batch_time or _utc_now()
    target = PostingsTable(spark, table)
    store = TableStore(spark, marts)
    return _print_report(
        daily_jobs.rebuild(files, target, store, batch_time)
    ).failed_checks


@_command
def create_table(spark, table, postings=None, keep_changes=False):
    """Create the postings table, empty or from existing postings."""
    initial_postings = read_parquet(spark, postings, "raw_jobs") if postings else None
    PostingsTable(spark, table).create(initial_postings, keep_changes)


@_command
def repair_keys(spark, table):
    """Rewrite the postings with exactly one row per business key."""
    PostingsTable(spark, table).repair_keys()


@_command
def load_crawl(spark, pages, lake, table):
    """Extract cards from pages, archive each run in the lake and merge it."""
    _print_report(
        loads.load_crawl(
            read_parquet(spark, pages, "crawl_pages"),
            lake,
            _get_or_create_table(spark, table),
        )
    )


@_command
def load_runs(spark, cards, table, keep_known=False):
    """Merge runs of scraped cards into the postings table."""
    scraped_cards = read_parquet(spark, cards, "scraped_jobs")
    _print_report(
        loads.load_runs(scraped_cards, _get_or_create_table(spark, table), keep_known)
    )


@_command
def load_lake(spark, lake, table, batch_time=None):
    """Merge every CSV file in the lake into the postings table."""
    files = list_files(spark, lake, RAW_PREFIX)
    _print_report(
        loads.load_files(
            files, _get_or_create_table(spark, table), batch_time or _utc_now()
        )
    )


@_command
def load_csv(spark, folder, table, batch_time=None):
    """Merge a folder's CSV files into the postings table, ignoring subfolders."""
    files = filter_files_in_folder(list_files(spark, folder), "")
    _print_report(
        loads.load_files(
            files, _get_or_create_table(spark, table), batch_time or _utc_now()
        )
    )


@_command
def archive(spark, cards, lake):
    """Write runs of scraped cards to the lake as CSV."""
    print(
        json.dumps(
            {"runs": archive_cards(read_parquet(spark, cards, "scraped_jobs"), lake)}
        )
    )


@_command
def inspect_lake(spark, lake, store):
    """Store the list of unreadable lake files, and show the number of files per status."""
    file_statuses = lake_care.quarantine_files(
        list_files(spark, lake, RAW_PREFIX), TableStore(spark, store)
    )
    file_statuses.groupBy("status").count().show()


@_command
def compact_lake(spark, lake, store):
    """Compact the lake into one Parquet table partitioned by run date."""
    lake_care.compact_lake(
        list_files(spark, lake, RAW_PREFIX), TableStore(spark, store)
    )


@_command
def build(spark, table, marts):
    """Rebuild both marts."""
    publishing.build_models(_read_postings(spark, table), TableStore(spark, marts))


@_command
def publish_views(spark, table, database=None):
    """Store both views as SQL that any Spark session can run without this library."""
    views.publish_views(PostingsTable(spark, table), database)


@_command
def build_star(spark, table, store):
    """Rebuild the star schema: the postings fact table, dimensions and skills bridge table."""
    star.build_star(_read_postings(spark, table), TableStore(spark, store))


@_command
def retire(spark, table, archive, marts, cards=None, days=retention.RETENTION.days):
    """Archive stale postings, merge any cards, restore relisted postings and rebuild the marts."""
    scraped_cards = read_parquet(spark, cards, "scraped_jobs") if cards else None
    stores = (
        PostingsTable(spark, table),
        TableStore(spark, archive),
        TableStore(spark, marts),
    )
    _print_report(retention.load_and_retire(scraped_cards, *stores, timedelta(days)))


@_command
def check(spark, table, marts):
    """Run the data checks on the published models."""
    store = TableStore(spark, marts)
    failed_checks = publishing.check_models(_read_postings(spark, table), store)
    publishing.read_latest_report(store).show(truncate=False)
    return failed_checks


@_command
def publish(spark, table, marts):
    """Rebuild both marts and publish them only if all checks pass."""
    store = TableStore(spark, marts)
    failed_checks = publishing.publish_if_valid(_read_postings(spark, table), store)
    publishing.read_latest_report(store).show(truncate=False)
    return failed_checks


@_command
def refresh_skills(spark, table, marts):
    """Update the skills mart from the postings that changed since its last refresh."""
    publishing.refresh_skill_mart(PostingsTable(spark, table), TableStore(spark, marts))


@_command
def sync_database(spark, cards, url):
    """Merge runs into a relational warehouse and publish the marts there."""
    credentials = {
        name: os.environ.get(f"HIRELAKE_DB_{name.upper()}")
        for name in ("user", "password")
    }
    database = Database(
        spark, url, {name: value for name, value in credentials.items() if value}
    )
    database_sync.sync_database(read_parquet(spark, cards, "scraped_jobs"), database)


@_command
def build_history(spark, cards, store):
    """Store each posting's salary and skill history as posting_versions."""
    versions = history.build_posting_versions(
        read_parquet(spark, cards, "scraped_jobs")
    )
    TableStore(spark, store).publish(history.POSTING_VERSIONS_TABLE, versions)


@_command
def sketch_reach(spark, cards, store):
    """Store distinct-count sketches of postings and employers per skill for each input month."""
    scraped_cards = read_parquet(spark, cards, "scraped_jobs")
    demand.store_reach_sketches(scraped_cards, TableStore(spark, store))


@_command
def reach(spark, store, first_month, last_month, output=None):
    """Estimate distinct postings and employers per skill from a range of monthly sketches."""
    sketches = TableStore(spark, store).read(demand.REACH_SKETCHES_TABLE)
    _write_or_show(
        demand.estimate_reach(
            sketches.filter(sketches.month.between(first_month, last_month))
        ),
        output,
    )


@_command
def ingest_lake(spark, lake, table, every=None, max_files=None):
    """Merge the lake files that have not been merged yet."""
    poll_seconds = (
        every and spark.sql(f"SELECT INTERVAL '{every}'").first()[0].total_seconds()
    )
    while True:
        print(
            json.dumps(
                {
                    "files": ingest.ingest_lake(
                        lake, _get_or_create_table(spark, table), max_files
                    )
                }
            )
        )
        if not poll_seconds:
            break
        time.sleep(poll_seconds)


@_command
def ingest_cards(spark, cards, table, every=None, max_files=None):
    """Merge new cards, including all late-arriving data."""
    stream = stream_parquet(spark, cards, "scraped_jobs", max_files)
    ingest.ingest_cards(
        stream, _get_or_create_table(spark, table), every
    ).awaitTermination()


@_command
def follow_cards(spark, job, cards, store, every=None, max_files=None):
    """Incrementally update a mart or feed from a stream of cards."""
    stream = stream_parquet(spark, cards, "scraped_jobs", max_files)
    _CARD_STREAMING_JOBS[job](
        stream, TableStore(spark, store), every
    ).awaitTermination()


@_command
def follow_new_postings(spark, cards, table, store, every=None, max_files=None):
    """Stream a feed of incoming postings that are not in the postings table."""
    stream = stream_parquet(spark, cards, "scraped_jobs", max_files)
    existing_postings = _read_postings(spark, table)
    feeds.start_new_postings_stream(
        stream, existing_postings, TableStore(spark, store), every
    ).awaitTermination()


@_command
def follow_crawl(spark, pages, store, every=None, max_files=None):
    """Incrementally update daily crawl health metrics from a stream of pages."""
    stream = stream_parquet(spark, pages, "crawl_pages", max_files)
    feeds.start_crawl_health_stream(
        stream, TableStore(spark, store), every
    ).awaitTermination()


@_command
def sql(spark, statement, table, marts, output=None):
    """Run a SQL statement over the published models."""
    publishing.register_models(_read_postings(spark, table), TableStore(spark, marts))
    _write_or_show(spark.sql(statement), output)


@_command
def export(spark, store, name, output=None):
    """Show a stored table, or copy it to a plain Parquet folder."""
    _write_or_show(
        exports.sort_model(name, TableStore(spark, store).read(name)), output
    )


@_command
def export_model(spark, model, table, marts=None, to=None):
    """Show a sorted view or mart, or export it as CSV. Without --marts it is recomputed."""
    postings = _read_postings(spark, table)
    if marts:
        model_df = publishing.register_models(postings, TableStore(spark, marts))[model]
    else:
        model_df = models.all_models(postings)[model]
    if to:
        exports.export_model(model, model_df, to)
    else:
        _write_or_show(exports.sort_model(model, model_df), None)


@_command
def query(spark, name, tables, output=None):
    """Run a named query over a folder of input tables."""
    if name not in discover_queries():
        raise SystemExit(f"no query is named {name}; see list-queries")
    _write_or_show(discover_queries()[name](spark, tables), output)


@_command
def list_queries():
    """List the named queries and their descriptions."""
    for name, function in discover_queries().items():
        print(f"{name:30}{function.__doc__.splitlines()[0]}")


@_command
def list_unused(spark, store):
    """List the folders in a store that its current tables no longer reference."""
    for folder in TableStore(spark, store).unused_folders():
        print(folder)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = _COMMANDS[options.pop("command")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = SparkSession.getActiveSession() or get_session()
    return EXIT_CHECKS_FAILED if command(**options) else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name != "spark":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                    **_OPTIONS[parameter.name],
                )
    return parser


def _get_or_create_table(spark: SparkSession, location: str) -> PostingsTable:
    return PostingsTable(spark, location).create_if_absent()


def _read_postings(spark: SparkSession, location: str) -> DataFrame:
    return PostingsTable(spark, location).read()


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _print_report(report):
    print(json.dumps(asdict(report)))
    return report


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        # Spark appends "only showing top ... rows" when the result exceeds the limit.
        df.show(MAX_DISPLAY_ROWS, truncate=False)

"""Extract the main text of web pages by removing site templates and boilerplate.

Every subtree of every page is hashed, Spark counts the hashes per host, and subtrees that recur on
many of a host's pages are removed. Frequency counts miss boilerplate that varies by page, such as
reader comments, and find nothing on a host with only two pages. Elements marked up as navigation,
advertising or comments are therefore removed as well.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelake.llm.arrays import split_text_batches
from hirelake.llm.subtrees import PageOutline, Subtree
from hirelake.llm.url_filter import split_url
from hirelake.operators.joins import join_totals
from hirelake.sources.scratch import materialize, materialize_with_metric
from hirelake.sources.tables import ensure_parallelism

# A subtree on at least this share of its host's pages is part of the site-wide layout.
SITE_WIDE_SHARE = 0.5

# Broadcast templates up to this size to avoid shuffling the pages.
MAX_BROADCAST_BYTES = 64 << 20

_BATCH_BYTES = 1 << 20
_TEXTS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "template_blocks": pa.int64(),
    }
)


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.01
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``template_blocks`` count.

    A template is a subtree found on at least ``min_pages`` distinct pages of a host and at least
    ``min_share`` of them; :func:`strip_boilerplate` decides which to remove. HTML entities are
    decoded, whitespace within a block is collapsed, and blocks are joined with a single space.

    Long or malformed pages are parsed in full; null or empty HTML yields empty text. Pages without
    a host have no templates. Each input row yields one output row, even with a null id, but
    duplicate pages count once per host. Extra columns are ignored, and empty input yields no rows.
    """
    pages = ensure_parallelism(
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            split_url(F.col("url"))[0],
            F.coalesce("html", F.lit("")).alias("text"),
        )
    )
    # Templates per host are bounded by the average number of subtrees per page / min_share.
    templates, estimated_bytes = materialize_with_metric(
        materialize,
        find_site_templates(pages, min_pages, min_share)
        .groupBy("host")
        .agg(F.collect_list(F.struct("subtree", "share")).alias("templates")),
        F.expr("coalesce(sum(64 + octet_length(host) + 32 * size(templates)), 0)"),
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        pages = pages.join(F.broadcast(templates), "host", "left")
    else:
        pages = join_totals(pages, templates, "host")

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares_by_host, rows = {}, []
            for i, page in enumerate(
                batch.select(["page_id", "url", "host"]).to_pylist()
            ):
                if page["host"] not in shares_by_host:
                    template_columns = batch["templates"][i : i + 1].flatten().flatten()
                    shares_by_host[page["host"]] = dict(
                        zip(*(col.to_numpy().tolist() for col in template_columns))
                    )
                text, template_count = strip_boilerplate(
                    PageOutline(batch["text"][i].as_py()), shares_by_host[page["host"]]
                )
                rows.append(page | {"text": text, "template_blocks": template_count})
            yield pa.RecordBatch.from_pylist(rows, _TEXTS_SCHEMA)

    return pages.mapInArrow(extract_batches, from_arrow_schema(_TEXTS_SCHEMA))


def find_site_templates(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each recurring ``subtree`` per ``host``, with the ``share`` of pages containing it."""

    def hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            outlines = [PageOutline(html) for html in batch["text"].to_pylist()]
            digests = [
                sorted({tree.digest for tree in page.subtrees}) for page in outlines
            ]
            subtrees = pa.array(digests, pa.list_(pa.int64()))
            yield pa.record_batch({"host": batch["host"], "subtrees": subtrees})

    pages_with_host = pages.where("host != ''").select("host", "text")
    hashed_pages = pages_with_host.mapInArrow(
        hash_subtrees, "host string, subtrees array<long>"
    )
    distinct_pages = materialize(hashed_pages.distinct())
    host_page_counts = distinct_pages.groupBy("host").agg(
        F.count("*").alias("host_pages")
    )
    return (
        distinct_pages.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
        .where(F.col("count") >= min_pages)
        .join(host_page_counts.hint("rebalance"), "host")
        .selectExpr("host", "subtree", "count / host_pages AS share")
        .where(F.col("share") >= min_share)
    )


def strip_boilerplate(
    page: PageOutline, template_shares: Mapping[int, float]
) -> tuple[str, int]:
    """Return a page's text without templates or boilerplate, and the number of template blocks.

    Sites also repeat real content, so recurrence alone is not always enough. Inside a marked-up
    article, only site-wide containers are removed, never paragraphs. Elsewhere, all site-wide
    subtrees are removed, as are less frequent containers (rotating ads, section menus) unless they
    hold most of the text. A marked-up article is never removed entirely. If the page has one,
    everything outside it is dropped; otherwise, link-heavy blocks are dropped as navigation.
    """
    all_blocks = range(len(page.blocks))
    char_offsets = list(accumulate(map(len, page.blocks), initial=0))

    def find_subtrees(kind: str) -> list[Subtree]:
        return [tree for tree in page.subtrees if tree.kind == kind]

    def is_under_half_page(tree: Subtree) -> bool:
        return (
            2 * (char_offsets[tree.stop] - char_offsets[tree.first]) < char_offsets[-1]
        )

    # A form or "sidebar-page" holding the headline and most text is a wrapper, not boilerplate.
    headline_index = next((tree.first for tree in find_subtrees("h1")), -1)
    boilerplate_trees = find_subtrees("furniture")
    boilerplate_blocks = _collect_block_indices(
        [
            tree
            for tree in boilerplate_trees
            if is_under_half_page(tree) or not tree.first <= headline_index < tree.stop
        ]
    )
    article_blocks = (
        _collect_block_indices(find_subtrees("article")) - boilerplate_blocks
        or _collect_block_indices(find_subtrees("main")) - boilerplate_blocks
    )
    article_prefix_sums = list(
        accumulate((block in article_blocks for block in all_blocks), initial=0)
    )

    def is_template(tree: Subtree) -> bool:
        is_site_wide = template_shares[tree.digest] >= SITE_WIDE_SHARE
        if (
            article_overlap := article_prefix_sums[tree.stop]
            - article_prefix_sums[tree.first]
        ):
            return (
                is_site_wide
                and tree.kind == "container"
                and 2 * article_overlap <= len(article_blocks)
            )
        return (
            is_site_wide
            or tree.kind not in ("prose", "h1")
            and is_under_half_page(tree)
        )

    recurring_trees = (tree for tree in page.subtrees if tree.digest in template_shares)
    template_blocks = _collect_block_indices(list(filter(is_template, recurring_trees)))
    content_blocks = (
        article_blocks or set(all_blocks) - boilerplate_blocks - page.link_blocks
    ) - template_blocks
    return " ".join(page.blocks[block] for block in sorted(content_blocks)), len(
        template_blocks
    )


def _collect_block_indices(subtrees: list[Subtree]) -> set[int]:
    """Return the indices of the blocks covered by ``subtrees``, which must be in post-order."""
    block_indices: set[int] = set()
    for tree in reversed(subtrees):
        if tree.first not in block_indices:
            block_indices.update(range(tree.first, tree.stop))
    return block_indices

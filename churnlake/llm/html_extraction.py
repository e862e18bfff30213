"""Extract the main content of web pages using per-host voting.

On a single page, a long sidebar can outscore a short article, but pages from the same host share a
layout. Each page therefore votes for its best container's path, both exact and with numbers stripped
from class names. Votes are aggregated per host, and each page is re-parsed using the selected paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.html_blocks import parse_page
from churnlake.llm.tables import broadcast_if_small, stored


def extract_main_text(
    pages: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.2,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, separated by blank lines.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed.
    Character references are decoded, and whitespace within a block is collapsed. A path is selected if
    it has at least ``min_votes`` and ``min_share`` of its host's votes. Pages with no host, or no text
    under a selected path, fall back to their own best container. Null HTML yields an empty string.
    Duplicate rows are preserved, and each one counts as a vote.
    """

    @F.arrow_udf("string")
    def extract_text(html: pa.Array, paths: pa.Array) -> pa.Array:
        texts = (
            parse_page(page.as_py() or "").text(host_paths.as_py() or [])
            for page, host_paths in zip(html, paths)
        )
        return pa.array(texts, pa.string())

    content_paths = broadcast_if_small(
        select_content_paths(pages, min_votes, min_share, url_column, html_column)
    )
    pages_with_host = pages.select(
        _extract_host(F.col(url_column)).alias("host"), F.struct("*").alias("page")
    )
    passthrough_columns = [
        F.col("page")[name].alias(name) for name in pages.drop("text").columns
    ]
    text = extract_text(F.col("page")[html_column], "paths")
    return pages_with_host.join(content_paths, "host", "left").select(
        *passthrough_columns, text.alias("text")
    )


def select_content_paths(
    pages: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.2,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Select ``paths`` per ``host``: exact, then normalized, each ranked by votes and capped at ``1 / min_share``."""

    @F.arrow_udf("array<long>")
    def get_candidate_paths(html: pa.Array) -> pa.Array:
        best = (parse_page(page.as_py() or "").best() for page in html)
        return pa.array(
            (container.paths if container.score > 0 else () for container in best),
            pa.list_(pa.int64()),
        )

    host = _extract_host(F.col(url_column)).alias("host")
    group_keys = ["host", "level"]
    votes = pages.select(
        host,
        F.posexplode_outer(get_candidate_paths(html_column)).alias("level", "path"),
    )
    vote_counts = stored(
        votes.groupBy(*group_keys, "path").agg(F.count("path").alias("votes"))
    )
    totals = vote_counts.groupBy(*group_keys).agg(F.sum("votes").alias("turnout"))
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("votes"), "path")
    )
    top_paths = (
        vote_counts.withColumn("place", rank)
        .filter(F.col("place") <= int(1 / min_share))
        .join(totals, group_keys)
    )
    selected_paths = top_paths.filter(
        (F.col("votes") >= min_votes) & (F.col("votes") >= min_share * F.col("turnout"))
    )
    sorted_paths = F.sort_array(F.collect_list(F.struct("level", "place", "path")))
    return selected_paths.groupBy("host").agg(sorted_paths["path"].alias("paths"))


def _extract_host(url: Column) -> Column:
    host = F.regexp_extract(
        url, r"^\s*(?:(?:[\w+.-]++:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))

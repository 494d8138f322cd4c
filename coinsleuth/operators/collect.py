"""Collection as table operations.

Instead of looping over keys and calling a web service one request at a time, the
requests are derived as a table (keys fanned out over the feed catalogue), joined
to a table of captured responses, and the bodies are parsed on executors. Missing
and failed responses stay visible as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinsleuth.functions.common import landing_name
from coinsleuth.session import cut_lineage

# Common named character references in scraped pages, with their replacement text.
HTML_ENTITIES = [("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'),
                 ("&#39;", "'"), ("&apos;", "'"), ("&amp;", "&")]

TABLE = r"(?is)<table\b[^>]*>(.*?)</table\s*>"
ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
CELL = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"
DATA_CELL = r"(?is)<td\b"


def clean_cell(c: Column) -> Column:
    """Cell text: tags removed, common entities decoded, surrounding spaces trimmed."""
    text = F.regexp_replace(c, r"<[^>]*>", "")
    for entity, value in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(value))
    return F.trim(text)


def html_table_rows(body: Column, index: int = 0) -> Column:
    """Data rows (rows holding td cells) of the ``index``-th table, as arrays of cell text."""
    table = F.get(F.regexp_extract_all(body, F.lit(TABLE), 1), index)
    rows = F.regexp_extract_all(table, F.lit(ROW), 1)
    data = F.filter(rows, lambda r: r.rlike(DATA_CELL))
    return F.transform(data, lambda r: F.transform(
        F.regexp_extract_all(r, F.lit(CELL), 1), clean_cell))


def extract_html_table(pages: DataFrame, columns: list[str], index: int = 0,
                       keep: list[str] | None = None) -> DataFrame:
    """One row per data row of each page's ``index``-th table; cells mapped by position.

    ``row_no`` counts data rows from 1 within each page. A page with no such table
    gives no rows.
    """
    keep = keep or []
    exploded = pages.select(*keep, F.posexplode(html_table_rows(F.col("body"), index))
                            .alias("pos", "cells"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("row_no"),
                           *[F.get(F.col("cells"), i).alias(c) for i, c in enumerate(columns)])


def build_requests(keys: DataFrame, feeds: DataFrame, key_kind: str | None = None) -> DataFrame:
    """Fan each key out to one request per feed of its kind.

    ``keys`` has ``key`` (and ``key_kind`` unless ``key_kind`` is given). The feed
    catalogue is a fixed handful of rows, so it is broadcast.
    """
    if key_kind is not None:
        keys = keys.withColumn("key_kind", F.lit(key_kind))
    url = F.concat(F.col("url_prefix"), F.col("key"), F.coalesce(F.col("url_suffix"), F.lit("")))
    landing = landing_name("key", "landing_suffix")
    return (keys.join(F.broadcast(feeds), "key_kind")
            .select("feed", "key", url.alias("url"), landing.alias("landing_name"), "format"))


def resolve_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach the captured response with exactly the request's url; misses keep NULL status."""
    r = responses.select("url", "status", "body", "next_url")
    return (requests.join(r, "url", "left")
            .withColumn("ok", F.when(F.col("status").isNotNull(), F.col("status") == 200)))


def follow_pagination(starts: DataFrame, responses: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Every captured page reachable from each start url through next-page links.

    ``starts`` has ``start_url``. Returns (start_url, page_no, url, status, body,
    next_url). A link to an uncaptured url ends the listing; no url is visited twice
    in one listing, so every listing ends. ``max_pages`` cuts listings where that is wanted.

    Only urls are followed, and each round doubles the pages known of every listing. Bodies are
    joined once, at the end.
    """
    urls = cut_lineage(responses.select("url", F.col("next_url").alias("link")))
    leap = urls.where(F.col("link").isNotNull()).join(urls.select(F.col("url").alias("link")), "link", "left_semi")
    found = cut_lineage(starts.join(urls.select(F.col("url").alias("start_url")), "start_url", "left_semi")
                        .select("start_url", F.lit(1).alias("page_no"), F.col("start_url").alias("url")))
    known, length = found.count(), 1
    while max_pages is None or length < max_pages:
        further = found.join(leap, "url").select(
            "start_url", (F.col("page_no") + length).alias("page_no"), F.col("link").alias("url"))
        # A listing that comes back to a page keeps its first visit.
        found = cut_lineage(found.unionByName(further).groupBy("start_url", "url")
                            .agg(F.min("page_no").alias("page_no")))
        before, known, length = known, found.count(), 2 * length
        if known == before:
            break
        leap = cut_lineage(leap.join(leap.select(F.col("url").alias("link"), F.col("link").alias("further")), "link")
                           .select("url", F.col("further").alias("link")))
    if max_pages is not None:
        found = found.where(F.col("page_no") <= max_pages)
    return (found.join(responses, "url")
            .select("start_url", "page_no", "url", "status", "body", "next_url"))


def listing_starts(responses: DataFrame) -> DataFrame:
    """Captured urls that no captured response links to as its next page."""
    linked = responses.where(F.col("next_url").isNotNull()).select(F.col("next_url").alias("url"))
    return (responses.select("url").join(linked, "url", "left_anti")
            .select(F.col("url").alias("start_url")))


def feed_of_url(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add ``feed``: the feed whose url prefix is the longest prefix of the url, else NULL.

    The catalogue is a fixed handful of feeds and is broadcast for the prefix test.
    """
    cat = F.broadcast(feeds.select("feed", "url_prefix"))
    hits = (responses.select("url").distinct()
            .join(cat, F.col("url").startswith(F.col("url_prefix")))
            .groupBy("url").agg(F.max_by("feed", F.length("url_prefix")).alias("feed")))
    return responses.join(hits, "url", "left")

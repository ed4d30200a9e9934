"""Main text extraction from web pages using per-host consensus on DOM paths.

Scoring a page in isolation is unreliable: a long biography can outscore the short article beside
it. Since a host reuses a few templates, each page votes for the path of its highest-scoring
container, and a second pass extracts text from all pages at the winning paths. Votes are weighted
by container score, because pages with little article text are the unreliable ones.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.llm.batches import map_values, iter_chunk_slices, sanitize_text
from stocktide.llm.page_outline import Outline
from stocktide.operators.lookups import join_lookup
from stocktide.session import checkpoint_reliably

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"

# Cap the vote weight so that a few very long pages can't dominate a host's result.
_MAX_VOTE_WEIGHT = 5_000

# Up to this many consensus paths are attached to each page of a host; more are matched by a join.
_MAX_INLINE_PATHS = 32


def extract_host(url: Column | str) -> Column:
    """Extract a URL's lower-case host without user info or port, or null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(url), _HOST_PATTERN, 1), F.lit(""))


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_weight_ratio: float = 0.25
) -> DataFrame:
    """Return (host, place, path, votes) for each path with enough support, ranked from place 1.

    A path needs ``min_votes`` votes and ``min_weight_ratio`` of its host's highest path weight.
    Paths are ranked by the fraction of vote weight they win among the pages containing them, since
    a path may hold the article in one template and a teaser in another. Ties are broken by higher
    weight, then by path order. Pages without a host or without text don't vote.
    """
    host_pages = pages.select(extract_host("url").alias("host"), "html").dropna(
        subset="host"
    )
    vote_schema = "array<struct<path: string, chosen: boolean, weight: long>>"
    page_votes = host_pages.select(
        "host",
        F.inline_outer(
            map_values(sanitize_text("html"), _compute_batch_votes, vote_schema)
        ),
    )
    vote_totals = page_votes.groupBy("host", "path").agg(
        F.count_if("chosen").alias("votes"),
        F.sum(F.when(F.col("chosen"), F.col("weight"))).alias("won"),
        F.sum("weight").alias("offered"),
    )
    host_window = Window.partitionBy("host")
    candidates = vote_totals.filter(F.col("votes") >= min_votes)
    candidates = candidates.withColumn(
        "needed", min_weight_ratio * F.max("won").over(host_window)
    )
    rank_window = host_window.orderBy(
        F.try_divide("won", "offered").desc(), F.desc("won"), "path"
    )
    rank = F.row_number().over(rank_window).alias("place")
    return candidates.filter("won >= needed").select("host", rank, "path", "votes")


def extract_main_text(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Extract the article from each full page as (page_id, url, text, path, by_consensus).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed.
    Character references are decoded, and whitespace and block boundaries collapse to single spaces.
    A page with none of its host's consensus paths falls back to its own best container. Null, empty
    or boilerplate-only HTML gives empty text. Every row votes and is returned, including duplicates
    and rows with a null id or URL. Other columns are ignored.

    Args:
        pages: rows with page_id, url and html. Empty input gives empty output.
        winners: :func:`find_consensus_paths` of an earlier crawl; defaults to that of ``pages``.
    """
    winners = find_consensus_paths(pages) if winners is None else winners
    host_pages = pages.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    joined = _with_consensus_paths(host_pages, winners)
    schema = StructType(host_pages.schema.fields[:2])
    schema.add("text", "string").add("path", "string").add("by_consensus", "boolean")
    html = sanitize_text("html").alias("html")
    return joined.select("page_id", "url", html, "paths").mapInArrow(
        _extract_pages, schema
    )


def _with_consensus_paths(pages: DataFrame, winners: DataFrame) -> DataFrame:
    """Add ``paths``: the host's ranked consensus paths, including at least those on the page."""
    has_many_paths = F.count("*").over(Window.partitionBy("host")) > _MAX_INLINE_PATHS
    winners = checkpoint_reliably(
        winners.select("host", "place", "path", has_many_paths.alias("varied"))
    )
    host_paths = _collect_ranked_paths(winners.filter("not varied"), ["host"])
    overflow_paths = winners.filter("varied")
    if overflow_paths.isEmpty():
        return join_lookup(pages, host_paths, ["host"], "left")

    overflow_hosts = checkpoint_reliably(overflow_paths.select("host").distinct())
    page_keys = ["host", "digest"]
    inline_pages, overflow_pages = (
        join_lookup(pages, overflow_hosts, ["host"], how)
        for how in ("left_anti", "left_semi")
    )
    overflow_pages = overflow_pages.withColumn("digest", F.sha2("html", 256))
    paths = map_values(sanitize_text("html"), _extract_container_paths, "array<string>")
    container_paths = checkpoint_reliably(
        overflow_pages.select(
            *page_keys, F.explode_outer(paths).alias("path")
        ).distinct()
    )
    page_paths = _collect_ranked_paths(
        join_lookup(container_paths, overflow_paths, ["host", "path"]), page_keys
    )
    matched = join_lookup(overflow_pages, page_paths, page_keys, "left").drop("digest")
    return join_lookup(inline_pages, host_paths, ["host"], "left").unionByName(matched)


def _collect_ranked_paths(winners: DataFrame, keys: list[str]) -> DataFrame:
    ranked_paths = F.array_sort(F.collect_list(F.struct("place", "path")))["path"]
    return checkpoint_reliably(
        winners.groupBy(*keys).agg(F.array_join(ranked_paths, " ").alias("paths"))
    )


def _extract_container_paths(pages: pa.Array) -> pa.Array:
    return pa.array(
        [Outline(html).paths() for html in pages.to_pylist()], pa.list_(pa.string())
    )


def _compute_batch_votes(pages: pa.Array) -> pa.Array:
    vote_type = pa.struct(
        {"path": pa.string(), "chosen": pa.bool_(), "weight": pa.int64()}
    )
    return pa.array(
        [_compute_page_votes(Outline(html)) for html in pages.to_pylist()],
        pa.list_(vote_type),
    )


def _compute_page_votes(outline: Outline) -> list[tuple[str, bool, int]]:
    """Return (path, whether the page votes for it, page's vote weight) for each path on a page."""
    if not (best := outline.best()):
        return []
    best_path = best.path
    weight = int(min(best.score, _MAX_VOTE_WEIGHT))
    return [(path, path == best_path, weight) for path in outline.paths()]


def _extract_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pages in (
            batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["html"])
        ):
            results = map(
                _extract_page, pages["html"].to_pylist(), pages["paths"].to_pylist()
            )
            texts, paths, by_consensus = zip(*results)
            yield (
                pages.select(["page_id", "url"])
                .append_column("text", pa.array(texts, pages["html"].type))
                .append_column("path", pa.array(paths, pages["html"].type))
                .append_column("by_consensus", pa.array(by_consensus))
            )


def _extract_page(html: str, winners: str | None) -> tuple[str, str | None, bool]:
    outline = Outline(html)
    best = outline.best()
    paths = (winners or "").split()
    # One consensus path may wrap another, in a second template or along with comments and sidebars.
    # Prefer the inner path if it is the page's best container or holds the title plus other text.
    inner_paths = [
        path
        for path in paths
        if best and path == best.path or outline.is_titled_text(path)
    ]
    paths = [
        path
        for path in paths
        if not any(inner.startswith(f"{path}>") for inner in inner_paths)
    ]
    for path in paths:
        if (text := outline.text_at(path)) is not None:
            return text, path, True
    return (outline.text_at(best.path), best.path, False) if best else ("", None, False)

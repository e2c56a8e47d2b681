"""Listings as tables: the current state of a tree and the entries below a request's source.

A listing (``tree_entries``) may hold the same path several times: exact re-listings
and later listings with new sizes and times. Every job here works on the *current*
listing, the latest row per path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.functions.paths import depth, join_path, nth_prefix, prefix_indexes, slash_count, strip_trailing_slash
from skiff.operators.joins import BROADCAST_MAX_ROWS, spread_matches


def current_listing(entries: DataFrame) -> DataFrame:
    """Latest row per path (greatest ``listed_at``, ties: greatest ``entry_id``).

    A ``max(struct)`` aggregate instead of a window: it combines map-side, so a path
    listed many times, or a hot directory, costs one partial row per task.
    Columns: root, path, is_dir, size, mtime_ms, listed_at, entry_id.
    """
    latest = entries.groupBy("path").agg(
        F.max(F.struct("listed_at", "entry_id", "root", "size", "mtime_ms")).alias("r")
    )
    return latest.select(
        F.col("r.root").alias("root"),
        "path",
        F.col("path").endswith("/").alias("is_dir"),
        F.col("r.size").alias("size"),
        F.col("r.mtime_ms").alias("mtime_ms"),
        F.col("r.listed_at").alias("listed_at"),
        F.col("r.entry_id").alias("entry_id"),
    )


def with_source(requests: DataFrame) -> DataFrame:
    """Add ``src`` (source without trailing '/') and ``src_prefix`` (``src + '/'``)."""
    return requests.withColumn("src", strip_trailing_slash("source_path")).withColumn(
        "src_prefix", F.concat(F.col("src"), F.lit("/"))
    )


def path_prefixes(listing: DataFrame, path_col: str = "path", include_self: bool = False) -> DataFrame:
    """One row per listing row and directory prefix of its path (``prefix`` column).

    Prefixes end in '/'. A directory path (ending in '/') is its own prefix only with
    ``include_self``.
    """
    p = F.col(path_col) if include_self else F.regexp_replace(F.col(path_col), "/$", "")
    # Explode slash positions (a generator), then cut each prefix with a plain string
    # function, so the per-row work stays in generated code.
    return (
        listing.withColumn("_p", p)
        .withColumn("_i", F.explode(prefix_indexes(F.col("_p"))))
        .withColumn("prefix", nth_prefix("_p", "_i"))
        .drop("_i", "_p")
    )


def prefixes_at(listing: DataFrame, depths: list[int], path_col: str = "path") -> DataFrame:
    """One row per listing row and prefix of its path at each of ``depths`` (number of '/').

    Only proper prefixes: a path needs more than d slashes (a directory path, ending in
    '/', more than d + 1) to have a prefix of depth d below which it lies.
    """
    depth_of = F.explode(F.array(*[F.lit(d) for d in depths]).cast("array<int>"))
    p = F.expr(f"if(endswith(`{path_col}`, '/'), left(`{path_col}`, length(`{path_col}`) - 1), `{path_col}`)")
    # Plain string functions on exploded rows stay in generated code; a path with fewer slashes is not cut.
    cut = listing.withColumn("_d", depth_of).withColumn("_p", p).withColumn("prefix", F.expr("substring_index(_p, '/', _d)"))
    return cut.where("length(prefix) < length(_p)").withColumn("prefix", F.concat("prefix", F.lit("/"))).drop("_d", "_p")


def entries_under(listing: DataFrame, requests: DataFrame, request_cols: list[str]) -> DataFrame:
    """Current entries strictly below each request's source.

    "Path starts with S + '/'" is turned into an equality join: each path is exploded
    into its directory prefixes (a bounded factor, the path depth) and joined on
    ``prefix = S + '/'``. The request side is broadcast after a size check, so the
    listing is never shuffled on a prefix (every path of a root shares the root prefix,
    which would put a whole root in one task). Where many requests share a source, entries
    are dealt to more tasks first. Adds ``rel_path``.
    """
    req = with_source(requests).select("src_prefix", *request_cols)
    # One small job proves the request side small and reads the source depths.
    stats = req.agg(F.count(F.lit(1)).alias("n"), F.collect_set(slash_count("src_prefix")).alias("d")).first()
    listing = spread_matches(listing, "path", small=req, on="src_prefix")
    if stats["n"] <= BROADCAST_MAX_ROWS:
        req_side = F.broadcast(req)
        # Only prefixes as deep as some source can match: cut just those (a handful of
        # depths) instead of every level of every path.
        exploded = prefixes_at(listing, sorted(int(x) for x in stats["d"]))
    else:
        req_side = req
        exploded = path_prefixes(listing)
    joined = exploded.join(req_side, exploded["prefix"] == req_side["src_prefix"])
    return joined.withColumn(
        "rel_path", F.expr("substring(path, length(src_prefix) + 1)")
    ).drop("prefix")


def nonempty_dirs(listing: DataFrame) -> DataFrame:
    """Directory prefixes (ending in '/') that have at least one current path below them."""
    return path_prefixes(listing.select("path")).select(F.col("prefix").alias("dir")).distinct()


def empty_dirs(listing: DataFrame) -> DataFrame:
    """Current directories with no current path below them: the only ones a copy must create.

    A directory holding only empty directories is not itself empty.
    """
    dirs = listing.where("is_dir")
    return dirs.join(nonempty_dirs(listing), dirs["path"] == F.col("dir"), "left_anti")


def manifest(listing: DataFrame) -> DataFrame:
    """The listing as a manifest: rel_path below the root, is_dir, size, mtime_ms and depth."""
    rel = F.expr("substring(path, length(root) + 1)")
    return (
        listing.where(F.col("path").startswith(F.col("root")) & (F.col("path") != F.col("root")))
        .select("root", "path", rel.alias("rel_path"), "is_dir", "size", "mtime_ms")
        .withColumn("depth", depth("rel_path"))
    )


def target_paths(entries: DataFrame, dest_col: str) -> DataFrame:
    """Add ``target_path``: destination without trailing '/', one '/', then rel_path."""
    return entries.withColumn("target_path", join_path(F.col(dest_col), F.col("rel_path")))

"""File-staging jobs over a folder of tables.

Inputs: ``tree_entries`` (listings of source trees), ``copy_requests`` (copy, sync,
move, fanout and remove requests), ``sync_marks`` (checkpoint marker files) and
``transfer_log`` (per-file status rows of staging runs). Each function takes
``(spark, tables_dir)`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiff.functions.numbers import block_weight
from skiff.functions.paths import collapse_slashes, extension, file_name, join_path, strip_trailing_slash
from skiff.operators import ledger as L
from skiff.operators.copying import write_ledgers
from skiff.operators.balance import balance_files as _balance, effective_caps
from skiff.operators.listing import (
    current_listing,
    empty_dirs as _empty_dirs,
    entries_under,
    manifest,
    nonempty_dirs,
    path_prefixes,
)
from skiff.operators.joins import join_small, small_side, spread_matches
from skiff.session import checkpoint_root, scratch_path
from skiff.sources.tables import Tables

_REQ_COLS = ["request_id", "mode", "destination", "destinations", "checkpoint", "full_refresh",
             "max_paths", "max_bytes"]


def _inputs(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t, current_listing(t("tree_entries"))


def _request_entries(t: Tables, listing: DataFrame, modes: list[str] | None = None) -> DataFrame:
    req = t("copy_requests")
    if modes is not None:
        req = req.where(F.col("mode").isin(*modes))
    return entries_under(listing, req, _REQ_COLS)


def _sharing(requests: DataFrame, *settings: str) -> DataFrame:
    """Requests with ``files_of``: the smallest id of those with the same source and ``settings``.

    Work that depends on nothing else is done for that request alone (``request_id = files_of``).
    """
    alike = Window.partitionBy(strip_trailing_slash("source_path"), *settings)
    return requests.withColumn("files_of", F.min("request_id").over(alike))


def _for_each_request(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of the requests that worked for others, once for each request of :func:`_sharing`."""
    requests = requests.select("files_of", "request_id")
    shared = spread_matches(rows.withColumnRenamed("request_id", "files_of"), "files_of", "rel_path", small=requests, on="files_of")
    return join_small(shared, requests, "files_of", salt_cols=["rel_path"])


def list_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current listing as a manifest: one row per path below each root."""
    _, listing = _inputs(spark, tables_dir)
    return manifest(listing).select(
        "root", "path", "rel_path", "is_dir", "size", "mtime_ms", "depth"
    )


def empty_dirs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories with no current path below them."""
    _, listing = _inputs(spark, tables_dir)
    return _empty_dirs(listing).select("root", "path")


def rebase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target path of every source entry of copy, sync and move requests."""
    t, listing = _inputs(spark, tables_dir)
    req = t("copy_requests").where(
        F.col("mode").isin("copy", "sync", "move")
        & F.col("destination").isNotNull()
        & (F.col("destination") != "")
    )
    e = entries_under(listing, req, ["request_id", "destination"])
    return e.select(
        "request_id", "rel_path", join_path(F.col("destination"), F.col("rel_path")).alias("target_path"), "is_dir"
    )


def _sync_requests(t: Tables) -> DataFrame:
    """Sync requests with ``ckpt`` and ``refresh``, sharing their work where source and both are the same."""
    requests = t("copy_requests").where(F.col("mode") == "sync").withColumns({
        "ckpt": L.checkpoint_dir("checkpoint"), "refresh": F.coalesce("full_refresh", F.lit(False)),
    })
    return _sharing(requests, "ckpt", "refresh")


def _classified(t: Tables, listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Files of sync requests compared with their markers, once for requests that share their work."""
    firsts = requests.where("request_id = files_of")
    files = entries_under(listing, firsts, ["request_id", "ckpt", "full_refresh"]).where(~F.col("is_dir"))
    return L.classify_changes(files, t("sync_marks"))


def changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files of each sync request that must be copied: new, modified, or all on a full refresh."""
    t, listing = _inputs(spark, tables_dir)
    requests = _sync_requests(t)
    c = _classified(t, listing, requests)
    change = F.when(F.col("refresh"), "refresh").otherwise(F.col("state"))
    changed = c.where(F.col("refresh") | (F.col("state") != "unchanged")).select(
        "request_id", "rel_path", "mtime_ms", change.alias("change")
    )
    return _for_each_request(changed, requests).select("request_id", "rel_path", "mtime_ms", "change")


def sync_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sync request: files new, modified and unchanged, and the bytes a sync would copy."""
    t, listing = _inputs(spark, tables_dir)
    requests = _sync_requests(t)
    c = _classified(t, listing, requests)
    state = F.when(F.col("refresh"), "new").otherwise(F.col("state"))
    c = c.withColumn("st", state)
    agg = c.groupBy(F.col("request_id").alias("files_of")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("st") == "new", 1)).alias("n_new"),
        F.count(F.when(F.col("st") == "modified", 1)).alias("n_modified"),
        F.count(F.when(F.col("st") == "unchanged", 1)).alias("n_unchanged"),
        F.sum(F.when(F.col("st") != "unchanged", F.col("size"))).alias("bytes_to_copy"),
    )
    return requests.select("request_id", "files_of").join(agg, "files_of", "left").select(
        "request_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_files", "n_new", "n_modified", "n_unchanged", "bytes_to_copy")],
    )


def weight_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request and block-rounded weight: files and bytes (the summary that plans tasks)."""
    t, listing = _inputs(spark, tables_dir)
    f = _request_entries(t, listing).where(~F.col("is_dir") & F.col("size").isNotNull())
    return (
        f.withColumn("weight", block_weight("size"))
        .groupBy("request_id", "weight")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("n_bytes"))
    )


def _sized_files(listing: DataFrame, requests: DataFrame) -> DataFrame:
    """Files of known size, once for requests of :func:`_sharing` with the same source."""
    f = entries_under(listing, requests.where("request_id = files_of"), ["request_id"])
    return f.where(~F.col("is_dir") & F.col("size").isNotNull()).select("request_id", "rel_path", "size")


def balance_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's files packed into copy tasks by the sequential next-fit rule."""
    t, listing = _inputs(spark, tables_dir)
    requests = _sharing(t("copy_requests"))
    return _balance(_sized_files(listing, requests), effective_caps(requests)).select("request_id", "rel_path", "weight", "bin")


def copy_task_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which files changed since the last sync, and how they split into balanced copy tasks."""
    t, listing = _inputs(spark, tables_dir)
    requests = _sync_requests(t)
    c = _classified(t, listing, requests).where(F.col("size").isNotNull())
    changed = c.where(F.col("refresh") | (F.col("state") != "unchanged"))
    bins = _balance(changed.select("request_id", "rel_path", "size"), effective_caps(requests))
    return bins.groupBy("request_id", "bin").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("n_bytes")
    )


def _creatable(t: Tables, listing: DataFrame, modes: list[str]) -> DataFrame:
    """Entries a copy must create: every file and every directory with nothing below it."""
    e = _request_entries(t, listing, modes)
    nonempty = nonempty_dirs(listing)
    dirs = e.where("is_dir").join(nonempty, F.col("path") == F.col("dir"), "left_anti")
    return e.where(~F.col("is_dir")).unionByName(dirs)


def copy_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned status rows of each copy request: every file plus empty directories."""
    t, listing = _inputs(spark, tables_dir)
    e = _creatable(t, listing, ["copy"]).where(
        F.col("destination").isNotNull() & (F.col("destination") != "")
        & ~F.col("destination").contains("{0}")
    )
    return e.select(
        "request_id",
        "rel_path",
        join_path(F.col("destination"), F.col("rel_path")).alias("target_path"),
        "is_dir",
        F.when(F.col("is_dir"), F.lit(0).cast("long")).otherwise(F.col("size")).alias("bytes"),
        "mtime_ms",
    )


def _fanout_targets(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("mode") == "fanout").select(
        "request_id",
        F.explode(F.array_distinct(F.filter("destinations", lambda d: d.isNotNull() & (d != "")))).alias("dest"),
    )


def fanout_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One source tree copied to many targets at once: one row per target and entry."""
    t, listing = _inputs(spark, tables_dir)
    e = _creatable(t, listing, ["fanout"])
    targets = _fanout_targets(t("copy_requests"))
    # One request may hold most entries: the targets side (requests x targets) is
    # broadcast after a size check, or salted by entry when it is large.
    j = join_small(e.select("request_id", "rel_path", "is_dir", "size"), targets, "request_id", salt_cols=["rel_path"])
    return j.select(
        "request_id",
        "dest",
        "rel_path",
        join_path(F.col("dest"), F.col("rel_path")).alias("target_path"),
        F.when(F.col("is_dir"), F.lit(0).cast("long")).otherwise(F.col("size")).alias("bytes"),
    )


def move_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a move may delete: confirmed files, then directories left empty, then the root."""
    t, listing = _inputs(spark, tables_dir)
    checkpoint_root(spark)
    # Entries feed three branches (files, directories, roots): write them once.
    e = _request_entries(t, listing, ["move"]).select("request_id", "path", "rel_path", "is_dir", "src_prefix").checkpoint()
    confirmed = (
        t("transfer_log").where(F.col("action") == "copied").select("request_id", "rel_path").distinct()
    )
    files = e.where(~F.col("is_dir")).join(
        confirmed.withColumn("ok", F.lit(True)), ["request_id", "rel_path"], "left"
    ).withColumn("removed", F.coalesce("ok", F.lit(False)))
    blocked = (
        path_prefixes(files.where(~F.col("removed")).select("request_id", "path"))
        .select("request_id", F.col("prefix").alias("path"))
        .distinct()
        .withColumn("blocked", F.lit(True))
    )
    roots = e.groupBy("request_id").agg(F.first("src_prefix").alias("path")).select(
        "request_id", "path", F.lit("").alias("rel_path"), F.lit(True).alias("is_dir")
    )
    dirs = e.where("is_dir").select("request_id", "path", "rel_path", "is_dir").unionByName(roots)
    dirs = dirs.join(blocked, ["request_id", "path"], "left").withColumn(
        "removed", F.col("blocked").isNull()
    )
    return files.select("request_id", "rel_path", "is_dir", "removed").unionByName(
        dirs.select("request_id", "rel_path", "is_dir", "removed")
    )


def remove_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletion phases of each remove request: files, directories deepest first, then the root."""
    t, listing = _inputs(spark, tables_dir)
    req = t("copy_requests").where(F.col("mode") == "remove").select("request_id")
    checkpoint_root(spark)
    # Entries feed the depth, phase and root branches: write them once.
    e = _request_entries(t, listing, ["remove"]).select("request_id", "rel_path", "is_dir").checkpoint()
    e = e.withColumn(
        "dir_depth", F.when(F.col("is_dir"), F.length("rel_path") - F.length(F.regexp_replace("rel_path", "/", "")))
    )
    maxd = e.groupBy("request_id").agg(F.max("dir_depth").alias("max_depth"))
    e = e.join(maxd, "request_id").withColumn(
        "phase", F.when(F.col("is_dir"), 1 + F.col("max_depth") - F.col("dir_depth")).otherwise(0).cast("int")
    )
    top = e.groupBy("request_id").agg((F.max("phase") + 1).cast("int").alias("root_phase"))
    root_rows = req.join(top, "request_id", "left").select(
        "request_id",
        F.lit("").alias("rel_path"),
        F.lit(True).alias("is_dir"),
        F.col("root_phase").alias("phase"),
        F.col("root_phase").isNotNull().alias("found"),
    )
    return e.select("request_id", "rel_path", "is_dir", "phase", F.lit(True).alias("found")).unionByName(root_rows)


def load_sync_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoint markers as a ledger table: one mtime per normalised marker path."""
    t = Tables(spark, tables_dir)
    return L.load_ledger(t("sync_marks")).select("marker_path", "checkpoint", "mtime_ms", "written_at")


def update_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checkpoint ledger after merging the copies logged by sync runs."""
    t = Tables(spark, tables_dir)
    old = L.load_ledger(t("sync_marks")).select("marker_path", "mtime_ms")
    req = t("copy_requests").where(F.col("mode") == "sync").withColumn("ckpt", L.checkpoint_dir("checkpoint"))
    req = req.where(F.col("ckpt").isNotNull())
    log = t("transfer_log").where((F.col("action") == "copied") & F.col("mtime_ms").isNotNull())
    upd = log.join(req.select("request_id", "ckpt"), "request_id").withColumn(
        "marker_path", L.marker_key(F.col("ckpt"), "rel_path")
    )
    upd = upd.groupBy("marker_path").agg(
        F.max(F.struct("finished_at", "attempt", "mtime_ms")).alias("r")
    ).select("marker_path", F.col("r.mtime_ms").alias("mtime_ms"))
    dropped = req.where(F.coalesce("full_refresh", F.lit(False))).select(
        F.concat(F.col("ckpt"), F.lit("/")).alias("prefix")
    )
    return L.update_ledger(old, upd, dropped)


def incremental_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger each sync request leaves when every copy succeeds."""
    t, listing = _inputs(spark, tables_dir)
    requests = _sync_requests(t)
    c = _classified(t, listing, requests)
    copied = c["refresh"] | (c["state"] != "unchanged")
    ledger = c.select("request_id", "rel_path", "marker_path", "mtime_ms", copied.alias("copied"))
    return _for_each_request(ledger, requests).select(ledger.columns)


def stale_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markers of sync requests whose source file no longer exists."""
    t, listing = _inputs(spark, tables_dir)
    requests = _sharing(
        t("copy_requests").where(F.col("mode") == "sync").withColumn("ckpt", L.checkpoint_dir("checkpoint")).where("ckpt is not null"), "ckpt")
    firsts = requests.where("request_id = files_of")
    marks = t("sync_marks").select(collapse_slashes("marker_path").alias("marker_path")).distinct()
    under = L.markers_under(marks, firsts.select("request_id", "ckpt"))
    files = entries_under(listing, firsts, ["request_id"]).where(~F.col("is_dir")).select("request_id", "rel_path")
    stale = under.join(files, ["request_id", "rel_path"], "left_anti")
    return _for_each_request(stale, requests).select("request_id", "marker_path", "rel_path")


def validate_copy_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first problem of every staging request, so bad requests are rejected before copying."""
    t = Tables(spark, tables_dir)
    req = t("copy_requests")
    src = strip_trailing_slash("source_path")
    req = req.withColumn("src", src)
    # Sources with at least one listed path below them: explode listing prefixes, keep
    # those equal to a request's source (broadcast request side), then deduplicate.
    wanted, _ = small_side(req.select(F.concat(F.col("src"), F.lit("/")).alias("sp")).distinct())
    prefixes = path_prefixes(t("tree_entries").select("path"), include_self=True).select(F.col("prefix").alias("sp"))
    found = prefixes.join(wanted, "sp", "left_semi").distinct()
    req = req.join(found, F.concat(F.col("src"), F.lit("/")) == F.col("sp"), "left")
    dests = F.when(
        F.col("mode") == "fanout",
        F.filter("destinations", lambda d: d.isNotNull() & (d != "")),
    ).otherwise(
        F.when(F.col("destination").isNotNull() & (F.col("destination") != ""), F.array("destination"))
        .otherwise(F.array().cast("array<string>"))
    )
    req = req.withColumn("dests", F.transform(dests, lambda d: F.regexp_replace(d, "/+$", "")))
    raw_dests = F.when(F.col("mode") == "fanout", F.coalesce("destinations", F.array().cast("array<string>"))).otherwise(
        F.array("destination")
    )
    ck = strip_trailing_slash("checkpoint")
    has_ck = F.col("checkpoint").isNotNull() & (F.col("checkpoint") != "")

    def overlaps(a, b):
        return (a == b) | a.startswith(F.concat(b, F.lit("/"))) | b.startswith(F.concat(a, F.lit("/")))

    ck_overlap = has_ck & (
        overlaps(ck, F.col("src"))
        | F.exists("dests", lambda d: overlaps(ck, d))
    )
    problem = (
        F.when(~F.col("source_path").contains(":/") | F.col("source_path").contains(":///"), "bad_source")
        .when(F.col("sp").isNull(), "missing_source")
        .when(F.col("mode") == "remove", None)
        .when(F.size("dests") == 0, "no_destination")
        .when(F.exists(raw_dests, lambda d: F.coalesce(d.contains("{0}"), F.lit(False))), "unfilled_destination")
        .when(ck_overlap, "checkpoint_overlap")
    )
    return req.select("request_id", problem.isNull().alias("valid"), problem.alias("problem"))


def tree_usage_by_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes anywhere below each directory, roots included."""
    _, listing = _inputs(spark, tables_dir)
    ex = path_prefixes(listing.select("root", "path", "is_dir", "size"), include_self=True)
    ex = ex.where(F.length("prefix") > F.length("root"))
    roots = listing.select("root", "path", "is_dir", "size").withColumn("prefix", F.col("root"))
    allp = ex.unionByName(roots)
    return allp.groupBy("root", F.col("prefix").alias("dir")).agg(
        F.count(F.when(~F.col("is_dir"), 1)).alias("n_files"),
        F.coalesce(F.sum(F.when(~F.col("is_dir"), F.col("size"))), F.lit(0)).cast("long").alias("n_bytes"),
    )


def usage_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes per root and lower-cased file extension."""
    _, listing = _inputs(spark, tables_dir)
    f = listing.where(~F.col("is_dir")).withColumn("extension", extension(file_name("path")))
    return f.groupBy("root", "extension").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("n_bytes"),
    )


def listing_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files seen with different sizes or mtimes across listings."""
    t = Tables(spark, tables_dir)
    e = t("tree_entries").where(~F.col("path").endswith("/"))
    g = e.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("size", "mtime_ms")).alias("n_versions"),
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
    )
    return g.where(F.col("n_versions") > 1)


def largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest current files of each root."""
    from pyspark.sql import Window

    _, listing = _inputs(spark, tables_dir)
    f = listing.where(~F.col("is_dir") & F.col("size").isNotNull()).select("root", "path", "size")
    # row_number() <= k lets Spark insert a map-side group limit before the shuffle,
    # so a root holding most files ships only k rows per task.
    w = Window.partitionBy("root").orderBy(F.col("size").desc(), F.col("path"))
    return f.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10).select(
        "root", F.col("rank").cast("int").alias("rank"), "path", "size"
    )


def approx_distinct_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paths per root (HyperLogLog++, about 1% error)."""
    t = Tables(spark, tables_dir)
    return t("tree_entries").groupBy("root").agg(
        F.approx_count_distinct("path", rsd=0.01).cast("double").alias("n_paths_est")
    )


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of current file sizes per root.

    The size of rank floor(q * (n - 1)) in ascending order. Files are counted per size, and
    sizes per bucket of similar ones; running totals over a root's few hundred buckets tell
    which bucket holds a rank, and only that bucket's sizes are put in order.
    """
    _, listing = _inputs(spark, tables_dir)
    sizes = (
        listing.where(~F.col("is_dir") & F.col("size").isNotNull()).groupBy("root", "size").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bucket", F.floor(16 * F.log2(F.col("size") + 1)))
    )
    root = Window.partitionBy("root")
    buckets = (
        sizes.groupBy("root", "bucket").agg(F.sum("n").alias("n"))
        .withColumn("before", F.sum("n").over(root.orderBy("bucket")) - F.col("n")).withColumn("total", F.sum("n").over(root))
    )
    quantiles = F.array(*[F.struct(F.lit(c).alias("name"), F.lit(q).alias("q")) for c, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])
    wanted = (
        buckets.select("root", "bucket", "n", "before", "total", F.inline(quantiles))
        .withColumn("rank", F.floor(F.col("q") * (F.col("total") - 1)) - F.col("before"))
        .where("rank >= 0 and rank < n").select("root", "bucket", "name", "rank")
    )
    placed = sizes.join(wanted, ["root", "bucket"]).withColumn(
        "reached", F.sum("n").over(Window.partitionBy("root", "bucket", "name").orderBy("size"))
    )
    at_rank = placed.where("rank < reached and rank >= reached - n")
    return at_rank.groupBy("root").agg(*[F.max(F.when(F.col("name") == c, F.col("size"))).alias(c) for c in ("p50", "p90", "p99")])


def copy_task_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How even each request's copy tasks are: tasks, files and bytes of the largest task
    against the mean, from the next-fit packing of its current files.

    A max/mean far above 1 means a few tasks will run long; lowering max_bytes or
    max_paths for that request evens them out. Requests with the same source and caps have
    the same tasks, so their files are packed once.
    """
    t, listing = _inputs(spark, tables_dir)
    requests = _sharing(t("copy_requests"))
    alike = Window.partitionBy("files_of", "cap_paths", "max_bytes_eff")
    caps = effective_caps(requests).withColumn("tasks_of", F.min("request_id").over(alike))
    bins = _balance(_sized_files(listing, requests), caps.where("request_id = tasks_of").drop("tasks_of"))
    per_bin = bins.groupBy("request_id", "bin").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("weight").alias("weight")
    )
    balance = per_bin.groupBy(F.col("request_id").alias("tasks_of")).agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.max("n_files").alias("max_files"),
        F.max("weight").alias("max_weight"),
        F.avg("weight").alias("mean_weight"),
    ).withColumn("imbalance", F.col("max_weight") / F.col("mean_weight"))
    return caps.select("request_id", "tasks_of").join(balance, "tasks_of").drop("tasks_of")


def adopt_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledgers of sync requests taken over from marker files of earlier syncs.

    Each request's ledger is stored in the form that ``sync_tree`` reads, so that its first sync
    copies only files that changed. ``unchanged`` tells which ones it will skip.
    """
    t, listing = _inputs(spark, tables_dir)
    requests = t("copy_requests").where("mode = 'sync' and not coalesce(full_refresh, false) and checkpoint <> ''")
    found = L.markers_under(L.load_ledger(t("sync_marks")), requests.select("request_id", L.checkpoint_dir("checkpoint").alias("ckpt")))
    found = found.where("rel_path <> ''").join(L.load_ledger(t("sync_marks")).select("marker_path", "mtime_ms"), "marker_path")
    sources = requests.select("request_id", strip_trailing_slash("source_path").alias("source"))
    named = join_small(found, sources, "request_id").withColumn("path", join_path(F.col("source"), F.col("rel_path")))
    files = listing.select("path", F.col("mtime_ms").alias("listed_ms"))
    ledgers = named.join(files, "path", "left").select(
        "request_id", "rel_path", "mtime_ms", F.coalesce(F.col("mtime_ms") == F.col("listed_ms"), F.lit(False)).alias("unchanged")
    ).checkpoint()
    write_ledgers(ledgers, scratch_path(spark, "adopted-ledgers"))
    return ledgers


def move_with_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which files each move with a checkpoint copies, and which it only has to delete.

    A file's listed version is at the target already if a marker or the status log says so.
    ``skiff.operators.copying.move_tree`` moves a real tree by the same rule.
    """
    t, listing = _inputs(spark, tables_dir)

    def overlap(a: str, b: str):
        one, other = F.concat(a, F.lit("/")), F.concat(b, F.lit("/"))
        return one.startswith(other) | other.startswith(one)

    requests = t("copy_requests").where("mode = 'move' and destination <> '' and not contains(destination, '{0}')").withColumns({
        "source": strip_trailing_slash("source_path"), "target": strip_trailing_slash("destination"), "ckpt": L.checkpoint_dir("checkpoint"),
    }).where(F.col("ckpt").isNotNull() & ~overlap("ckpt", "source") & ~overlap("ckpt", "target"))
    files = entries_under(listing, requests, ["request_id", "target", "ckpt"]).where(~F.col("is_dir")).withColumn(
        "marker_path", L.marker_key("ckpt", "rel_path"))
    marked = L.marker_values(t("sync_marks")).select(F.col("marker_path").alias("key"), F.explode("vals").alias("mtime_ms"), F.lit(True).alias("marked"))
    logged = t("transfer_log").where("action = 'copied'").select("request_id", "rel_path", "mtime_ms").distinct().withColumn("logged", F.lit(True))
    found = files.withColumn("key", collapse_slashes("marker_path")).join(marked, ["key", "mtime_ms"], "left").join(
        logged, ["request_id", "rel_path", "mtime_ms"], "left")
    return found.select(
        "request_id", "rel_path", F.concat("target", F.lit("/"), "rel_path").alias("target_path"), "marker_path", "mtime_ms",
        F.coalesce("marked", "logged", F.lit(False)).alias("confirmed"),
    ).select("request_id", "rel_path", "target_path", "marker_path", "mtime_ms", (~F.col("confirmed")).alias("copied"))

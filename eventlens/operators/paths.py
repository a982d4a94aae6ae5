"""Paths through the shop that many browsers take within a visit.

A visit holds a path if it views the path's pages in this order, each later than the one before;
other pages may lie between. Paths grow page by page. Of each visit and path only the earliest time
at which the path is complete is kept, which decides whether a further page can follow.

A path is extended only where both halves of the longer one (without its first and without its last
page) are frequent. Busy browsers, such as crawlers, have long visits that hold a great many paths
nobody else takes: theirs are counted only for paths that the other browsers, plus every busy one,
could make frequent. This leaves nothing out.

The rows of visits and the paths they hold are many, so they carry numbers instead of addresses, and
a path meets its visit before it is extended: what is moved grows with the paths held, not with the
pages that could follow them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import page_path
from eventlens.sources.tables import ensure_checkpoint_dir

#: A path counts as frequent from this many browsers on, and from one in this many of all browsers.
MIN_BROWSERS = 10
ONE_IN = 200
#: Page views from which a visit is long.
LONG_VISIT = 30
#: Tables of paths are sent to every task up to this many rows; larger ones are joined by shuffling.
SENT_ROWS = 500_000


def _sent(paths: DataFrame) -> DataFrame:
    return F.broadcast(paths) if paths.limit(SENT_ROWS + 1).count() <= SENT_ROWS else paths


def _extended(held: DataFrame, visits: DataFrame, longer: Column, steps: DataFrame | None) -> DataFrame:
    """``held`` paths with one more page: any that the visit views later, or only those of ``steps``."""
    after = F.transform("pages", lambda p: F.struct(
        p["page"].alias("next_page"), F.get(F.filter(p["times"], lambda t: t > F.col("done_ts")), F.lit(0)).alias("later_ts")))
    rows = held.join(visits, "visit").select("visit", "browser", "is_busy", "path", F.inline(after)).where("later_ts is not null")
    if steps is not None:
        rows = rows.join(steps, ["path", "next_page"])
    return rows.select("visit", "browser", "is_busy", longer.alias("path"), F.col("later_ts").alias("done_ts"))


def _support(held: DataFrame) -> DataFrame:
    """Browsers and visits of each path; a browser's visits are added up before browsers are counted."""
    return held.groupBy("path", "browser").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("path").agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("sessions"))


def _frequent(held: DataFrame, needed: int, n_busy: int) -> DataFrame:
    """Paths of ``needed`` browsers or more, with their support."""
    usual = _support(held.where("not is_busy")).where(F.col("users") + n_busy >= needed).checkpoint()
    if not n_busy:
        return usual
    busy = _support(held.where("is_busy").join(_sent(usual.select("path")), "path", "left_semi"))
    return usual.unionByName(busy).groupBy("path").agg(F.sum("users").alias("users"), F.sum("sessions").alias("sessions")) \
        .where(F.col("users") >= needed).checkpoint()


def _next_steps(frequent: DataFrame) -> DataFrame:
    """The paths that join two frequent ones overlapping in all but their ends."""
    length = F.size("names")
    ends = frequent.select(F.slice("names", 1, length - 1).alias("middle"), F.col("last_page").alias("next_page"), F.element_at("names", -1).alias("name"))
    return frequent.select("path", "names", F.slice("names", 2, length - 1).alias("middle")).join(ends, "middle") \
        .select("path", "next_page", F.monotonically_increasing_id().alias("longer"), F.concat("names", F.array("name")).alias("names")).checkpoint()


def _numbered_visits(seen: DataFrame, browsers: DataFrame, pages: DataFrame, long_visit: int) -> DataFrame:
    """One row per visit: its number, its browser's, whether it is long, and when it views each of ``pages``."""
    return seen.join(_sent(pages), "name", "left").groupBy("session_key", "user_pseudo_id").agg(
        (F.sum(F.size("times")) >= long_visit).alias("is_long"),
        F.collect_list(F.when(F.col("page").isNotNull(), F.struct("page", "times"))).alias("pages")) \
        .join(browsers, "user_pseudo_id").select(F.monotonically_increasing_id().alias("visit"), "browser", "is_long", "pages").checkpoint()


def frequent_page_paths(events: DataFrame, min_browsers: int = MIN_BROWSERS, one_in: int = ONE_IN, long_visit: int = LONG_VISIT) -> DataFrame:
    """``path``, ``pages``, ``users`` and ``sessions`` of every frequent path of two or more pages."""
    ensure_checkpoint_dir(events.sparkSession)
    views = events.where("event_name = 'page_view' and session_key is not null and user_pseudo_id is not null and page_location is not null")
    seen = views.groupBy("session_key", "user_pseudo_id", page_path(F.col("page_location")).alias("name")) \
        .agg(F.sort_array(F.collect_set("event_ts")).alias("times")).checkpoint()
    browsers = seen.select("user_pseudo_id").distinct().withColumn("browser", F.monotonically_increasing_id()).checkpoint()
    needed = max(min_browsers, -(-browsers.count() // one_in))

    # Few pages are frequent, as each takes a share of all browsers, so one task can number them.
    pages = seen.select("name", "user_pseudo_id").distinct().groupBy("name").count().where(F.col("count") >= needed) \
        .select("name", (F.row_number().over(Window.orderBy("name")) - 1).cast("long").alias("page")).checkpoint()
    n_pages = pages.count()
    visits = _numbered_visits(seen, browsers, pages, long_visit)
    busy = visits.where("is_long").select("browser", F.lit(True).alias("is_busy")).distinct()
    n_busy = busy.count()
    if n_busy >= needed:  # they could make any path frequent by themselves
        busy, n_busy = busy.limit(0), 0
    visits = visits.where(F.size("pages") > 0).join(_sent(busy), "browser", "left") \
        .select("visit", "browser", F.coalesce("is_busy", F.lit(False)).alias("is_busy"), "pages").repartition("visit").checkpoint()

    held = visits.select("visit", F.explode("pages").alias("p")).select("visit", F.col("p.page").alias("path"), F.get("p.times", F.lit(0)).alias("done_ts"))
    longer = _extended(held, visits, F.col("path") * n_pages + F.col("next_page"), None)
    first, last = pages.select(F.col("page").alias("first_page"), F.col("name").alias("first")), pages.select(F.col("page").alias("last_page"), "name")
    frequent = _frequent(longer, needed, n_busy)
    frequent = frequent.withColumns({"first_page": F.floor(F.col("path") / n_pages), "last_page": F.col("path") % n_pages}) \
        .join(first, "first_page").join(last, "last_page").select("path", "last_page", F.array("first", "name").alias("names"), "users", "sessions").checkpoint()
    found = frequent
    while not frequent.isEmpty():
        steps = _next_steps(frequent)
        held = longer.join(_sent(frequent.select("path")), "path", "left_semi").select("visit", "path", "done_ts").checkpoint()
        longer = _extended(held, visits, F.col("longer"), _sent(steps.select("path", "next_page", "longer")))
        named = steps.select(F.col("longer").alias("path"), F.col("next_page").alias("last_page"), "names")
        frequent = _frequent(longer, needed, n_busy).join(named, "path").select(*found.columns).checkpoint()
        found = found.unionByName(frequent)
    return found.select(F.array_join("names", " > ").alias("path"), F.size("names").cast("long").alias("pages"), "users", "sessions")

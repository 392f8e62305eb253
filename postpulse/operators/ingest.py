"""Collecting posts: run search requests against the post archive and land
the matches as text rows in the raw layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.convert import millis_to_timestamp, to_text
from ..functions.dates import as_date
from .common import bounded_broadcast, stored, text_key
from .search import check_requests, match_queries, query_words, within_bounds, newest_first

POSTS_PER_REQUEST = 1000
# Days since 1970 are cut into intervals of 1, 2, 4, ... up to 2**DAY_BITS days.
DAY_BITS = 16
HOUR = 3_600_000  # milliseconds
# Stands for the time of a post without one, before all others.
UNTIMED = -2**63
# What tells captures of a post apart and orders them.
CAPTURE = ["id", "_h1", "_h2", "created_at", "nlikes", "nreplies", "nretweets"]


def text_fields(archive: DataFrame) -> list[Column]:
    """The 38 post fields as text, in raw column order.

    NULL stays NULL, integers are decimal, booleans 'true'/'false', lists and
    structs compact JSON, and ``created_at`` milliseconds followed by '.0'.
    """
    types = {f.name: f.dataType for f in archive.schema.fields}
    cols = []
    for name in schemas.POST_FIELDS:
        if name == "created_at":
            c = F.concat(F.col(name).cast("string"), F.lit(".0"))
        else:
            c = to_text(F.col(name), types[name])
        cols.append(c.alias(name))
    return cols


def to_raw(rows: DataFrame, search: Column, character: Column, ingest_date: Column,
           extra: tuple[Column, ...] = ()) -> DataFrame:
    """Archive rows to the 40-column raw layout, followed by ``extra`` columns."""
    fields = [c if name != "search" else search.alias("search")
              for name, c in zip(schemas.POST_FIELDS, text_fields(rows))]
    return rows.select(*fields, character.alias("character"),
                       ingest_date.alias("_data_ingest_date"), *extra)


def _keyed(archive: DataFrame) -> DataFrame:
    h1, h2 = text_key("tweet")
    return archive.withColumn("_h1", h1).withColumn("_h2", h2)


def archive_query_matches(archive: DataFrame, queries: DataFrame,
                          query_col: str = "query") -> DataFrame:
    """Every archive row with each distinct query it satisfies (column ``query``)."""
    keyed = _keyed(archive)
    keys = ["id", "_h1", "_h2"]
    words = query_words(queries, query_col)
    matched = match_queries(keyed.select(*keys, "tweet"), keys, "tweet", words)
    return keyed.join(matched, keys)


def _day(t: Column) -> Column:
    """Day number of a time, the nearest one that intervals cover; day 0 for NULL."""
    return F.coalesce(F.greatest(F.lit(0), F.least(F.unix_date(F.to_date(t)), F.lit(2**DAY_BITS - 1))), F.lit(0))


def window_intervals(windows: DataFrame) -> DataFrame:
    """Each window (since, until) once per interval (_level, _block) of its days.

    A block of level k holds 2**k days from a multiple of 2**k on.  A window,
    however long or open, takes two blocks of a level at most, and no day lies
    in two of its blocks.  One that ends before it begins yields no row."""
    start = F.when(F.col("since").isNull(), 0).otherwise(_day(F.col("since")))
    stop = F.when(F.col("until").isNull(), 2**DAY_BITS).otherwise(_day(F.col("until")) + 1)
    blocks = []
    for level in range(DAY_BITS + 1):
        low, high = F.ceil(start / 2**level).cast("int"), F.floor(stop / 2**level).cast("int")
        blocks += [F.when((low < high) & (low % 2 == 1), F.struct(F.lit(level).alias("_level"), low.alias("_block"))),
                   F.when((low < high) & (high % 2 == 1), F.struct(F.lit(level).alias("_level"), (high - 1).alias("_block")))]
    return windows.select("*", F.explode(F.array_compact(F.array(*blocks))).alias("_i")).select("*", "_i.*").drop("_i")


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with their window; requests that ask for the same share one."""
    return check_requests(requests).where("valid").select(
        "request_id", "character", F.struct(F.col("search_query").alias("query"), "since", "until").alias("window"))


def window_matches(valid: DataFrame, archive: DataFrame) -> DataFrame:
    """Every archive row in each distinct window of requests that it matches.

    A match carries one key per length of interval in use and joins windows by
    equality, so it only meets those that cover its day; the exact bounds are
    checked behind the join."""
    windows = window_intervals(valid.select("window").distinct().select("window", "window.*"))
    levels = [r[0] for r in windows.select("_level").distinct().collect()]
    t = millis_to_timestamp("created_at")
    keys = F.array(*[F.struct(F.lit(level).alias("_level"), F.shiftright(_day(t), level).alias("_block")) for level in levels])
    if not levels:
        keys = F.array().cast("array<struct<_level:int,_block:int>>")
    matches = archive_query_matches(archive, valid.select("window.query")).select("*", F.explode(keys).alias("_i"))
    joined = matches.select("*", "_i.*").drop("_i").join(bounded_broadcast(windows), ["query", "_level", "_block"])
    return joined.where(within_bounds(t, F.col("since"), F.col("until"))).drop("query", "since", "until", "_level", "_block")


def request_matches(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Archive rows matched by each valid request within its time bounds: the
    archive columns plus request_id, character, search_query."""
    valid = valid_requests(requests)
    return (window_matches(valid, archive).join(bounded_broadcast(valid), "window")
            .withColumn("search_query", F.col("window.query")).drop("window", "_h1", "_h2"))


def placed_matches(valid: DataFrame, archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every query's matches numbered from the newest on, and the numbers that
    each distinct window of requests covers.

    A window covers neighbours in this order, so only its two edges are looked
    up and no post meets the windows around it.  Matches are numbered hour by
    hour, behind those of later hours.  Posts older than every window, or newer,
    are left out before they are searched.

    Returns matches (query, _time, _place, CAPTURE) and windows (window, query,
    _low, _high, _before, _upto, _posts): times from _low on, before _high, are
    the places after _before, up to _upto; _posts counts the pairs of id and time there."""
    timed = F.when(F.col("since").isNull() & F.col("until").isNull(), UNTIMED)
    windows = valid.select("window").distinct().select("window", "window.*").select(
        "window", "query", timed.otherwise(F.coalesce(F.unix_millis("since"), F.lit(UNTIMED + 1))).alias("_low"),
        F.coalesce(F.unix_millis("until") + 1000, F.lit(2**63 - 1)).alias("_high"))
    edges = windows.select("query", F.explode(F.array("_low", "_high")).alias("_time"), F.lit(True).alias("_edge")).distinct()
    since, until = windows.agg(F.min("_low"), F.max("_high")).first()
    time = F.coalesce("created_at", F.lit(UNTIMED))
    covered = archive.where((time >= F.lit(since)) & (time < F.lit(until)))
    found = archive_query_matches(covered, valid.select("window.query")).select(
        "query", time.alias("_time"), F.lit(False).alias("_edge"), *CAPTURE)
    order = Window.partitionBy("query", "_hour").orderBy(F.desc("_time"), "_edge", *newest_first(), "_h1", "_h2")
    repeated = F.lag(F.struct("_time", "id")).over(order).eqNullSafe(F.struct("_time", "id"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = stored(
        found.unionByName(edges, allowMissingColumns=True).withColumn("_hour", F.floor(F.col("_time") / HOUR))
        .withColumn("_new", ~F.col("_edge") & ~repeated)
        .withColumn("_place", F.count_if(~F.col("_edge")).over(so_far))
        .withColumn("_posts", F.count_if("_new").over(so_far)).drop("_new"), "numbered-matches")
    later = Window.partitionBy("query").orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = numbered.groupBy("query", "_hour").agg(F.max("_place").alias("_n"), F.max("_posts").alias("_p")).select(
        "query", "_hour", *(F.coalesce(F.sum(c).over(later), F.lit(0)).alias(c) for c in ("_n", "_p")))
    placed = (numbered.join(bounded_broadcast(hours), ["query", "_hour"])
              .withColumn("_place", F.col("_place") + F.col("_n")).withColumn("_posts", F.col("_posts") + F.col("_p")))
    edge = placed.where("_edge")
    high = edge.select("query", F.col("_time").alias("_high"), F.col("_place").alias("_before"), F.col("_posts").alias("_p"))
    low = edge.select("query", F.col("_time").alias("_low"), F.col("_place").alias("_upto"), "_posts")
    windows = windows.join(high, ["query", "_high"]).join(low, ["query", "_low"]).select(
        "window", "query", "_low", "_high", "_before", F.greatest("_before", "_upto").alias("_upto"),
        F.greatest(F.lit(0), F.col("_posts") - F.col("_p")).alias("_posts"))
    return placed.where("not _edge").select("query", "_time", "_place", *CAPTURE), windows


def newest_matches(requests: DataFrame, archive: DataFrame, limit: int) -> DataFrame:
    """The newest ``limit`` of ``request_matches`` per request.

    These are neighbours among the numbered matches of the query.  Whole archive
    rows are read for what is kept, beside a broadcast while that is small
    enough, and repeated for the requests that hold them last."""
    valid = valid_requests(requests)
    matches, windows = placed_matches(valid, archive)
    last = F.least(F.col("_upto"), F.col("_before") + limit)
    asked = (valid.join(windows.withColumn("_last", last).where("_before < _last"), "window")
             .groupBy("query", "_before", "_last").agg(F.collect_list(F.struct("request_id", "character")).alias("_requests")))
    # As many places as a request may hold make a block, so it meets two at most.
    block = F.floor(F.col("_place") / limit).alias("_block")
    blocks = F.sequence(F.floor((F.col("_before") + 1) / limit), F.floor(F.col("_last") / limit))
    asked = stored(asked.select("*", F.explode(blocks).alias("_block")), "asked-places")

    def held(rows: DataFrame, by: DataFrame, how: str) -> DataFrame:
        rows, by = rows.select("*", block).alias("r"), bounded_broadcast(by).alias("b")
        return rows.join(by, F.expr("r.query = b.query AND r._block = b._block AND _place > _before AND _place <= _last"), how)

    # Equal captures are neighbours too; the limit may fall between them.
    kept = stored(held(matches, asked.drop("_requests"), "left_semi").groupBy("query", F.struct(*CAPTURE).alias("_capture"))
                  .agg(F.min("_place").alias("_first"), F.count("*").alias("_copies")), "kept-matches")
    whole = _keyed(archive).withColumn("_capture", F.struct(*CAPTURE)).join(bounded_broadcast(kept), "_capture")
    copy = F.row_number().over(Window.partitionBy("_capture", "query").orderBy("_first"))
    whole = (whole.withColumn("_copy", copy).where(F.col("_copy") <= F.col("_copies"))
             .withColumn("_place", F.col("_first") + F.col("_copy") - 1))
    return held(whole, asked, "inner").select(
        *(F.col(f"r.{c}") for c in archive.columns), F.explode("_requests").alias("_request"), F.col("r.query").alias("search_query")
    ).select(*archive.columns, "_request.*", "search_query")


def ingest_posts(requests: DataFrame, archive: DataFrame, run_date,
                 limit: int = POSTS_PER_REQUEST) -> DataFrame:
    """Raw rows for every valid request: its newest ``limit`` matches, as text."""
    kept = newest_matches(requests, archive, limit)
    return to_raw(kept, F.col("search_query"), F.col("character"), as_date(run_date))


def ingest_with_request_ids(requests: DataFrame, archive: DataFrame, run_date,
                            limit: int = POSTS_PER_REQUEST) -> DataFrame:
    kept = newest_matches(requests, archive, limit)
    return to_raw(kept, F.col("search_query"), F.col("character"), as_date(run_date),
                  extra=(F.col("request_id"),))

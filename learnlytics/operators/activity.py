"""Aggregates of the event streams, as increments that fold into running totals.

Each function turns a set of cleaned events (a micro-batch, or a whole
table) into per-key figures; the ``merge_*`` functions fold such figures
into stored ones, so a stream job keeps all-time results by merging every
batch and a batch job gets the same result in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions import play_seconds_sql, utc_day_of

# --- registrations -----------------------------------------------------------


def register_counts(events: DataFrame) -> DataFrame:
    """Registrations per platform: ``app_name, num``."""
    return events.groupBy("app_name").agg(F.count(F.lit(1)).alias("num"))


def register_pane_counts(events: DataFrame, seconds: int = 6) -> DataFrame:
    """Registrations per platform in adjoining panes of some seconds: ``pane, app_name, num``."""
    return events.groupBy(F.window("timestamp", f"{seconds} seconds").alias("w"), "app_name").agg(
        F.count(F.lit(1)).alias("num")).select(F.col("w.start").alias("pane"), "app_name", "num")


def register_window_counts(panes: DataFrame, length: int = 60, slide: int = 6) -> DataFrame:
    """Registrations per platform in sliding windows ``[start, start + length)``, starts every ``slide`` seconds.

    ``panes`` are those of :func:`register_pane_counts` with ``slide`` seconds.  Each adds its count
    to the ``length / slide`` windows that cover it, so an event is counted once and not once per window.
    Output: ``window_start, window_end, app_name, num``.
    """
    if length % slide:
        raise ValueError("the length of a window must be a multiple of its slide")
    start = F.explode(F.expr(f"sequence(pane - INTERVAL {length - slide} SECONDS, pane, INTERVAL {slide} SECONDS)"))
    return panes.select(start.alias("window_start"), "app_name", "num").groupBy("window_start", "app_name").agg(
        F.sum("num").cast("bigint").alias("num")).select(
        "window_start", F.expr(f"window_start + INTERVAL {length} SECONDS").alias("window_end"), "app_name", "num")


def salted_two_phase_count(events: DataFrame, key: str = "app_name", salts: int = 3) -> DataFrame:
    """Events per ``key`` counted first per ``(key, salt)``, then summed per key.

    The salt is a hash of the message position, so a key with a large share
    of the events is counted by ``salts`` tasks in the first phase and the
    second phase only adds ``salts`` numbers per key.
    """
    salted = events.withColumn("_salt", F.pmod(F.xxhash64("partition", "offset"), F.lit(salts)))
    partial = salted.groupBy(key, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    return partial.groupBy(key).agg(F.sum("_n").cast("bigint").alias("num"))


# --- answers -----------------------------------------------------------------

POINT_KEY = ["userid", "courseid", "pointid"]


def point_question_sets(events: DataFrame) -> DataFrame:
    """Distinct questions tried per user, course and point, sorted as text, and the first ``createtime``."""
    return events.groupBy(*POINT_KEY).agg(
        F.sort_array(F.collect_set("questionid")).alias("questionids"),
        F.min("createtime").alias("createtime"),
    )


def point_attempts(events: DataFrame) -> DataFrame:
    """Attempts and correct attempts per user, course and point, and the first ``createtime``."""
    return events.groupBy(*POINT_KEY).agg(
        F.count(F.lit(1)).alias("qz_sum"),
        F.count_if(F.col("istrue") == "1").alias("qz_istrue"),
        F.min("createtime").alias("createtime"),
    )


def union_question_sets(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per key, the distinct union of stored and new question sets, sorted; a missing side is empty.

    Both sides have ``userid, courseid, pointid, questionids``; other
    columns are ignored.
    """
    a = stored.select(*POINT_KEY, F.col("questionids").alias("_a"))
    b = new.select(*POINT_KEY, F.col("questionids").alias("_b"))
    empty = F.array().cast("array<string>")
    return a.join(b, POINT_KEY, "full").select(
        *POINT_KEY,
        F.array_sort(F.array_union(F.coalesce("_a", empty), F.coalesce("_b", empty))).alias("questionids"),
    )


def merge_point_sets(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Fold new question sets into stored ones: union of the sets, earliest ``createtime``."""
    a = stored.select(*POINT_KEY, F.col("questionids").alias("_a"), F.col("createtime").alias("_ta"))
    b = new.select(*POINT_KEY, F.col("questionids").alias("_b"), F.col("createtime").alias("_tb"))
    empty = F.array().cast("array<string>")
    return a.join(b, POINT_KEY, "full").select(
        *POINT_KEY,
        F.array_sort(F.array_union(F.coalesce("_a", empty), F.coalesce("_b", empty))).alias("questionids"),
        F.least("_ta", "_tb").alias("createtime"),
    )


def point_mastery(sets: DataFrame, attempts: DataFrame, questions_per_point: int = 30) -> DataFrame:
    """Attempts, distinct questions, correct answers, correct rate and mastery per user, course and point.

    ``mastery_rate = qz_count / questions_per_point * correct_rate``, neither
    capped nor rounded.
    """
    joined = attempts.join(sets.select(*POINT_KEY, "questionids"), POINT_KEY)
    qz_count = F.size("questionids").cast("bigint")
    correct = F.col("qz_istrue") / F.col("qz_sum")
    return joined.select(
        *POINT_KEY, "qz_sum", qz_count.alias("qz_count"), "qz_istrue",
        correct.alias("correct_rate"),
        (qz_count / F.lit(questions_per_point) * correct).alias("mastery_rate"),
        "createtime",
    )


def point_figures(events: DataFrame) -> DataFrame:
    """All figures of each user, course and point in one aggregation (usable as a streaming aggregation).

    ``qz_sum`` attempts, ``qz_istrue`` correct attempts, ``questions`` the set
    of questions tried and ``createtime`` the first time; a stream keeps
    these in its state store across batches.
    """
    return events.groupBy(*POINT_KEY).agg(
        F.count(F.lit(1)).alias("qz_sum"),
        F.count_if(F.col("istrue") == "1").alias("qz_istrue"),
        F.collect_set("questionid").alias("questions"),
        F.min("createtime").alias("createtime"),
    )


def history_from_figures(figures: DataFrame) -> DataFrame:
    """Question sets (sorted) and first times from :func:`point_figures`."""
    return figures.select(*POINT_KEY, F.sort_array("questions").alias("questionids"), "createtime")


def mastery_from_figures(figures: DataFrame, questions_per_point: int = 30) -> DataFrame:
    """Mastery rows from :func:`point_figures` (see :func:`point_mastery`)."""
    qz_count = F.size("questions").cast("bigint")
    correct = F.col("qz_istrue") / F.col("qz_sum")
    return figures.select(
        *POINT_KEY, "qz_sum", qz_count.alias("qz_count"), "qz_istrue", correct.alias("correct_rate"),
        (qz_count / F.lit(questions_per_point) * correct).alias("mastery_rate"), "createtime",
    )


def point_day_figures(events: DataFrame) -> DataFrame:
    """As :func:`point_figures`, per UTC day of the message (``dt``), with the time of its latest message.

    ``events`` also has the message's ``timestamp``.  A stream changes only the days that its new messages belong to.
    """
    return events.groupBy(*POINT_KEY, utc_day_of("timestamp").alias("dt")).agg(
        F.count(F.lit(1)).alias("qz_sum"),
        F.count_if(F.col("istrue") == "1").alias("qz_istrue"),
        F.collect_set("questionid").alias("questions"),
        F.max("timestamp").alias("latest"),
    )


def point_progress(days: DataFrame, questions_per_point: int = 30) -> DataFrame:
    """Mastery after each day on which a user, course and point had answers, from :func:`point_day_figures`.

    Figures cover the day and all earlier ones; ``new_questions`` were tried on no earlier
    day, and ``updatetime`` is the day's latest message in UTC.
    """
    first_days = days.select(*POINT_KEY, "dt", F.explode("questions").alias("question")).groupBy(*POINT_KEY, "question").agg(F.min("dt").alias("dt"))
    new = first_days.groupBy(*POINT_KEY, "dt").agg(F.count(F.lit(1)).alias("new_questions"))
    so_far = Window.partitionBy(*POINT_KEY).orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = days.drop("questions").join(new, [*POINT_KEY, "dt"], "left").withColumn("new_questions", F.coalesce("new_questions", F.lit(0)))
    running = joined.withColumns({name: F.sum(of).over(so_far) for name, of in (
        ("qz_sum", "qz_sum"), ("qz_istrue", "qz_istrue"), ("qz_count", "new_questions"))})
    correct = F.col("qz_istrue") / F.col("qz_sum")
    return running.select(
        *POINT_KEY, "dt", "qz_sum", "qz_count", "qz_istrue", correct.alias("correct_rate"),
        (F.col("qz_count") / F.lit(questions_per_point) * correct).alias("mastery_rate"), "new_questions",
        F.date_format(F.to_utc_timestamp("latest", F.current_timezone()), "yyyy-MM-dd HH:mm:ss").alias("updatetime"))


# --- page views --------------------------------------------------------------

PATH_KEY = ["last_page_id", "page_id", "next_page_id"]


def page_path_counts(events: DataFrame) -> DataFrame:
    """Views per path (previous, current, next page): ``last_page_id, page_id, next_page_id, num``."""
    return events.groupBy(*PATH_KEY).agg(F.count(F.lit(1)).alias("num"))


def page_totals(path_counts: DataFrame) -> DataFrame:
    """Views per page from the path counts: ``page_id, num``."""
    return path_counts.groupBy("page_id").agg(F.sum("num").cast("bigint").alias("num"))


# Pages of the conversion funnel, in order.
FUNNEL_PAGES = (1, 2, 3)


def page_conversion(totals: DataFrame, pages: Sequence[int] = FUNNEL_PAGES) -> DataFrame:
    """The funnel: one row per funnel page with its views and step conversion as a whole percent.

    The first page is ``100%``; page n is ``num(n) / num(n-1) * 100`` rounded
    half to even, or ``0%`` when the previous page has no views.  Views, not
    users, are counted, so a step may exceed 100%.
    """
    spark = totals.sparkSession
    steps = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "step int, page_id int")
    counted = steps.join(totals, "page_id", "left").select(
        "step", "page_id", F.coalesce("num", F.lit(0)).cast("bigint").alias("num"))
    prev = F.lag("num").over(Window.orderBy("step"))
    rate = (
        F.when(prev.isNull(), F.lit("100%"))
        .when(prev == 0, F.lit("0%"))
        .otherwise(F.concat(F.bround(F.col("num") * 100.0 / prev, 0).cast("bigint").cast("string"), F.lit("%")))
    )
    return counted.select("page_id", "num", rate.alias("jump_rate"))


def page_jump_rates(totals: DataFrame, pages: Sequence[int] = FUNNEL_PAGES) -> DataFrame:
    """Views per page with the funnel conversion on funnel pages and NULL elsewhere."""
    funnel = page_conversion(totals, pages).select("page_id", "jump_rate")
    return totals.join(funnel, "page_id", "left").select("page_id", "num", "jump_rate")


def province_counts(located: DataFrame) -> DataFrame:
    """Page events per province: ``province, num``."""
    return located.groupBy("province").agg(F.count(F.lit(1)).alias("num"))


def merge_sums(stored: DataFrame, new: DataFrame, keys: Sequence[str], sums: Sequence[str] = (),
               minimums: Sequence[str] = (), maximums: Sequence[str] = ()) -> DataFrame:
    """Stored figures FULL OUTER new ones by ``keys`` (NULL keys match each other).

    ``sums`` add with a missing side as 0; ``minimums`` and ``maximums`` take
    the smaller or larger non-NULL side.
    """
    a = stored.select(*[F.col(k).alias(f"_a_{k}") for k in keys],
                      *[F.col(c).alias(f"_a_{c}") for c in (*sums, *minimums, *maximums)])
    b = new.select(*[F.col(k).alias(f"_b_{k}") for k in keys],
                   *[F.col(c).alias(f"_b_{c}") for c in (*sums, *minimums, *maximums)])
    on = reduce(lambda x, y: x & y, [F.col(f"_a_{k}").eqNullSafe(F.col(f"_b_{k}")) for k in keys])
    out = [F.coalesce(f"_a_{k}", f"_b_{k}").alias(k) for k in keys]
    out += [(F.coalesce(f"_a_{c}", F.lit(0)) + F.coalesce(f"_b_{c}", F.lit(0))).cast("bigint").alias(c) for c in sums]
    out += [F.least(f"_a_{c}", f"_b_{c}").alias(c) for c in minimums]
    out += [F.greatest(f"_a_{c}", f"_b_{c}").alias(c) for c in maximums]
    return a.join(b, on, "full").select(*out)


def merge_running_totals(stored: DataFrame, new: DataFrame, keys: Sequence[str], value: str = "num") -> DataFrame:
    """Stored totals FULL OUTER new counts by ``keys``, added with a missing side as 0."""
    return merge_sums(stored, new, keys, sums=[value])


def top_provinces(totals: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` provinces with the most events, ties by province name."""
    return totals.orderBy(F.col("num").desc(), F.col("province").asc()).limit(top).select("province", "num")


# --- video playback ----------------------------------------------------------

VIDEO_KEY = ["userid", "cwareid", "videoid"]
# Per-dimension playback totals: report table and its key.
PLAYBACK_DIMENSIONS = {
    "chapter_learn_detail": "chapterid",
    "cwareid_learn_detail": "cwareid",
    "edutype_learn_detail": "edutypeid",
    "sourcetype_learn_detail": "sourcetype",
    "subject_learn_detail": "subjectid",
}


def dimension_seconds(events: DataFrame) -> DataFrame:
    """Viewing seconds per value of each playback dimension, in one aggregation.

    Every event contributes to each of the five dimensions; the result has
    ``dimension`` (a table name of :data:`PLAYBACK_DIMENSIONS`), the value as
    ``int_value`` or ``text_value``, and ``totaltime``.  One stateful
    aggregation thus keeps all five totals of a stream.
    """
    pairs = F.array(*[
        F.struct(F.lit(table).alias("dimension"),
                 (F.lit(None) if column == "sourcetype" else F.col(column)).cast("int").alias("int_value"),
                 (F.col(column) if column == "sourcetype" else F.lit(None)).cast("string").alias("text_value"))
        for table, column in PLAYBACK_DIMENSIONS.items()
    ])
    return (
        with_play_seconds(events).select("secs", F.explode(pairs).alias("d"))
        .groupBy("d.dimension", "d.int_value", "d.text_value")
        .agg(F.sum("secs").cast("bigint").alias("totaltime"))
    )


def with_play_seconds(events: DataFrame) -> DataFrame:
    return events.withColumn("secs", F.expr(play_seconds_sql("ts", "te")))


def playback_totals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wall-clock viewing seconds per ``keys``, replays included: ``*keys, totaltime``."""
    return with_play_seconds(events).groupBy(*keys).agg(F.sum("secs").cast("bigint").alias("totaltime"))


def range_ends(events: DataFrame) -> DataFrame:
    """Per video key and start position, the furthest end watched: ``*VIDEO_KEY, ps, pe``.

    Ranges sharing a start add nothing beyond the longest, so a key keeps at
    most one row per second of video whatever its number of events.
    """
    return events.groupBy(*VIDEO_KEY, "ps").agg(F.max("pe").alias("pe"))


def merged_intervals(ranges: DataFrame) -> DataFrame:
    """The union of each key's closed ranges as disjoint ranges sorted by start.

    Ranges that overlap or touch merge; an isolated empty range stays.  Rows
    sorted by ``ps`` start a new range where ``ps`` passes the furthest end
    so far.  Output: ``*VIDEO_KEY, play_interval`` (array of ``ps, pe``).
    """
    w = Window.partitionBy(*VIDEO_KEY).orderBy("ps", "pe")
    reach = F.max("pe").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("_new", F.when(reach.isNull() | (F.col("ps") > reach), 1).otherwise(0))
    islands = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = islands.groupBy(*VIDEO_KEY, "_island").agg(F.min("ps").alias("ps"), F.max("pe").alias("pe"))
    return spans.groupBy(*VIDEO_KEY).agg(
        F.sort_array(F.collect_list(F.struct("ps", "pe"))).alias("play_interval")
    )


def complete_time(intervals: DataFrame) -> DataFrame:
    """Seconds of distinct content watched per key: the total length of its merged ranges."""
    length = F.aggregate("play_interval", F.lit(0).cast("bigint"), lambda acc, r: acc + (r["pe"] - r["ps"]))
    return intervals.select(*VIDEO_KEY, length.alias("completetime"))


def effective_time(events: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Wall time spent on content not seen before, per key: ``*VIDEO_KEY, effecttime``.

    Events are taken in order of ``ps, pe, ts, te`` after everything in
    ``seen`` (earlier merged ranges, ``*VIDEO_KEY, play_interval``).  An
    event's new part is its range minus what came before; it earns
    ``seconds * new div (pe - ps)``, and an empty range earns nothing.
    Earlier events of the same set cover ``[ps, furthest end so far]`` of a
    later one, because they start no later; the ``seen`` ranges of the key
    (one row per key, attached without multiplying events) are subtracted
    by their exact overlap.
    """
    ev = with_play_seconds(events)
    w = Window.partitionBy(*VIDEO_KEY).orderBy("ps", "pe", "ts", "te")
    reach = F.max("pe").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ev = ev.withColumn("_from", F.greatest(F.col("ps"), F.coalesce(reach, F.col("ps"))))
    fresh = F.greatest(F.col("pe") - F.col("_from"), F.lit(0))
    if seen is not None:
        ev = ev.join(seen.select(*VIDEO_KEY, F.col("play_interval").alias("_seen")), VIDEO_KEY, "left")
        ranges = F.coalesce(F.col("_seen"), F.array().cast("array<struct<ps:int,pe:int>>"))
        overlap = F.aggregate(ranges, F.lit(0), lambda acc, r: acc + F.greatest(
            F.least(F.col("pe"), r["pe"]) - F.greatest(F.col("_from"), r["ps"]), F.lit(0)))
        fresh = F.greatest(fresh - overlap, F.lit(0))
    ev = ev.withColumn("_fresh", fresh.cast("bigint"))
    span = F.col("pe") - F.col("ps")
    gained = F.col("secs") * F.col("_fresh")
    earned = F.when(span > 0, ((gained - gained % span) / span).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return ev.groupBy(*VIDEO_KEY).agg(F.sum(earned).cast("bigint").alias("effecttime"))

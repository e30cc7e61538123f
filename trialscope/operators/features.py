"""Per-user watch and class features.

Views are the largest table. Every operator here aggregates them by user (and
day or class) with partial, map-side aggregation before the shuffle, so a heavy
viewer or a hot class never reaches one task whole. Views are joined to the
cohort on the user key (adaptive execution splits a skewed user partition) and
to the class catalogue by class, broadcast or not as its size at run time allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.columns import calendar_day, elapsed_days

# Elapsed-day offsets of the edge features: the first three days and the last
# three days of the trial (negative offsets count back from its length).
EDGE_DAYS = [1, 2, 3, -3, -2, -1]
# Horizons (calendar days) of the cumulative watch features.
CUMULATIVE_HORIZONS = [3, 7, 14, 30, 31]
# Views that one task joins and sums by viewer, on average at most.
VIEWS_PER_TASK = 500_000


def spread_by_user(views: DataFrame, most: int = VIEWS_PER_TASK) -> DataFrame:
    """Deals views by viewer to as many tasks as they need, so that no task's joins and sums outgrow its memory.

    Views that fit the session's shuffle partitions stay as they are.
    """
    tasks = views.count() // most
    if tasks <= int(views.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return views
    return views.repartition(tasks, "uid")


def cohort_views(cohort: DataFrame, views: DataFrame) -> DataFrame:
    """Views of cohort users with the user's trial window attached (inner join on the user)."""
    c = cohort.select("user_uid", "create_time", "trial_end", "trial_length_days")
    v = views.select("uid", "class_id", "view_date", "sum", "video_duration")
    return v.join(c, v["uid"] == c["user_uid"], "inner").drop("uid")


def watch_by_trial_day(cohort: DataFrame, views: DataFrame, first: int = 1,
                       last: int = 30) -> DataFrame:
    """Views, watch seconds and watched video length per user and elapsed trial day.

    Elapsed day = floor((view_date - create_time) / 24 h): the first 24 hours
    are day 0 and earlier views are negative. Days ``first``..``last`` are kept.
    """
    cv = cohort_views(cohort, views).withColumn(
        "day", elapsed_days("create_time", "view_date").cast("int"))
    return (cv.where(F.col("day").between(first, last))
            .groupBy("user_uid", "day")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.coalesce(F.sum("sum"), F.lit(0.0)).alias("watch_seconds"),
                 F.coalesce(F.sum("video_duration"), F.lit(0.0)).alias("video_seconds")))


def edge_day_features(cohort: DataFrame, daily: DataFrame, days=EDGE_DAYS) -> DataFrame:
    """Watch and video length on elapsed days 1, 2, 3 and on the trial's last three days.

    A negative d picks day ``trial_length_days + d``. One row per cohort user
    with a view on the kept days; missing days are 0.
    """
    d = daily.join(cohort.select("user_uid", "trial_length_days"), "user_uid")
    aggs = []
    for k in days:
        target = F.lit(k) if k > 0 else F.col("trial_length_days") + F.lit(k)
        hit = F.col("day") == target
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("watch_seconds"))), F.lit(0.0))
                    .alias(f"watch_day_{k}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, F.col("video_seconds"))), F.lit(0.0))
                    .alias(f"length_day_{k}"))
    return d.groupBy("user_uid").agg(*aggs)


def calendar_daily(cohort: DataFrame, views: DataFrame) -> DataFrame:
    """Watch seconds per user and calendar trial day, only days with counted views.

    Calendar day = date difference + 1; a view counts when day > 0 and its date
    is before the date of the trial end. Views are summed by user and date before they meet
    the cohort, so a heavy viewer brings one row per date to the join.
    """
    dates = views.groupBy("uid", F.to_date("view_date").alias("date")).agg(F.sum("sum").alias("sum"))
    trials = cohort.select("user_uid", "create_time", "trial_end")
    cv = dates.join(trials, dates["uid"] == trials["user_uid"]).withColumn(
        "day", calendar_day("create_time", "date"))
    counted = cv.where((F.col("day") > 0) & (F.col("date") < F.to_date("trial_end")))
    return (counted.groupBy("user_uid", "day")
            .agg(F.coalesce(F.sum("sum"), F.lit(0.0)).alias("watch_seconds")))


def calendar_day_matrix(cohort: DataFrame, views: DataFrame, days: int = 31) -> DataFrame:
    """Per cohort user, watch seconds for calendar days 1..``days``, zero-filled (long form)."""
    grid = cohort.select("user_uid", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("day"))
    daily = calendar_daily(cohort, views)
    return (grid.join(daily, ["user_uid", "day"], "left")
            .select("user_uid", "day",
                    F.coalesce(F.col("watch_seconds"), F.lit(0.0)).alias("watch_seconds")))


def calendar_day_wide(cohort: DataFrame, daily: DataFrame, days: int = 31,
                      prefix: str = "day_") -> DataFrame:
    """Wide calendar-day matrix: one row per cohort user, columns ``day_1``..``day_<days>``."""
    wide = (daily.groupBy("user_uid").pivot("day", list(range(1, days + 1)))
            .agg(F.sum("watch_seconds")))
    cols = [F.coalesce(F.col(f"`{d}`"), F.lit(0.0)).alias(f"{prefix}{d}")
            for d in range(1, days + 1)]
    return (cohort.select("user_uid").join(wide, "user_uid", "left")
            .select("user_uid", *cols))


def cumulative_watch(cohort: DataFrame, daily: DataFrame,
                     horizons=CUMULATIVE_HORIZONS) -> DataFrame:
    """Watch seconds through each calendar-day horizon: columns ``watch_<h>``, 0 when none."""
    aggs = [F.sum(F.when(F.col("day") <= h, F.col("watch_seconds"))).alias(f"watch_{h}")
            for h in horizons]
    per_user = daily.groupBy("user_uid").agg(*aggs)
    out = cohort.select("user_uid").join(per_user, "user_uid", "left")
    return out.select("user_uid", *[F.coalesce(F.col(f"watch_{h}"), F.lit(0.0))
                                    .alias(f"watch_{h}") for h in horizons])


def early_late_means(cohort: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean daily watch over days 1-3 and over the last three trial days (zeros included)."""
    d = daily.join(cohort.select("user_uid", "trial_length_days"), "user_uid")
    late = F.col("day").between(F.col("trial_length_days") - 2, F.col("trial_length_days"))
    per_user = d.groupBy("user_uid").agg(
        F.sum(F.when(F.col("day") <= 3, F.col("watch_seconds"))).alias("_early"),
        F.sum(F.when(late, F.col("watch_seconds"))).alias("_late"))
    out = cohort.select("user_uid", "success").join(per_user, "user_uid", "left")
    return out.select("user_uid", "success",
                      (F.coalesce(F.col("_early"), F.lit(0.0)) / 3.0).alias("early_mean"),
                      (F.coalesce(F.col("_late"), F.lit(0.0)) / 3.0).alias("late_mean"))


def view_completion(views: DataFrame) -> DataFrame:
    """Per view, watch seconds over lesson length; null for a null or zero length; may exceed 1."""
    comp = F.when(F.col("video_duration") != 0,
                  F.try_divide(F.col("sum"), F.col("video_duration")))
    return views.select("uid", "class_id", "lesson_id", "view_date", comp.alias("completion"))


def watch_share(views: DataFrame, classes: DataFrame, by: str = "subcategory",
                rename: dict | None = None) -> DataFrame:
    """Each subcategory's share of a viewer's watch over all their views.

    Views of unknown classes or classes without a subcategory are left out of
    both the part and the total; 0/0 is 0. ``rename`` maps reported names.
    """
    v = views.where(F.col("uid").isNotNull()).select("uid", "class_id", "sum")
    dim = classes.where(F.col(by).isNotNull()).select("class_id", F.col(by).alias("_name"))
    # Summed before the join, so that neither a heavy viewer nor a popular class meets it whole.
    per_class = v.groupBy("uid", "class_id").agg(F.sum("sum").alias("sum"))
    per = (per_class.join(dim, "class_id", "inner")
           .groupBy("uid", "_name").agg(F.coalesce(F.sum("sum"), F.lit(0.0)).alias("_w")))
    total = F.sum("_w").over(Window.partitionBy("uid"))
    name = F.col("_name")
    for old, new in (rename or {}).items():
        name = F.when(F.col("_name") == old, F.lit(new)).otherwise(name)
    return per.select("uid", name.alias(by),
                      F.coalesce(F.try_divide(F.col("_w"), total), F.lit(0.0)).alias("share"))


def lesson_completion(views: DataFrame, classes: DataFrame) -> DataFrame:
    """Per viewer, mean over watched classes of distinct lessons opened / the class's lessons."""
    per_class = (views.where(F.col("uid").isNotNull() & F.col("class_id").isNotNull())
                 .groupBy("uid", "class_id")
                 .agg(F.count_distinct("lesson_id").alias("_lessons")))
    dim = classes.where(F.col("n_lessons") > 0).select("class_id", "n_lessons")
    joined = per_class.join(dim, "class_id", "inner")
    return (joined.groupBy("uid")
            .agg(F.count(F.lit(1)).alias("classes"),
                 F.avg(F.col("_lessons") / F.col("n_lessons")).alias("lesson_completion")))


def class_breadth(views: DataFrame) -> DataFrame:
    """Per viewer: distinct classes (unknown ones included) and all view rows."""
    return (views.where(F.col("uid").isNotNull()).groupBy("uid")
            .agg(F.count_distinct("class_id").alias("distinct_classes"),
                 F.count(F.lit(1)).alias("views")))


def viewer_classes(views: DataFrame) -> DataFrame:
    """Distinct (viewer, class) pairs with both ids present."""
    return (views.where(F.col("uid").isNotNull() & F.col("class_id").isNotNull())
            .select("uid", "class_id").distinct())


def class_profile(views: DataFrame, classes: DataFrame) -> DataFrame:
    """Over a viewer's distinct known classes: mean review, grade and level, top-teacher
    class count and flag, and the category with most classes (ties alphabetical)."""
    pairs = viewer_classes(views)
    dim = classes.select("class_id", "review_avg", "quality_grade", "level_id",
                         "is_top_teacher", "category")
    joined = pairs.join(dim, "class_id", "inner")
    base = joined.groupBy("uid").agg(
        F.avg("review_avg").alias("mean_review"),
        F.avg("quality_grade").alias("mean_grade"),
        F.avg("level_id").alias("mean_level"),
        F.count_if(F.coalesce(F.col("is_top_teacher"), F.lit(False))).alias(
            "top_teacher_classes"))
    cats = preferred_name(category_counts(joined, "category"), "category")
    return (base.join(cats.select("uid", F.col("name").alias("preferred_category")), "uid",
                      "left")
            .withColumn("any_top_teacher", F.col("top_teacher_classes") > 0))


def category_counts(pairs_with_names: DataFrame, by: str) -> DataFrame:
    """Distinct classes per viewer and non-null ``by`` name: (uid, name, classes).

    The input holds distinct (viewer, class) pairs, so a row count is a distinct count.
    """
    return (pairs_with_names.where(F.col(by).isNotNull())
            .groupBy("uid", F.col(by).alias("name"))
            .agg(F.count(F.lit(1)).alias("classes")))


def category_matrix(views: DataFrame, classes: DataFrame,
                    levels=("category", "subcategory")) -> DataFrame:
    """Long user x level x name matrix of distinct classes watched; absent cells are missing."""
    pairs = viewer_classes(views)
    dim = classes.select("class_id", *levels)
    joined = pairs.join(dim, "class_id", "inner")
    parts = [category_counts(joined, lvl).select("uid", F.lit(lvl).alias("level"), "name",
                                                  "classes") for lvl in levels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preferred_name(counts: DataFrame, by: str = "name") -> DataFrame:
    """Per viewer, the name with the most classes; ties go to the first name by code point."""
    best = F.min(F.struct((-F.col("classes")).alias("neg"), F.col("name").alias("name")))
    return (counts.groupBy("uid").agg(best.alias("_b"))
            .select("uid", F.col("_b.name").alias("name"),
                    (-F.col("_b.neg")).alias("classes")))


def first_class(views: DataFrame, classes: DataFrame) -> DataFrame:
    """Each viewer's first class (earliest view, then smallest class id, trailers first)
    with the class's grade, review, level, lesson count and trailer length."""
    v = views.where(F.col("uid").isNotNull() & F.col("class_id").isNotNull())
    trailer_rank = F.when(F.col("is_trailer") == F.lit(True), F.lit(0)).otherwise(F.lit(1))
    first = (v.groupBy("uid")
             .agg(F.min(F.struct(F.col("view_date"), F.col("class_id"),
                                 trailer_rank.alias("_t"))).alias("_f"))
             .select("uid", F.col("_f.class_id").alias("class_id")))
    dim = classes.select("class_id", "quality_grade", "review_avg", "level_id", "n_lessons",
                         "trailer_duration")
    return first.join(dim, "class_id", "left").select(
        "uid", "class_id", "quality_grade", "review_avg", "level_id", "n_lessons",
        "trailer_duration")


def activity_counts(users: DataFrame, sources: dict) -> DataFrame:
    """All-time row counts per user from each (name -> (frame, user column)) source, 0 when none."""
    out = users.select("user_uid")
    for name, (frame, ucol) in sources.items():
        counts = (frame.where(F.col(ucol).isNotNull())
                  .groupBy(F.col(ucol).alias("user_uid")).agg(F.count(F.lit(1)).alias(name)))
        out = out.join(counts, "user_uid", "left")
    return out.select("user_uid", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                                    for n in sources])


def cumulative_by_horizon(cohort: DataFrame, daily: DataFrame, horizons) -> DataFrame:
    """Long (user_uid, horizon, x): watch through calendar days 1..horizon for every cohort
    user and horizon, 0 when none.

    Each user's (at most one per trial day) daily rows are gathered into one
    short array, so every horizon is summed from that row without re-scanning
    views or joining per horizon.
    """
    per_user = daily.groupBy("user_uid").agg(
        F.collect_list(F.struct("day", "watch_seconds")).alias("_d"))
    hs = F.array(*[F.lit(int(h)) for h in horizons])
    out = cohort.select("user_uid").join(per_user, "user_uid", "left")
    summed = F.transform(hs, lambda h: F.struct(h.alias("horizon"), F.aggregate(
        F.filter(F.coalesce(F.col("_d"), F.array().cast("array<struct<day:int,"
                                                          "watch_seconds:double>>")),
                 lambda e: e["day"] <= h),
        F.lit(0.0), lambda acc, e: acc + e["watch_seconds"]).alias("x")))
    return out.select("user_uid", F.explode(summed).alias("_h")).select(
        "user_uid", "_h.horizon", "_h.x")


def engagement_scores(views: DataFrame) -> DataFrame:
    """Per viewer (non-null class ids only): distinct classes, view rows and mean completion
    (views with a null or zero length or a null watch are skipped)."""
    v = views.where(F.col("uid").isNotNull() & F.col("class_id").isNotNull())
    comp = F.when((F.col("video_duration") != 0) & F.col("sum").isNotNull(),
                  F.col("sum") / F.col("video_duration"))
    return v.groupBy("uid").agg(F.count_distinct("class_id").alias("n_classes"),
                                F.count(F.lit(1)).alias("n_views"),
                                F.avg(comp).alias("mean_completion"))

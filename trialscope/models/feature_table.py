"""The per-user model feature table: raw starts, views, classes and signup metadata to one
wide row per trial user, with declared, ordered feature names.

Categorical columns become 0/1 features over a vocabulary that is fitted once
(the distinct channels of the kept users, the catalogue's subcategories) and
stored with the table and the models, so scoring batches are aligned to the
training columns by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.operators.cohort import trial_cohort
from trialscope.operators.encoding import KEPT_COUNTRIES, sanitize, vocabulary
from trialscope.operators.features import EDGE_DAYS, edge_day_features, watch_by_trial_day, \
    watch_share


def feature_names(channels: list, subcategories: list) -> list[str]:
    """Ordered feature names of the table."""
    names = ["trial_length_days"]
    names += [f"channel={c}" for c in channels]
    for d in EDGE_DAYS:
        names += [f"watch_day_{d}", f"length_day_{d}"]
    names += [f"share={s}" for s in subcategories]
    names += [f"country={n}" for n in KEPT_COUNTRIES]
    return names


def column_names(names: list[str]) -> dict:
    """Feature name -> column-safe name, unique."""
    out, seen = {}, set()
    for i, n in enumerate(names):
        col = sanitize(n)
        if col in seen:
            col = f"{col}_{i}"
        seen.add(col)
        out[n] = col
    return out


#: Edges at which boosted trees may cut seconds watched, shares and flags. They do not depend on the data.
SECONDS_EDGES = [0.0, *(2.0 ** (3 + step / 2) for step in range(29))]
SHARE_EDGES = [part / 16 for part in range(16)]
FLAG_EDGES = [0.0]


def bin_edges(features: dict) -> dict:
    """Column -> edges, for feature name -> column."""
    def edges(name: str) -> list[float]:
        if name.startswith(("watch_day_", "length_day_")):
            return SECONDS_EDGES
        return SHARE_EDGES if name.startswith("share=") else FLAG_EDGES

    return {column: edges(name) for name, column in features.items()}


def edge_day_columns(cols: dict) -> list:
    """The twelve edge-day measures under their feature columns, nulls as 0."""
    return [F.coalesce(F.col(f"`{base}_{d}`"), F.lit(0.0)).cast("double").alias(cols[f"{base}_{d}"])
            for d in EDGE_DAYS for base in ("watch_day", "length_day")]


def watch_table(starts: DataFrame, views: DataFrame):
    """(wide, features): the users and edge-day measures of the feature table alone, from one scan of the views."""
    c = trial_cohort(starts)
    cols = column_names([f"{base}_{d}" for d in EDGE_DAYS for base in ("watch_day", "length_day")])
    edges = edge_day_features(c, watch_by_trial_day(c, views))
    return c.join(edges, "user_uid").select("user_uid", "success", "segment", *edge_day_columns(cols)), cols


def cleaned_table(starts: DataFrame, views: DataFrame, classes: DataFrame, meta: DataFrame
                  ) -> DataFrame:
    """Cohort users with a view on elapsed days 1..30, with their channel, the twelve edge-day
    measures, per-subcategory watch and signup country (long subcategory form is kept
    separate; see ``subcategory_shares``)."""
    c = trial_cohort(starts, extra=["sub_utm_channel"])
    daily = watch_by_trial_day(c, views)
    edges = edge_day_features(c, daily)
    country = meta.groupBy("user_uid").agg(F.max("signup_country_name").alias("country"))
    return (c.join(edges, "user_uid", "inner").join(country, "user_uid", "left"))


def subcategory_shares(users: DataFrame, views: DataFrame, classes: DataFrame) -> DataFrame:
    """(user_uid, subcategory, share) for the given users, over all their views."""
    v = views.join(users.select(F.col("user_uid").alias("uid")), "uid", "left_semi")
    return watch_share(v, classes).withColumnRenamed("uid", "user_uid")


def build_feature_table(starts: DataFrame, views: DataFrame, classes: DataFrame,
                        meta: DataFrame, channels: list | None = None,
                        subcategories: list | None = None):
    """Returns (cleaned, wide, features, vocab).

    ``wide`` has user_uid, success, segment and one numeric column per feature,
    nulls as 0 and booleans as 0/1; ``features`` maps each ordered feature name
    to its column. Vocabularies are fitted here unless given.
    """
    cleaned = cleaned_table(starts, views, classes, meta).persist()
    if channels is None:
        channels = vocabulary(cleaned, "sub_utm_channel")
    if subcategories is None:
        subcategories = vocabulary(classes, "subcategory")
    names = feature_names(channels, subcategories)
    cols = column_names(names)
    shares = subcategory_shares(cleaned, views, classes).withColumn(
        "subcategory", F.concat(F.lit("share__"), F.col("subcategory")))
    share_wide = (shares.groupBy("user_uid")
                  .pivot("subcategory", [f"share__{s}" for s in subcategories])
                  .agg(F.first("share")))
    joined = cleaned.join(share_wide, "user_uid", "left")
    exprs = [F.col("trial_length_days").cast("double").alias(cols["trial_length_days"])]
    for ch in channels:
        exprs.append(F.when(F.col("sub_utm_channel") == F.lit(ch), 1.0).otherwise(0.0)
                     .alias(cols[f"channel={ch}"]))
    exprs += edge_day_columns(cols)
    for s in subcategories:
        exprs.append(F.coalesce(F.col(f"`share__{s}`"), F.lit(0.0)).cast("double")
                     .alias(cols[f"share={s}"]))
    for n in KEPT_COUNTRIES:
        exprs.append(F.when(F.col("country") == F.lit(n), 1.0).otherwise(0.0)
                     .alias(cols[f"country={n}"]))
    wide = joined.select("user_uid", "success", "segment", *exprs)
    vocab = {"channels": channels, "subcategories": subcategories}
    return cleaned, wide, cols, vocab


def to_long(wide: DataFrame, features: dict) -> DataFrame:
    """(user_uid, success, feature, value) rows of a wide feature table."""
    return wide.select("user_uid", "success", F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"`{col}`").alias("value"))
        for name, col in features.items()])).alias("_f")).select(
        "user_uid", "success", "_f.feature", "_f.value")


def align(wide: DataFrame, features: dict, keep=("user_uid", "success", "segment")
          ) -> DataFrame:
    """Columns of a model's ordered feature list: missing ones are 0, extra ones dropped."""
    present = set(wide.columns)
    cols = [F.col(f"`{c}`") if c in present else F.lit(0.0).alias(c) for c in features.values()]
    return wide.select(*[k for k in keep if k in present], *cols)

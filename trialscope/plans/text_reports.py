"""Text jobs: markup stripping, comment sentiment, class description TF-IDF and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.columns import strip_tags
from trialscope.models.topics import dominant_topic, nmf, top_terms
from trialscope.operators.text import DEFAULT_STOP_WORDS, english_stop_words, sentiment, tfidf
from trialscope.plans.common import cohort, table
from trialscope.session import new_run_dir


def html_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment texts and class descriptions with every markup tag removed."""
    comments = table(spark, data_dir, "comments").select(
        F.lit("comments").alias("source"), "id", strip_tags("comment").alias("clean_text"))
    classes = table(spark, data_dir, "classes").select(
        F.lit("classes").alias("source"), F.col("class_id").alias("id"),
        strip_tags("description").alias("clean_text"))
    return comments.unionByName(classes)


HTML_STRIP_SQL = """
SELECT 'comments' AS source, id, regexp_replace(comment, '<[^<>]*>', '', 'g') AS clean_text
FROM comments
UNION ALL
SELECT 'classes', class_id, regexp_replace(description, '<[^<>]*>', '', 'g') FROM classes"""


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of each comment: neg, neu, pos shares and a compound score."""
    return sentiment(table(spark, data_dir, "comments"), table(spark, data_dir, "word_valence"),
                     "id", "comment", keep=["user_id"]).select(
        "id", "user_id", "neg", "neu", "pos", "compound")


def comment_sentiment_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean comment sentiment per cohort user against the outcome, in long form."""
    c = cohort(spark, data_dir)
    scores = comment_sentiment(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = scores.groupBy(F.col("user_id").alias("user_uid")).agg(
        *[F.avg(m).alias(m) for m in ("neg", "neu", "pos", "compound")])
    joined = c.select("user_uid", "success").join(per_user, "user_uid", "inner")
    return joined.unpivot(["user_uid", "success"], ["neg", "neu", "pos", "compound"], "metric",
                          "value")


def class_description_tfidf(spark: SparkSession, data_dir: str,
                            stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """TF-IDF weights of terms in class descriptions, L2-normalised per class."""
    return tfidf(table(spark, data_dir, "classes"), "class_id", "description", stop_words)


def _stop_list_sql(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


CLASS_DESCRIPTION_TFIDF_SQL = f"""
WITH d AS (SELECT class_id, lower(regexp_replace(description, '<[^<>]*>', '', 'g')) AS t
           FROM classes WHERE description IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
tok AS (SELECT class_id, unnest(regexp_extract_all(t, '[\\p{{L}}\\p{{Nd}}_]{{2,}}')) AS term FROM d),
tf AS (
  SELECT class_id, term, count(*) AS tf FROM tok
  WHERE term NOT IN ({_stop_list_sql(DEFAULT_STOP_WORDS)}) GROUP BY 1, 2
),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1),
raw AS (SELECT class_id, term, tf * (ln((1 + n) / (1 + df)) + 1) AS r FROM tf JOIN df USING (term), n)
SELECT class_id, term, r / sqrt(sum(r * r) OVER (PARTITION BY class_id)) AS weight FROM raw"""


def class_topics(classes: DataFrame, k: int, max_iter: int, stop_words) -> tuple[DataFrame, DataFrame]:
    """(class_id, topic, topic_weight) of each class with terms, and the topics' term weights.

    English stop words are left out, unless others are given.
    """
    if stop_words is None:
        stop_words = english_stop_words()
    weights = tfidf(classes, "class_id", "description", stop_words)
    w, h, _ = nmf(weights.select(F.col("class_id").alias("doc"), "term",
                                 F.col("weight").alias("x")), k=k, max_iter=max_iter)
    return w.select(F.col("doc").alias("class_id"), dominant_topic(w).alias("topic"),
                    F.array_max("f").alias("topic_weight")), h


def class_topic_discovery(spark: SparkSession, data_dir: str, k: int = 20, max_iter: int = 100,
                          stop_words: list[str] | None = None) -> DataFrame:
    """Topics of class descriptions: TF-IDF, a k-topic non-negative factorisation, the ten
    heaviest terms of each topic, and each class's dominant topic with its top-teacher
    flag and creation year."""
    classes = table(spark, data_dir, "classes")
    dom, h = class_topics(classes, k, max_iter, stop_words)
    terms = (top_terms(h, 10).groupBy("topic")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t"))
             .select("topic", F.transform("_t", lambda e: e["term"]).alias("top_terms")))
    info = classes.select("class_id", "is_top_teacher",
                          F.year("create_time").alias("created_year"))
    return (dom.join(terms, "topic", "left").join(info, "class_id", "left")
            .select("class_id", "topic", "topic_weight", "top_terms", "is_top_teacher",
                    "created_year"))


def class_topic_flags(spark: SparkSession, data_dir: str, k: int = 20, max_iter: int = 100,
                      stop_words: list[str] | None = None) -> DataFrame:
    """Topic features of each class for later models: one flag per topic, set for the class's
    dominant one. Classes without terms have no flag set. Topics and flags are both kept as
    tables in the run's folder."""
    folder = new_run_dir(spark, "class_topics")
    classes = table(spark, data_dir, "classes")
    class_topics(classes, k, max_iter, stop_words)[0].write.parquet(f"{folder}/dominant")
    topics = spark.read.parquet(f"{folder}/dominant")
    flags = [F.coalesce((F.col("topic") == i).cast("int"), F.lit(0)).alias(f"topic_{i}") for i in range(k)]
    classes.join(topics, "class_id", "left").select(
        "class_id", "is_top_teacher", F.year("create_time").alias("created_year"), *flags).write.parquet(
        f"{folder}/flags")
    return spark.read.parquet(f"{folder}/flags")

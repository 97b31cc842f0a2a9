"""What buyers write in their reviews, and when they write at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.sources import checkpoint_dir

LOW_SCORE = 2


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review and order; the export repeats some."""
    return reviews.dropDuplicates(["review_id", "order_id"])


def low_review_terms(reviews: DataFrame) -> DataFrame:
    """For each word of the comments, how many low and other reviews hold it, and to which it leans.

    A word is a run of letters and their marks, in lower case. ``log_odds`` is above
    0 for words of low reviews; half a review is added to each count, so that
    words of one side alone stay finite.
    """
    written = distinct_reviews(reviews.where(F.col("review_comment_message").isNotNull()))
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    # The empty word stands in every review and so counts them all.
    terms = written.select((F.col("review_score") <= LOW_SCORE).alias("low"), F.explode(F.array_append(words, "")).alias("term"))
    checkpoint_dir(reviews.sparkSession)
    counts = terms.groupBy("term").agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews")).checkpoint(eager=True)
    total = counts.where("term = ''").first()
    if total is None:
        return counts.withColumn("log_odds", F.lit(None).cast("double"))
    odds = lambda count, n: F.log((F.col(count) + 0.5) / (F.lit(n) - F.col(count) + 0.5))
    return counts.where("term <> ''").withColumn("log_odds", odds("low_reviews", total["low_reviews"]) - odds("other_reviews", total["other_reviews"]))


def review_text_signals(reviews: DataFrame, view: DataFrame) -> DataFrame:
    """Share of reviews with a comment and its mean length, per score and per delivery-time bin of the order."""
    message = F.col("review_comment_message")
    written = F.coalesce(message.rlike(r"[^ \t\r\n]"), F.lit(False))
    length = F.when(written, F.length(message))
    rows = distinct_reviews(reviews).select("order_id", F.col("review_score").cast("string").alias("score"), length.alias("length"))
    rows = rows.join(view.select("order_id", "deliver_bin"), "order_id", "left")
    axes = F.array(*(F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("value")) for axis in ("score", "deliver_bin")))
    return (
        rows.select("length", F.explode(axes).alias("v")).where("v.value IS NOT NULL").groupBy("v.axis", "v.value")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count("length").alias("comments"), F.avg("length").alias("avg_length"))
        .select("axis", "value", "reviews", "comments", (F.col("comments") * 100.0 / F.col("reviews")).alias("comment_pct"), "avg_length")
    )

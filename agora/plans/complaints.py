"""What buyers complain about: phrases that mark the negative reviews of a category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.operators.text import word_shingles


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(19,0)")


def complaint_phrases(stg_order_reviews: DataFrame, stg_order_items: DataFrame, stg_products: DataFrame, *,
                      top: int = 10) -> DataFrame:
    """The ``top`` two-word phrases per category found most often beyond expectation in negative reviews.

    ``excess`` is the number of negative reviews with the phrase less the
    number expected if they were as frequent as in the whole category. Case and
    whatever stands between words do not matter, accents do.
    """
    categories = stg_order_items.select("order_id", "product_id").join(
        stg_products.select("product_id", "category_english"), "product_id").select("order_id", "category_english").distinct()
    reviews = stg_order_reviews.where(F.col("review_comment_message").isNotNull()).select(
        "order_id", (F.col("sentiment") == "Negative").alias("negative"),
        F.regexp_replace(F.lower("review_comment_message"), r"[^\p{L}\p{M}\p{Nd}]+", " ").alias("words"),
    ).join(categories, "order_id")
    totals = reviews.groupBy("category_english").agg(
        F.count("*").alias("all_reviews"), F.count_if("negative").alias("all_negative"))
    found = (
        reviews.select("category_english", "negative", F.explode(word_shingles(F.trim("words"), 2)).alias("phrase"))
        .groupBy("category_english", "phrase")
        .agg(F.count("*").alias("reviews"), F.count_if("negative").alias("negative_reviews"))
        .where("negative_reviews > 0").join(totals, "category_english"))
    # Whole numbers, so that equal excesses are equal.
    scaled = _exact("negative_reviews") * _exact("all_reviews") - _exact("reviews") * _exact("all_negative")
    best = Window.partitionBy("category_english").orderBy(F.desc("scaled"), "phrase")
    return (
        found.withColumn("scaled", scaled).where("scaled > 0")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("category_english", F.col("rank").cast("long").alias("rank"), "phrase", "reviews", "negative_reviews",
                (F.col("scaled").cast("double") / F.col("all_reviews")).alias("excess")))

"""What buyers write about in bad reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

#: A letter with all letters and combining marks after it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def complaint_terms(reviews: DataFrame, items: DataFrame, categories: DataFrame) -> DataFrame:
    """Words of bad reviews (score 1 or 2) per product category, with the odds that they set those apart.

    A review counts once for each category of its order. Reviews and words are counted in one pass: the entry
    without a word is the review itself.
    """
    sold = items.select("order_id", "product_id").join(materialize(categories, "product-categories"), "product_id", "left") \
        .groupBy("order_id").agg(F.collect_set(F.coalesce("category", F.lit("unknown"))).alias("categories"))
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower))
    written = reviews.select("order_id", F.coalesce(F.col("review_score").isin(1, 2), F.lit(False)).alias("bad"), words.alias("words")).where(F.size("words") > 0)
    placed = written.join(sold, "order_id", "left").select(
        "bad", "words", F.explode(F.coalesce("categories", F.array(F.lit("unknown")))).alias("category"))
    counts = materialize(placed.select("category", "bad", F.explode(F.concat(F.array(F.lit(None).cast("string")), "words")).alias("word"))
                         .groupBy("category", "word").agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("other_reviews")), "word-counts")
    total = counts.where("word is null").select("category", F.col("bad_reviews").alias("all_bad"), F.col("other_reviews").alias("all_other"))
    bad, other = F.col("bad_reviews"), F.col("other_reviews")
    odds = (bad + 0.5) * (F.col("all_other") - other + 0.5) / ((F.col("all_bad") - bad + 0.5) * (other + 0.5))
    return counts.where("word is not null and bad_reviews > 0").join(total, "category").select(
        "category", "word", "bad_reviews", "other_reviews", odds.alias("odds_ratio"))

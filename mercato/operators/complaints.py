"""What buyers complain about: the words that set bad reviews apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import scalar

BAD_BELOW = 3


def complaint_terms(reviews: DataFrame) -> DataFrame:
    """Bad and other reviews that hold each word, and the word's log odds ratio
    between them (half a review added to every count), positive for words of
    complaint. A word is a run of letters and combining marks in lower case."""
    text = F.lower(F.concat_ws("\n", "comment_title", "comment_message"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    worded = reviews.select((F.col("score") < BAD_BELOW).alias("bad"), words.alias("words")).where(F.size("words") > 0)
    counts = worded.select("bad", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("other_reviews")
    )

    def log_odds(held: str, reviews_in_all):
        return F.log((F.col(held) + 0.5) / (reviews_in_all - F.col(held) + 0.5))

    bad, other = scalar(worded, F.count_if("bad")), scalar(worded, F.count_if(~F.col("bad")))
    return counts.withColumn("log_odds", log_odds("bad_reviews", bad) - log_odds("other_reviews", other))

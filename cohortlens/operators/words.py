"""Words that set bad reviews apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Reviews up to this score are low.
LOW_SCORE = 2
WORD = r"[\p{L}\p{M}]+"


def complaint_words(reviews: DataFrame, low_score: int = LOW_SCORE) -> DataFrame:
    """``word, low_reviews, other_reviews, odds_ratio`` for every word of scored
    comments.

    Words are runs of letters and combining marks, in lower case.  A review
    counts once for each of its words.  The odds of a word in low reviews are
    divided by those in the others, each count raised by a half; above 1 the
    word is typical of low reviews.
    """
    low = F.col("review_score") <= low_score
    told = reviews.filter(F.col("review_score").isNotNull() & F.col("review_comment").rlike(WORD))
    total = told.agg(F.struct(F.count_if(low).alias("low"), F.count_if(~low).alias("other"))).scalar()
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_comment"), F.lit(WORD), F.lit(0)))
    counts = (told.select(low.alias("low"), F.explode(words).alias("word")).groupBy("word")
              .agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews"))
              .withColumn("all", total))
    a, b = F.col("low_reviews"), F.col("other_reviews")
    odds = ((a + 0.5) * (F.col("all.other") - b + 0.5)) / ((b + 0.5) * (F.col("all.low") - a + 0.5))
    return counts.select("word", "low_reviews", "other_reviews", odds.cast("double").alias("odds_ratio"))

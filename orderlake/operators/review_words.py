"""Words that set bad reviews apart from good ones."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.functions.columns import strip_quotes


def _plain_text_udf():
    """Canonical decomposition, marks removed, lower case; Spark has no function for the first.

    Built inside a function so that the worker receives its code by value and needs no import of this package.
    """

    def plain(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text: str) -> str:
            if text.isascii():
                return text.lower()
            return "".join(c for c in ud.normalize("NFD", text) if ud.category(c)[0] != "M").lower()

        return texts.map(one, na_action="ignore")

    return F.pandas_udf(plain, StringType())


def judged_reviews(reviews: DataFrame) -> DataFrame:
    """The distinct reviews that are clearly bad (score 1 or 2) or good (4 or 5); store them before counting."""
    return (
        reviews.where(F.col("review_score").isin(1, 2, 4, 5))
        .select(
            strip_quotes("review_id").alias("review_id"),
            "review_score",
            "review_comment_title",
            "review_comment_message",
        )
        .distinct()
        .select((F.col("review_score") <= 2).alias("low"), "review_comment_title", "review_comment_message")
    )


def review_words_by_score(judged: DataFrame) -> DataFrame:
    """Per word: low and high reviews that hold it, and the difference of their smoothed log shares.

    A word is a run of letters and decimal digits in title or message; case and accents don't matter, and a review
    counts once a word. ``skew`` above 0 marks words of low reviews.
    """
    totals = judged.agg(F.count_if("low").alias("lows"), F.count_if(~F.col("low")).alias("highs")).first()
    texts = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.regexp_extract_all(_plain_text_udf()(texts), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)))
    counts = (
        judged.select("low", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews"))
    )

    def log_share(c: str, of: int):
        return F.ln((F.col(c) + 0.5) / F.lit(of + 1.0))

    return counts.withColumn("skew", log_share("low_reviews", totals.lows) - log_share("high_reviews", totals.highs))

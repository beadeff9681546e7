"""Opinion word lists and the trending-terms list.

Word files hold whitespace-separated words; ';' starts a comment that runs to the end
of the line. Entries are kept exactly as written unless normalised on request.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.functions.text import SPACE_PATTERN, clean_text

POSITIVE = "positive"
NEGATIVE = "negative"


def load_lexicon(lines: DataFrame) -> DataFrame:
    """(word, polarity), one row per distinct pair, from raw ``(polarity, line)`` rows."""
    body = F.regexp_replace(F.col("line"), r";.*$", "")
    return (lines.select(F.explode(F.split(body, SPACE_PATTERN)).alias("word"), "polarity")
            .where(F.col("word") != "")
            .distinct())


def read_lexicon_files(spark: SparkSession, positive_path: str, negative_path: str) -> DataFrame:
    """(polarity, line) rows of two plain-text word files, ready for :func:`load_lexicon`."""
    pos = spark.read.text(positive_path).select(F.lit(POSITIVE).alias("polarity"), F.col("value").alias("line"))
    neg = spark.read.text(negative_path).select(F.lit(NEGATIVE).alias("polarity"), F.col("value").alias("line"))
    return pos.unionByName(neg)


def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """Clean each word like post text so capitalised or punctuated entries can match."""
    return (lexicon.select(clean_text(F.col("word")).alias("word"), "polarity")
            .where(F.col("word") != "")
            .distinct())


def extend_lexicon(spark: SparkSession, lexicon: DataFrame, extra_positive: Iterable[str] = (),
                   extra_negative: Iterable[str] = ()) -> DataFrame:
    """Add caller-supplied terms, each as one word of its polarity, without duplicates."""
    extra = [(w, POSITIVE) for w in extra_positive] + [(w, NEGATIVE) for w in extra_negative]
    if not extra:
        return lexicon.distinct()
    added = spark.createDataFrame(extra, "word string, polarity string")
    return lexicon.select("word", "polarity").unionByName(added).distinct()


def load_trends(trend_terms: DataFrame) -> DataFrame:
    """(line_no, term) of the trending-terms list; the unused count column is dropped."""
    return trend_terms.select("line_no", "term")



def read_trends_csv(spark: SparkSession, path: str) -> DataFrame:
    """(term) rows of a headerless two-column CSV list (term, count); the count is dropped."""
    return spark.read.schema("term string, n int").option("header", False).csv(path).select("term")

"""Lexicon sentiment: token matching, scores, classes and per-minute counts.

Word lists are small and fixed-size, so they are collected whole, once,
and compiled into hash-set membership tests (Spark's ``InSet``). Scoring is
then a narrow, per-row expression: no join, no shuffle, no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlytics import DEFAULT_TZ
from postlytics.functions.text import SPACE_PATTERN, STRIP_PATTERN, tokens_of
from postlytics.functions.times import export_label, trunc_local
from postlytics.operators.common import where_once
from postlytics.sources.wordlists import NEGATIVE, POSITIVE


@dataclass(frozen=True)
class WordSets:
    """Positive and negative words, collected from a (word, polarity) DataFrame."""

    positive: tuple[str, ...]
    negative: tuple[str, ...]

    @classmethod
    def from_lexicon(cls, lexicon: DataFrame) -> "WordSets":
        rows = lexicon.select("word", "polarity").distinct().collect()
        pos = sorted({r.word for r in rows if r.polarity == POSITIVE})
        neg = sorted({r.word for r in rows if r.polarity == NEGATIVE})
        return cls(tuple(pos), tuple(neg))

    def swapped(self) -> "WordSets":
        return WordSets(self.negative, self.positive)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_words(var: str, words: tuple[str, ...]) -> str:
    """SQL membership test of ``var`` in ``words``. Written as SQL text so the JVM
    builds the whole list in one call; the optimizer turns it into a hash set."""
    return f"({var} IN ({', '.join(_sql_string(w) for w in words)}))" if words else "false"


def tokens_sql(text_col: str) -> str:
    """SQL text of the tokens of column ``text_col`` (same rules as ``tokens_of``)."""
    return (f"filter(split(lower(regexp_replace({text_col}, r'{STRIP_PATTERN}', '')), r'{SPACE_PATTERN}'), "
            f"x -> x != '')")


def score_of(text_col: str, words: WordSets) -> Column:
    """Positive hits minus negative hits of the tokens of ``text_col``; a repeated token
    counts each time. One pass over the tokens."""
    step = (f"acc + IF({_in_words('t', words.positive)}, 1, 0) "
            f"- IF({_in_words('t', words.negative)}, 1, 0)")
    return F.expr(f"CAST(aggregate({tokens_sql(text_col)}, 0, (acc, t) -> {step}) AS INT)")


def hits_of(text_col: str, words: tuple[str, ...]) -> Column:
    """How many tokens of ``text_col`` are in ``words``."""
    return F.expr(f"size(filter({tokens_sql(text_col)}, t -> {_in_words('t', words)}))")


def matched_tokens_of(text_col: str, words: tuple[str, ...]) -> Column:
    """The tokens of ``text_col`` that are in ``words``, in order, repeats kept."""
    return F.expr(f"filter({tokens_sql(text_col)}, t -> {_in_words('t', words)})")


def token_match(token_col: str, words: WordSets) -> Column:
    """'both', 'positive', 'negative' or 'none' for the token in column ``token_col``."""
    p, n = _in_words(token_col, words.positive), _in_words(token_col, words.negative)
    return F.expr(f"CASE WHEN {p} AND {n} THEN 'both' WHEN {p} THEN '{POSITIVE}' "
                  f"WHEN {n} THEN '{NEGATIVE}' ELSE 'none' END")


def sentiment_class(score: Column) -> Column:
    """'negative' below zero, else 'positive' (callers drop zero first)."""
    return F.when(score < 0, F.lit(NEGATIVE)).otherwise(F.lit(POSITIVE))


def three_way_class(score: Column) -> Column:
    """'positive', 'negative' or 'neutral' by the sign of the score."""
    return (F.when(score > 0, F.lit(POSITIVE)).when(score < 0, F.lit(NEGATIVE))
            .otherwise(F.lit("neutral")))


def with_tokens(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens``: cleaned, split text."""
    return posts.withColumn("tokens", tokens_of(F.col(text_col)))


def score_posts(posts: DataFrame, words: WordSets, text_col: str = "text") -> DataFrame:
    """Add ``score`` (int) to each post row."""
    return posts.withColumn("score", score_of(text_col, words))


def label_sentiment(scored: DataFrame) -> DataFrame:
    """Drop neutral rows and add ``sentiment`` by the sign of ``score`` (scored once)."""
    return where_once(scored, F.col("score") != 0).withColumn("sentiment", sentiment_class(F.col("score")))


def token_matches(posts: DataFrame, words: WordSets, id_col: str = "post_id") -> DataFrame:
    """One row per token occurrence: (post_id, position, token, match)."""
    exploded = posts.select(F.col(id_col), F.posexplode(tokens_of(F.col("text"))).alias("position", "token"))
    return exploded.select(id_col, F.col("position").cast("int"), "token",
                           token_match("token", words).alias("match"))


def word_hits(posts: DataFrame, words: WordSets, lexicon: DataFrame) -> DataFrame:
    """(word, polarity, hits, posts) for lexicon words that occur as tokens.

    Each post row contributes one row per distinct matching word, carrying its count,
    so the aggregation needs no post identity and combines map-side.
    """
    every = sorted(set(words.positive) | set(words.negative))
    matched = posts.select(matched_tokens_of("text", tuple(every)).alias("m"))
    per_post = matched.select(F.explode(F.transform(
        F.array_distinct("m"),
        lambda w: F.struct(w.alias("word"), F.size(F.filter("m", lambda x: x == w)).alias("n")))).alias("m"))
    counts = per_post.groupBy(F.col("m.word").alias("word")).agg(
        F.sum("m.n").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("posts"))
    return counts.join(lexicon.select("word", "polarity").distinct(), "word") \
        .select("word", "polarity", "hits", "posts")


def sentiment_per_period(labelled: DataFrame, unit: str, local_col: str = "local") -> DataFrame:
    """(dt, sentiment, counter): posts per local ``unit`` ('minute', 'hour', 'day') and
    class; empty periods have no row."""
    return (labelled.groupBy(trunc_local(unit, F.col(local_col)).alias("dt"), "sentiment")
            .agg(F.count(F.lit(1)).alias("counter")))


def sentiment_per_minute(labelled: DataFrame, local_col: str = "local") -> DataFrame:
    """(dt, sentiment, counter): posts per local minute and class; empty minutes absent."""
    return sentiment_per_period(labelled, "minute", local_col)


def score_distribution(scored: DataFrame) -> DataFrame:
    """(score, posts): histogram of scores, zero included."""
    return scored.groupBy("score").agg(F.count(F.lit(1)).alias("posts"))


def batch_scored_rows(timed: DataFrame, words: WordSets, tz: str = DEFAULT_TZ) -> DataFrame:
    """(score, text, created_at label, sentiment) for non-neutral timed posts."""
    scored = label_sentiment(score_posts(timed, words))
    return scored.select("score", "text", export_label(F.col("ts"), tz).alias("created_at"), "sentiment")

"""Lexicon sentiment jobs over the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics import DEFAULT_TZ
from postlytics.operators import posts as P
from postlytics.operators import sentiment as S
from postlytics.plans.posts import filter_english_posts, timed_english
from postlytics.plans.sql_fragments import CLEAN, LEXICON_CTE, TOKENS, english_rows, scored_cte
from postlytics.sources import wordlists as W
from postlytics.sources.tables import read_table
from postlytics.sources.workspace import run_dir


def load_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, polarity) from the two word files, comments dropped, words as written."""
    return W.load_lexicon(read_table(spark, tables_dir, "lexicon_lines"))


def load_lexicon_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word lists cleaned like post text, so capitalised or punctuated entries can match."""
    return W.normalize_lexicon(load_lexicon(spark, tables_dir))


def extend_lexicon(spark: SparkSession, tables_dir: str,
                   extra_positive: Sequence[str] = (), extra_negative: Sequence[str] = ()) -> DataFrame:
    """The word lists plus caller-supplied domain terms, without duplicates."""
    return W.extend_lexicon(spark, load_lexicon(spark, tables_dir), extra_positive, extra_negative)


def word_sets(spark: SparkSession, tables_dir: str) -> S.WordSets:
    return S.WordSets.from_lexicon(load_lexicon(spark, tables_dir))


def lexicon_token_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token occurrence of each English post marked positive, negative, both or none."""
    return S.token_matches(filter_english_posts(spark, tables_dir), word_sets(spark, tables_dir))


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, text, score) for every English post row."""
    return S.score_posts(filter_english_posts(spark, tables_dir), word_sets(spark, tables_dir)) \
        .select("post_id", "text", "score")


def label_post_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-neutral English posts with their class: (post_id, score, sentiment)."""
    return S.label_sentiment(score_posts(spark, tables_dir)).select("post_id", "score", "sentiment")


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of scores over all English posts, neutral included."""
    return S.score_distribution(score_posts(spark, tables_dir))


def lexicon_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each lexicon word occurs in English posts, and in how many post rows."""
    lexicon = load_lexicon(spark, tables_dir)
    return S.word_hits(filter_english_posts(spark, tables_dir), S.WordSets.from_lexicon(lexicon), lexicon)


def scored_timed_posts(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Timed English posts with ``score``."""
    return S.score_posts(timed_english(spark, tables_dir, tz), word_sets(spark, tables_dir))


def sentiment_per_minute(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Positive and negative English posts per local minute: (dt, sentiment, counter)."""
    labelled = S.label_sentiment(scored_timed_posts(spark, tables_dir, tz))
    return S.sentiment_per_minute(labelled)


def hourly_sentiment(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Positive and negative English posts per local hour: (hour, sentiment, counter), the
    coarser series a week-long dashboard range reads instead of 10,000 minutes."""
    labelled = S.label_sentiment(scored_timed_posts(spark, tables_dir, tz))
    return S.sentiment_per_period(labelled, "hour").withColumnRenamed("dt", "hour")


def recent_minute_counts(spark: SparkSession, tables_dir: str, now: str = "2024-04-03 05:00:00",
                         minutes: int = 5, tz: str = DEFAULT_TZ) -> DataFrame:
    """The rows one scoring run appends: per-minute class counts of the last minutes."""
    recent = P.filter_recent(timed_english(spark, tables_dir, tz), now, minutes)
    labelled = S.label_sentiment(S.score_posts(recent, word_sets(spark, tables_dir)))
    return S.sentiment_per_minute(labelled)


def score_recent_window(spark: SparkSession, tables_dir: str, counts_dir: str | None = None,
                        now: str = "2024-04-03 05:00:00", minutes: int = 5, tz: str = DEFAULT_TZ) -> DataFrame:
    """The periodic scoring run: count the last ``minutes`` of English posts per local
    minute and class, append them to the minute-counts table at ``counts_dir``, which
    stores minutes as text, and return them with typed minutes. The counts are computed once."""
    rows = recent_minute_counts(spark, tables_dir, now, minutes, tz).checkpoint()
    target = counts_dir or run_dir(spark, "minute-counts")
    as_stored = rows.withColumn("dt", F.date_format("dt", "yyyy-MM-dd HH:mm:ss"))
    as_stored.write.mode("append").parquet(target)
    return rows


def scored_archive_rows(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """(score, text, created_at label, sentiment) of each non-neutral English post."""
    return S.batch_scored_rows(timed_english(spark, tables_dir, tz), word_sets(spark, tables_dir), tz)


# Reference SQL (DuckDB) restating each job above.
LEXICON_SQL = f"WITH {LEXICON_CTE} SELECT word, polarity FROM lex"
NORMALIZED_LEXICON_SQL = f"""WITH {LEXICON_CTE}
SELECT DISTINCT {CLEAN.format(t='word')} AS word, polarity FROM lex WHERE {CLEAN.format(t='word')} <> ''"""
EXTENDED_LEXICON_SQL = LEXICON_SQL  # without extra terms
POST_SCORES_SQL = f"WITH {scored_cte(english_rows())} SELECT id AS post_id, text, score FROM scored"
POST_LABELS_SQL = f"""WITH {scored_cte(english_rows())}
SELECT id AS post_id, score, CASE WHEN score < 0 THEN 'negative' ELSE 'positive' END AS sentiment
FROM scored WHERE score <> 0"""
SCORE_HISTOGRAM_SQL = f"WITH {scored_cte(english_rows())} SELECT score, count(*) AS posts FROM scored GROUP BY score"
WORD_HITS_SQL = f"""WITH {scored_cte(english_rows())}
SELECT lex.word, lex.polarity, count(*) AS hits, count(DISTINCT toks.rid) AS posts
FROM toks JOIN lex ON lex.word = toks.tok GROUP BY lex.word, lex.polarity"""
TOKEN_MATCHES_SQL = f"""WITH {LEXICON_CTE},
posts AS ({english_rows()}),
t AS (SELECT id AS post_id, {TOKENS.format(c=CLEAN.format(t='text'))} AS tokens FROM posts),
u AS (SELECT post_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS position FROM t)
SELECT post_id, CAST(position AS INTEGER) AS position, token,
  CASE WHEN p = 1 AND n = 1 THEN 'both' WHEN p = 1 THEN 'positive' WHEN n = 1 THEN 'negative' ELSE 'none' END AS match
FROM u LEFT JOIN lexw ON lexw.word = u.token"""
RECENT_WINDOW_COUNTS_SQL = f"""WITH {scored_cte(english_rows())}
SELECT date_trunc('minute', local) AS dt, CASE WHEN score < 0 THEN 'negative' ELSE 'positive' END AS sentiment,
  count(*) AS counter
FROM scored WHERE ts IS NOT NULL AND score <> 0
  AND local > TIMESTAMP '2024-04-03 05:00:00' - INTERVAL 5 MINUTE GROUP BY 1, 2"""
HOURLY_SENTIMENT_SQL = f"""WITH {scored_cte(english_rows())}
SELECT date_trunc('hour', local) AS hour, CASE WHEN score < 0 THEN 'negative' ELSE 'positive' END AS sentiment,
  count(*) AS counter
FROM scored WHERE ts IS NOT NULL AND score <> 0 GROUP BY 1, 2"""
MINUTE_SENTIMENT_SQL = f"""WITH {scored_cte(english_rows("AND " + "created_at IS NOT NULL"))}
SELECT date_trunc('minute', local) AS dt, CASE WHEN score < 0 THEN 'negative' ELSE 'positive' END AS sentiment,
  count(*) AS counter
FROM scored WHERE ts IS NOT NULL AND score <> 0 GROUP BY 1, 2"""

"""Jobs over human sentiment ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.operators import ratings as R
from postlytics.operators.posts import filter_language
from postlytics.plans.sql_fragments import CLEAN, LEXICON_CTE, TOKENS, scored_cte
from postlytics.operators.sentiment import WordSets
from postlytics.plans.sentiment import load_lexicon, load_lexicon_normalized, word_sets
from postlytics.sources.tables import read_table


def english_posts_with_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, text, dt) of English archive rows."""
    return filter_language(read_table(spark, tables_dir, "tweets")).select(
        F.col("id").alias("post_id"), "text", "dt")


def rating_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed rating per rated post."""
    return R.rating_consensus(read_table(spark, tables_dir, "rated_posts"))


def lexicon_agreement_with_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts between consensus ratings and the lexicon class."""
    return R.lexicon_agreement(rating_consensus(spark, tables_dir),
                               english_posts_with_day(spark, tables_dir), word_sets(spark, tables_dir))


def lexicon_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words missing from the word lists, with how far they lean to positively or negatively rated posts."""
    return R.unlisted_words(rating_consensus(spark, tables_dir), english_posts_with_day(spark, tables_dir), load_lexicon(spark, tables_dir))


def sentiment_classifier(spark: SparkSession, tables_dir: str) -> R.ClassifierResult:
    """Train on rated posts (minus a held-out share) and label every English post."""
    normalized = WordSets.from_lexicon(load_lexicon_normalized(spark, tables_dir))
    return R.learned_classifier(rating_consensus(spark, tables_dir),
                                english_posts_with_day(spark, tables_dir), word_sets(spark, tables_dir),
                                normalized)


def learned_sentiment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, predicted, held_out) for every distinct English post."""
    return sentiment_classifier(spark, tables_dir).predictions


# Reference SQL (DuckDB) restating each job above.
RATING_CONSENSUS_SQL = r"""WITH r AS (SELECT DISTINCT post_id, rater,
    lower(regexp_replace(rating, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS rating FROM rated_posts),
v AS (SELECT post_id, rating, count(*) AS n FROM r GROUP BY 1, 2),
m AS (SELECT post_id, sum(n) AS votes, max(n) AS top FROM v GROUP BY 1)
SELECT m.post_id, CAST(m.votes AS BIGINT) AS votes,
  CASE WHEN count(*) = 1 THEN any_value(v.rating) END AS rating
FROM m JOIN v ON v.post_id = m.post_id AND v.n = m.top GROUP BY m.post_id, m.votes"""
_DISTINCT_ENGLISH = ("SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT ON (id) * FROM tweets "
                     "WHERE text IS NOT NULL AND lang = 'en' AND id IS NOT NULL "
                     "ORDER BY id, dt NULLS FIRST, text NULLS FIRST)")
LEXICON_AGREEMENT_SQL = f"""WITH {scored_cte(_DISTINCT_ENGLISH)},
c AS ({RATING_CONSENSUS_SQL})
SELECT c.rating, CASE WHEN s.score > 0 THEN 'positive' WHEN s.score < 0 THEN 'negative' ELSE 'neutral' END AS predicted,
  count(*) AS n
FROM c JOIN scored s ON s.id = c.post_id WHERE c.rating IS NOT NULL GROUP BY 1, 2"""
LEXICON_CANDIDATES_SQL = f"""WITH {LEXICON_CTE}, c AS ({RATING_CONSENSUS_SQL}),
p AS (SELECT c.rating, d.text FROM c JOIN ({_DISTINCT_ENGLISH}) d ON d.id = c.post_id WHERE c.rating IN ('positive', 'negative')),
n AS (SELECT count(*) FILTER (WHERE rating = 'positive') AS np, count(*) FILTER (WHERE rating = 'negative') AS nn FROM p),
w AS (SELECT rating, unnest(list_distinct({TOKENS.format(c=CLEAN.format(t='text'))})) AS word FROM p),
k AS (SELECT word, count(*) FILTER (WHERE rating = 'positive') AS positive, count(*) FILTER (WHERE rating = 'negative') AS negative
      FROM w WHERE word NOT IN (SELECT word FROM lex) GROUP BY word)
SELECT word, positive, negative, coalesce(positive / nullif(np, 0), 0) - coalesce(negative / nullif(nn, 0), 0) AS lean FROM k, n"""

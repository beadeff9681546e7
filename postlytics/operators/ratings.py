"""Human ratings: consensus labels, agreement with the lexicon, a learned classifier."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.functions.text import tokens_of, trim_space
from postlytics.operators.sentiment import WordSets, hits_of, score_of, three_way_class

LABELS = ("positive", "negative", "neutral")


def rating_consensus(rated: DataFrame) -> DataFrame:
    """(post_id, votes, rating): one agreed rating per post, null on a tie for the most.

    Ratings are trimmed and lower-cased; each (rater, rating) pair votes once. Votes
    are counted per (post, rating) map-side; each post then holds one entry per
    distinct rating it received, a handful at most.
    """
    votes = (rated.select("post_id", "rater", F.lower(trim_space(F.col("rating"))).alias("rating"))
             .distinct()
             .groupBy("post_id", "rating").agg(F.count(F.lit(1)).alias("n")))
    per_post = votes.groupBy("post_id").agg(
        F.sum("n").alias("votes"), F.collect_list(F.struct("n", "rating")).alias("tally"))
    top = F.array_max(F.transform("tally", lambda x: x["n"]))
    winners = F.filter("tally", lambda x: x["n"] == top)
    return per_post.select("post_id", F.col("votes").cast("bigint"),
                           F.when(F.size(winners) == 1, winners[0]["rating"]).alias("rating"))


def distinct_english_posts(english: DataFrame) -> DataFrame:
    """One row per English post id: (post_id, text) of the earliest-arrived copy
    (smallest ``dt``, then smallest text), so the choice is the same on every run."""
    kept = (english.where(F.col("post_id").isNotNull())
            .groupBy("post_id").agg(F.min(F.struct("dt", "text")).alias("_copy")))
    return kept.select("post_id", F.col("_copy.text").alias("text"))


def lexicon_agreement(consensus: DataFrame, english: DataFrame, words: WordSets) -> DataFrame:
    """(rating, predicted, n): confusion counts of human consensus vs the lexicon class."""
    labelled = consensus.where(F.col("rating").isNotNull()).select("post_id", "rating")
    posts = distinct_english_posts(english.join(labelled.select("post_id"), "post_id", "left_semi"))
    predicted = posts.select("post_id", three_way_class(score_of("text", words))
                             .alias("predicted"))
    return (labelled.join(predicted, "post_id")
            .groupBy("rating", "predicted").agg(F.count(F.lit(1)).alias("n")))


def unlisted_words(consensus: DataFrame, english: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(word, positive, negative, lean): words outside of lexicon (word) in posts rated positive or negative.

    ``positive`` and ``negative`` are the posts of each rating that hold the word, and ``lean`` the
    difference between their shares of all posts of that rating: above zero for words of positive posts.
    """
    rated = consensus.where(F.col("rating").isin("positive", "negative")).select("post_id", "rating")
    posts = distinct_english_posts(english.join(rated.select("post_id"), "post_id", "left_semi")).join(rated, "post_id")
    positive, negative = (F.count_if(F.col("rating") == rating) for rating in ("positive", "negative"))
    counts = (posts.select("rating", F.explode(F.array_distinct(tokens_of(F.col("text")))).alias("word"))
              .groupBy("word").agg(positive.alias("positive"), negative.alias("negative")).join(lexicon.select("word"), "word", "left_anti"))
    # one row on the right side
    totals = posts.agg(positive.alias("all_positive"), negative.alias("all_negative"))
    share = [F.coalesce(F.try_divide(F.col(rating), F.col(f"all_{rating}")), F.lit(0.0)) for rating in ("positive", "negative")]
    return counts.join(F.broadcast(totals)).select("word", "positive", "negative", (share[0] - share[1]).alias("lean"))


class ClassifierResult(NamedTuple):
    predictions: DataFrame   # post_id, predicted, held_out
    report: DataFrame        # held_out_posts, model_accuracy, lexicon_accuracy


def held_out_flag(post_id, share: float = 0.2, seed: int = 17):
    """A reproducible pseudo-random ``share`` of posts, chosen by hashing the id."""
    return F.pmod(F.xxhash64(post_id, F.lit(seed)), F.lit(10_000)) < int(share * 10_000)


def learned_classifier(consensus: DataFrame, english: DataFrame, words: WordSets,
                       normalized: WordSets, held_out_share: float = 0.2) -> ClassifierResult:
    """Train a sentiment classifier on rated posts outside a held-out share and label
    every distinct English post.

    Features come from the text alone: hit counts of the raw and of the normalised
    word lists, and the lexicon class one-hot. The model is a multinomial logistic
    regression trained with Spark ML (distributed L-BFGS). Hashed word features were
    tried and dropped: on the rated sample they overfit and lost to the lexicon.
    """
    posts = distinct_english_posts(english)

    def hits(ws: tuple[str, ...]):
        return hits_of("text", ws).cast("double")

    lex = three_way_class(score_of("text", words))
    featured = posts.select(
        "post_id", hits(words.positive).alias("pos_hits"), hits(words.negative).alias("neg_hits"),
        hits(normalized.positive).alias("norm_pos_hits"), hits(normalized.negative).alias("norm_neg_hits"),
        *[(lex == F.lit(c)).cast("double").alias(f"lex_{c}") for c in LABELS],
        lex.alias("lexicon_class"),
        held_out_flag(F.col("post_id"), held_out_share).alias("held_out"))
    labelled = consensus.where(F.col("rating").isin(*LABELS)).select("post_id", F.col("rating").alias("label_text"))
    with_labels = featured.join(labelled, "post_id", "left")
    train = with_labels.where(F.col("label_text").isNotNull() & ~F.col("held_out"))

    feature_cols = ["pos_hits", "neg_hits", "norm_pos_hits", "norm_neg_hits"] + [f"lex_{c}" for c in LABELS]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=100, regParam=0.0),
    ])
    model = pipeline.fit(train)
    labels = list(model.stages[0].labelsArray[0])
    out = model.stages[2].transform(model.stages[1].transform(with_labels))
    out = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(out)
    predictions = out.select("post_id", "predicted",
                             (F.col("held_out") & F.col("label_text").isNotNull()).alias("held_out"))
    held = out.where(F.col("held_out") & F.col("label_text").isNotNull())
    report = held.agg(
        F.count(F.lit(1)).alias("held_out_posts"),
        F.avg((F.col("predicted") == F.col("label_text")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("lexicon_class") == F.col("label_text")).cast("double")).alias("lexicon_accuracy"))
    return ClassifierResult(predictions, report)

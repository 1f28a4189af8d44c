"""Text classifier that predicts a trend by weighted word voting.

Each word votes for the trends whose listings contain it, weighted by the square of the trend's
share of those listings. Words specific to one trend dominate, while words common to all trends
carry little weight. The model is a plain table of votes, so neither training nor prediction
collects the vocabulary on one machine.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import null_to_zero
from trendmart.functions.text import normal_form, words
from trendmart.operators.frames import repartition_by_key
from trendmart.operators.ordering import with_unique_ids
from trendmart.operators.searches import (
    distinct_non_null,
    listed_texts,
    unlisted_text_counts,
)
from trendmart.operators.skew import skew_join
from trendmart.plans.learning.evaluation import HOLDOUT_EVERY, report_metrics
from trendmart.scratch import (
    materialize,
    materialize_and_measure,
    resolve_output_folder,
)
from trendmart.sources.tables import read_tables
from trendmart.sources.warehouse import Warehouse

# Sentinel token added to every text. Its small vote for the largest trend provides the fallback
# prediction when all words are out of vocabulary.
ANY_TEXT = ""
_FALLBACK_VOTE = 1e-6
# Smoothing term added to a word's listing count and a text's vote total, so that sparse evidence
# gives low confidence.
_DOUBT = 0.5
# Broadcast limits for the hottest words and their votes. All other words use a shuffle join.
BROADCAST_WORDS = 50_000
BROADCAST_VOTES = 1_000_000
_VOTES_PER_TASK = 2_000_000


def fit_word_votes(listings: DataFrame) -> DataFrame:
    """Fit the ``word, trend_id, vote`` model from distinct ``trend_id, text`` rows."""
    trend_words = listings.select(
        "trend_id",
        F.explode(F.array_distinct(words(normal_form("text")))).alias("word"),
    )
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + _DOUBT)
    shares = trend_words.groupBy("word", "trend_id").count().withColumn("share", share)
    largest_trend = (
        listings.groupBy("trend_id")
        .count()
        .orderBy(F.desc("count"), "trend_id")
        .limit(1)
    )
    fallback_vote = largest_trend.select(
        F.lit(ANY_TEXT).alias("word"), "trend_id", F.lit(_FALLBACK_VOTE).alias("vote")
    )
    return shares.select(
        "word", "trend_id", (F.col("share") ** 2).alias("vote")
    ).unionByName(fallback_vote)


def predict_trends(texts: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``predicted_trend_id`` and ``confidence``, which are null only if a text has no votes."""
    texts = with_unique_ids(texts, "text_id")
    tokens = F.array_union(words(normal_form("text")), F.array(F.lit(ANY_TEXT)))
    text_votes = _join_word_votes(
        materialize(texts.select("text_id", F.explode(tokens).alias("word"))), votes
    )
    totals = text_votes.groupBy("text_id", "trend_id").agg(
        F.round(F.sum("vote"), 12).alias("votes")
    )
    predictions = totals.groupBy("text_id").agg(
        F.min_by("trend_id", F.struct(-F.col("votes"), "trend_id")).alias(
            "predicted_trend_id"
        ),
        (F.max("votes") / (F.sum("votes") + _DOUBT)).alias("confidence"),
    )
    return texts.join(predictions, "text_id", "left").drop("text_id")


def classify_text_trend(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Train on listed texts and predict a trend for every unlisted text.

    A fifth of the listed texts, chosen by length, are held out as a test set and also scored to
    report accuracy.
    """
    searches, listings = read_tables(
        spark, data_dir, "staged_requested", "staged_contains"
    )
    root = resolve_output_folder(spark, output_root)
    labeled_texts = distinct_non_null(listings, "trend_id", "text")
    is_held_out = F.length("text") % HOLDOUT_EVERY == 0
    votes = Warehouse(root).publish(
        "models.Word_Votes", fit_word_votes(labeled_texts.filter(~is_held_out))
    )

    held_out = (
        listed_texts(listings)
        .filter(is_held_out)
        .withColumn("text_group", F.lit("test"))
    )
    unlisted = unlisted_text_counts(searches, listings).select(
        "text", F.lit("unlisted").alias("text_group")
    )
    predictions = materialize(predict_trends(held_out.unionByName(unlisted), votes))

    ground_truth = labeled_texts.select(
        "text", F.col("trend_id").alias("predicted_trend_id"), F.lit(1).alias("right")
    )
    test_results = predictions.filter(F.col("text_group") == "test").join(
        ground_truth, ["text", "predicted_trend_id"], "left"
    )
    report_metrics(
        root,
        "text_trend",
        test_results,
        test_texts=F.count(F.lit(1)),
        accuracy=F.avg(null_to_zero("right")),
    )
    return predictions


def _join_word_votes(text_words: DataFrame, votes: DataFrame) -> DataFrame:
    """Return ``text_id, trend_id, vote`` for ``text_id, word`` rows, partitioned by ``text_id``.

    Common words occur in many texts and vote for most trends, so their join fans out heavily. Their
    votes are broadcast-joined after repartitioning by text, keeping them out of that shuffle.
    """
    vote_list = F.collect_list(F.struct("trend_id", "vote")).alias("ballot")
    word_stats = (
        votes.groupBy("word")
        .agg(vote_list)
        .join(text_words.groupBy("word").count(), "word")
    )
    word_votes, total_votes = materialize_and_measure(
        word_stats.withColumn("cast", F.col("count") * F.size("ballot")),
        null_to_zero(F.sum("cast")),
    )
    ranked_words = word_votes.orderBy(F.desc("cast"), "word")
    sizes = ranked_words.select(F.size("ballot")).head(BROADCAST_WORDS)
    broadcast_count = sum(
        total <= BROADCAST_VOTES for total in accumulate(size for (size,) in sizes)
    )
    common_words = materialize(
        ranked_words.limit(broadcast_count).select(
            "word", F.col("ballot").alias("common")
        )
    )
    rare_words = word_votes.join(
        F.broadcast(common_words.select("word")), "word", "left_anti"
    )
    with_rare_votes = skew_join(
        text_words, rare_words.select("word", "ballot"), "word", "left"
    )
    repartitioned = repartition_by_key(
        with_rare_votes, ["text_id"], math.ceil(total_votes / _VOTES_PER_TASK)
    )
    return repartitioned.join(F.broadcast(common_words), "word", "left").select(
        "text_id", F.inline(F.coalesce("ballot", "common"))
    )

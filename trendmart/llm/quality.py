"""Document quality scoring with boosted trees over text statistics.

The model is trained on a bounded sample of labelled documents, with features computed in Spark. It
is only a few kilobytes and ships in the task closure, so scoring is a single scan with no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.llm.boosting import BoostingConfig, Forest, fit_forest
from trendmart.llm.corpus import text_or_empty, select_texts
from trendmart.llm.text_statistics import compute_document_statistics
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a binary classifier to predict ``labels.quality`` (0 or 1) from text alone.

    Up to ``max_examples`` labelled documents are sampled by a hash of ``doc_id``, which also bounds
    the data that is broadcast and collected. Null labels and labels with a null or unmatched id are
    ignored. Duplicate labels count once, and conflicting labels are both kept. With no training
    examples, every score is 0.5. The model is independent of row order.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    sampled_labels = (
        labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int"))
        .filter(F.col("quality").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .distinct()
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    statistics = F.arrow_udf(_statistics, "array<float>")("text")
    examples = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", statistics.alias("statistics"))
        .distinct()
        .orderBy(*sample_order, "statistics")
        .limit(max_examples)
        .toArrow()
    )
    features = examples["statistics"].combine_chunks().flatten().to_numpy()
    return fit_forest(
        features.reshape(len(examples) or 1, -1),
        examples["quality"].to_numpy(),
        settings,
    )


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """Return ``doc_id, score`` for every row, where ``score`` is the probability of label 1.

    Null text is scored as an empty string. Identical texts get the same score regardless of id.
    """
    return docs.select("doc_id", _score_column(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: Forest, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(_score_column(model) >= threshold)


def _score_column(model: Forest) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(compute_document_statistics(texts)))

    return F.arrow_udf(score_batch, "double")(text_or_empty())


def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array(list(compute_document_statistics(texts)))

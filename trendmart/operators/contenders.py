"""Top-k candidate texts per group, when hot request ids map to many texts and many groups.

Each hot id contributes its text weight times its group weight to the count of a (group, text) pair.
Computing every product would require a cross join of texts and groups. Instead, a few initial
candidates are counted exactly, and the k-th highest count is used as a threshold to prune nearly
all other texts. See Cao and Wang, "Efficient top-k query calculation in distributed networks",
PODC 2004.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.columns import not_null, null_to_zero
from trendmart.operators.bags import WEIGHT, tally
from trendmart.operators.frames import top_k_per_group
from trendmart.operators.skew import skew_join
from trendmart.scratch import materialize


def order_by_count_desc(count: str) -> list[Column]:
    """Order by count descending, then text. Null texts sort last so they never displace others."""
    return [F.isnull("text"), F.desc(count), F.asc("text")]


def find_top_k_candidates(
    non_hot_counts: DataFrame,
    hot_texts: DataFrame,
    hot_groups: DataFrame,
    group_keys: Sequence[str],
    k: int,
) -> DataFrame:
    """Return exact counts by ``group_keys`` and ``text`` for a superset of each group's top ``k``.

    ``non_hot_counts`` holds those counts for the non-hot ids. ``hot_texts`` and ``hot_groups`` hold
    weighted rows per hot ``request_id``; the number of hot ids must be bounded. The count for a
    null text is not exact and only indicates that its group exists.
    """
    text_weights = materialize(_weights_by_id(hot_texts, ["text"], F.sum(WEIGHT)))
    group_weights = materialize(
        _weights_by_id(hot_groups, group_keys, F.sum(WEIGHT), F.max(WEIGHT))
    )
    text_weights = text_weights.toDF("text", "of_text", "text_total")
    group_weights = group_weights.toDF(
        *group_keys, "of_group", "group_total", "group_peak"
    )

    def add_hot_counts(counts: DataFrame) -> DataFrame:
        counts = materialize(counts)
        weights = F.col("of_group")
        hot_count = F.aggregate(
            "of_text",
            F.lit(0).cast("bigint"),
            lambda acc, entry: acc
            + null_to_zero(
                entry[WEIGHT] * F.try_element_at(weights, entry["request_id"])
            ),
        )
        lookup = group_weights.select(
            *group_keys, F.map_from_entries(weights).alias("of_group")
        )
        joined = skew_join(counts, lookup, group_keys, "left").join(
            text_weights, "text", "left"
        )
        return joined.select(
            *group_keys, "text", (F.col(WEIGHT) + null_to_zero(hot_count)).alias(WEIGHT)
        )

    def with_zero_weight(pairs: DataFrame) -> DataFrame:
        return pairs.select(*group_keys, "text", F.lit(0).cast("bigint").alias(WEIGHT))

    top_texts = top_k_per_group(
        hot_texts, ["request_id"], order_by_count_desc(WEIGHT), k, "rank"
    )
    initial_candidates = non_hot_counts.unionByName(
        with_zero_weight(hot_groups.join(top_texts, "request_id"))
    )
    initial_counts = materialize(
        add_hot_counts(tally(initial_candidates, *group_keys, "text"))
    )
    thresholds = (
        top_k_per_group(
            initial_counts.filter(not_null("text")),
            group_keys,
            order_by_count_desc(WEIGHT),
            k,
            "rank",
        )
        .filter(F.col("rank") == k)
        .select(*group_keys, F.col(WEIGHT).alias("bar"))
    )
    extra_candidates = _find_hot_key_candidates(
        text_weights, thresholds.join(group_weights, group_keys), k
    )
    return initial_counts.unionByName(
        add_hot_counts(
            with_zero_weight(extra_candidates)
            .distinct()
            .join(initial_counts, [*group_keys, "text"], "left_anti")
        )
    )


def _weights_by_id(df: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    weights = F.sort_array(F.collect_list(F.struct("request_id", WEIGHT)))
    return df.groupBy(*keys).agg(weights, *agg_exprs)


def _find_hot_key_candidates(
    text_weights: DataFrame, group_thresholds: DataFrame, k: int
) -> DataFrame:
    """Return (group, text) pairs that could reach the threshold (``bar``) from hot ids alone.

    To qualify, the text's weight for one of the group's ids must be at least the threshold divided
    by the group's total weight. Among texts with identical weights for every id, only the first
    ``k`` can rank in the top ``k``.
    """
    eligible_texts = top_k_per_group(
        text_weights.filter(not_null("text")), ["of_text"], ["text"], k, "rank"
    )
    exploded_weights = eligible_texts.select("text", "text_total", F.inline("of_text"))
    join_keys = ["request_id", WEIGHT]
    qualifying_weights = (
        group_thresholds.withColumn("request_id", F.explode("of_group.request_id"))
        .drop("of_group")
        .join(exploded_weights.select(*join_keys).distinct(), "request_id")
        .filter(_reaches_threshold(WEIGHT, "group_total"))
    )
    return qualifying_weights.join(exploded_weights, join_keys).filter(
        _reaches_threshold("text_total", "group_peak")
    )


def _reaches_threshold(text_weight: str, group_weight: str) -> Column:
    return F.coalesce(
        F.try_multiply(text_weight, group_weight) >= F.col("bar"), F.lit(True)
    )

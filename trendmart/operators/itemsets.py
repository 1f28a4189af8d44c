"""Count the support of small frequent itemsets without enumerating each basket's subsets.

Itemsets are counted level by level with Apriori pruning: pairs only of frequent items, and triples
only if all three of their pairs are frequent. Baskets are hash-partitioned into blocks. Each task
converts a block to a binary incidence matrix, multiplies it by its transpose to count all pairs,
and yields the counts in batches. Nothing is broadcast: an item's frequent pairs are joined to the
blocks that contain the item.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmart.operators.frames import union_all
from trendmart.operators.skew import skew_join
from trendmart.scratch import materialize
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_BASKETS = 4_096
_ITEMS_PER_BATCH = 256

# Batches of (itemsets, support counts). Itemsets are equal-length rows of block-local item indices.
_Counts = Iterator[tuple[np.ndarray, np.ndarray]]


def count_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    max_size: int,
    min_support_count: int = 1,
    min_support_percent: float = 0,
) -> DataFrame:
    """Return ``items, baskets`` for each frequent itemset of up to ``max_size`` (2 or 3) items.

    An itemset is frequent if it occurs in at least ``min_support_count`` baskets and at least
    ``min_support_percent`` percent of all baskets. ``df`` must have distinct rows and ``bigint``
    items. ``items`` is sorted ascending; the empty itemset gives the total basket count.
    """
    if max_size not in (2, 3):
        raise ValueError("max_size must be 2 or 3")
    basket_items = materialize(df.select(basket_col, item_col).toDF("basket", "item"))
    total_baskets = basket_items.select("basket").distinct().count()
    support = F.col("baskets")
    is_frequent = (support >= min_support_count) & (
        support * 100 >= total_baskets * min_support_percent
    )

    def find_frequent_itemsets(
        blocks: DataFrame, count: Callable[[pa.Table], _Counts]
    ) -> DataFrame:
        def count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _count_to_batches(
                pa.Table.from_batches(batches).sort_by("item"), count
            )

        counts = blocks.groupBy("block").applyInArrow(
            count_block, "items array<bigint>, n bigint"
        )
        return materialize(
            counts.groupBy("items").agg(F.sum("n").alias("baskets")).filter(is_frequent)
        )

    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(is_frequent)
    )
    block = F.pmod(
        F.xxhash64("basket"), F.lit(math.ceil(total_baskets / _BLOCK_BASKETS) or 1)
    )
    inverted_index = materialize(
        skew_join(basket_items, frequent_items, "item", "left_semi")
        .groupBy(block.alias("block"), "item")
        .agg(F.collect_list("basket").alias("holders"))
    )
    empty_itemset = F.array().cast("array<bigint>").alias("items")
    itemsets_by_size = [
        basket_items.limit(1).select(
            empty_itemset, F.lit(total_baskets).cast("bigint").alias("baskets")
        ),
        frequent_items.select(F.array("item").alias("items"), "baskets"),
        find_frequent_itemsets(inverted_index, _count_pairs),
    ]
    if max_size == 3:
        partners = (
            itemsets_by_size[2]
            .groupBy(F.get("items", 0).alias("item"))
            .agg(F.collect_list(F.get("items", 1)).alias("partners"))
        )
        itemsets_by_size.append(
            find_frequent_itemsets(
                inverted_index.join(partners, "item", "left"), _count_triples
            )
        )
    return union_all(itemsets_by_size)


def _count_to_batches(
    block: pa.Table, count: Callable[[pa.Table], _Counts]
) -> Iterator[pa.RecordBatch]:
    items = block["item"].to_numpy()
    for itemsets, counts in count(block):
        item_lists = pa.ListArray.from_arrays(
            np.arange(len(itemsets) + 1) * itemsets.shape[1], items[itemsets.ravel()]
        )
        yield pa.record_batch({"items": item_lists, "n": counts.astype(np.int64)})


def _build_incidence_matrix(block: pa.Table) -> np.ndarray:
    """Build a boolean matrix with one row per item and one column per basket."""
    basket_lists = block["holders"].combine_chunks()
    baskets = basket_lists.flatten().dictionary_encode()
    matrix = np.zeros((len(block), len(baskets.dictionary)), bool)
    matrix[pc.list_parent_indices(basket_lists), baskets.indices] = True
    return matrix


def _count_matrix_pairs(matrix: np.ndarray) -> _Counts:
    matrix = matrix.astype(np.float32)
    for start in range(0, len(matrix), _ITEMS_PER_BATCH):
        cooccurrences = np.triu(
            matrix[start : start + _ITEMS_PER_BATCH] @ matrix[start:].T, k=1
        )
        yield np.argwhere(cooccurrences) + start, cooccurrences[cooccurrences > 0]


def _count_pairs(block: pa.Table) -> _Counts:
    return _count_matrix_pairs(_build_incidence_matrix(block))


def _count_triples(block: pa.Table) -> _Counts:
    """For each item, count the frequent pairs among its partners in the baskets containing it.

    An item's partners are the larger items with which it forms a frequent pair.
    """
    matrix = _build_incidence_matrix(block)
    partner_lists = block["partners"].combine_chunks()
    partner_indices = pc.index_in(partner_lists.flatten(), block["item"])
    is_frequent_pair = np.zeros((len(block), len(block)), bool)
    is_frequent_pair[
        pc.list_parent_indices(partner_lists).filter(partner_indices.is_valid()),
        partner_indices.drop_null(),
    ] = True
    for item_index, basket_mask in enumerate(matrix):
        partners = np.flatnonzero(is_frequent_pair[item_index])
        for pairs, counts in _count_matrix_pairs(matrix[np.ix_(partners, basket_mask)]):
            partner_pairs = partners[pairs]
            is_candidate = is_frequent_pair[partner_pairs[:, 0], partner_pairs[:, 1]]
            yield np.insert(partner_pairs[is_candidate], 0, item_index, axis=1), counts[
                is_candidate
            ]

"""Test distributed algorithms against brute force on small random inputs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_rows, settings
from trendmart.functions.columns import fraction_sort_keys
from trendmart.operators.components import connected_components
from trendmart.operators.edits import one_edit_pairs
from trendmart.operators.itemsets import count_itemsets
from trendmart.operators.phrases import find_phrases
from trendmart.operators.propagation import propagate_labels
from trendmart.operators.recommending import SHRINKAGE, recommend
from trendmart.operators.similarity import find_similar_sets

TEXTS_SCHEMA = "text_id bigint, text string"


@pytest.fixture
def dice():
    return random.Random(1)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_match_brute_force(spark, dice):
    texts = list(
        enumerate(
            sorted(
                {
                    "".join(dice.choices("aб🍵\0", k=dice.randint(0, 5)))
                    for _ in range(500)
                }
            )
        )
    )
    left, right = texts[::2], texts[1::2]
    expected = [(i, j) for i, a in left for j, b in right if is_one_edit_apart(a, b)]
    assert_same_rows(
        one_edit_pairs(
            create_df(spark, left, TEXTS_SCHEMA), create_df(spark, right, TEXTS_SCHEMA)
        ),
        expected,
    )


def test_finds_edit_at_end_of_long_text(spark, dice):
    prefix = "".join(dice.choices("ab", k=210_000))
    queries = [
        (1, prefix + "x"),
        (2, prefix + "yx"),
        (3, prefix + "xz"),
        (4, "z" + prefix + "x"),
    ]
    assert_same_rows(
        one_edit_pairs(
            create_df(spark, queries, TEXTS_SCHEMA),
            create_df(spark, [(9, prefix + "xy")], TEXTS_SCHEMA),
        ),
        [(1, 9), (3, 9)],
    )


def test_finds_phrases_of_any_length_at_any_position(spark, dice):
    texts = list(
        enumerate(
            " ".join(dice.choices(["a", "b", "ab", ""], k=dice.randint(0, 12)))
            for _ in range(80)
        )
    )
    phrases = {
        tuple(dice.choices(["a", "b", "ab"], k=dice.randint(0, 6))) for _ in range(60)
    }
    matches_df = find_phrases(
        create_df(spark, texts, TEXTS_SCHEMA),
        create_df(spark, [(phrase,) for phrase in phrases], "words array<string>"),
    )
    expected = [
        (i, " ".join(p))
        for i, text in texts
        for p in phrases
        if p and f" {' '.join(p)} " in f" {' '.join(text.split())} "
    ]
    assert_same_rows(matches_df.select("text_id", F.array_join("words", " ")), expected)


def test_connected_components_of_chain_star_and_disjoint_pairs(spark, dice, at_scale):
    ids = dice.sample(range(-(10**12), 10**12), 3_000)
    chain = ids[:1500]
    star = ids[1500:2900]
    rest = ids[2900:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *pairs,
        *pairs,
    ]
    # Small blocks force multiple tasks and iterations, as on a graph far larger than one block.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        components_df = connected_components(
            create_df(spark, edges, "a bigint, b bigint"), links_per_block=100
        )
    components = {
        frozenset(nodes)
        for _, nodes in collect_rows(
            components_df.groupBy("component").agg(F.collect_list("node"))
        )
    }
    assert components == set(map(frozenset, [chain, star, *pairs]))


def test_labels_propagate_by_weight_and_are_never_reassigned(spark):
    edges = [
        ("a", "x", 2),
        ("b", "x", 1),
        ("c", "x", 1),
        ("x", "y", 1),
        ("y", "z", 50),
        ("lost", "too", 1),
    ]
    edges_df = create_df(
        spark,
        edges + [(b, a, weight) for a, b, weight in edges],
        "src string, dst string, weight bigint",
    )
    labelled_df = propagate_labels(
        create_df(spark, [("a", 9), ("b", 4), ("c", 4)], "node string, label bigint"),
        edges_df,
    )
    assert_same_rows(
        labelled_df.filter("step > 0"),
        [("x", 4, 1, 2), ("y", 4, 2, 1), ("z", 4, 3, 50)],
    )


@pytest.mark.parametrize("catalogue", [12, 50_000])
def test_itemset_counts_match_brute_force(spark, dice, catalogue):
    baskets = [
        sorted(dice.sample(range(-2, catalogue), dice.randint(1, 7)))
        for _ in range(400)
    ]
    expected = Counter(
        items
        for basket in baskets
        for size in range(4)
        for items in combinations(basket, size)
    )
    basket_items_df = create_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket bigint, item bigint",
    )
    assert {
        tuple(items): count
        for items, count in collect_rows(
            count_itemsets(basket_items_df, "basket", "item", 3)
        )
    } == expected


def test_oversized_basket_yields_only_triples_of_frequent_pairs(spark):
    # All 2,001 items are frequent, but a pair is frequent only within its group of three.
    item_groups = [range(start, start + 3) for start in range(0, 2_001, 3)]
    baskets = [*item_groups, range(2_001)]
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    itemsets_df = count_itemsets(
        create_df(spark, rows, "basket bigint, item bigint"), "basket", "item", 3, 2
    )
    triples_df = itemsets_df.filter(F.size("items") == 3)
    assert sorted(collect_rows(triples_df)) == [
        (list(group), 2) for group in item_groups
    ]


@pytest.mark.parametrize("block_size", [2, 2_000])
def test_similar_sets_match_brute_force_jaccard(spark, dice, block_size):
    sets = [
        {"hot", *map(str, dice.sample(range(400), dice.randint(3, 30)))}
        for _ in range(60)
    ]
    sets += [
        {item for item in sorted(base) if dice.random() < 0.8} | {f"own{n}"}
        for n, base in enumerate(sets * 3)
    ]
    sets += [sets[0]] * 4
    eligible = [(n, items) for n, items in enumerate(sets) if len(items) >= 8]
    pairs = {
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(eligible, 2)
    }
    expected = {pair for pair in pairs if pair[3] >= 0.5}

    members_df = create_df(
        spark,
        [(n, item) for n, items in enumerate(sets) for item in items] * 2,
        "owner bigint, item string",
    )
    assert_same_rows(find_similar_sets(members_df, 0.5, 8, block_size), expected)


@pytest.mark.parametrize("tile", [(7, 3), (2_048, 512)])
def test_recommends_top_candidates_for_any_tile_size(spark, dice, tile):
    baskets = [set(dice.sample(range(10), dice.randint(1, 4))) for _ in range(40)] + [
        {20},
        {*range(10), 21},
    ]
    trends = set().union(*baskets)

    def count_support(*items):
        return sum(basket >= set(items) for basket in baskets)

    expected = []
    for user, user_trends in enumerate(baskets):
        scores = {
            candidate: sum(
                Fraction(count_support(t, candidate), count_support(t) + SHRINKAGE)
                for t in user_trends
            )
            / len(user_trends)
            for candidate in trends - user_trends
        }
        top_k = sorted(scores, key=lambda trend: (-scores[trend], trend))[:5]
        expected += [
            (user, rank, trend, float(scores[trend]))
            for rank, trend in enumerate(top_k, start=1)
        ]
    history_df = create_df(
        spark,
        [(user, t) for user, user_trends in enumerate(baskets) for t in user_trends],
        "user_id bigint, trend_id bigint",
    )
    assert_same_rows(recommend(history_df, 5, *tile), expected)


def test_sorts_fractions_beyond_double_precision(spark):
    fractions = [(10**15 + n + 1, 10**15 + n) for n in (2, 0, 1)] + [(1, 3), (7, 2)]
    sorted_df = create_df(spark, fractions, "a bigint, b bigint").orderBy(
        *fraction_sort_keys(F.col("a"), F.col("b"))
    )
    assert collect_rows(sorted_df) == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )

"""All-pairs set similarity join, using prefix filtering followed by exact verification.

A set is represented by one owner's ``owner, item`` rows. It is never collected into an array, so it
can be any size. See Xiao et al., "Efficient similarity joins for near-duplicate detection",
WWW 2008, and Sandes, Teodoro and Melo, "Bitmap filter", Information Systems 88, 2020.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.operators.skew import skew_join
from trendmart.scratch import materialize

BLOCK_SIZE = 2_000
_BITMAP_WORDS = [f"bits{number}" for number in range(4)]
# Tolerance on the filter bounds, so that floating-point error never drops a valid pair.
_EPSILON = 1e-6


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``owner_a, owner_b, shared, jaccard`` for set pairs with ``jaccard >= threshold``.

    Sets smaller than ``min_size`` are ignored, and identical sets are compared through a single
    representative. Sets that share a frequent item are split into blocks of about ``block_size``,
    which does not affect the result.
    """
    members = materialize(members.toDF("owner", "item").distinct())
    owners = materialize(_with_representatives(members, min_size))
    sets = owners.filter(F.col("owner") == F.col("representative")).select(
        "owner", "size"
    )

    candidates = materialize(
        _find_candidate_pairs(members, sets, threshold, block_size)
    )
    verified = _with_intersection_size(candidates, members)
    self_pairs = sets.select(
        *(F.col(name).alias(f"{name}_{side}") for name in sets.columns for side in "ab")
    )
    pairs = verified.unionByName(self_pairs.withColumn("shared", F.col("size_a")))
    pairs = pairs.withColumn(
        "jaccard",
        F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")),
    )
    return _expand_to_owner_pairs(pairs.filter(F.col("jaccard") >= threshold), owners)


def _with_representatives(members: DataFrame, min_size: int) -> DataFrame:
    """Return ``owner, size, representative`` for sets with at least ``min_size`` items.

    The representative is the smallest owner whose set has the same 128-bit fingerprint.
    """
    hash_cols = [
        F.bit_xor(F.xxhash64(F.lit(name), "item")).alias(name)
        for name in ("high", "low")
    ]
    sets = (
        members.groupBy("owner")
        .agg(F.count(F.lit(1)).alias("size"), *hash_cols)
        .filter(F.col("size") >= min_size)
    )
    dedup_keys = ["size", "high", "low"]
    representatives = sets.groupBy(*dedup_keys).agg(
        F.min("owner").alias("representative")
    )
    return skew_join(sets, representatives, dedup_keys).select(
        "owner", "size", "representative"
    )


def _find_candidate_pairs(
    members: DataFrame, sets: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Find the pairs that share a prefix item and pass the size and bitmap filters.

    The first set in each pair is the smaller one, so it can use a shorter prefix.
    """
    members = materialize(skew_join(members, sets, "owner"))
    bitmaps = members.groupBy("owner").agg(
        *map(_bitmap_word, range(len(_BITMAP_WORDS)))
    )
    prefixes = materialize(
        skew_join(_prefixes(members, threshold), bitmaps, "owner", like=members)
    )
    n_blocks = F.ceil(F.col("frequency") / block_size)

    def build_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "item",
            F.pmod(F.xxhash64("owner"), n_blocks).alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias(f"block_{other_side}"),
            *(
                F.col(name).alias(f"{name}_{side}")
                for name in ("owner", "size", *_BITMAP_WORDS)
            ),
        )

    short_prefixes = prefixes.filter(_is_within_prefix(2 * threshold / (1 + threshold)))
    size_a, size_b = F.col("size_a"), F.col("size_b")
    hamming_distance = sum(
        F.bit_count(F.col(f"{w}_a").bitwiseXOR(F.col(f"{w}_b"))) for w in _BITMAP_WORDS
    )
    return (
        build_join_side(short_prefixes, "a", "b")
        .join(build_join_side(prefixes, "b", "a"), ["item", "block_a", "block_b"])
        .filter(
            (size_a < size_b)
            | ((size_a == size_b) & (F.col("owner_a") < F.col("owner_b")))
        )
        .filter(size_a >= size_b * threshold - _EPSILON)
        .filter(
            hamming_distance
            <= (size_a + size_b) * (1 - threshold) / (1 + threshold) + _EPSILON
        )
        .select("owner_a", "size_a", "owner_b", "size_b")
        .distinct()
    )


def _bitmap_word(number: int) -> Column:
    """Build the aggregate for one 64-bit word of a set's bitmap.

    Each item flips one bit, so the Hamming distance between two bitmaps is at most the size of
    their sets' symmetric difference.
    """
    bit_index = f"int(pmod(xxhash64(item), {64 * len(_BITMAP_WORDS)}))"
    mask = F.expr(
        f"if({bit_index} DIV 64 = {number}, shiftleft(1L, {bit_index} % 64), 0L)"
    )
    return F.bit_xor(mask).alias(_BITMAP_WORDS[number])


def _is_within_prefix(overlap: float) -> Column:
    """Check whether an item is in its set's prefix for the required ``overlap`` fraction.

    If a set shares that fraction of its items, at most ``1 - overlap`` of them can precede the
    first shared item.
    """
    return F.col("rarer") <= F.col("size") * (1 - overlap) + _EPSILON


def _prefixes(members: DataFrame, threshold: float) -> DataFrame:
    """Return each set's prefix (its rarest items), excluding items unique to the set.

    Each row has the item's ``frequency`` and, as ``rarer``, the number of rarer items in the set.
    """
    frequencies = members.groupBy("item").agg(F.count(F.lit(1)).alias("frequency"))
    members_with_frequency = materialize(skew_join(members, frequencies, "item"))
    histogram = members_with_frequency.groupBy("owner", "size", "frequency").count()
    rarer_count = F.sum("count").over(
        Window.partitionBy("owner").orderBy("frequency")
    ) - F.col("count")
    prefix_bins = histogram.withColumn("rarer", rarer_count).filter(
        _is_within_prefix(threshold)
    )
    shared_bins = prefix_bins.filter(F.col("frequency") > 1).select(
        "owner", "frequency", "rarer"
    )
    return skew_join(members_with_frequency, shared_bins, ["owner", "frequency"])


def _with_intersection_size(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``shared``, the exact size of the intersection."""
    items_a = skew_join(members.toDF("owner_a", "item"), candidates, "owner_a")
    items_b = skew_join(
        members.toDF("owner_b", "item"),
        candidates.select("owner_b"),
        "owner_b",
        "left_semi",
    )
    intersection = items_a.join(items_b, ["owner_b", "item"], "left_semi")
    return intersection.groupBy(*candidates.columns).agg(
        F.count(F.lit(1)).alias("shared")
    )


def _expand_to_owner_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all pairs of the owners they represent."""
    owners_a, owners_b = (
        owners.select("owner", "representative").toDF(side, f"owner_{side}")
        for side in "ab"
    )
    expanded = skew_join(
        skew_join(owners_a, pairs, "owner_a"), owners_b, "owner_b", like=owners_b
    )
    unique_pairs = expanded.filter(
        (F.col("owner_a") != F.col("owner_b")) | (F.col("a") < F.col("b"))
    )
    return unique_pairs.select(
        F.least("a", "b").alias("owner_a"),
        F.greatest("a", "b").alias("owner_b"),
        "shared",
        "jaccard",
    )

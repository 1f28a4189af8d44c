"""Extract identifier-like strings with their offsets and context words, using only Spark SQL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_KIND = "identifier"
# Patterns in order of precedence. Possessive quantifiers and lookbehinds do not change the matches;
# they keep matching time linear and avoid stack overflows on very long character runs.
MENTION_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Any token containing a digit or @. Digit groups may be separated by spaces or parentheses.
    UNKNOWN_KIND: (
        r"(?<![A-Za-z0-9._%+@/-])(?=[A-Za-z._%+/-]*+[0-9@])\+?[A-Za-z0-9]++"
        r"(?:(?:[._%+@/-]++|(?<=[0-9])[\x20()]{1,2}+(?=[0-9]))[A-Za-z0-9]++)*+"
    ),
}
KINDS = tuple(MENTION_PATTERNS)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_WORD_PATTERN = r"\p{L}+"
_CONTEXT_CHARS = 80


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return ``key, kind, start, end, value, before, after`` for each valid pattern match.

    ``texts`` has ``key`` and ``text``; mentions are deduplicated across rows with the same key.
    Matches are leftmost and non-overlapping within a pattern, and those that fail validation are
    dropped without a retry. A mention of unknown kind is dropped if it overlaps one of a known
    kind. Offsets are in code points. ``before`` and ``after`` each hold up to two lowercase words,
    nearest first.
    """
    matches_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            _extract_matches_with_context(pattern).alias("matches"),
        )
        for kind, pattern in MENTION_PATTERNS.items()
    ]
    value = F.col("match.value")
    words_before = F.reverse(
        extract_context_words(F.right("match.before", F.lit(_CONTEXT_CHARS)))
    )
    words_after = extract_context_words(F.left("match.after", F.lit(_CONTEXT_CHARS)))
    matches = (
        texts.filter(may_have_mentions(F.col("text")))
        .select("key", F.inline(F.array(*matches_by_kind)))
        .select("key", "kind", F.posexplode("matches").alias("index", "match"))
        .filter(value.isNotNull())
        .select(
            "key",
            "kind",
            "index",
            value,
            (F.length("match.before") + F.length(value)).alias("advance"),
            F.slice(words_before, 1, 2).alias("before"),
            F.slice(words_after, 1, 2).alias("after"),
        )
        .distinct()
        .repartition("key")
    )
    # Spark's regex extraction returns no offsets, so derive them from a running sum of lengths.
    end_offset = F.sum("advance").over(
        Window.partitionBy("key", "kind").orderBy("index")
    )
    valid_mentions = (
        matches.withColumn("end", end_offset.cast("int"))
        .withColumn("start", F.col("end") - F.length("value"))
        .filter(_is_valid(F.col("kind"), F.col("value")))
    )
    return _drop_overlapping_identifiers(valid_mentions).drop("index", "advance")


def may_have_mentions(text: Column) -> Column:
    """Check whether the text contains a digit or @, which every mention pattern requires."""
    return text.rlike("[0-9@]")


def extract_context_words(text: Column) -> Column:
    """Extract lowercased words (runs of Unicode letters) from the text."""
    return F.regexp_extract_all(F.lower(text), F.lit(_CONTEXT_WORD_PATTERN), 0)


def _extract_matches_with_context(pattern: str) -> Column:
    """Return each match with its surrounding text up to the adjacent matches, or null if none."""
    gaps = F.split("text", pattern)
    zipped = F.arrays_zip(
        F.array_prepend(
            F.regexp_extract_all("text", F.lit(pattern), 0), F.lit(None)
        ).alias("value"),
        F.array_prepend(gaps, F.lit(None)).alias("before"),
        gaps.alias("after"),
    )
    return F.when(F.col("text").rlike(pattern), zipped)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    has_valid_octets = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(
            kind == "card",
            F.when(F.length(digits).between(12, 19), _passes_luhn(digits)),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == UNKNOWN_KIND, F.length(value) >= _MIN_IDENTIFIER_LENGTH)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), apply_luhn_weight)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _drop_overlapping_identifiers(mentions: DataFrame) -> DataFrame:
    """Drop mentions of unknown kind that overlap a mention of a known kind."""
    is_known = F.col("kind") != UNKNOWN_KIND
    doc_window = Window.partitionBy("key")
    max_known_end = F.max(F.when(is_known, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_known_start = F.min(F.when(is_known, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = (max_known_end > F.col("start")) | (next_known_start < F.col("end"))
    return (
        mentions.withColumn("overlaps", F.coalesce(overlaps, F.lit(False)))
        .filter(is_known | ~F.col("overlaps"))
        .drop("overlaps")
    )

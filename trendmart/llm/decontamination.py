"""Benchmark contamination detection using a prefix-filtered set join in pure Spark SQL.

Each window of a benchmark item is treated as a set of word shingles ordered by corpus frequency.
Matching requires exact containment, so the prefix is a single shingle: a document can only contain
a window if it contains the window's rarest shingle, which serves as the join key. The shingle's
offset gives the candidate start position, length and position filters prune out-of-bounds
candidates, and the remaining ones are verified word by word.

If the benchmark windows fit within the broadcast threshold, they are broadcast and no text is
shuffled. Otherwise, candidates are generated by a join on shingle hashes and then joined back to
their documents for verification.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import null_to_zero
from trendmart.llm.corpus import (
    DocumentJoin,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from trendmart.operators.skew import many_to_many_join, skew_join
from trendmart.scratch import materialize, materialize_and_measure

WINDOW_WORDS = 10
BROADCAST_BYTES = 32 << 20
# All non-alphanumeric ASCII characters. They are listed individually because Java's regex engine
# uses a lookup table for literal characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_SHINGLE_WORDS = 2
# Estimated hash table overhead per window word, in bytes.
_WORD_OVERHEAD = 32


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, spans, item_ids`` for every row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Text is split into words on
    non-alphanumeric ASCII characters, and only A-Z are lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. A word counts as a hit if it
    falls within a match of any window. ``spans`` holds the maximal runs of hit words as zero-based,
    end-exclusive ranges. ``item_ids`` holds the distinct ids of matching items as sorted strings.

    Null or blank text on either side has no words and never matches. Items with a null id produce
    hits but are omitted from ``item_ids``. Duplicate items count once. Duplicate documents and
    documents with a null id each produce their own output row.
    """
    index = _BenchmarkIndex(benchmark, window_words, broadcast_bytes)
    hits = materialize(index.occurrences(docs))
    item_ids = (
        skew_join(
            hits.select("key", "holders").distinct(),
            index.holders,
            "holders",
            like=hits,
        )
        .select("key", F.explode("item_ids").alias("item_id"))
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    n_words = (
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint").alias("n_words")
    )
    hit_summary = _merge_hits_into_spans(hits).join(item_ids, "key", "left")
    return DocumentJoin(docs)(
        select_keyed_texts(docs).select("key", n_words), hit_summary, "left"
    ).select(
        "key.doc_id",
        "n_words",
        null_to_zero("n_hit").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows for which ``detect_contamination`` finds no hits, preserving all columns."""
    hits = _BenchmarkIndex(benchmark, window_words, broadcast_bytes).occurrences(docs)
    contaminated_keys = materialize(hits.select("key").distinct())
    return DocumentJoin(docs)(
        select_keyed_rows(docs), contaminated_keys, "left_anti"
    ).select("row.*")


class _BenchmarkIndex:
    """Index of distinct benchmark windows. ``holders`` is a hash of each window's item id set."""

    def __init__(self, benchmark: DataFrame, window_words: int, broadcast_bytes: int):
        if window_words < 1:
            raise ValueError("window_words must be positive")
        window_bytes = (
            F.octet_length(F.array_join("window", ""))
            + F.size("window") * _WORD_OVERHEAD
        )
        self._windows, (total_bytes, self._widths) = materialize_and_measure(
            _distinct_windows(benchmark, window_words),
            F.struct(
                null_to_zero(F.sum(window_bytes)), F.collect_set(_shingle_width())
            ),
        )
        self._is_small = total_bytes <= broadcast_bytes

    @cached_property
    def holders(self) -> DataFrame:
        return materialize(self._windows.select("holders", "item_ids").distinct())

    def occurrences(self, docs: DataFrame) -> DataFrame:
        """Return ``key, start, end, holders`` for every window match in the documents."""
        texts = select_keyed_texts(docs)
        prefixes = self._prefixes(texts)
        start = F.col("position") - F.col("offset")
        length = F.col("length")
        in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
        passage = F.slice("words", F.col("start") + 1, length)
        if self._is_small:
            verified = (
                self._shingles(texts)
                .join(F.broadcast(prefixes), "shingle")
                .withColumn("start", F.when(in_bounds, start))
                .filter(F.when(in_bounds, passage == F.col("window")))
            )
        else:
            doc_shingles = self._shingles(texts).drop("words")
            prefix_offsets = prefixes.select("shingle", "offset", "length").distinct()
            candidates = (
                many_to_many_join(doc_shingles, prefix_offsets, ["shingle"])
                .filter(in_bounds)
                .groupBy("key")
                .agg(
                    F.collect_set(F.struct(start.alias("start"), length)).alias(
                        "candidates"
                    )
                )
            )
            passages = materialize(
                _tokenize_words(DocumentJoin(docs)(texts, candidates))
                .select("key", "words", F.inline("candidates"))
                .select("key", "start", "length", passage.alias("window"))
            )
            verified = skew_join(
                passages, self._windows.select("window", "holders"), "window"
            )
        return verified.select(
            "key", "start", (F.col("start") + length).alias("end"), "holders"
        )

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Find each window's rarest shingle, pruning windows with a shingle not in the corpus."""
        max_offset = F.size("window") - _shingle_width()
        window_shingles = self._windows.select(
            "window",
            "holders",
            F.explode(F.sequence(F.lit(0), max_offset)).alias("offset"),
        ).withColumn(
            "shingle", _shingle_hash("window", F.col("offset"), _SHINGLE_WORDS)
        )
        doc_shingles = self._shingles(texts).select("shingle")
        if self._is_small:
            shingle_filter = F.broadcast(window_shingles.select("shingle").distinct())
            doc_shingles = doc_shingles.join(shingle_filter, "shingle", "left_semi")
        sort_key = F.struct(null_to_zero("count").alias("count"), "shingle", "offset")
        return materialize(
            window_shingles.join(
                materialize(doc_shingles.groupBy("shingle").count()), "shingle", "left"
            )
            .groupBy("window", "holders")
            .agg(F.min(sort_key).alias("rarest"))
            .select("window", "holders", F.size("window").alias("length"), "rarest.*")
            .filter(F.col("count") > 0)
        )

    def _shingles(self, texts: DataFrame) -> DataFrame:
        """Return one row per corpus shingle, including unigrams if any window is a single word."""
        exploded_words = _tokenize_words(texts).select(
            "key", "words", F.posexplode_outer("words").alias("position", "word")
        )
        hashes = [
            _shingle_hash("words", F.col("position"), width)
            for width in self._widths or [1]
        ]
        shingle = F.explode(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
        return exploded_words.select(
            "key",
            "words",
            F.size("words").alias("n_words"),
            "position",
            shingle.alias("shingle"),
        )


def _tokenize_words(df: DataFrame) -> DataFrame:
    text = text_or_empty()
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, _UPPER, _LOWER)
    )
    return df.withColumn(
        "words", F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    ).drop("text")


def _distinct_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = _tokenize_words(benchmark.select(F.col("item_id").cast("string"), "text"))
    max_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("first", F.explode(F.sequence(F.lit(1), max_start)))
        .groupBy(F.slice("words", "first", window_words).alias("window"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("holders", F.unhex(F.md5(F.to_json("item_ids"))))
    )


def _shingle_width() -> Column:
    return F.least(F.size("window"), F.lit(_SHINGLE_WORDS))


def _shingle_hash(words_col: str, position: Column, width: int) -> Column:
    """Hash up to ``width`` words. ``xxhash64`` ignores the nulls past the end of the array."""
    return F.xxhash64(*(F.get(words_col, position + offset) for offset in range(width)))


def _merge_hits_into_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits and return ``key, n_hit, spans``.

    The number of distinct hits per document is bounded by its length.
    """
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )

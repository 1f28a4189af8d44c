"""PII detection and redaction with bootstrapped context patterns, using only Spark SQL.

Validated email addresses, IP addresses, card numbers and phone numbers serve as seeds. Their
context words become lexical patterns, such as "reach me _". Patterns and the strings they match
(instances) form a bipartite graph over which confidence is propagated: pattern reliability is
computed from instance confidence, and instance confidence from reliable patterns. Each iteration
can discover identifier formats that no rule covers, which in turn yield new patterns. See Agichtein
and Gravano, "Snowball: extracting relations from large plain-text collections", ACM DL 2000.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmart.functions.columns import null_to_zero
from trendmart.llm.corpus import (
    DocumentJoin,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from trendmart.llm.mentions import (
    KINDS,
    UNKNOWN_KIND,
    extract_context_words,
    find_mentions,
    may_have_mentions,
)
from trendmart.operators.skew import HotKeys, skew_join
from trendmart.plan_facts import is_broadcastable
from trendmart.scratch import materialize, materialize_and_count

_BLOCK_CHARS = 512


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and acceptance thresholds for pattern bootstrapping.

    A pattern needs ``min_support`` distinct accepted instances. ``min_specificity`` is the minimum
    fraction of its phrase's corpus occurrences that are next to an identifier-like string, which
    excludes generic phrases like "of the". Patterns and instances must reach ``min_confidence``.
    """

    iterations: int = 3
    min_support: int = 3
    min_specificity: float = 0.3
    min_confidence: float = 0.6


def personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Detect PII and return ``doc_id, spans`` for every input row.

    Each span is ``kind, start, end``, with offsets in code points. Spans are sorted by start, then
    by kind: email, ip, card, phone. Spans of different known kinds may overlap. Spans found by
    bootstrapping have kind ``identifier`` and never overlap other spans. ``seeds`` can supply
    additional known identifiers in a ``value`` column, matched case-insensitively.

    Null or empty text has no spans. Duplicate rows and rows with null ids each produce their own
    output row. Duplicate values do not increase confidence.
    """
    precedence = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("kind", "start", "end").alias("span")
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", precedence, span)))
    doc_spans = (
        _select_pii_spans(docs, seeds, settings)
        .groupBy("key")
        .agg(sorted_spans["span"].alias("spans"))
    )
    joined = DocumentJoin(docs)(
        select_keyed_texts(docs).select("key"), doc_spans, "left"
    )
    return joined.select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each ``personal_data`` span with a tag like ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's tag. Null text stays null.
    """
    span_window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
    prev_max_end = null_to_zero(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    edit = F.struct(
        "start", "reached", F.format_string("[%s]", F.upper("kind")).alias("tag")
    )
    edits = materialize(
        _select_pii_spans(docs, seeds, settings)
        .withColumn("reached", prev_max_end)
        .groupBy("key")
        .agg(
            F.array_sort(
                F.collect_list(F.when(F.col("start") >= F.col("reached"), edit))
            ),
            F.max("end"),
        )
        .toDF("key", "edits", "last_end")
    )

    # substr scans from the start of the string, so apply it only to the blocks covering the range.
    def slice_text(start: Column, end: Column) -> Column:
        first_block, last_block = (
            (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
        )
        block_text = F.array_join(
            F.slice("blocks", first_block + 1, last_block - first_block + 1), ""
        )
        return block_text.substr(start % _BLOCK_CHARS + 1, end - start)

    text = F.col("row.text")
    has_edits = F.col("edits").isNotNull()
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    segments = F.transform(
        "edits", lambda e: F.concat(slice_text(e["reached"], e["start"]), e["tag"])
    )
    redacted = F.concat(
        F.array_join(segments, ""), slice_text(F.col("last_end"), F.length(text))
    )
    # Most texts cannot contain a mention, so they bypass the join and its shuffle.
    is_candidate = may_have_mentions(text_or_empty())
    return docs.filter(~is_candidate).union(
        DocumentJoin(docs)(select_keyed_rows(docs.filter(is_candidate)), edits, "left")
        .withColumn("blocks", F.when(has_edits, blocks))
        .withColumn("row", F.col("row").withField("text", F.coalesce(redacted, text)))
        .select("row.*")
    )


def _select_pii_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Return spans for all mentions of known kinds and any other mentions of accepted instances."""
    texts = select_keyed_texts(docs)
    mentions = materialize(
        find_mentions(texts).withColumn("instance", F.lower("value"))
    )
    known, unknown = (
        mentions.filter((F.col("kind") == UNKNOWN_KIND) == flag)
        for flag in (False, True)
    )
    seed_instances = known.select("instance")
    if seeds is not None:
        seed_instances = seed_instances.union(seeds.select(F.lower("value")))
    accepted = _propagate_confidence(
        _build_pattern_graph(mentions, texts, settings),
        seed_instances.distinct(),
        settings,
    )
    discovered = skew_join(unknown, accepted, "instance", "left_semi")
    return known.unionByName(discovered).select("key", "kind", "start", "end")


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return distinct ``pattern, instance`` edges for sufficiently frequent, specific patterns."""

    def build_pattern(template: str, *words: Column) -> Column:
        phrase = _concat_phrase(*words)
        return F.struct(
            F.format_string(template, phrase).alias("pattern"), phrase.alias("phrase")
        )

    contexts = F.array(
        build_pattern("%s _", F.get("before", 0)),
        build_pattern("%s _", F.get("before", 1), F.get("before", 0)),
        build_pattern("_ %s", F.get("after", 0), F.get("after", 1)),
    )
    edges = materialize(
        mentions.select("instance", F.inline(contexts))
        .filter(F.col("phrase").isNotNull())
        .groupBy("pattern", F.xxhash64("phrase").alias("phrase"), "instance")
        .count()
    )
    frequent_patterns = materialize(
        edges.groupBy("pattern", "phrase")
        .agg(F.sum("count").alias("matches"), F.count("*").alias("instances"))
        .filter(F.col("instances") >= settings.min_support)
    )
    specific_patterns = materialize(
        frequent_patterns.join(
            _count_phrases(texts, frequent_patterns.select("phrase")), "phrase"
        )
        .filter(F.col("matches") >= settings.min_specificity * F.col("count"))
        .select("pattern")
    )
    return skew_join(
        edges.select("pattern", "instance"), specific_patterns, "pattern", "left_semi"
    )


def _concat_phrase(first: Column, second: Column | None = None) -> Column:
    return first if second is None else F.concat(first, F.lit(" "), second)


def _count_phrases(texts: DataFrame, target_phrases: DataFrame) -> DataFrame:
    """Count hashed unigrams and bigrams across the corpus.

    If ``target_phrases`` is too large to broadcast, all phrases are counted so that hot keys are
    aggregated before they are shuffled.
    """
    word = F.col("word")
    next_word = F.get("words", F.col("position") + 1)
    phrases = (
        texts.select(extract_context_words(F.col("text")).alias("words"))
        .select("words", F.posexplode_outer("words").alias("position", "word"))
        .select(
            F.explode(
                F.array(F.xxhash64(word), F.xxhash64(_concat_phrase(word, next_word)))
            )
        )
        .toDF("phrase")
    )
    if is_broadcastable(target_phrases):
        phrases = phrases.join(F.broadcast(target_phrases), "phrase", "left_semi")
    return phrases.groupBy("phrase").count()


def _propagate_confidence(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return ``instance, confidence`` for the seeds and all instances accepted by propagation."""
    edges, n_edges = materialize_and_count(edges)
    accepted, n_accepted = materialize_and_count(
        seeds.withColumn("confidence", F.lit(1.0))
    )
    instance_hot_keys = HotKeys(edges, "instance")
    pattern_hot_keys = HotKeys(edges, "pattern")
    for _ in range(settings.iterations if n_edges else 0):
        # Smooth with one negative pseudocount so low-support patterns cannot be fully reliable.
        reliability = F.sum("confidence") / (F.count("*") + 1)
        reliable_patterns = materialize(
            instance_hot_keys.join(edges, accepted, "left")
            .groupBy("pattern")
            .agg(
                reliability.alias("reliability"), F.count("confidence").alias("support")
            )
            .filter(F.col("support") >= settings.min_support)
            .filter(F.col("reliability") >= settings.min_confidence)
        )
        candidates = (
            pattern_hot_keys.join(edges, reliable_patterns)
            .groupBy("instance")
            .agg((1 - F.product(1 - F.col("reliability"))).alias("confidence"))
        )
        max_confidence = F.max("confidence").alias("confidence")
        prev_n_accepted = n_accepted
        accepted, n_accepted = materialize_and_count(
            accepted.unionByName(candidates).groupBy("instance").agg(max_confidence)
        )
        if n_accepted == prev_n_accepted:
            break
    return accepted

"""Match many phrases against many texts, as sequences of consecutive whole words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.functions.text import words
from trendmart.operators.skew import skew_join
from trendmart.scratch import materialize

_PREFIX_WORDS = 2


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Join ``text_id, text`` rows to the ``phrases`` whose ``words`` array occurs in the text.

    The first join uses prefix hashes to find candidate phrase lengths at each position in a text.
    The second matches the few n-grams of those lengths exactly. This avoids joining a text to
    phrases that only share words with it, and avoids copying a long text once per word.
    """
    phrases = phrases.filter(F.size("words") > 0)
    phrase_lengths = phrases.select(
        F.xxhash64(F.slice("words", 1, _PREFIX_WORDS)).alias("opening"),
        F.size("words").alias("length"),
    ).distinct()

    tokenized = texts.withColumn("text_words", words("text"))
    prefixes = materialize(
        tokenized.select("text_id", F.inline(_prefix_hashes(F.col("text_words"))))
    )
    spans = skew_join(prefixes, phrase_lengths, "opening").filter(
        F.col("length") <= F.col("room")
    )
    spans_per_text = spans.groupBy("text_id").agg(
        F.collect_list(F.struct("start", "length")).alias("stretches")
    )

    def extract_ngram(span: Column) -> Column:
        return F.array_join(F.slice("text_words", span["start"], span["length"]), " ")

    phrase = F.explode(F.array_distinct(F.transform("stretches", extract_ngram))).alias(
        "phrase"
    )
    candidates = materialize(
        tokenized.join(spans_per_text, "text_id").select(*texts.columns, phrase)
    )
    phrase_lookup = phrases.withColumn("phrase", F.array_join("words", " "))
    return skew_join(candidates, phrase_lookup, "phrase").drop("phrase")


def _prefix_hashes(text_words: Column) -> Column:
    """Hash the prefix of each size at each position. ``room`` counts the words from there on."""

    def hash_prefixes_of_size(size: int) -> Column:
        def build_prefix(_: Column, index: Column) -> Column:
            return F.struct(
                F.xxhash64(F.slice(text_words, index + 1, size)).alias("opening"),
                (index + 1).alias("start"),
                (F.size(text_words) - index).alias("room"),
            )

        return F.filter(
            F.transform(text_words, build_prefix), lambda prefix: prefix["room"] >= size
        )

    return F.concat(
        *(hash_prefixes_of_size(size) for size in range(1, _PREFIX_WORDS + 1))
    )

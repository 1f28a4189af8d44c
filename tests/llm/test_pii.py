"""Test PII rules against reference regexes, and bootstrapping on injected context patterns.

All addresses and numbers are synthetic.
"""

import hashlib
import random
import re

from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, create_df, collect_rows, sample_dir
from trendmart.llm.jobs import personal_data_spans
from trendmart.llm.pii import BootstrapConfig, personal_data, redact
from trendmart.scratch import materialize
from trendmart.sources.tables import read_table


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.-_+ ()\n😀é1",
    *(
        "a@example.org",
        "10.0.0.1",
        "256.1.1.1",
        "0001.2.3.004",
        "99999999999.1.1.1",
        "word",
    ),
    *(
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (202) 555-0100",
        "+4111 1111 1117",
    ),
]


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def collect_pii_spans(spark, rows, **options):
    results = collect_rows(personal_data(documents(spark, rows), **options))
    return [
        (doc_id, tuple(tuple(span.values()) for span in spans))
        for doc_id, spans in results
    ]


def collect_identifiers(spark, texts, **options):
    return {
        texts[doc_id][start:end]
        for doc_id, spans in collect_pii_spans(spark, enumerate(texts), **options)
        for kind, start, end in spans
        if kind == "identifier"
    }


def test_rules_match_reference_on_edge_cases_and_overlapping_matches(spark):
    rng = random.Random(0)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(FRAGMENTS, k=n % 14))) for n in range(1500)),
    ]
    rows += [(None, "a@b.c_d@e.f")] * 2
    actual = collect_pii_spans(spark, rows, settings=BootstrapConfig(iterations=0))
    assert_same_rows(
        actual, [(doc_id, reference_pii_spans(text)) for doc_id, text in rows]
    )


def test_handles_long_repetitive_text_and_many_spans(spark):
    n = 100_000
    texts = [
        "1" * n,
        "1 " * n,
        "a" * n + "@",
        "a@b" + ".c" * n,
        "+1" * n,
        "to 10.0.0.1, " * 20_000,
    ]
    actual = dict(collect_pii_spans(spark, enumerate(texts)))
    assert [len(actual[doc_id]) for doc_id in range(6)] == [0, 0, 0, 1, 0, 20_000]
    assert actual[3] == (("email", 0, len(texts[3])),) and actual[
        5
    ] == reference_pii_spans(texts[5])


def test_bootstrap_iteratively_discovers_identifiers_and_patterns(spark, at_scale):
    first_pass_numbers = [f"020 7946 {n:04}" for n in range(10)]
    lines = [
        *(f"Reach me under user{n}@example.org" for n in range(120)),
        *(f"reach me under: {number}" for number in first_pass_numbers),
        *(f"my landline {number}" for number in first_pass_numbers),
        "my landline 0113-496-0000",
        "it was 020 7946 0001 that rang",
        # "ka" is a low-precision pattern: it precedes many emails but is also common elsewhere.
        *(f"ka other{n}@example.org" for n in range(20)),
        "ka 2024-10-05",
        *(f"release number 10.{n}.15" for n in range(10)),
    ]
    texts = [
        f"{generate_text(n, 60)}\n{line} {generate_text(-n, 60)}"
        for n, line in enumerate(lines)
    ]
    assert collect_identifiers(
        spark, texts, settings=BootstrapConfig(iterations=1)
    ) == set(first_pass_numbers)
    assert collect_identifiers(spark, texts) == {*first_pass_numbers, "0113-496-0000"}


def test_custom_seeds_bootstrap_identifiers_not_covered_by_rules(spark, sql_only):
    badges = [f"ZX-{n:05}" for n in range(10)]
    seeds = create_df(
        spark, [(badge.lower(),) for badge in badges[:8]] + [(None,)], "value string"
    )
    texts = [*(f"staff badge {badge}" for badge in badges), "order ZX-77777"]
    assert collect_identifiers(spark, texts, seeds=seeds) == set(badges)


def test_redaction_replaces_only_pii_spans(spark, sql_only):
    cases = {
        "😀 a@example.org, é 10.0.0.1": "😀 [EMAIL], é [IP]",
        "+4111 1111 1117 is both. 256.1.1.1 is nothing": "[PHONE] is both. 256.1.1.1 is nothing",
        "root@10.0.0.1 or +1 202 555 0100x@example.org.": "[EMAIL] or [PHONE].",
        "to 10.0.0.1, " * 20_000: "to [IP], " * 20_000,
        ("😀é\r\n" * 700 + "10.0.0.1") * 9: ("😀é\r\n" * 700 + "[IP]") * 9,
    }
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(cases), *enumerate(cases)])
    redacted = materialize(redact(docs))
    assert redacted.dtypes == docs.dtypes
    expected = [*EDGE_CASE_ROWS, *enumerate(cases.values()), *enumerate(cases.values())]
    assert_same_rows(redacted.select("doc_id", "text"), expected)


def test_empty_input_returns_no_spans(spark):
    assert collect_pii_spans(spark, []) == []


def test_report_matches_reference_without_false_positives_on_sample_data(spark):
    data_dir, expected = sample_dir("sf0.01"), []
    for doc_id, text in collect_rows(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    ):
        spans = reference_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(personal_data_spans(spark, data_dir), expected)

"""Test chat formatting with hand-written expected outputs and exact round trips.

All conversations are synthetic.
"""

import hashlib
import json
import random
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_rows, sample_dir
from trendmart.llm.chat import ChatTemplate, format_chats
from trendmart.llm.chat_digest import compute_chat_digests
from trendmart.llm.chat_layouts import normalize_turns, count_layouts
from trendmart.llm.jobs import chat_checksums
from trendmart.sources.tables import read_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    *"\\<>[]/\n\r $1s😀",
    *(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[TEXT]",
        "[/ROLE]",
    ),
]
SAME_CHAT_IN_ALL_LAYOUTS = [
    {
        "messages": [
            {"role": "user", "content": "Hi\n\nyou"},
            {"role": "assistant", "content": "Yo"},
        ]
    },
    {
        "conversations": [
            {"from": "human", "value": "Hi\n\nyou"},
            {"from": "gpt", "value": "Yo"},
        ]
    },
    {"instruction": "Hi", "input": "you", "output": "Yo", "source": {"name": "extra"}},
    {"instruction": "Hi\n\nyou", "input": "", "output": "Yo", "text": "extra"},
    {"prompt": "Hi\n\nyou", "completion": "Yo", "layout": "extra"},
    {"prompt": "Hi\n\nyou", "response": "Yo"},
]


def read_records(spark, directory, records):
    lines = (json.dumps({"conv_id": n, **record}) for n, record in enumerate(records))
    (directory / "chats.json").write_text("\n".join(lines))
    return spark.read.json(str(directory / "chats.json"))


def expected_digests(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, assistant_hash = (
            hashlib.sha256(x.encode()).hexdigest() for x in (transcript, assistant_text)
        )
        yield conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash


def test_formats_text_and_loss_mask(spark):
    rows = [
        (1, 3, "assistant", "😀 </s>\\"),
        (1, 1, "system", None),
        (1, 2, "user", "[INST]"),
        (1, None, "tool", "7"),
    ]
    expected_text = (
        r"<<SYS>><</SYS>>[INST][\INST][/INST]<s>😀 <\/s>\\</s>[ROLE]tool[TEXT]7[/ROLE]"
    )
    formatted = format_chats(create_df(spark, rows, TURNS_SCHEMA))
    assert collect_rows(formatted) == [
        (1, 0, 1, expected_text, [{"start": 38, "end": 47}])
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 7])
def test_round_trip_preserves_arbitrary_rows(spark, at_scale, turns_per_part):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    roles = [
        "system",
        "user",
        "assistant",
        "assistant",
        None,
        random_text(),
        random_text(),
        "[TEXT]",
    ]
    rows = [
        (
            rng.choice([0, None, n % 50]),
            rng.choice([None, 1, n]),
            rng.choice(roles),
            random_text(),
        )
        for n in range(600)
    ]
    rows += [rows[0]] * 20 + [
        (None,) * 4,
        (99, None, None, None),
        (98, 0, "user", "<s>\\" * 10**5),
    ]
    extra_columns = dict.fromkeys(
        "part n_parts chat body end formatted prompt system".split(), F.lit(1)
    )
    formatted = format_chats(
        create_df(spark, rows, TURNS_SCHEMA).withColumns(extra_columns),
        turns_per_part=turns_per_part,
    )
    assert_same_rows(
        compute_chat_digests(formatted).drop("formatted_chars"), expected_digests(rows)
    )
    turn_counts = formatted.select(F.size(ChatTemplate().parse(F.col("formatted"))))
    assert max(collect_rows(turn_counts)) <= (turns_per_part,)


def test_normalizes_mixed_layouts(spark, tmp_path):
    records = read_records(spark, tmp_path, SAME_CHAT_IN_ALL_LAYOUTS)
    turns = [(0, "user", "Hi\n\nyou"), (1, "assistant", "Yo")]
    assert_same_rows(
        normalize_turns(records), [(n, *turn) for n in range(6) for turn in turns]
    )


def test_flattens_nested_content_parts(spark, tmp_path):
    parts = [
        {"type": "text", "text": "Hi "},
        {"type": "image"},
        {"type": "text", "text": "you"},
    ]
    record = {"system": "Be brief", "messages": [{"role": "user", "content": parts}]}
    turns = normalize_turns(read_records(spark, tmp_path, [record]))
    assert collect_rows(turns) == [
        (0, 0, "system", "Be brief"),
        (0, 1, "user", "Hi you"),
    ]


def test_unknown_layout_is_reported_and_fails_normalization(spark, tmp_path):
    records = read_records(
        spark, tmp_path, [{"prompt": "a"}, {"instruction": "b"}, {"output": "c"}]
    )
    expected = [
        ("prompt", "prompt", 1),
        ("instruction", "instruction", 1),
        ("output", None, 1),
    ]
    assert_same_rows(count_layouts(records), expected)
    with pytest.raises(SparkRuntimeException, match=r"\[output\]"):
        normalize_turns(records).collect()


def test_empty_input_returns_no_digests(spark):
    assert (
        collect_rows(
            compute_chat_digests(format_chats(create_df(spark, [], TURNS_SCHEMA)))
        )
        == []
    )


def test_report_matches_reference_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    expected = expected_digests(
        collect_rows(read_table(spark, data_dir, "conversations"))
    )
    assert_same_rows(chat_checksums(spark, data_dir).drop("formatted_chars"), expected)

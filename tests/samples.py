"""Input tables for tests, as lists of tuples by table name.

All names, texts and data quality issues are synthetic.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from trendmart.model import MODEL

# Synthetic texts that break naive quoting, trimming, null handling or SQL built from
# strings.
EDGE_CASE_TEXTS = [
    "o'k",
    'a,"b"',
    '"quoted"',
    "c:\\x\\",
    "NA",
    "null",
    "0042",
    "two\nlines",
    "carriage\r\nreturn\r",
    "  padded ",
    "#comment",
    "tea 🍵",
    "'); DROP TABLE users; --",
    "long text " * 500,
]


def tiny() -> dict[str, list[tuple]]:
    """Return a dataset of five users and 13 searches, small enough to verify the mart by hand."""
    queries_by_user = {
        1: ["a", "чай", "A"],
        2: list("ffabcde"),
        3: ["чай"],
        4: ["чай"],
        5: ["a"],
    }
    searches = [
        (user_id, text) for user_id, texts in queries_by_user.items() for text in texts
    ]
    users = [
        (1, date(2000, 12, 31), "Female"),
        (2, date(1995, 6, 15), "Male"),
        (3, date(2001, 1, 1), "Female"),
        (4, date(2000, 7, 1), "Male"),
        (5, date(1980, 2, 29), "Male"),
    ]
    staged = {
        "staged_regions": [(1, "Москва"), (2, "Казань"), (3, "Empty")],
        "staged_trends": [
            (10, "sport", "active"),
            (20, "food", "inactive"),
            (30, "idle", "active"),
        ],
        "staged_users": [
            (user_id, f"u{user_id}", dob, date(2020, 1, 1), gender)
            for user_id, dob, gender in users
        ],
        "staged_lives_in": [(1, 1), (2, 1), (3, 2), (4, 2)],
        "staged_contains": [
            *((10, text) for text in "abcdef"),
            (20, "f"),
            (20, "чай"),
            (30, "never"),
        ],
        "staged_requested": [
            (user_id, 101 + i, text, datetime(2024, 12, 1, 12))
            for i, (user_id, text) in enumerate(searches)
        ],
    }
    return staged | build_graph_tables(staged)


def build_graph_tables(staged: dict[str, list[tuple]]) -> dict[str, list[tuple]]:
    """Build node and edge tables from staged rows. Unmatched endpoints get the dangling id -1."""
    nodes, edges, node_ids = [], [], {}

    def add_node(label: str, key: object, properties: dict) -> None:
        node_ids[label, key] = len(nodes)
        nodes.append((len(nodes), [label], properties))

    def get_properties(fields, row, holder=None) -> dict:
        return {
            f.name: str(value)
            for f, value in zip(fields, row)
            if value is not None and f.holder == holder
        }

    for name, dataset in MODEL.datasets.items():
        for row in staged.get(dataset.staged_table, []):
            if not dataset.ends:
                add_node(name, row[0], get_properties(dataset.fields, row))
                continue
            keys = {field.holder: value for field, value in zip(dataset.fields, row)}
            if (
                dataset.ends[1] == "Request"
                and ("Request", keys["dst"]) not in node_ids
            ):
                add_node(
                    "Request", keys["dst"], get_properties(dataset.fields, row, "dst")
                )
            src, dst = (
                node_ids.get((label, keys[end]), -1)
                for label, end in zip(dataset.ends, ("src", "dst"))
            )
            edges.append(
                (
                    len(edges),
                    src,
                    dst,
                    name,
                    get_properties(dataset.fields, row, "edge"),
                )
            )
    return {"graph_nodes": nodes, "graph_edges": edges}


def csv_line(fields) -> str:
    """Serialize fields as one RFC 4180 record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def awkward(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all inputs with nulls, duplicates, hot keys, boundary times and corrupt records."""
    rng = random.Random(seed)
    typed_tables = _generate_typed_tables(rng)
    return (
        typed_tables
        | _corrupt_graph(build_graph_tables(typed_tables), rng)
        | {"csv_records": _generate_corrupt_files(typed_tables, rng)}
    )


def _generate_typed_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def pick(values: list, hot: bool = False) -> object:
        if rng.random() < 0.06:
            return None
        return values[0] if hot and rng.random() < 0.33 else rng.choice(values)

    def make_table(num_rows: int, row_factory) -> list[tuple]:
        rows = [row_factory() for _ in range(num_rows)]
        rows += rng.choices(rows, k=num_rows // 8)
        rng.shuffle(rows)
        return rows

    user_ids = [*range(28), -7, 2**63 - 1]
    region_ids = [1, 2, 3, -4]
    trend_ids = [9, 10, 11, 100, -1, 2**40]
    trend_queries = [
        "green tea",
        "зелёный чай",
        "café noir",
        "tea",
        "big green tea pot",
        "aaaaa",
        "",
        " ",
        "ｚ wide",
        *EDGE_CASE_TEXTS,
    ]
    variants = [
        "Green  Tea",
        "green\u00a0tea\t",
        "gren tea",
        "green teas",
        "green tee",
        "grene tea",
        "cafe\u0301 noir",
    ]
    variants += [
        "aaaaaa",
        "aabaa",
        "my big green tea pot lid",
        " tea ",
        "tea 🍶",
        "long text " * 500 + "x",
        "\t",
        "other",
    ]
    birth_dates = [
        date(1900, 1, 1),
        date(2030, 5, 5),
        date(2000, 12, 31),
        date(2001, 1, 1),
        date(1988, 2, 29),
    ]
    registration_dates = [
        date(1970, 1, 1),
        date(2024, 10, 31),
        date(2024, 11, 3),
        date(2023, 1, 15),
    ]
    snapshot_dates = [
        date(2024, 10, 15),
        date(2024, 10, 21),
        date(2024, 11, 3),
        date(2024, 11, 20),
        date(2024, 12, 1),
    ]
    # Week, month and snapshot boundaries, both New York daylight-saving transitions, and the Unix
    # epoch.
    boundary_times = [
        datetime(2024, 11, 4),
        datetime(2024, 12, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime(2024, 10, 29),
    ]
    boundary_times += [
        datetime(2024, 11, 17),
        datetime(2024, 12, 20),
        datetime(2024, 3, 10, 2, 30),
    ]
    offset_seconds = [
        0,
        0,
        -0.5,
        0.25,
        1,
        -1,
        59,
        60,
        61,
        -60,
        -90,
        119.75,
        120,
        900,
        1800,
        -1800,
        1920,
        3720.5,
        7200,
    ]

    def make_user() -> tuple:
        name = pick(["guest", "Guest", *(f"name{n}" for n in range(60))], hot=True)
        return (
            pick(user_ids),
            name,
            pick(birth_dates),
            pick(registration_dates),
            pick(["Male", "Female"] * 5 + ["male", " Female"]),
        )

    def make_search() -> tuple:
        base_time = (
            pick(boundary_times, hot=True)
            if rng.random() < 0.99
            else datetime(1970, 1, 1)
        )
        request_id = 5 if rng.random() < 0.04 else pick(range(-20, 1500))
        event_time = base_time and base_time + timedelta(
            seconds=rng.choice(offset_seconds)
        )
        return (
            pick(user_ids, hot=True),
            request_id,
            pick(trend_queries + variants, hot=True),
            event_time,
        )

    def make_snapshots(rows: list[tuple]) -> list[tuple]:
        return [
            (*row, day) for day in snapshot_dates for row in rows if rng.random() < 0.6
        ]

    def make_residence() -> tuple:
        return pick(user_ids), pick([*region_ids, 99])

    def make_trend_query() -> tuple:
        return pick([*trend_ids, 99]), pick(trend_queries)

    return {
        "staged_regions": make_table(
            9, lambda: (pick(region_ids), pick(["North", 'a,"b"', "Юг"]))
        ),
        "staged_trends": make_table(
            12,
            lambda: (
                pick(trend_ids),
                pick(["x", "y"]),
                pick(["active", "inactive"] * 3 + ["Active"]),
            ),
        ),
        "staged_users": make_table(40, make_user),
        "staged_lives_in": make_table(50, make_residence),
        "staged_contains": make_table(45, make_trend_query)
        + [
            (9, "green tea"),
            (10, "green tea"),
            (9, "green  tea"),
        ],
        "staged_requested": make_table(900, make_search),
        "past_users": make_snapshots(make_table(45, make_user)),
        "past_lives_in": make_snapshots(make_table(40, make_residence)),
        "past_contains": make_snapshots(make_table(40, make_trend_query)),
    }


# Synthetic edge cases for id, date and timestamp parsing.
_PARSING_EDGE_CASES = [
    "",
    "12.0",
    "+5",
    " 5",
    "5\n",
    "٣",
    "9223372036854775808",
    "007",
    "2023-02-29",
    "2024-1-5",
    "NA",
]
_PARSING_EDGE_CASES += [
    "2024-02-29",
    "2024-02-29T23:59:59",
    "2024-02-29 24:00:00",
    "2024-02-29 10:00",
    "17.03.1988",
]


def _corrupt_graph(
    graph: dict[str, list[tuple]], rng: random.Random
) -> dict[str, list[tuple]]:
    def corrupt_properties(properties: dict) -> dict:
        corrupted = {
            key: rng.choice([None, *_PARSING_EDGE_CASES])
            for key in properties
            if rng.random() < 0.06
        }
        extra = (
            {rng.choice(["Name", "USERID", "odd, `name`.\n", ""]): "x"}
            if rng.random() < 0.2
            else {}
        )
        return properties | corrupted | extra

    def corrupt_labels(labels: list[str]) -> list:
        return rng.choice(
            [labels] * 12
            + [[], [labels[0].lower()], [None, *labels, *labels], [*labels, "User"]]
        )

    def corrupt_edge(src: int, dst: int, edge_type: str) -> tuple:
        corrupted_edges = [
            (dst, src, edge_type),
            (src, src, edge_type),
            (src, dst, edge_type.lower()),
            (src, dst, "LIVES_IN"),
        ]
        return (
            rng.choice(corrupted_edges) if rng.random() < 0.1 else (src, dst, edge_type)
        )

    return {
        "graph_nodes": [
            (node_id, corrupt_labels(labels), corrupt_properties(props))
            for node_id, labels, props in graph["graph_nodes"]
        ],
        "graph_edges": [
            (edge_id, *corrupt_edge(*edge_fields), corrupt_properties(props))
            for edge_id, *edge_fields, props in graph["graph_edges"]
        ],
    }


def _generate_corrupt_files(
    typed_tables: dict[str, list[tuple]], rng: random.Random
) -> list[tuple]:
    def make_csv_lines(dataset_name: str, num_rows: int) -> list[str]:
        spec = MODEL.datasets[dataset_name]
        header = rng.sample(
            [*spec.header, "extra"], len(spec.header) + (rng.random() < 0.8)
        )
        lines = [
            (
                csv_line(header)
                if rng.random() < 0.7
                else ",".join(f'"{name}"' for name in header)
            )
        ]
        for row in rng.choices(typed_tables[spec.staged_table], k=num_rows):
            values = dict(zip(spec.header, row))
            line = csv_line(
                (
                    rng.choice(_PARSING_EDGE_CASES)
                    if rng.random() < 0.06
                    else values.get(name)
                )
                for name in header
            )
            lines.append(
                rng.choice(
                    [line] * 30
                    + [line + ",", line + '"', f'"{line}', line.partition(",")[2], ""]
                )
            )
        return lines

    files = {
        ("2024-10-06", "Region-x.csv"): make_csv_lines("Region", 3),
        ("2024-10-08", "notes.txt"): ["nothing"],
    }
    for bucket in ("2024-10-05", "2024-10-07", "odd: 50%/x"):
        for name, spec in MODEL.datasets.items():
            files[bucket, f"{spec.file_prefix}1.csv"] = make_csv_lines(
                name, 30 if bucket.startswith("2024") else 0
            )
    for name in (
        "REQUESTED_4.csv",
        "REQUESTED_04.csv",
        "REQUESTED_0.csv",
        "REQUESTED_x",
        "old_REQUESTED_9.csv",
    ):
        files["2024-10-07", name] = make_csv_lines("REQUESTED", 25)
    files["2024-10-07", "User-2.csv"] = make_csv_lines("User", 60)
    records = [
        (*file_key, record_number, line)
        for file_key, lines in files.items()
        for record_number, line in enumerate(lines)
    ]
    return [*records, ("2024-10-05", "User-headless.csv", 1, "1,x,,,Male")]

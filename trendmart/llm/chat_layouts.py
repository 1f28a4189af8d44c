"""Normalize chat data from multiple layouts to a canonical schema: ``conv_id, turn, role, text``.

A record's fingerprint is a hash of its non-null nested field paths, such as ``messages[].role``.
It selects one of the declarative mappings below, so a table may mix layouts row by row. Paths that
no layout uses are excluded from the fingerprint. If there is still no match, each layout is checked
against only its own paths and the first match is used, so extra columns are ignored.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_LIST_MARKER = "[]."
_LAYOUT_COLUMN = "_layout"
_PARAGRAPH_BREAK = "\n\n"


@dataclass(frozen=True)
class FixedRoleSource:
    """A turn with a fixed role. Its text is the fields at ``paths``, joined by blank lines."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: "_Record") -> Column:
        parts = [record.value(path) for path in self.paths]
        text = F.concat_ws(
            _PARAGRAPH_BREAK, *(F.nullif(part, F.lit("")) for part in parts)
        )
        return F.when(
            F.coalesce(*parts).isNotNull(),
            F.array(_turn_struct(F.lit(self.role), text)),
        )


@dataclass(frozen=True)
class MessageSource:
    """Turns with a role field: one per element if the paths traverse an array, otherwise one."""

    role: str
    text: str
    aliases: tuple[tuple[str, str], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        return self.role, self.text

    def turns(self, record: "_Record") -> Column:
        def build_turn(item: Column | None) -> Column:
            role = record.value(self.role, item)
            alias_cases = [F.when(role == alias, name) for alias, name in self.aliases]
            return _turn_struct(
                F.coalesce(*alias_cases, role), record.value(self.text, item)
            )

        array_path, is_array, _ = self.text.partition(_LIST_MARKER)
        return (
            F.transform(array_path, build_turn)
            if is_array
            else F.array(build_turn(None))
        )


@dataclass(frozen=True)
class Layout:
    """A schema mapping for records in which all ``required`` paths are non-null.

    Turns are read from ``sources`` in order. If ``position`` is set, each record is a single turn
    numbered by that field, and the layout applies to every row of a table that has all its fields.
    """

    name: str
    required: tuple[str, ...]
    sources: tuple[FixedRoleSource | MessageSource, ...]
    position: str | None = None

    @property
    def paths(self) -> set[str]:
        source_paths = {path for source in self.sources for path in source.paths}
        return source_paths | {self.position} - {None}

    @property
    def fingerprints(self) -> list[str]:
        optional = self.paths - set(self.required)
        subsets = (
            subset
            for n in range(len(optional) + 1)
            for subset in combinations(optional, n)
        )
        return [fingerprint(self.required + subset) for subset in subsets]


_SYSTEM_SOURCE = FixedRoleSource("system", ("system",))
LAYOUTS = (
    Layout(
        "turn_rows", ("role", "text"), (MessageSource("role", "text"),), position="turn"
    ),
    Layout(
        "messages",
        ("messages[].content",),
        (_SYSTEM_SOURCE, MessageSource("messages[].role", "messages[].content")),
    ),
    Layout(
        "messages_in_parts",
        ("messages[].content[].text",),
        (_SYSTEM_SOURCE, MessageSource("messages[].role", "messages[].content[].text")),
    ),
    Layout(
        "from_value",
        ("conversations[].value",),
        (
            _SYSTEM_SOURCE,
            MessageSource(
                "conversations[].from",
                "conversations[].value",
                aliases=(("human", "user"), ("gpt", "assistant")),
            ),
        ),
    ),
    Layout(
        "instruction",
        ("instruction",),
        (
            _SYSTEM_SOURCE,
            FixedRoleSource("user", ("instruction", "input")),
            FixedRoleSource("assistant", ("output",)),
        ),
    ),
    Layout(
        "prompt",
        ("prompt",),
        (
            _SYSTEM_SOURCE,
            FixedRoleSource("user", ("prompt",)),
            FixedRoleSource("assistant", ("completion", "response")),
        ),
    ),
)


def fingerprint(paths: Iterable[str]) -> str:
    """Return the SHA-256 hex digest of a set of field paths."""
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode ``records``, which must have a ``conv_id``, into ``conv_id, turn, role, text`` rows.

    Null roles and texts become empty strings. A record with too many nulls to detect its layout
    falls back to the only layout the table's schema allows. If the schema allows several or none,
    the job fails and reports the record's paths; use ``count_layouts`` to find such records first.
    """
    record = _Record(records.schema, layouts)
    layout_cases = [
        F.when(F.col(_LAYOUT_COLUMN) == layout.name, record.numbered_turns(layout))
        for layout in record.layouts
    ]
    layout_error = F.raise_error(
        F.format_string("No chat layout has the fields [%s]", record.filled)
    )
    turns = F.coalesce(
        *layout_cases,
        layout_error.cast("array<struct<turn:bigint,role:string,text:string>>"),
    )
    return records.withColumn(_LAYOUT_COLUMN, record.layout).select(
        "conv_id", F.inline(turns)
    )


def count_layouts(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return ``paths, layout, count`` per distinct fingerprint; ``layout`` is null if unmatched."""
    record = _Record(records.schema, layouts)
    return records.groupBy(
        record.filled.alias("paths"), record.layout.alias("layout")
    ).count()


class _Record:
    """Builds column expressions for the layout paths present in a schema."""

    def __init__(self, schema: StructType, layouts: Sequence[Layout]):
        schema_paths = set(_leaf_paths(schema))
        layouts = [
            layout
            for layout in layouts
            if layout.position and layout.paths <= schema_paths
        ] or layouts
        self._paths = schema_paths & {
            path for layout in layouts for path in layout.paths
        }
        self.layouts = [
            layout for layout in layouts if set(layout.required) <= schema_paths
        ]

    @property
    def filled(self) -> Column:
        return _non_null_paths(self._paths)

    @property
    def layout(self) -> Column:
        def match_layout(layout: Layout, paths: set[str]) -> Column:
            return F.when(
                F.sha2(_non_null_paths(paths), 256).isin(layout.fingerprints),
                layout.name,
            )

        return F.coalesce(
            *(match_layout(layout, self._paths) for layout in self.layouts),
            *(
                match_layout(layout, self._paths & layout.paths)
                for layout in self.layouts
            ),
            F.lit(self.layouts[0].name if len(self.layouts) == 1 else None).cast(
                "string"
            ),
        )

    def value(self, path: str, item: Column | None = None) -> Column:
        """Return the text at ``path``, or null if it is missing.

        If given, ``item`` is the element of the path's outermost array to read from.
        """
        if path not in self._paths:
            return F.lit(None).cast("string")
        return _extract_text(
            path if item is None else path.partition(_LIST_MARKER)[2], item
        )

    def numbered_turns(self, layout: Layout) -> Column:
        def add_turn_number(turn: Column, index: Column) -> Column:
            turn_number = (
                self.value(layout.position) if layout.position else index
            ).cast("bigint")
            return F.struct(
                turn_number.alias("turn"),
                *(turn[name].alias(name) for name in ("role", "text")),
            )

        turn_arrays = F.array(*(source.turns(self) for source in layout.sources))
        return F.transform(F.flatten(F.array_compact(turn_arrays)), add_turn_number)


def _turn_struct(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def _leaf_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(data_type, ArrayType):
        yield from _leaf_paths(data_type.elementType, f"{path}[]")
    else:
        yield path


def _resolve_field(path: str, parent: Column | None) -> Column:
    for name in path.split("."):
        parent = F.col(name) if parent is None else parent[name]
    return parent


def _non_null_paths(paths: Iterable[str]) -> Column:
    return F.concat_ws(
        ",", *(F.when(_is_path_non_null(path), path) for path in sorted(paths))
    )


def _is_path_non_null(path: str, parent: Column | None = None) -> Column:
    head, is_array, rest = path.partition(_LIST_MARKER)
    field = _resolve_field(head, parent)
    return (
        F.exists(field, lambda item: _is_path_non_null(rest, item))
        if is_array
        else field.isNotNull()
    )


def _extract_text(path: str, parent: Column | None) -> Column:
    """Extract the text at a path, concatenating the values if the path traverses an array."""
    head, is_array, rest = path.partition(_LIST_MARKER)
    field = _resolve_field(head, parent)
    if is_array:
        return F.array_join(
            F.transform(field, lambda item: _extract_text(rest, item)), ""
        )
    return field.cast("string")

"""The declarative warehouse model, loaded from TOML. See ``model.toml`` for the format."""

import tomllib
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

SQL_TYPES = {
    "id": "bigint",
    "text": "string",
    "code": "string",
    "date": "date",
    "time": "timestamp_ntz",
}


@dataclass(frozen=True)
class Field:
    """A source field, called ``name`` in the graph and CSV headers and ``column`` once loaded."""

    name: str
    column: str
    kind: str
    holder: str | None
    codes: dict[str, int] | None


@dataclass(frozen=True)
class Dataset:
    """A source dataset of nodes with one label or, if ``ends`` is set, edges of one type."""

    name: str
    file_prefix: str
    staged_table: str
    ends: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def header(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{field.column} {SQL_TYPES[field.kind]}" for field in self.fields
        )

    def fields_of_kind(self, *kinds: str) -> list[Field]:
        return [field for field in self.fields if field.kind in kinds]


@dataclass(frozen=True)
class Table:
    """An anchor, attribute or tie table, defined as a projection of one dataset."""

    name: str
    dataset: Dataset
    columns: tuple[str, ...]
    rename: dict[str, str]
    through: str | None


@dataclass(frozen=True)
class Model:
    """All dataset and table definitions, keyed by name."""

    datasets: dict[str, Dataset]
    tables: dict[str, Table]
    codes: dict[str, dict[str, int]]


def load_model(path: str | Path) -> Model:
    """Load and validate a model file."""
    return _parse_model(Path(path).read_text(encoding="utf-8"))


def _parse_model(text: str) -> Model:
    spec = tomllib.loads(text)
    codes = spec.get("codes", {})
    datasets = {
        name: _parse_dataset(name, entry, codes)
        for name, entry in spec["datasets"].items()
    }
    tables = {
        name: _table(name, entry, datasets) for name, entry in spec["tables"].items()
    }
    return Model(datasets, tables, codes)


def _parse_dataset(name: str, entry: dict, codes: dict) -> Dataset:
    fields = tuple(_parse_field(field, codes) for field in entry["fields"])
    return Dataset(
        name,
        entry["file_prefix"],
        entry["staged_table"],
        tuple(entry.get("ends", ())),
        fields,
    )


def _parse_field(entry: dict, codes: dict) -> Field:
    name = entry["field"]
    column = entry["column"]
    kind = entry["kind"]
    if kind not in SQL_TYPES:
        raise ValueError(f"Field {name} has the unknown kind {kind!r}")
    if kind == "code" and column not in codes:
        raise ValueError(f"Field {name} needs a code list named {column}")
    return Field(
        name,
        column,
        kind,
        entry.get("holder"),
        codes[column] if kind == "code" else None,
    )


def _table(name: str, entry: dict, datasets: dict[str, Dataset]) -> Table:
    dataset = datasets[entry["dataset"]]
    unknown_columns = set(entry["columns"]) - set(dataset.columns)
    if unknown_columns:
        raise ValueError(
            f"Table {name} uses columns that {dataset.name} lacks: {sorted(unknown_columns)}"
        )
    return Table(
        name,
        dataset,
        tuple(entry["columns"]),
        entry.get("rename", {}),
        entry.get("through"),
    )


MODEL = _parse_model(
    resources.files("trendmart").joinpath("model.toml").read_text(encoding="utf-8")
)

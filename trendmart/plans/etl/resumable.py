"""Load a day's CSV objects in checkpointed steps, so a failure only loses in-progress steps."""

import json
from collections.abc import Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmart.model import MODEL, Dataset, Model
from trendmart.operators.anchor import (
    LOAD_DATE,
    project_table,
    resolve_natural_key,
    add_load_date,
)
from trendmart.operators.fingerprints import fingerprint_agg
from trendmart.operators.screening import filter_valid_rows
from trendmart.plans.etl.load import (
    JOIN_KEYS,
    QUARANTINE_TABLE,
    anchor_table,
    build_load_outputs,
    validate_and_materialize,
)
from trendmart.scratch import materialize_and_measure
from trendmart.session import run_concurrently
from trendmart.sources.progress import ProgressTracker
from trendmart.sources.warehouse import Warehouse

OBJECT_PROGRESS_TABLE = "progress.Objects"
CHUNKED_DATASET = "REQUESTED"
GROUP_BYTES = 8 << 30
_MAX_GROUPS = 256
_ENTITIES = "entities"
_TIES = "ties"
_SEALED = "sealed"


class CsvObjects(Protocol):
    """Source of one day's CSV objects, backed by files or table rows."""

    def objects(self, datasets: Sequence[Dataset]) -> DataFrame:
        """List objects as ``dataset, object_name, bytes, revision``.

        ``revision`` changes whenever the object's content changes.
        """

    def read(self, dataset: Dataset, object_filter: Column | None = None) -> DataFrame:
        """Read raw records, optionally filtered by a predicate on ``object_name``."""


class ResumableLoader:
    """Loads one snapshot, persisting all state to files so that another process can resume.

    Request chunks are split into groups of about ``group_bytes``, and each group is one step and
    one set of Spark jobs. The other entities form another step, and ties that are resolved through
    a stored table run last. Each step overwrites its own part of each table, so retries are
    idempotent. Readers reject the snapshot until all steps are finished. If the source objects have
    changed since the load began, it restarts from scratch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        load: object,
        source: CsvObjects,
        load_time: datetime,
        model: Model = MODEL,
        group_bytes: int = GROUP_BYTES,
        max_groups: int = _MAX_GROUPS,
    ):
        self._warehouse = warehouse
        self._load = load
        self._source = source
        self._load_time, self._model = load_time, model
        self._folder = warehouse.location("progress.Steps", load)
        self._progress = ProgressTracker(self._folder / "steps")
        self._tables = [*map(anchor_table, model.tables), QUARANTINE_TABLE]
        self._plan = self._make_plan(group_bytes, max_groups)

    def run(self) -> None:
        """Run the pending steps, then seal the snapshot to make it readable."""
        self._store_all(self.pending())
        if not self._progress.is_finished(_SEALED):
            self._store_all([_TIES])
            steps = [*self._plan["steps"], _TIES]
            for table in self._tables:
                self._warehouse.seal(
                    table, self._load, steps if table in JOIN_KEYS else ()
                )
            self._progress.finish(_SEALED)

    def restart(self) -> None:
        """Reset all progress and clear the snapshot."""
        self._progress.reopen_all()
        self._warehouse.reopen(self._tables, self._load)

    def pending(self) -> list[str]:
        """Return the steps that must still run before the ties step, with chunk steps last."""
        return [
            step for step in self._plan["steps"] if not self._progress.is_finished(step)
        ]

    def finished_objects(self) -> DataFrame:
        """Return ``dataset, object_name, step`` for objects written to all their target tables."""
        finished_steps = [
            step
            for step in [*self._plan["steps"], _TIES]
            if self._progress.is_finished(step)
        ]
        return self._warehouse.read(OBJECT_PROGRESS_TABLE, self._load).filter(
            F.col("step").isin(finished_steps)
        )

    def store(self, step: str, max_tables: int | None = None) -> None:
        """Write one step. If ``max_tables`` is set, simulate a crash after that many tables."""
        outputs = dict(list(self._outputs(step).items())[:max_tables])
        self._warehouse.replace_tables(outputs, self._load, step, JOIN_KEYS)
        if max_tables is None:
            self._progress.finish(step)

    def _store_all(self, steps: list[str]) -> None:
        pending_steps = [step for step in steps if not self._progress.is_finished(step)]
        run_concurrently(self._warehouse.spark, self.store, pending_steps)

    def _outputs(self, step: str) -> dict[str, DataFrame]:
        is_chunk_step = step not in (_ENTITIES, _TIES)
        object_filter = (
            self._chunk_step(self._plan["groups"]) == step if is_chunk_step else None
        )
        names = [CHUNKED_DATASET] if is_chunk_step else self._datasets(step)
        records = {
            name: self._source.read(self._model.datasets[name], object_filter)
            for name in names
        }
        validated = validate_and_materialize(
            self._warehouse.spark, records, self._model
        )
        tables = [
            table
            for table in self._model.tables.values()
            if table.dataset.name in names
        ]
        direct_tables = [table.name for table in tables if not table.through]
        outputs = build_load_outputs(
            validated, direct_tables, self._load_time, self._model
        )
        for tie in (table for table in tables if table.through):
            lookup = self._warehouse.read_unsealed(
                anchor_table(tie.through), self._load
            )
            pairs = project_table(filter_valid_rows(validated[tie.dataset.name]), tie)
            resolved = resolve_natural_key(pairs, lookup.drop(LOAD_DATE))
            outputs[anchor_table(tie.name)] = add_load_date(resolved, self._load_time)
        return outputs

    def _datasets(self, step: str) -> list[str]:
        tie_datasets = {
            table.dataset.name for table in self._model.tables.values() if table.through
        }
        unchunked_datasets = [
            name for name in self._model.datasets if name != CHUNKED_DATASET
        ]
        return [
            name
            for name in unchunked_datasets
            if (name in tie_datasets) == (step == _TIES)
        ]

    @staticmethod
    def _chunk_step(num_groups: int) -> Column:
        """Assign chunks to steps: round-robin if numbered, otherwise by a hash of the name."""
        chunk_number = F.regexp_extract("object_name", r"_([0-9]+)\.csv\z", 1).try_cast(
            "bigint"
        )
        group = F.pmod(
            F.coalesce(chunk_number, F.xxhash64("object_name")), F.lit(num_groups)
        )
        return F.format_string("requests-%d", group)

    def _make_plan(self, group_bytes: int, max_groups: int) -> dict:
        objects = self._source.objects(list(self._model.datasets.values()))
        chunk_bytes = F.sum(F.when(F.col("dataset") == CHUNKED_DATASET, F.col("bytes")))
        objects, (total_chunk_bytes, raw_fingerprint) = materialize_and_measure(
            objects, F.struct(chunk_bytes, fingerprint_agg(objects))
        )
        fingerprint = int(raw_fingerprint or 0)
        plan_file = self._folder / "plan.json"
        plan_tracker = ProgressTracker(self._folder)
        if plan_tracker.is_finished("planned"):
            plan = json.loads(plan_file.read_text())
            if plan["objects"] == fingerprint:
                return plan

        plan_tracker.reopen("planned")
        self.restart()
        num_groups = min((total_chunk_bytes or 0) // group_bytes + 1, max_groups)
        step = F.when(F.col("dataset") == CHUNKED_DATASET, self._chunk_step(num_groups))
        step = step.when(F.col("dataset").isin(self._datasets(_TIES)), _TIES).otherwise(
            _ENTITIES
        )
        manifest = objects.select("dataset", "object_name", step.alias("step"))
        steps = self._warehouse.publish(
            OBJECT_PROGRESS_TABLE, manifest, self._load
        ).agg(F.collect_set("step"))
        plan = {
            "objects": fingerprint,
            "groups": num_groups,
            "steps": sorted({*steps.first()[0]} - {_TIES}),
        }
        plan_file.write_text(json.dumps(plan))
        plan_tracker.finish("planned")
        return plan

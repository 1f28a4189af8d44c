"""The daily job: extract, load and aggregate, resumable by stage and by chunk group."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trendmart.functions.times import midnight
from trendmart.plans.etl.extract import export_graph
from trendmart.plans.etl.resumable import GROUP_BYTES, ResumableLoader
from trendmart.plans.marts.trends import MART_TABLE, build_mart
from trendmart.scratch import resolve_output_folder
from trendmart.sources.csv_snapshots import CsvSnapshot
from trendmart.sources.progress import ProgressTracker
from trendmart.sources.tables import GRAPH_DAY, read_tables
from trendmart.sources.warehouse import Warehouse
from trendmart.storage import StoragePath

log = logging.getLogger(__name__)

STAGES = ("extract", "load", "aggregate")


def run_daily(
    root: StoragePath,
    snapshot_date: date,
    graph_dir: str | None = None,
    stages: Sequence[str] = STAGES,
    redo: bool = False,
    load_time: datetime | None = None,
    group_bytes: int = GROUP_BYTES,
) -> list[str]:
    """Run the given stages (all by default) for one day, and return those that were executed.

    Snapshots are written to ``<root>/snapshots`` and warehouse namespaces directly under ``root``.
    Completed stages are skipped unless ``redo`` is set. Running a stage invalidates the downstream
    stages, since it changes their input. An interrupted load keeps its completed groups of request
    chunks, each about ``group_bytes`` in size.
    """
    unknown = sorted(set(stages) - set(STAGES))
    if unknown:
        raise ValueError(f"Unknown stages {unknown}; choose from {STAGES}")
    snapshot = CsvSnapshot(root / "snapshots", snapshot_date)
    warehouse = Warehouse(root)

    def extract() -> None:
        if graph_dir is None:
            raise ValueError("The extract stage needs the location of the graph")
        export_graph(
            *read_tables(root.spark, graph_dir, "graph_nodes", "graph_edges"), snapshot
        )

    def load() -> None:
        timestamp = load_time or midnight(snapshot_date)
        loader = ResumableLoader(
            warehouse, snapshot_date, snapshot, timestamp, group_bytes=group_bytes
        )
        if redo:
            loader.restart()
        loader.run()

    stage_runners = {
        "extract": extract,
        "load": load,
        "aggregate": lambda: build_mart(warehouse, snapshot_date, as_of=snapshot_date),
    }
    progress = ProgressTracker(root / "progress" / snapshot_date)
    executed_stages = []
    for index, stage in enumerate(STAGES):
        if stage in stages and (redo or not progress.is_finished(stage)):
            for stale_stage in reversed(STAGES[index:]):
                progress.reopen(stale_stage)
            log.info("Running stage %s for %s", stage, snapshot_date)
            stage_runners[stage]()
            progress.finish(stage)
            executed_stages.append(stage)
    return executed_stages


def graph_to_mart(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    snapshot_date: date = GRAPH_DAY,
) -> DataFrame:
    """Run the pipeline end to end: graph to CSV files to anchor tables to the stored trends mart.

    Returns the mart. A rerun with the same ``output_root`` skips completed stages.
    """
    root = resolve_output_folder(spark, output_root)
    run_daily(root, snapshot_date, data_dir)
    return Warehouse(root).read(MART_TABLE, snapshot_date)

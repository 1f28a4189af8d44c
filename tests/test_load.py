"""Tests for loading snapshots and resuming interrupted loads and daily jobs."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

import trendmart
from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    collect_rows,
    write_tables,
)
from tests.test_mart import TINY_MART
from trendmart.definitions import definition
from trendmart.model import MODEL, load_model
from trendmart.plans.etl import daily
from trendmart.plans.etl.chunk_load import ChunkLoader
from trendmart.plans.etl.load import QUARANTINE_TABLE, load_anchor_model, load_staged
from trendmart.sources.tables import read_tables
from trendmart.sources.warehouse import Warehouse

DAY = date(2025, 1, 1)
MODEL_TEXT = Path(trendmart.__file__).with_name("model.toml").read_text()


def test_load_applies_schema_and_timestamp_and_quarantines_invalid_rows(
    spark, root, tmp_path
):
    staged = samples.tiny()
    staged["staged_users"] += [
        (None, "x", None, None, "Male"),
        (6, "y", None, None, "male"),
    ]
    staged["staged_trends"].append((40, None, "paused"))
    load_anchor_model(
        spark,
        write_tables(tmp_path / "in", staged),
        str(root),
        load_time=datetime(2025, 1, 2, 3, 4, 5, 678),
    )

    warehouse = Warehouse(root)
    assert len(warehouse.tables("anchor_model")) == 16
    dates_df = warehouse.read("anchor_model.Request_Date", DAY)
    assert dates_df.dtypes == [
        ("request_id", "bigint"),
        ("date", "timestamp_ntz"),
        ("load_date", "timestamp"),
    ]
    assert set(collect_rows(dates_df.select("load_date"))) == {
        (datetime(2025, 1, 2, 3, 4, 5),)
    }
    rejects = {
        row.reject_reason: json.loads(row.raw_record)
        for row in warehouse.read(QUARANTINE_TABLE, DAY).collect()
    }
    assert rejects.keys() == {"bad_id", "bad_gender", "bad_status"}
    assert rejects["bad_status"] == {"trend_id": 40, "name": None, "status": "paused"}


def test_partial_load_preserves_quarantined_rows_of_other_datasets(awkward_dir, root):
    for table in ("Lives", "Trend", "Trend"):
        load_staged(Warehouse(root), awkward_dir, DAY, tables=[table])
    staged = samples.awkward()
    counts_df = Warehouse(root).read(QUARANTINE_TABLE, DAY).groupBy("dataset").count()
    assert dict(collect_rows(counts_df)) == {
        "LIVES_IN": sum(None in row for row in staged["staged_lives_in"]),
        "Trend": sum(
            trend is None or status not in ("active", "inactive")
            for trend, _, status in staged["staged_trends"]
        ),
    }


def test_missing_dataset_raises_before_any_write(spark, root, tmp_path):
    data_dir = write_tables(tmp_path / "in", samples.tiny())
    (tmp_path / "in" / "staged_lives_in.parquet").unlink()
    with pytest.raises(FileNotFoundError, match="staged_lives_in"):
        load_anchor_model(spark, data_dir, str(root))
    assert not root.exists()


def test_model_file_defines_code_mappings_and_column_renames(tiny_dir, root, tmp_path):
    model_path = tmp_path / "model.toml"
    model_path.write_text(
        MODEL_TEXT.replace("inactive = 2", "inactive = 7").replace("status_id", "state")
    )
    load_staged(
        Warehouse(root),
        tiny_dir,
        DAY,
        tables=["Trend_Status"],
        model=load_model(model_path),
    )
    stored_df = Warehouse(root).read("anchor_model.Trend_Status", DAY)
    assert_same_rows(stored_df.select("trend_id", "state"), [(10, 1), (20, 7), (30, 1)])


@pytest.mark.parametrize(
    "old, new, message",
    [
        ('"time"', '"clock"', "unknown kind"),
        ("\ngender =", "\nsex =", "code list"),
        ('["region_id"]', '["id"]', "lacks"),
    ],
)
def test_invalid_model_file_is_rejected(tmp_path, old, new, message):
    model_path = tmp_path / "model.toml"
    model_path.write_text(MODEL_TEXT.replace(old, new))
    with pytest.raises(ValueError, match=message):
        load_model(model_path)


@pytest.mark.parametrize("stop_after_writes, finished_chunks", [(1, 0), (9, 1)])
def test_chunk_load_resumes_after_interruption(
    spark, awkward_dir, root, stop_after_writes, finished_chunks
):
    searches_df, listings_df = read_tables(
        spark, awkward_dir, "staged_requested", "staged_contains"
    )
    loader = ChunkLoader(root, datetime(2025, 1, 1))
    loader.stage(searches_df, chunks=4)
    assert not loader.run(listings_df, max_writes=stop_after_writes)
    assert len(loader.pending_chunks()) == 4 - finished_chunks
    assert "anchor_model.Contains" not in loader.warehouse.tables("anchor_model")
    first_chunk_files = list_data_files(
        loader.warehouse.location("anchor_model.Request", "chunk-0")
    )

    assert ChunkLoader(root, datetime(2025, 1, 1)).run(listings_df)
    final_files = list_data_files(root)
    assert (first_chunk_files <= final_files) == bool(finished_chunks)
    assert loader.run(listings_df) and list_data_files(root) == final_files
    assert_matches_sql(
        loader.rows_per_request(), awkward_dir, definition("load_resume_after_stop")
    )


def test_daily_job_skips_completed_stages(spark, tiny_dir, root, monkeypatch):
    def fail(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily, "build_mart", fail)
        daily.run_daily(root, DAY, tiny_dir)
    assert daily.run_daily(root, DAY, tiny_dir) == ["aggregate"]

    final_files = list_data_files(root)
    assert_same_rows(daily.graph_to_mart(spark, tiny_dir, str(root), DAY), TINY_MART)
    assert list_data_files(root) == final_files

    assert daily.run_daily(root, DAY, stages=["load"], redo=True) == ["load"]
    assert daily.run_daily(root, DAY) == ["aggregate"]


@pytest.mark.parametrize(
    "stage, missing",
    [
        ("extract", "graph_nodes"),
        ("load", "Snapshot 2025-01-01"),
        ("aggregate", "Trend_Name"),
    ],
)
def test_stage_error_identifies_missing_input(root, stage, missing):
    with pytest.raises(FileNotFoundError, match=missing):
        daily.run_daily(root, DAY, str(root / "nowhere"), stages=[stage])


def build_tiny_csv_files():
    """Return the hand-checked snapshot as CSV lines by file name, with searches in three chunks."""
    staged, files = samples.tiny(), {}
    for dataset in MODEL.datasets.values():
        num_chunks = 3 if dataset.name == "REQUESTED" else 1
        for chunk_index in range(num_chunks):
            rows = [
                dataset.header,
                *staged[dataset.staged_table][chunk_index::num_chunks],
            ]
            files[f"{dataset.file_prefix}{chunk_index + 1}.csv"] = list(
                map(samples.csv_line, rows)
            )
    # Add a synthetic record with an invalid ID.
    files["REQUESTED_2.csv"].append("x,1,a,")
    return files

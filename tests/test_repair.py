"""Tests for repairing curated datasets and tables from raw files."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from eventlake import cli, events
from eventlake.jobs import curation, landing, repair
from eventlake.storage.datasets import Dataset
from tests.builders import (
    at,
    truncate_archive,
    list_data_files,
    event,
    make_df,
    write_archive,
)
from tests.comparing import in_order, collect_rows

REPORT_COLUMNS = ("hour", "restored", "removed", "events")


@pytest.fixture
def raw(spark, tmp_path) -> str:
    """Create a raw zone with a duplicated event in hour 0 and one event in hour 1."""
    write_archive(tmp_path / "in", "2024-01-01-0.json.gz", [event(event_id="a")] * 2)
    hour_1_events = [event(event_id="b", created_at=at(hours=1))]
    source = write_archive(tmp_path / "in", "2024-01-01-1.json.gz", hour_1_events)
    return landing.land(spark, source, str(tmp_path / "raw")).root


@pytest.fixture
def strays(tmp_path) -> str:
    """Write events absent from the raw zone: in hour 0, in hour 5 and with a null timestamp."""
    lines = [event(event_id="x", created_at=time) for time in (at(), at(hours=5), None)]
    return write_archive(tmp_path / "strays", "2024-01-01-9.json.gz", lines)


def test_repair_dataset_removes_extra_rows_and_preserves_valid_files(
    spark, raw, strays, tmp_path
):
    for source in (raw, raw + "/*/*/*/hour=0", strays):
        dataset = curation.curate_to_parquet(spark, source, str(tmp_path / "out"))
    valid_files = {
        file for file in list_data_files(dataset.folder) if "hour=1/" in file
    }
    report = collect_rows(repair.repair_dataset(raw, dataset), *REPORT_COLUMNS)
    assert report == in_order([(0, 0, 3, 2), (5, 0, 1, 0), (None, 0, 1, 0)])
    assert collect_rows(dataset.read(), "event_id") == [("a",), ("a",), ("b",)]
    assert valid_files and valid_files < list_data_files(dataset.folder)
    assert repair.repair_dataset(raw, dataset).isEmpty()


def test_repair_table_restores_overwritten_partition(
    spark, raw, strays, warehouse, capsys
):
    for source in (raw, strays):
        table = curation.curate_to_table(source, warehouse)
    report = collect_rows(repair.repair_table(raw, table), *REPORT_COLUMNS)
    assert report == in_order([(0, 2, 1, 2), (5, 0, 1, 0), (None, 0, 1, 0)])
    assert collect_rows(table.read(), "event_id") == [("a",), ("a",), ("b",)]
    args = "--warehouse", warehouse.root, "--namespace", warehouse.namespace
    cli.run(
        spark,
        cli.build_parser().parse_args(["repair-from-raw", "--raw-root", raw, *args]),
    )
    assert capsys.readouterr().out == "Repaired 0 partitions\n"


def test_repair_detects_value_in_wrong_column(spark, tmp_path):
    schema = "a string, b string, part int"
    dataset = Dataset(spark, str(tmp_path / "out"), schema, ["part"])
    dataset.append(make_df(spark, schema, [("v", None, 1), (None, None, 2)]))
    expected = make_df(spark, schema, [(None, "v", 1), (None, None, 2)])
    assert collect_rows(repair.repair(dataset, expected)) == [(1, 1, 1, 1)]


def test_repair_fails_on_missing_raw_zone_or_extra_column(raw, warehouse, tmp_path):
    table = curation.curate_to_table(raw, warehouse)
    with pytest.raises(AnalysisException):
        repair.repair_table(str(tmp_path / "mistyped"), table)
    table.overwrite_partitions(table.read().withColumn("note", lit("kept")))
    with pytest.raises(ValueError, match="would lose"):
        repair.repair_table(raw, table)
    assert collect_rows(table.read(), "note") == [("kept",)] * 3


def test_repairs_share_single_scan_of_raw_files(
    spark, raw, strays, warehouse, tmp_path
):
    for source in (raw, strays):
        dataset = curation.curate_to_parquet(spark, source, str(tmp_path / "out"))
        table = curation.curate_to_table(source, warehouse)
    staged = repair.StagedRecords(spark, raw)
    for file in (tmp_path / "raw").rglob("*.json.gz"):
        truncate_archive(file)
    emptied_partitions = [(5, 0, 1, 0), (None, 0, 1, 0)]
    report = collect_rows(repair.repair_dataset(staged, dataset), *REPORT_COLUMNS)
    assert report == in_order([(0, 0, 1, 2), *emptied_partitions])
    report = collect_rows(repair.repair_table(staged, table), *REPORT_COLUMNS)
    assert report == in_order([(0, 2, 1, 2), *emptied_partitions])
    for target in (dataset, table):
        assert collect_rows(target.read(), "event_id") == [("a",), ("a",), ("b",)]
    assert staged.checksums_for(dataset) is staged.checksums_for(table)


def test_staged_records_match_load_of_edge_cases_for_any_partitioning(
    spark, warehouse, tmp_path
):
    # Synthetic lines: duplicates, nulls, an empty string, a year-1 timestamp and malformed JSON.
    duplicate = event(event_id="a", user_id=-7, push_id=2**62, number_of_commits=0)
    edge_cases = [
        event(created_at=None),
        event(event_id="", created_at="0001-01-01T00:00:00Z"),
        "{",
        "",
    ]
    write_archive(tmp_path / "in", "a.gz", [duplicate, duplicate, *edge_cases])
    source = write_archive(tmp_path / "in", "b.gz", [event(event_id="lost")])
    truncate_archive(tmp_path / "in" / "b.gz")
    staged = repair.StagedRecords(spark, source)
    dataset = curation.curate_to_parquet(spark, source, str(tmp_path / "out"))
    assert (
        collect_rows(staged.rows) == collect_rows(dataset.read())
        and staged.rows.count() == 4
    )
    assert repair.repair_dataset(staged, dataset).isEmpty()
    table = curation.get_or_create_event_table(warehouse, keys=["event_type"])
    assert collect_rows(repair.repair_table(staged, table)) == [(events.PUSH, 4, 0, 4)]
    assert repair.repair_table(staged, table).isEmpty()
    assert repair.repair_table(source, table).isEmpty()


def test_staged_records_allow_empty_source_but_reject_missing_path(
    spark, strays, tmp_path
):
    dataset = curation.curate_to_parquet(spark, strays, str(tmp_path / "out"))
    with pytest.raises(AnalysisException):
        repair.StagedRecords(spark, str(tmp_path / "none"))
    (tmp_path / "none").mkdir()
    report = repair.repair_dataset(
        repair.StagedRecords(spark, str(tmp_path / "none")), dataset
    )
    assert collect_rows(report, *REPORT_COLUMNS) == in_order(
        [(hour, 0, 1, 0) for hour in (0, 5, None)]
    )

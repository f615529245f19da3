"""Tests for batch jobs on small archives. Corrupt files and lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from eventlake import events
from eventlake.jobs import curation, landing, maintenance, merging, trips
from eventlake.jobs.backfill import Backfill
from eventlake.jobs.daily_summary import DailySummary
from eventlake.plans import ingest, ingest_sql
from eventlake.quality import deliveries, validation
from eventlake.sources import archives, raw_zone
from eventlake.sources.object_store import Bucket
from eventlake.storage import files
from eventlake.storage.datasets import Dataset
from tests.builders import (
    at,
    truncate_archive,
    list_data_files,
    event,
    flat,
    make_df,
    lines,
    write_archive,
)
from tests.comparing import in_order, query, collect_rows


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def make_hourly_events(*hours: int, **fields) -> list[dict]:
    return [
        event(event_id=str(n), created_at=at(hours=h), **fields)
        for n, h in enumerate(hours)
    ]


def loaded_table(spark, warehouse, raw_events):
    table = curation.get_or_create_event_table(warehouse)
    table.append(curation.to_table_records(lines(spark, raw_events)))
    return table


@pytest.mark.parametrize(
    ("start", "end", "hours"),
    [
        (date(2024, 2, 28), date(2024, 3, 1), 72),
        (date(2024, 3, 10), None, 24),
        (date(2024, 1, 2), date(2024, 1, 1), 0),
    ],
)
def test_date_range_expands_to_all_hours_of_each_day(spark, start, end, hours):
    assert (
        landing.expand_requests_to_hours(
            landing.create_single_request(spark, start, end)
        ).count()
        == hours
    )


def test_landing_reads_only_requested_files_and_overwrites_their_partitions(
    spark, tmp_path
):
    source = write_archive(tmp_path / "in", "2024-01-02-7.json.gz", ["a", "", "a"])
    write_archive(tmp_path / "in", "2024-01-02-8.json.gz", ["old"])
    write_archive(tmp_path / "in", "2024-01-02-09.json.gz", ["badly named"])
    (tmp_path / "in" / "2024-01-05-0.json.gz").write_text(
        "not gzip, so reading it would fail"
    )
    requests_df = landing.create_single_request(
        spark, date(2024, 1, 1), date(2024, 1, 3)
    )
    landing.land(spark, source, str(tmp_path / "raw"), requests_df)
    updated_source = write_archive(tmp_path / "again", "2024-01-02-8.json.gz", ["new"])
    zone = landing.land(spark, updated_source, str(tmp_path / "raw"))
    assert collect_rows(zone.scan(), "line", "hour") == [
        ("", 7),
        ("a", 7),
        ("a", 7),
        ("new", 8),
    ]
    assert list((tmp_path / "raw/year=2024/month=01/day=02/hour=7").glob("*.gz"))
    assert all(
        "hour=8" in file for file in zone.scan("year=2024/*/*/hour=8").inputFiles()
    )
    assert zone.scan("year=2023").dtypes == zone.scan().dtypes
    assert zone.scan("year=2023").count() == 0


def test_landing_splits_large_partition_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_zone, "LINES_PER_FILE", 2)
    source = write_archive(tmp_path / "in", "2024-01-02-7.json.gz", list("abcde"))
    landed_df = landing.land(spark, source, str(tmp_path / "raw")).scan()
    assert (len(landed_df.inputFiles()), landed_df.count()) == (3, 5)


def test_read_balanced_repartitions_only_oversized_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "MIN_LARGE_FILE", 0)
    monkeypatch.setattr(archives, "LINES_PER_RUN", 50)
    cores = spark.sparkContext.defaultParallelism
    write_archive(tmp_path, "small.gz", ["a", "b"])
    source = write_archive(tmp_path, "large.gz", map(str, range(400 * cores)))
    balanced_df = archives.read_balanced(spark, source).withColumn(
        "task", spark_partition_id()
    )
    partition_sizes = collect_rows(
        balanced_df.groupBy("file_name", "task").count(), "file_name", "count"
    )
    expected_large = (
        [("large.gz", 400)] * cores if cores > 2 else [("large.gz", 400 * cores)]
    )
    assert partition_sizes == [*expected_large, ("small.gz", 2)]


def test_export_preserves_file_names_and_line_order(spark, tmp_path):
    rows = [
        (3, "2024-01-01-0.json.gz", "c"),
        (1, "2024-01-01-0.json.gz", "z"),
        (2, "_a/b", ""),
    ]
    lines_df = make_df(spark, "line_id bigint, file_name string, line string", rows)
    archives.export_archives(lines_df, str(tmp_path))
    exported_df = archives.read_lines(spark, str(tmp_path))
    restored_df = exported_df.select(
        archives.original_file_name(exported_df.file_name), "line"
    )
    assert collect_rows(restored_df) == in_order(row[1:] for row in rows)
    file_rows = archives.read_lines(spark, str(tmp_path / rows[0][1])).collect()
    assert [row.line for row in file_rows] == ["z", "c"]


def test_curation_appends_to_event_hour_partition(spark, tmp_path):
    raw_events = [event(created_at=at(3599)), event(created_at="soon"), "{cut"]
    source = write_archive(tmp_path / "in", "2024-01-01-1.json.gz", raw_events)
    curation.curate_to_parquet(spark, source, str(tmp_path / "out"))
    first_run_files = list_data_files(tmp_path / "out")
    dataset = curation.curate_to_parquet(spark, source, str(tmp_path / "out"))
    assert set(dataset.partitions()) == {("2024", "1", "1", "0"), (None,) * 4}
    assert dataset.read().count() == 4
    assert first_run_files < list_data_files(tmp_path / "out")


def test_missing_source_raises_unless_missing_ok(spark, tmp_path):
    source = str(tmp_path / "typo")
    destination = str(tmp_path / "out")
    with pytest.raises(AnalysisException):
        curation.curate_to_parquet(spark, source, destination)
    dataset = curation.curate_to_parquet(spark, source, destination, missing_ok=True)
    assert dataset.read().count() == 0


def test_first_table_load_adds_ts_and_late_event_overwrites_its_partition(
    warehouse, tmp_path
):
    assert len(curation.get_or_create_event_table(warehouse).schema) == 23
    curation.curate_to_table(
        write_archive(tmp_path / "a", "a.gz", make_hourly_events(0, 0, 1)), warehouse
    )
    late_source = write_archive(tmp_path / "b", "b.gz", [event(event_id="late")])
    table = curation.curate_to_table(late_source, warehouse)
    assert table.schema == events.build_curated_schema(text_ids=True)
    assert collect_rows(table.read(), "event_id", "hour") == [("2", 1), ("late", 0)]


@pytest.mark.parametrize("large_file", [0, archives.MIN_LARGE_FILE])
def test_table_loads_reuse_parsed_batch_within_context(
    warehouse, tmp_path, monkeypatch, large_file
):
    monkeypatch.setattr(archives, "MIN_LARGE_FILE", large_file)
    edge_cases = [event(created_at=None), event(event_id=""), "{", ""]
    source = write_archive(
        tmp_path / "in", "a.gz", [*make_hourly_events(0, 1) * 2, *edge_cases]
    )
    expected = collect_rows(curation.curate_to_table(source, warehouse, "alone").read())
    with curation.parsed_once(warehouse.spark, source) as batch:
        first_run_files = list_data_files(
            curation.curate_to_table(batch, warehouse).data_location
        )
        truncate_archive(tmp_path / "in" / "a.gz")
        table = curation.curate_to_table(batch, warehouse)
    assert collect_rows(table.read()) == expected and len(expected) == 6
    assert not first_run_files & list_data_files(table.data_location)
    assert curation.curate_to_table(batch, warehouse).read().isEmpty()


def test_upsert_preserves_existing_rows_and_moves_updated_event_to_new_partition(
    spark, warehouse
):
    table = curation.get_or_create_event_table(warehouse)
    merging.upsert_events(table, lines(spark, make_hourly_events(0, 1, 1, 2)), batch=1)
    unaffected_files = {
        file for file in list_data_files(table.data_location) if "hour=2" in file
    }
    merging.upsert_events(
        table,
        lines(spark, [*make_hourly_events(5), *make_hourly_events(1), event()]),
        batch=2,
    )
    assert collect_rows(table.read(), "event_id", "hour", "batch") == [
        ("0", 1, 2),
        ("1", 1, 1),
        ("2", 1, 1),
        ("3", 2, 1),
    ]
    assert unaffected_files < list_data_files(table.data_location)
    assert len(table.partitions()) == 2


def test_reloaded_archive_replaces_only_its_own_rows(spark, warehouse, tmp_path):
    table = curation.get_or_create_event_table(warehouse)

    def land_and_reload(folder: str, **events_by_hour: list) -> list[tuple]:
        for hour, raw_events in events_by_hour.items():
            source = write_archive(
                tmp_path / folder, f"2024-01-01-{hour[1:]}.json.gz", raw_events
            )
        zone = landing.land(spark, source, str(tmp_path / f"{folder}-raw"))
        landed_df = archives.read_lines(spark, zone.root)
        merging.reload_archives(table, raw_zone.with_archive_hour(landed_df))
        return collect_rows(table.read(), "event_id", "hour")

    land_and_reload(
        "first",
        h0=[event(event_id="a")],
        h1=[event(event_id="b", created_at=at(hours=1))],
    )
    assert land_and_reload("second", h1=["<html>"], h2=[event(event_id="late")]) == [
        ("a", 0),
        ("late", 0),
    ]


def test_audit_ignores_line_order_but_not_duplicates(spark, tmp_path):
    for hour in (0, 1):
        source = write_archive(
            tmp_path / "in", f"2024-01-01-{hour}.json.gz", list("aabb")
        )
    zone = landing.land(spark, source, str(tmp_path / "raw"))
    for hour, text in enumerate(["baba", "aaaa", "a"]):
        source = write_archive(
            tmp_path / "again", f"2024-01-01-{hour}.json.gz", list(text)
        )
    audit_df = deliveries.audit_landing(archives.read_lines(spark, source), zone)
    assert collect_rows(audit_df, "archive_hour", "status") == in_order(
        (at(hours=hour), status)
        for hour, status in enumerate(["current", "differs", "absent"])
    )


def test_bucket_builds_s3a_settings_and_omits_credentials_from_repr():
    fake_env = {
        "AWS_ACCESS_KEY_ID": "made-up-id",
        "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    }
    bucket = Bucket.from_environment("raw", "http://store.invalid:9000", fake_env)
    settings = {
        k.removeprefix("fs.s3a.bucket.raw."): v
        for k, v in bucket.hadoop_settings().items()
    }
    assert settings["endpoint"] == "http://store.invalid:9000"
    assert (settings["path.style.access"], settings["connection.ssl.enabled"]) == (
        "true",
        "false",
    )
    assert (settings["access.key"], settings["secret.key"]) == tuple(fake_env.values())
    assert bucket.uri("a", "b") == "s3a://raw/a/b"
    assert "made-up" not in repr(bucket)


@pytest.mark.parametrize("fatal", ["write_json", "move"])
def test_backfill_resumes_after_crash(spark, tmp_path, monkeypatch, fatal):
    for index in range(3):
        source = write_archive(
            tmp_path / "in", f"{index}.gz", make_hourly_events(0, 1, index)
        )
    write_archive(tmp_path / "in", "junk.gz", ["<html>"])
    original_fn, calls = getattr(files, fatal), []

    def crash_on_second_call(*args):
        calls.append(args)
        if len(calls) == 2:
            raise SimulatedCrash
        original_fn(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, fatal, crash_on_second_call)
        Backfill(spark, str(tmp_path / "out")).run(source, files_per_step=1)
    job = Backfill(spark, str(tmp_path / "out"))
    assert job.run(source) == 0
    files_after_recovery = list_data_files(tmp_path / "out")
    assert job.run(source) == 0
    assert list_data_files(tmp_path / "out") == files_after_recovery
    assert collect_rows(job.progress(), "file_name", "events") == [
        ("0.gz", 3),
        ("1.gz", 3),
        ("2.gz", 3),
        ("junk.gz", 0),
    ]


def test_compaction_handles_duplicate_rows_and_skips_compacted_partitions(
    spark, tmp_path
):
    dataset = Dataset(spark, str(tmp_path), "part int, value int", ["part"])
    batches = [[(1, 7)] * 25 + [(None, 1)]] * 4 + [[(2, 0)]]
    for batch in batches:
        dataset.append(make_df(spark, dataset.schema, batch))
    unaffected_files = {
        file for file in list_data_files(tmp_path) if file.startswith("part=2")
    }
    assert set(maintenance.compact(dataset, rows_per_file=40)) == {("1",), (None,)}
    file_counts = {
        part: count
        for part, _, count in collect_rows(maintenance.count_rows_and_files(dataset))
    }
    assert file_counts[None] == file_counts[2] == 1 and 1 < file_counts[1] <= 3
    assert unaffected_files < list_data_files(tmp_path)
    assert collect_rows(dataset.read()) == in_order(
        row for batch in batches for row in batch
    )
    assert maintenance.compact(dataset, rows_per_file=40) == []


def test_compaction_preserves_columns_outside_curated_schema(spark, tmp_path):
    for name in ("a.gz", "b.gz"):
        source = write_archive(tmp_path / "in", name, make_hourly_events(0))
        Backfill(spark, str(tmp_path / "out")).run(source)
    dataset = curation.get_event_dataset_with_stored_schema(
        spark, str(tmp_path / "out")
    )
    assert len(maintenance.compact(dataset)) == 1
    assert collect_rows(dataset.read(), "source_file") == [("a.gz",), ("b.gz",)]


def test_compaction_preserves_partition_totals_on_sample(spark, data_root):
    sample_dir = data_root / "sf0.001"
    result_df = ingest.compact_partitions(spark, str(sample_dir))
    expected_sql = f"""
        SELECT year, month, day, hour, count(*), coalesce(sum(number_of_commits), 0)::BIGINT
        FROM ({ingest_sql.CURATE_TO_PARQUET}) GROUP BY ALL"""
    assert collect_rows(result_df.drop("files_before", "files_after")) == collect_rows(
        query(sample_dir, expected_sql)
    )
    file_counts = collect_rows(result_df, "files_before", "files_after")
    assert {after for _, after in file_counts} == {1} and max(file_counts)[0] > 1


def test_expire_removes_old_partitions_from_catalog_and_storage(spark, warehouse):
    table = loaded_table(
        spark,
        warehouse,
        [*make_hourly_events(-30, 0, 5, 6, 30), event(created_at=None)],
    )
    files_before = list_data_files(table.data_location)
    assert len(maintenance.expire(table, at(hours=5, seconds=1))) == 3
    assert maintenance.expire(table, at(hours=6)) == []
    assert set(collect_rows(table.read(), "created_at")) == {
        (at(hours=6),),
        (at(hours=30),),
        (None,),
    }
    assert (
        len(table.partitions())
        == len(list_data_files(table.data_location) & files_before)
        == 3
    )
    assert len(list_data_files(table.data_location)) == 3


def test_purge_bots_deletes_rows_from_storage(spark, warehouse):
    raw_events = [
        *make_hourly_events(0, 1, user_name="x[bot]"),
        *make_hourly_events(1, 2, user_name="x[bot] "),
        *make_hourly_events(2),
    ]
    table = loaded_table(spark, warehouse, raw_events)
    maintenance.purge_bots(table)
    files_after_purge = list_data_files(table.data_location)
    maintenance.purge_bots(table)
    assert list_data_files(table.data_location) == files_after_purge
    stored_df = spark.read.parquet(table.data_location)
    assert collect_rows(stored_df, "user_name", "hour") == [
        ("x[bot] ", 1),
        ("x[bot] ", 2),
        (None, 2),
    ]
    assert not list(Path(table.folder.removeprefix("file:")).glob("_journal/rows/*"))


def test_migration_is_idempotent_and_detects_missing_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    dataset = curation.get_event_dataset(spark, str(tmp_path / "data"))
    raw_events = [*make_hourly_events(0, 0, user_id=5), event(created_at="")]
    dataset.append(events.curate_lines(lines(spark, raw_events)))
    table = curation.get_or_create_event_table(warehouse)
    for _ in range(2):
        maintenance.migrate(dataset, table)
        assert collect_rows(table.read(), "user_id") == [("5",), ("5",), (None,)]
    dataset.append(events.curate_lines(lines(spark, make_hourly_events(0))))
    monkeypatch.setattr(table, "overwrite_partitions", lambda df: None)
    with pytest.raises(maintenance.RowCountMismatchError):
        maintenance.migrate(dataset, table)


def test_every_line_is_loaded_filtered_or_quarantined(spark, tmp_path):
    lines_df = lines(
        spark,
        [
            *make_hourly_events(0),
            *make_hourly_events(0, event_type="Other"),
            event(),
            "",
            "{cut",
        ],
    )
    dataset = curation.get_event_dataset(spark, str(tmp_path / "data"))
    quarantine = validation.load_with_quarantine(
        lines_df, dataset, str(tmp_path / "bad")
    )
    rejected = collect_rows(quarantine.read(), "line_id", "reason")
    assert rejected == [(3, "no_id"), (4, "blank"), (5, "malformed")]
    assert collect_rows(dataset.read(), "event_id") == [("0",)]
    with pytest.raises(maintenance.RowCountMismatchError):
        validation.reconcile_load(validation.count_line_outcomes(lines_df), dataset)


def test_daily_summary_merges_late_events_and_ignores_replayed_batch(spark, warehouse):
    summary = DailySummary(warehouse.table("summary"))
    summary.refresh(
        "first", flat(spark, make_hourly_events(0, 24, repository_id=1, user_id=1))
    )
    unaffected_files = {
        file for file in list_data_files(summary.table.data_location) if "01-02" in file
    }
    for _ in range(2):
        second_batch = make_hourly_events(
            1, 48, repository_id=1, user_id=1, number_of_commits=3
        )
        summary.refresh("second", flat(spark, second_batch))
    assert collect_rows(summary.table.read()) == [
        (date(2024, 1, 1), 1, 2, 1, 3),
        (date(2024, 1, 2), 1, 1, 1, 0),
        (date(2024, 1, 3), 1, 1, 1, 3),
    ]
    assert unaffected_files < list_data_files(summary.table.data_location)


def test_seeding_casts_to_table_schema_and_replaces_existing_rows(spark, warehouse):
    source_schema = (
        "trip_id int, vendor_id int, trip_distance double, store_and_fwd_flag string"
    )
    trips.seed_trips(warehouse, make_df(spark, source_schema, [(1, 9, 1.0, "N")]))
    replacement_df = make_df(
        spark, source_schema, [(2, None, 0.5, ""), (3, 1, 2.0, " N")]
    )
    table = trips.seed_trips(warehouse, replacement_df)
    assert table.schema == make_df(spark, trips.TRIP_SCHEMA, []).schema
    assert collect_rows(table.read()) == [
        (1, 3, 2.0, None, " N"),
        (None, 2, 0.5, None, ""),
    ]
    assert set(table.partitions()) == {("1",), (None,)}


def test_reseeding_from_tuples_preserves_column_order(warehouse):
    rows = [(1, 70, 0.5, 6.25, "N"), (2, 71, 3.0, 18.0, "Y")]
    trips.seed_trips(warehouse, rows)
    assert collect_rows(trips.seed_trips(warehouse, rows).read()) == rows

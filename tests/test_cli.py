"""End-to-end CLI tests, from argument parsing to stored results."""

import pytest

from eventlake import cli
from eventlake.jobs import curation
from eventlake.session import settings
from eventlake.storage.clustering import ClusteredDataset
from tests import awkward_tables
from tests.builders import at, truncate_archive, event, write_archive
from tests.comparing import collect_rows


@pytest.fixture
def run(spark, capsys):
    """Run a command in the shared Spark session and return its stdout."""

    def run_cli(*args) -> str:
        cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))
        return capsys.readouterr().out.strip()

    return run_cli


@pytest.fixture
def downloads(tmp_path) -> str:
    for day in (1, 2):
        raw_events = [
            event(event_id=str(day), created_at=at(days=day - 1), user_name=f"u{day}")
        ]
        folder = write_archive(
            tmp_path / "downloads", f"2024-01-0{day}-0.json.gz", raw_events
        )
    return folder


@pytest.fixture
def place(warehouse) -> list[str]:
    return ["--warehouse", warehouse.root, "--namespace", warehouse.namespace]


@pytest.mark.parametrize(
    "arguments",
    [["curate-to-parquet", "--source", "x"], ["curate-to-table"], ["plan", "unknown"]],
)
def test_required_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)


def test_land_curate_compact_and_migrate(
    spark, run, downloads, tmp_path, warehouse, place
):
    raw_dir = tmp_path / "raw"
    curated_dir = tmp_path / "curated"
    run(
        "land",
        "--source",
        downloads,
        "--raw-root",
        raw_dir,
        "--start-date",
        "2024-01-02",
    )
    for _ in range(2):
        run(
            "curate-to-parquet",
            "--source",
            raw_dir,
            "--destination_files_pattern",
            curated_dir,
        )
    assert run("compact", "--dataset", curated_dir) == "Compacted 1 partitions"
    run("migrate", "--dataset", curated_dir, *place)
    assert collect_rows(
        curation.get_or_create_event_table(warehouse).read(), "event_id"
    ) == [("2",), ("2",)]


def test_land_load_nested_verify_and_cluster(
    spark, run, downloads, tmp_path, warehouse, place
):
    raw_dir = tmp_path / "raw"
    curated_dir = tmp_path / "curated"
    file_name = "2024-01-01-0.json.gz"
    run("land", "--source", downloads, "--raw-root", raw_dir)
    run("load-nested", "--source", raw_dir, *place)
    assert collect_rows(warehouse.table("nested_events").read(), "actor.login") == [
        ("u1",),
        ("u2",),
    ]
    truncate_archive(raw_dir / "year=2024/month=01/day=01/hour=0" / file_name)
    expected_report = f"{file_name} is damaged"
    assert run("verify-raw", "--raw-root", raw_dir) == expected_report
    assert (
        run("curate-to-parquet", "--source", raw_dir, "--destination", curated_dir)
        == expected_report
    )
    run(
        "cluster",
        "--dataset",
        curated_dir,
        "--output",
        tmp_path / "by name",
        "--by",
        "user_name",
    )
    result = ClusteredDataset(spark, str(tmp_path / "by name")).lookup(
        "user_name", "u2"
    )
    assert collect_rows(result, "event_id", "day") == [("2", 2)]


def test_load_restore_and_expire(run, downloads, tmp_path, warehouse, place):
    run("curate-to-table", "--source", downloads, *place)
    replacement_dir = write_archive(
        tmp_path / "stray", "a.gz", [event(event_id="stray")]
    )
    assert run("load-version", "--source", replacement_dir, *place).endswith(
        "version 1"
    )
    assert run("restore-version", *place).endswith("version 2")
    assert collect_rows(
        curation.get_or_create_event_table(warehouse).read(), "event_id"
    ) == [("1",), ("2",)]
    assert (
        run("expire", "--cutoff", "2024-01-02T00:00:00Z", *place)
        == "Dropped 1 partitions"
    )


def test_export_changes_writes_inserts_and_deletes(
    spark, run, downloads, tmp_path, place
):
    replacement_dir = write_archive(
        tmp_path / "stray", "a.gz", [event(event_id="stray")]
    )
    for source in (downloads, replacement_dir):
        run("load-version", "--source", source, *place)
    output_dir = tmp_path / "changes"
    assert run("export-changes", "--since", 1, "--output", output_dir, *place).endswith(
        "version 2"
    )
    exported = collect_rows(spark.read.parquet(str(output_dir)), "event_id", "change")
    assert exported == [("1", "deleted"), ("stray", "inserted")]


def test_backfill_reports_remaining_file_count(run, downloads, tmp_path):
    args = ["backfill", "--source", downloads, "--destination", tmp_path / "out"]
    assert run(*args, "--files-per-step", 1, "--max-steps", 1) == "1 files are left"
    assert run(*args) == "0 files are left"


def test_stream_reads_from_raw_zone(run, downloads, tmp_path, warehouse, place):
    run("land", "--source", downloads, "--raw-root", tmp_path / "raw")
    run(
        "stream",
        "hourly-counts",
        "--source",
        tmp_path / "raw",
        "--destination",
        "counts",
        *place,
    )
    counts_table = warehouse.table("counts")
    counts_table.refresh()
    assert collect_rows(counts_table.read(), "events", "late_events") == [
        (1, 0),
        (1, 0),
    ]


def test_seed_trips_needs_no_arguments_and_vowels_prints_count(spark, run, tmp_path):
    awkward_tables.write_tables(tmp_path)
    path_config = {
        "spark.eventlake.data": str(tmp_path),
        "spark.eventlake.warehouse": str(tmp_path / "warehouse"),
    }
    with settings(spark, path_config):
        run("seed-trips")
        assert spark.table("db.trips").count() == 120
        assert run("vowels") == "8"
        run("plan", "trip_vendor_stats", "--output", tmp_path / "stats")
    assert spark.read.parquet(str(tmp_path / "stats")).count() == 3
    (tmp_path / "poem.txt").write_text("Eerie\nrhythm\n")
    assert run("vowels", "--source", tmp_path / "poem.txt") == "4"

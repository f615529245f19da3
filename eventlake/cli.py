"""The command line: one subcommand for each job.

Two Spark settings spare a cluster from repeating locations in every command:
``spark.eventlake.warehouse`` (else ``spark.sql.warehouse.dir``) and ``spark.eventlake.data``, the
folder of input tables (else the working folder).
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from eventlake import scratch
from eventlake.jobs import (
    catching_up,
    curation,
    landing,
    maintenance,
    merging,
    nested_events,
    repair,
    salvage,
    texts,
    trips,
    verbatim,
)
from eventlake.jobs.backfill import FILES_PER_BATCH, Backfill
from eventlake.plans.catalog import get_all_plans
from eventlake.plans.ingest import DATASET_HOURS, LOOKUP_COLUMNS, TABLE_DAYS
from eventlake.session import build_session, is_single_machine
from eventlake.sources import archives, extracts, integrity, raw_zone
from eventlake.sources.intact import IntactArchives
from eventlake.sources.object_store import Bucket
from eventlake.storage import files
from eventlake.storage.clustering import ClusteredDataset
from eventlake.storage.iceberg import IcebergWarehouse
from eventlake.storage.tables import DEFAULT_NAMESPACE, Table, Warehouse
from eventlake.storage.versions import VersionedTable
from eventlake.streaming import aggregates, history
from eventlake.streaming.base import LARGE_FILE_BYTES, read_line_stream
from eventlake.streaming.curation import CurateEvents, DeduplicateEvents
from eventlake.streaming.landings import read_landed_stream

Job = Callable[[SparkSession, Namespace], None]

WAREHOUSES = {"parquet": Warehouse, "iceberg": IcebergWarehouse}
STREAMS_TO_FOLDER = {
    "curate": CurateEvents,
    "deduplicate": DeduplicateEvents,
    "star-surges": history.StarSurges,
    "star-to-fork": history.StarToFork,
}
STREAMS_TO_TABLE = {
    "hourly-counts": aggregates.HourlyCounts,
    "repository-totals": aggregates.RepositoryTotals,
    "open-pull-requests": aggregates.OpenPullRequests,
    "push-sessions": history.PushSessions,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job in a session of its own."""
    options = build_parser().parse_args(arguments)
    spark = build_session(f"eventlake {options.command}")
    try:
        run(spark, options)
    finally:
        scratch.clear(spark)
        spark.stop()


def run(spark: SparkSession, options: Namespace) -> None:
    """Run the job that parsed ``options`` name."""
    if options.endpoint:
        for value in vars(options).values():
            if isinstance(value, str) and value.startswith("s3a://"):
                Bucket.from_environment(
                    urlsplit(value).netloc, options.endpoint
                ).connect(spark)
    options.job(spark, options)


def land(spark: SparkSession, options: Namespace) -> None:
    """Copy hourly archives into the raw zone: those of some dates, or all."""
    if options.end_date and not options.start_date:
        raise SystemExit("--end-date needs --start-date")
    requests = None
    if options.start_date:
        requests = landing.create_single_request(
            spark, options.start_date, options.end_date
        )
    landing.land(spark, options.source, options.raw_root, requests)


def land_verbatim(spark: SparkSession, options: Namespace) -> None:
    """Copy archives byte for byte, load those that unpack and list those that do not."""
    zone = verbatim.land_verbatim(spark, options.source, options.raw_root)
    _print_invalid_archives(
        verbatim.load_intact_archives(zone, files.join(options.curated_root, "events"))
    )


def sync_raw(spark: SparkSession, options: Namespace) -> None:
    """Land only the archives that are new or changed since the last sync, and list them."""
    zone = raw_zone.RawZone(spark, options.raw_root)
    outcomes = catching_up.sync(zone, options.source, options.archives_per_step)
    _print_statuses(
        sorted(outcomes.filter(outcomes.outcome != catching_up.UNCHANGED).collect())
    )


def follow_raw(spark: SparkSession, options: Namespace) -> None:
    """Reload or withdraw the archives that have changed in the raw zone, and list them."""
    zone = raw_zone.RawZone(spark, options.raw_root)
    table = curation.get_or_create_event_table(
        _get_warehouse(spark, options), options.table
    )
    statuses = catching_up.follow(
        zone, table, options.archives_per_step, options.keep_replaced
    )
    _print_statuses(sorted(statuses.collect()))


def verify_raw(spark: SparkSession, options: Namespace) -> None:
    """Unpack every file of the raw zone, record its health and list the unfit archives."""
    _print_invalid_archives(raw_zone.RawZone(spark, options.raw_root).verify())


def salvage_raw(spark: SparkSession, options: Namespace) -> None:
    """Keep the events that arrived before archives broke off, apart from the curated ones."""
    job = salvage.RecoveredEventStore(
        raw_zone.RawZone(spark, options.raw_root), options.destination
    )
    job.run()
    for row in sorted(job.report().collect()):
        print(f"{row.file_name} gave {row.events} events")


def curate_to_parquet(spark: SparkSession, options: Namespace) -> None:
    """Append raw events to the curated Parquet dataset, and list the archives left out."""
    source = IntactArchives(spark, options.source)
    curation.curate_to_parquet(spark, source, options.destination)
    _print_statuses(source.report())


def curate_to_table(spark: SparkSession, options: Namespace) -> None:
    """Load raw events into the event table, replacing the hours that they touch."""
    warehouse = _get_warehouse(spark, options)
    source = IntactArchives(spark, options.source)
    curation.curate_to_table(source, warehouse, options.table)
    _print_statuses(source.report())


def load_nested(spark: SparkSession, options: Namespace) -> None:
    """Append whole events, still nested, to a table that gains their new fields."""
    nested_events.load_nested(options.source, _get_table(spark, options))


def lake(spark: SparkSession, options: Namespace) -> None:
    """Land all downloads, append some hours to the dataset and load some days into the table."""
    curation.run_lake_pipeline(
        spark,
        options.source,
        options.raw_root,
        options.curated_root,
        options.hours,
        options.days,
    )


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Append the archives that earlier runs have not finished."""
    job = Backfill(spark, options.destination)
    print(
        f"{job.run(options.source, options.files_per_step, options.max_steps)} files are left"
    )


def load_version(spark: SparkSession, options: Namespace) -> None:
    """Load raw events as curate-to-table does, but so that the load can be undone."""
    table = curation.get_or_create_event_table(
        _get_warehouse(spark, options), options.table
    )
    source = IntactArchives(spark, options.source)
    version = curation.load_version(source, table)
    _print_statuses(source.report())
    print(f"The table is at version {version}")


def restore_version(spark: SparkSession, options: Namespace) -> None:
    """Make an earlier version of a table current; by default the one before the last load."""
    table = VersionedTable(_get_table(spark, options))
    restored = (
        table.undo() if options.version is None else table.restore(options.version)
    )
    print(f"The table is at version {restored}")


def expire_versions(spark: SparkSession, options: Namespace) -> None:
    """Give up a table's older versions, and list the folders that may then be deleted."""
    VersionedTable(_get_table(spark, options)).expire(options.keep)
    list_retired(spark, options)


def export_changes(spark: SparkSession, options: Namespace) -> None:
    """Write the rows that a table has gained or lost since a version, as Parquet."""
    table = VersionedTable(_get_table(spark, options))
    newest = table.version
    table.changes(options.since, newest).write.parquet(options.output)
    print(f"The changes reach up to version {newest}")


def upsert_events(spark: SparkSession, options: Namespace) -> None:
    """Merge a Parquet table of numbered raw lines into the event table by event id."""
    table = curation.get_or_create_event_table(
        _get_warehouse(spark, options), options.table
    )
    lines = spark.read.parquet(options.lines)
    merging.upsert_events(table, lines, options.batch, options.keep_replaced)


def reload_archives(spark: SparkSession, options: Namespace) -> None:
    """Load archives into the event table, replacing only what the same archives gave before."""
    source = IntactArchives(spark, options.source)
    table = curation.get_or_create_event_table(
        _get_warehouse(spark, options), options.table
    )
    merging.reload_intact_archives(table, source, options.keep_replaced)
    _print_statuses(source.report())


def list_retired(spark: SparkSession, options: Namespace) -> None:
    """List the folders of a table that no kept version reads, and that may be deleted."""
    for folder in VersionedTable(_get_table(spark, options)).reclaimable_folders():
        print(folder)


def repair_from_raw(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the hours that differ from the whole raw zone, in a dataset or else in a table."""
    if options.dataset:
        dataset = curation.get_event_dataset_with_stored_schema(spark, options.dataset)
        repaired = repair.repair_dataset(options.raw_root, dataset)
    else:
        table = curation.get_or_create_event_table(
            _get_warehouse(spark, options), options.table
        )
        repaired = repair.repair_table(options.raw_root, table)
    print(f"Repaired {repaired.count()} partitions")


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite the partitions that have too many files, of a dataset or else of a table."""
    if options.dataset:
        store = curation.get_event_dataset_with_stored_schema(spark, options.dataset)
    else:
        store = _get_table(spark, options)
    print(f"Compacted {len(maintenance.compact(store))} partitions")


def cluster(spark: SparkSession, options: Namespace) -> None:
    """Copy the curated dataset into a layout in which lookups by id skip most files."""
    rows = curation.get_event_dataset_with_stored_schema(spark, options.dataset).read()
    ClusteredDataset(spark, options.output).write(rows, options.by)


def expire(spark: SparkSession, options: Namespace) -> None:
    """Drop the hours of the event table that start before a cut-off."""
    print(
        f"Dropped {len(maintenance.expire(_get_table(spark, options), options.cutoff))} partitions"
    )


def purge_bots(spark: SparkSession, options: Namespace) -> None:
    """Delete the events of automated accounts from the event table."""
    maintenance.purge_bots(_get_table(spark, options))


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Load the curated Parquet dataset into the event table and check the counts."""
    table = curation.get_or_create_event_table(
        _get_warehouse(spark, options), options.table
    )
    maintenance.migrate(curation.get_event_dataset(spark, options.dataset), table)


def seed_trips(spark: SparkSession, options: Namespace) -> None:
    """Replace the trips table by the input trips, partitioned by vendor."""
    trips.seed_trips(
        _get_warehouse(spark, options),
        _read_input(spark, options, "trips"),
        options.table,
    )


def correct_trips(spark: SparkSession, options: Namespace) -> None:
    """Apply the input corrections to the trips table."""
    corrections = _read_input(spark, options, "trip_corrections")
    trips.apply_corrections(
        _get_table(spark, options), corrections, options.keep_replaced
    )


def vowels(spark: SparkSession, options: Namespace) -> None:
    """Print the number of vowels in some text files, or else in the input table of texts."""
    if options.source:
        counted = texts.count_total_vowels(
            archives.read_balanced(spark, options.source), "line"
        )
    else:
        counted = texts.count_total_vowels(
            _read_input(spark, options, "text_files"), "body"
        )
    print(counted.first().vowels)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a result current from the gzip files that appear in a folder or land in a zone."""
    if options.name in STREAMS_TO_TABLE:
        job = STREAMS_TO_TABLE[options.name](
            _get_warehouse(spark, options).table(options.destination)
        )
    else:
        job = STREAMS_TO_FOLDER[options.name](spark, options.destination)
    if options.landed:
        zone = raw_zone.RawZone(spark, options.source)
        _print_invalid_archives(zone.health.current())
        lines = read_landed_stream(zone, options.files_per_batch)
    else:
        lines = read_line_stream(
            spark, options.source, options.files_per_batch, options.large_file
        )
    job.run(job.parse(lines), options.every, options.state_partitions)


def plan(spark: SparkSession, options: Namespace) -> None:
    """Run a report, model or other plan on the input tables, and save or show its result."""
    result = get_all_plans()[options.name](spark, _get_data_dir(spark, options))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def build_parser() -> ArgumentParser:
    """The parser of all subcommands."""
    parser = ArgumentParser(prog="eventlake", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        job: Job, table: str | None = None, formats: bool = False
    ) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        sub.set_defaults(job=job, format="parquet")
        sub.add_argument(
            "--endpoint", help="S3-compatible store that serves the s3a:// locations"
        )
        if table is not None:
            sub.add_argument("--warehouse", help="folder of the namespaces")
            sub.add_argument("--namespace", default=DEFAULT_NAMESPACE)
        if table:
            sub.add_argument("--table", default=table)
        if formats:
            sub.add_argument("--format", choices=WAREHOUSES, default="parquet")
        return sub

    def source(sub: ArgumentParser, required: bool = True) -> None:
        names = ("--source", "--source_files_pattern")
        sub.add_argument(*names, required=required, help="folder, file or glob pattern")

    def destination(
        sub: ArgumentParser, meaning: str = "folder of the dataset"
    ) -> None:
        names = ("--destination", "--destination_files_pattern")
        sub.add_argument(*names, required=True, help=meaning)

    def data(sub: ArgumentParser) -> None:
        sub.add_argument("--data", help="folder of the input tables")

    def erasing(sub: ArgumentParser) -> None:
        meaning = (
            "write the rows twice instead of leaving replaced files in a retired folder"
        )
        sub.add_argument(
            "--erase", dest="keep_replaced", action="store_false", help=meaning
        )

    def stepwise(sub: ArgumentParser) -> None:
        sub.add_argument("--raw-root", required=True)
        sub.add_argument(
            "--archives-per-step", type=int, default=catching_up.ARCHIVES_PER_BATCH
        )

    sub = command(land)
    source(sub)
    sub.add_argument("--raw-root", required=True)
    sub.add_argument("--start-date", type=date.fromisoformat)
    sub.add_argument(
        "--end-date", type=date.fromisoformat, help="inclusive; default: the start"
    )

    sub = command(land_verbatim)
    source(sub)
    sub.add_argument("--raw-root", required=True)
    sub.add_argument("--curated-root", required=True)

    sub = command(sync_raw)
    source(sub)
    stepwise(sub)

    sub = command(follow_raw, curation.EVENT_TABLE)
    stepwise(sub)
    erasing(sub)

    command(verify_raw).add_argument("--raw-root", required=True)

    sub = command(salvage_raw)
    sub.add_argument("--raw-root", required=True)
    destination(sub)

    sub = command(curate_to_parquet)
    source(sub)
    destination(sub)

    source(command(curate_to_table, curation.EVENT_TABLE, formats=True))
    source(command(load_nested, nested_events.NESTED_TABLE))

    sub = command(lake)
    source(sub)
    sub.add_argument("--raw-root", required=True)
    sub.add_argument("--curated-root", required=True)
    sub.add_argument(
        "--hours", nargs="*", type=datetime.fromisoformat, default=DATASET_HOURS
    )
    sub.add_argument("--days", nargs="*", type=date.fromisoformat, default=TABLE_DAYS)

    sub = command(backfill)
    source(sub)
    destination(sub)
    sub.add_argument("--files-per-step", type=int, default=FILES_PER_BATCH)
    sub.add_argument("--max-steps", type=int)

    sub = command(reload_archives, curation.EVENT_TABLE)
    source(sub)
    erasing(sub)

    command(list_retired, curation.EVENT_TABLE)
    source(command(load_version, curation.EVENT_TABLE))
    command(restore_version, curation.EVENT_TABLE).add_argument("--version", type=int)

    sub = command(expire_versions, curation.EVENT_TABLE)
    sub.add_argument(
        "--keep", type=int, required=True, help="how many of the newest versions stay"
    )

    sub = command(export_changes, curation.EVENT_TABLE)
    sub.add_argument(
        "--since", type=int, required=True, help="the version that the reader has"
    )
    sub.add_argument("--output", required=True, help="new folder for the changes")

    sub = command(upsert_events, curation.EVENT_TABLE)
    sub.add_argument("--lines", required=True, help="Parquet with line_id and line")
    sub.add_argument("--batch", type=int, required=True)
    erasing(sub)

    sub = command(repair_from_raw, curation.EVENT_TABLE)
    sub.add_argument(
        "--raw-root", required=True, help="all raw files; hours it lacks are emptied"
    )
    sub.add_argument("--dataset")

    sub = command(cluster)
    sub.add_argument("--dataset", required=True)
    sub.add_argument("--output", required=True, help="new folder for the copy")
    sub.add_argument(
        "--by", nargs="+", default=LOOKUP_COLUMNS, help="the lookup columns"
    )

    command(compact, curation.EVENT_TABLE).add_argument("--dataset")
    sub = command(expire, curation.EVENT_TABLE)
    sub.add_argument("--cutoff", type=datetime.fromisoformat, required=True)
    command(purge_bots, curation.EVENT_TABLE)
    command(migrate, curation.EVENT_TABLE).add_argument("--dataset", required=True)

    data(command(seed_trips, trips.TRIPS_TABLE, formats=True))
    sub = command(correct_trips, trips.TRIPS_TABLE)
    data(sub)
    erasing(sub)

    sub = command(vowels)
    source(sub, required=False)
    data(sub)

    sub = command(stream, table="")
    sub.add_argument("name", choices=[*STREAMS_TO_FOLDER, *STREAMS_TO_TABLE])
    source(sub)
    destination(sub, f"a folder; a table name for {', '.join(STREAMS_TO_TABLE)}")
    sub.add_argument(
        "--landed",
        action="store_true",
        help="follow the health record of the raw zone at --source",
    )
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--large-file",
        type=int,
        default=LARGE_FILE_BYTES,
        help="bytes above which tasks share a file",
    )
    sub.add_argument(
        "--state-partitions", type=int, help="counts only at the first start"
    )
    sub.add_argument(
        "--every", help='such as "5 minutes"; without it the job catches up and ends'
    )

    sub = command(plan)
    sub.add_argument(
        "name", choices=get_all_plans(), metavar="NAME", help="one of: %(choices)s"
    )
    data(sub)
    sub.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def _print_invalid_archives(health: DataFrame) -> None:
    unfit = health.filter(health.status != integrity.OK).select("file_name", "status")
    _print_statuses(sorted(unfit.collect()))


def _print_statuses(statuses: Iterable[tuple[str, str]]) -> None:
    for name, status in statuses:
        print(f"{name} is {status}")


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    root = options.warehouse or spark.conf.get("spark.eventlake.warehouse", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if files.qualify(spark, root).startswith("file:") and not is_single_machine(
            spark
        ):
            raise SystemExit(
                f"Executors may not reach {root}; name a shared --warehouse."
            )
    return WAREHOUSES[options.format](spark, root, options.namespace)


def _get_table(spark: SparkSession, options: Namespace) -> Table:
    return _get_warehouse(spark, options).table(options.table)


def _get_data_dir(spark: SparkSession, options: Namespace) -> str:
    return options.data or spark.conf.get("spark.eventlake.data", ".")


def _read_input(spark: SparkSession, options: Namespace, name: str) -> DataFrame:
    return extracts.read_table(spark, _get_data_dir(spark, options), name)

"""Data quality checks on the downloads and the event history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake import events
from eventlake.jobs import curation, landing
from eventlake.plans.workspace import Workspace
from eventlake.quality import deliveries, schemas, validation
from eventlake.scratch import materialize
from eventlake.sources import archives, extracts

PROFILED_FIELDS = (
    "id",
    "created_at",
    "repo.id",
    "repo.name",
    "actor.id",
    "org.id",
    "payload.push_id",
    "payload.distinct_size",
    "payload.pull_request.base.repo.language",
)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines, quarantine the rest and return the rejected lines with their reasons."""
    workspace = Workspace(spark)
    dataset = curation.get_event_dataset(spark, workspace.location("curated"))
    lines_df = extracts.first_download(spark, data_dir)
    return validation.load_with_quarantine(
        lines_df, dataset, workspace.location("quarantine")
    ).read()


def rescue_mistyped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw value dropped on load due to a type mismatch, with its line and field."""
    return validation.find_mistyped_values(extracts.first_download(spark, data_dir))


def reconcile_raw_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines, reconcile the dataset against line counts by outcome and return the counts."""
    dataset = curation.get_event_dataset(spark, Workspace(spark).location("curated"))
    lines_df = extracts.first_download(spark, data_dir)
    dataset.append(events.curate_lines(lines_df))
    outcome_counts_df = materialize(validation.count_line_outcomes(lines_df))
    validation.reconcile_load(outcome_counts_df, dataset)
    return outcome_counts_df


def archive_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous ranges of requested hours missing from both downloads."""
    delivered_df = extracts.first_download(spark, data_dir).union(
        extracts.second_download(spark, data_dir)
    )
    requests_df = extracts.read_table(spark, data_dir, "download_requests")
    return deliveries.find_archive_gaps(requests_df, delivered_df)


def broken_off_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how early each downloaded archive's events end and flag truncated archives."""
    return deliveries.detect_truncated_archives(
        extracts.first_download(spark, data_dir)
    )


def audit_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first download and audit the second download's archives against the raw zone."""
    workspace = Workspace(spark)
    source = workspace.downloaded(extracts.first_download(spark, data_dir))
    zone = landing.land(spark, source, workspace.location("raw"))
    return deliveries.audit_landing(extracts.second_download(spark, data_dir), zone)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event arrival delays for each delivery date."""
    return deliveries.count_late_arrivals(extracts.read_flat_history(spark, data_dir))


def overwrite_loss_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows replaced and events lost if the second download overwrites the first."""
    existing_df, incoming_df = (
        events.filter_curated_types(
            events.parse_and_flatten_lines(
                read_download(spark, data_dir), ["event_id", "event_type", "created_at"]
            )
        )
        for read_download in (extracts.first_download, extracts.second_download)
    )
    return deliveries.preview_overwrite_loss(existing_df, incoming_df)


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that differ between the two downloads of the same files."""
    return deliveries.diff_redelivery(
        extracts.first_download(spark, data_dir),
        extracts.second_download(spark, data_dir),
    )


def infer_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the hourly files and return each leaf field's path and type."""
    source = Workspace(spark).downloaded(extracts.first_download(spark, data_dir))
    return schemas.infer_schema(archives.read_balanced(spark, source))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types added, removed or retained in the second download."""
    return schemas.detect_schema_drift(
        extracts.first_download(spark, data_dir),
        extracts.second_download(spark, data_dir),
    )


def profile_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null counts and cardinality of the main raw fields by event type."""
    history_df = extracts.read_nested_history(spark, data_dir)
    return schemas.profile_fields(
        history_df, col("type").alias("event_type"), PROFILED_FIELDS
    )

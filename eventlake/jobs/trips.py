"""Seed the trips table and apply corrections to it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventlake.operators.ranking import get_latest_rows
from eventlake.storage import changes
from eventlake.storage.iceberg import IcebergWarehouse
from eventlake.storage.tables import ALLOW_NEW_COLUMNS, Table, Warehouse

TRIPS_TABLE = "trips"
TRIP_SCHEMA = (
    "vendor_id bigint, trip_id bigint, trip_distance float, fare_amount double,"
    " store_and_fwd_flag string"
)


def seed_trips(
    warehouse: Warehouse | IcebergWarehouse,
    trips: DataFrame | Sequence[tuple],
    name: str = TRIPS_TABLE,
) -> Table:
    """Create the table if needed, then overwrite it with ``trips``, partitioned by vendor.

    Rows are conformed to the table's schema. DataFrame columns are matched by name; tuples,
    intended for a few handwritten rows, are matched by position.
    """
    table = warehouse.table(name).declare(TRIP_SCHEMA)
    if not isinstance(trips, DataFrame):
        trips = warehouse.spark.createDataFrame(trips, table.schema)
    table.replace(trips.to(table.schema), ["vendor_id"])
    return table


def apply_corrections(
    table: Table, corrections: DataFrame, keep_replaced: bool = True
) -> None:
    """Upsert the latest correction for each trip, or delete the trip if it is marked ``voided``.

    New columns in the corrections are added to the table. Replaced files stay in its
    ``retired_folders`` unless ``keep_replaced`` is false, which writes rows twice.
    """
    latest_df = get_latest_rows(
        corrections.dropna(subset="trip_id"), ["trip_id"], "correction_id"
    )
    table.set_properties({ALLOW_NEW_COLUMNS: "true"})
    updates_df = latest_df.drop("correction_id")
    changes.upsert(
        table, updates_df, ["trip_id"], withdrawn="voided", keep_replaced=keep_replaced
    )

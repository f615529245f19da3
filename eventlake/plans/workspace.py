"""An isolated, empty data lake workspace for a single plan run."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eventlake import scratch
from eventlake.sources import archives
from eventlake.storage import files
from eventlake.storage.tables import Warehouse


class Workspace:
    """Scratch folders and a catalog namespace unique to one run."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = scratch.new_scratch_folder(spark, "lake")
        self.namespace = f"lake_{files.generate_unique_name()}"

    def location(self, name: str) -> str:
        """Return the path of the workspace subfolder ``name``."""
        return files.join(self.folder, name)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse for this run."""
        return Warehouse(self.spark, self.location("warehouse"), self.namespace)

    def downloaded(self, lines_df: DataFrame) -> str:
        """Export ``lines_df`` as hourly gzip archives to a new folder and return its path."""
        folder = self.location(f"download-{files.generate_unique_name()}")
        archives.export_archives(lines_df, folder)
        return folder

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the table ``name`` and read it back."""
        table = self.warehouse.table(name)
        table.replace(df)
        return table.read()

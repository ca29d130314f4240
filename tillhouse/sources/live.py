"""Storage for the live sales fact table, which is updated from the order change feed between daily runs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.versioned import TableVersion, VersionedTable


class LiveSales:
    """The sales fact table, partitioned by purchase month, and the status dimension that its keys reference."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, f"{root}/rows")
        self.numberings = VersionedTable(spark, f"{root}/statuses")

    def read(self) -> DataFrame:
        """Read the current version of the fact table."""
        return self.table.read()

    def numbering(self) -> TableVersion:
        """Return the status dimension version referenced by the current fact table."""
        return self.numberings.version(self.table.current().notes["statuses"])

    def statuses(self) -> DataFrame:
        """Read the status dimension at the version referenced by the current fact table."""
        return self.numberings.read(self.numbering())

"""JDBC access to tables in the ERP, warehouse management and dashboard databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from os.path import expandvars

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.execution import staged
from quayline.sources.incremental import rows_since

FETCH_SIZE = 5000


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed over JDBC. The driver JAR must be on Spark's classpath.

    Attributes:
        split_by: Numeric, date or timestamp column used to partition reads across connections.
        connections: Maximum number of concurrent connections.
        options: Additional Spark JDBC options, such as ``user`` and ``password``. ``${NAME}`` in these values
            and in ``url`` is expanded from the environment, which keeps secrets out of source configuration.
    """

    url: str
    table: str
    split_by: str | None = None
    connections: int = 8
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self,
        spark: SparkSession,
        column: str | None = None,
        since: date | datetime | None = None,
    ) -> DataFrame:
        """Read rows where ``column`` is on or after ``since``, in parallel if ``split_by`` is set.

        Partition bounds come from the filtered rows, so a small increment is not skewed into the last partition.
        """

        def load(partition_options: Mapping[str, str]) -> DataFrame:
            df = spark.read.load(**self._spark_options(), **partition_options)
            return rows_since(
                df.toDF(*[name.lower() for name in df.columns]), column, since
            )

        if self.split_by is None:
            return load({})
        return load(
            self._split_options(
                *load({}).agg(F.min(self.split_by), F.max(self.split_by)).first()
            )
        )

    def append(self, df: DataFrame) -> int:
        """Materialize ``df`` once, insert it in batches and return the row count.

        Each task runs in one transaction. A task lost just after committing is retried, so the table should
        have a primary key to prevent duplicates.
        """
        with staged(df) as staged_df:
            if row_count := staged_df.count():
                staged_df.write.save(mode="append", **self._spark_options())
        return row_count

    def _spark_options(self) -> dict[str, str]:
        """Build the options for Spark's JDBC source and sink."""
        return {
            "format": "jdbc",
            "url": expandvars(self.url),
            "dbtable": self.table,
            "numPartitions": str(self.connections),
            "fetchsize": str(FETCH_SIZE),
            "batchsize": str(FETCH_SIZE),
            "preferTimestampNTZ": "true",
            **{name: expandvars(value) for name, value in self.options.items()},
        }

    def _split_options(
        self, lower_bound: object, upper_bound: object
    ) -> dict[str, str]:
        """Return the options that partition a read on ``split_by``, or an empty dict if the bounds are equal."""
        if lower_bound == upper_bound:
            return {}
        return {
            "partitionColumn": self.split_by,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }

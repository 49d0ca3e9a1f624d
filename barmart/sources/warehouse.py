"""Warehouse layout: tables, exports and reports under a single root directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from barmart.sources.files import Folder
from barmart.sources.scratch import scratch_folder
from barmart.sources.table import Table, month_partition

MART_NAMES = {
    "dimension": "dim_security",
    "fact": "fct_daily_metrics",
    "factor": "fct_factor_exposure",
}
VIEW_NAMES = {"landing": "raw_prices", "staging": "stg_prices", **MART_NAMES}

# The fact table is partitioned by month, and each file is sorted by these columns.
FACT_ORDER = ("ticker", "trade_date")

_LAYERS = ("raw", "staging", "marts", "live", "audit", "quarantine")

# Use standard CSV quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Export:
    """A plain Parquet copy of a mart at a fixed path, for downstream tools."""

    _SOURCE_NOTE = "_SOURCE"

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._name = name

    def replace(self, rows: DataFrame, source: str) -> None:
        with self._folder.publishing(self._name) as staging_dir:
            rows.write.parquet(self._folder.path(staging_dir))
            self._folder.create_text(f"{staging_dir}/{self._SOURCE_NOTE}", source)

    def read(self) -> DataFrame:
        return self._folder.spark.read.parquet(self._folder.path(self._name))

    def source(self) -> str | None:
        """Return the export's source extract, or None if nothing has been exported."""
        metadata_file = f"{self._name}/{self._SOURCE_NOTE}"
        return (
            self._folder.read_text(metadata_file)
            if self._folder.has(metadata_file)
            else None
        )


class Warehouse:
    """Tables stored at `<layer>/<name>`, plus the exports and reports derived from them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.landing = self.table("raw/prices")
        self.staging = self.table("staging/stg_prices")
        self.dimension = self.table(f"marts/{MART_NAMES['dimension']}")
        self.fact = self.table(
            f"marts/{MART_NAMES['fact']}", month_partition("trade_date"), FACT_ORDER
        )
        self.factor = self.table(f"marts/{MART_NAMES['factor']}")
        marts = {"dimension": self.dimension, "fact": self.fact, "factor": self.factor}
        self.tables = {"landing": self.landing, "staging": self.staging, **marts}
        self.exports = {
            role: Export(self.folder, f"exports/{name}")
            for role, name in MART_NAMES.items()
        }

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared scratch storage."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def table(
        self,
        name: str,
        partition_expr: Column | None = None,
        sort_columns: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.folder.path(name), partition_expr, sort_columns)

    def register_views(self) -> None:
        """Register the current snapshot of each existing table as a temp view for `spark.sql`."""
        for role, name in VIEW_NAMES.items():
            if self.tables[role].exists():
                self.tables[role].read().createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """List the paths that a retention policy may delete, provided that no job is running."""
        folder = self.folder
        table_names = [
            f"{layer}/{name}" for layer in _LAYERS for name in folder.names(layer)
        ]
        unused_paths = [
            path for name in table_names for path in self.table(name).unused_folders()
        ]
        return unused_paths + folder.unpublished()

    def report_path(self, name: str) -> str:
        return self.folder.path(f"reports/{name}")

    def write_report(self, name: str, rows: DataFrame) -> None:
        """Overwrite `reports/<name>` with `rows` as CSV, preserving row order.

        A report too large for one task is split into files whose names sort in row order.
        """
        with self.folder.publishing(f"reports/{name}") as staging_dir:
            rows.write.options(**CSV_OPTIONS).csv(self.folder.path(staging_dir))

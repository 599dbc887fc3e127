"""Build an SCD Type 2 history of catalog listings from successive full-snapshot exports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtally.operators.values import distinct_values
from playtally.schemas import SONG_FIELDS, to_ddl
from playtally.sources.tables import read_table
from playtally.storage import parquet, paths
from playtally.storage.scratch import new_scratch_path

LISTING_COLUMNS = (
    "track_id",
    "artists",
    "album_name",
    "track_name",
    "duration_ms",
    "track_genre",
)
INTERVAL_FIELDS = {
    **{name: SONG_FIELDS[name] for name in LISTING_COLUMNS},
    "valid_from": "date",
    "valid_to": "date",
    "export_count": "bigint",
}
COMMIT_MARKER = "_COMMITTED"


def extend_validity_intervals(
    open_intervals: DataFrame, exports: DataFrame, dates: list[date]
) -> DataFrame:
    """Merge new exports with open intervals, giving one row per listing and run of exports.

    Uses gaps-and-islands: exports are numbered from 1 and an open interval is numbered 0. Across
    consecutive exports, the export number minus the listing's row number is constant.
    """
    date_array = F.lit(dates)
    listings = exports.where(
        F.isnotnull("track_id") & F.col("export_date").isin(dates)
    ).select(
        *LISTING_COLUMNS,
        F.col("export_date").alias("valid_from"),
        F.lit(1).cast("bigint").alias("export_count"),
        F.array_position(date_array, F.col("export_date")).cast("int").alias("number"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*LISTING_COLUMNS).orderBy("number")
    )
    return (
        listings.distinct()
        .unionByName(open_intervals.drop("valid_to").withColumn("number", F.lit(0)))
        .withColumn("run", F.col("number") - row_number)
        .groupBy(*LISTING_COLUMNS, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.get(date_array, F.max("number")).alias("valid_to"),
            F.sum("export_count").alias("export_count"),
        )
        .drop("run")
    )


@dataclass(frozen=True)
class CatalogHistory:
    """A history table with one row per listing and validity interval; ``valid_to`` is exclusive.

    Each update writes a new directory with the intervals it closes and those still open, which
    becomes visible once its commit marker exists. Later updates never read or rewrite closed
    intervals.
    """

    spark: SparkSession
    path: str

    def _versions(self) -> list[str]:
        markers = paths.glob_paths(self.spark, self.path, f"through=*/{COMMIT_MARKER}")
        return [marker.partition("/")[0] for marker in markers]

    def _read(self, closed_versions: list[str], open_versions: list[str]) -> DataFrame:
        folders = [f"{v}/is_open=false" for v in closed_versions] + [
            f"{v}/is_open=true" for v in open_versions
        ]
        existing_folders = set(
            paths.glob_paths(self.spark, self.path, "through=*/is_open=*")
        )
        partition_dirs = [
            f"{self.path}/{folder}" for folder in folders if folder in existing_folders
        ]
        schema = StructType.fromDDL(to_ddl(INTERVAL_FIELDS))
        return parquet.read_partition_dirs(
            self.spark, self.path, schema, partition_dirs
        )

    def read(self) -> DataFrame:
        versions = self._versions()
        return self._read(versions, versions[-1:])

    def add(self, exports: DataFrame) -> list[date]:
        """Add the exports newer than the last committed ``export_date`` and return their dates."""
        latest = self._versions()[-1:]
        watermark = (
            date.fromisoformat(latest[0].partition("=")[2]) if latest else date.min
        )
        new_dates = distinct_values(
            exports.where(F.col("export_date") > str(watermark)), "export_date"
        )
        if new_dates:
            intervals = extend_validity_intervals(
                self._read([], latest), exports, new_dates
            )
            version_dir = f"{self.path}/through={new_dates[-1]}"
            is_open = F.isnull("valid_to")
            parquet.write_table(
                intervals.withColumn("is_open", is_open), version_dir, ["is_open"]
            )
            paths.publish_text(self.spark, f"{version_dir}/{COMMIT_MARKER}", "")
        return new_dates


def catalog_version_history(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Load all but the latest songs export, add the latest incrementally and return the history."""
    exports = read_table(spark, data_dir, "song_exports")
    history = CatalogHistory(spark, table or new_scratch_path(spark, "catalog-history"))
    (latest_date,) = exports.agg(F.max("export_date")).first()
    history.add(exports.where(F.col("export_date") < latest_date))
    history.add(exports.where(F.col("export_date") == latest_date))
    return history.read()

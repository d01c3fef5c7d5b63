"""Load the ratings warehouse tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` file or folder under ``data_dir``. Reads
are lazy: nothing is scanned until a plan runs, and Catalyst prunes the scan
to the columns and rows a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.schemas import TABLE_SCHEMAS


class RatingsWarehouse:
    """Lazy handles on the tables of one ratings data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        schema = TABLE_SCHEMAS.get(name)
        if schema is None:
            return df
        # Cast to the declared types so plans see one schema whatever the writer used.
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def films(self) -> DataFrame:
        return self.table("films")

    @property
    def viewers(self) -> DataFrame:
        return self.table("viewers")

    @property
    def genres(self) -> DataFrame:
        return self.table("genres")

    @property
    def occupations(self) -> DataFrame:
        return self.table("occupations")

    @property
    def rating_lines(self) -> DataFrame:
        return self.table("rating_lines")

    @property
    def film_lines(self) -> DataFrame:
        return self.table("film_lines")

    @property
    def viewer_lines(self) -> DataFrame:
        return self.table("viewer_lines")

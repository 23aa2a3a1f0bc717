"""The medallion layer tables under a single root folder."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sessionmill import schemas
from sessionmill.sources.folders import Folder
from sessionmill.sources.tables import Table, IngestDateTable


class Warehouse:
    """The bronze, silver and gold tables under ``root``.

    - ``bronze`` holds events of all types with their lineage, partitioned by ingest date.
    - ``silver`` holds deduplicated user actions, partitioned by event date.
    - ``gold`` adds the session id to each action with a complete key.
    - ``set_aside`` quarantines actions that cannot be sessionized because a key column is null.

    With a ``database``, ``create`` also registers the three layers in the catalog, as
    ``<database>.events_bronze``, ``events_silver`` and ``events_gold``.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        if database is not None and not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"Not a valid database name: {database!r}")
        self.spark = spark
        self.root = Folder(spark, root)
        self.database = database
        self.bronze = self._layer(
            "bronze", schemas.BRONZE, "ingest_date", "event_date", "user_id"
        )
        self.silver = self._layer("silver", schemas.SILVER, "event_date", "user_id")
        self.gold = self._layer("gold", schemas.GOLD, "event_date", "session_uid")
        self.set_aside = Table(
            self.root / "gold" / "set_aside", schemas.SILVER, "event_date"
        )

    @property
    def layers(self) -> dict[str, Table]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    def create(self) -> Warehouse:
        """Create the database and layer tables if they do not exist. Idempotent."""
        if self.database:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {{location}}",
                location=(self.root / f"{self.database}.db").uri,
            )
        for table in self.layers.values():
            table.create()
        return self

    def derived(self, name: str, schema_ddl: str, partition_column: str) -> Table:
        """Return a derived table stored alongside the layers, with the given DDL schema."""
        return Table(
            self.root / "derived" / name,
            StructType.fromDDL(schema_ddl),
            partition_column,
        )

    def derived_tables(self) -> list[Table]:
        """Return the derived tables written so far, with schemas inferred from their files."""
        tables = []
        for folder in (
            self.root / "derived" / name for name in (self.root / "derived").names()
        ):
            if partition := next(
                (name for name in folder.names() if "=" in name), None
            ):
                date_column = partition.partition("=")[0]
                schema = self.spark.read.parquet((folder / partition).path).schema
                tables.append(
                    Table(folder, schema.add(date_column, "date"), date_column)
                )
        return tables

    def _layer(
        self, name: str, schema: StructType, partition_column: str, *sort_columns: str
    ) -> Table:
        catalog_name = f"`{self.database}`.events_{name}" if self.database else None
        folder = self.root / name / "events"
        table_class = Table if partition_column == "event_date" else IngestDateTable
        return table_class(folder, schema, partition_column, sort_columns, catalog_name)

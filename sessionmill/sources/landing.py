"""The landing folder that receives daily event batches."""

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from sessionmill.operators.layout import with_row_index
from sessionmill.schemas import LANDING
from sessionmill.sources.folders import Folder

_BATCH_NAME_PATTERN = r"batch_([0-9]{4}-[0-9]{2}-[0-9]{2})\.parquet"
_BATCH_SUFFIX_FORMAT = "YYYY-MM-DD.parquet"
# Sentinel defaults for columns that are missing from a file. No client can send these values.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\uffff absent \uffff'",
    "timestamp_ntz": "TIMESTAMP_NTZ '+271828-01-02 03:04:05.678901'",
}


class MissingBatchError(FileNotFoundError):
    """Raised when a requested batch has not been delivered."""


class LandingFolder:
    """A folder of daily batches named ``batch_YYYY-MM-DD.parquet``.

    A batch is a single Parquet file or, for large batches, a folder of them. All readers add
    ``source_file`` (the batch's URI), ``batch_date`` and ``row_index``. Set ``time_column`` if the
    batches store the event timestamp under another name, such as ``timestamp``.

    Batch and streaming reads both fail on a file with a missing column, and report its path. By
    default, Spark would read the column as null and the rows would be silently dropped.
    """

    def __init__(self, spark: SparkSession, path: str, time_column: str = "event_ts"):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType(
            [
                StructField(time_column, f.dataType) if f.name == "event_ts" else f
                for f in LANDING
            ]
        )

    def batch(self, day: dt.date) -> Folder:
        """Return the expected location of the batch for ``day``."""
        return self.folder / f"batch_{day}.parquet"

    def batch_dates(self) -> list[dt.date]:
        """Return the dates of the delivered batches in ascending order."""
        matches = (
            re.fullmatch(_BATCH_NAME_PATTERN, name) for name in self.folder.names()
        )
        return [dt.date.fromisoformat(match[1]) for match in matches if match]

    def read(self, days: Iterable[dt.date]) -> DataFrame:
        """Read the batches for the given days, all of which must exist."""
        batches = [self.batch(day) for day in days]
        for batch in batches:
            if not batch.exists():
                raise MissingBatchError(f"No batch at {batch.path}")
        return self._load(self.spark.read, [batch.path for batch in batches])

    def read_all(self) -> DataFrame:
        """Read every file in the folder, regardless of its name."""
        return self._load(self.spark.read, self.folder.path)

    def read_stream(self) -> DataFrame:
        """Stream batches as they arrive. Producers must move each one into the folder atomically."""
        return self._load(
            self.spark.readStream, f"{self.folder.path}/batch_????-??-??.parquet"
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, path: str | list[str]
    ) -> DataFrame:
        schema, checks = StructType(), []
        for field in self.schema:
            sentinel = _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
            schema.add(
                field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
            )
            checks.append(F.when(F.col(field.name) == F.expr(sentinel), field.name))
        missing_column = F.coalesce(*checks)
        error_message = F.concat(
            "_metadata.file_path", F.lit(" lacks the column "), missing_column
        )
        df = reader.load(
            path, format="parquet", schema=schema, recursiveFileLookup=True
        )
        df = df.filter(
            F.when(missing_column.isNotNull(), F.raise_error(error_message)).otherwise(
                True
            )
        )
        source_file = self._batch_uri(F.col("_metadata.file_path"))
        batch_date = _substring_bytes(
            source_file, -len(_BATCH_SUFFIX_FORMAT), len("YYYY-MM-DD")
        ).try_cast("date")
        return with_row_index(df).select(
            *(
                F.col(source_name).alias(name)
                for source_name, name in zip(self.schema.names, LANDING.names)
            ),
            source_file.alias("source_file"),
            batch_date.alias("batch_date"),
            "row_index",
        )

    def _batch_uri(self, path: Column) -> Column:
        """Return the batch URI by truncating a file path after the batch name."""
        # This runs for every row. A fixed-length substring is many times faster than the regex,
        # which is the fallback for paths that Spark formats differently from the folder's URI.
        prefix = f"{self.folder.uri}/batch_"
        head = _substring_bytes(
            path, 1, len(prefix.encode()) + len(_BATCH_SUFFIX_FORMAT)
        )
        return F.when(
            head.startswith(prefix) & head.endswith(".parquet"), head
        ).otherwise(F.regexp_replace(path, f"(/{_BATCH_NAME_PATTERN})/.*", "$1"))


def _substring_bytes(text: Column, position: int, length: int) -> Column:
    return F.substring(text.cast("binary"), position, length).cast("string")

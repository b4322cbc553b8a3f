"""File-based sources with one Parquet or CSV dataset per table."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.constraints import require_columns
from tillhouse.sources.schemas import SOURCE_SCHEMAS

# RFC 4180: include a header, escape quotes by doubling them, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ParquetFolder:
    """Tables stored as `<path>/<table>.parquet`, either a single file or a directory.

    If `checked` is set, missing columns and incompatible types raise an error before any rows are read.
    """

    path: str
    checked: bool = False

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        if not self.checked:
            return spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")
        df = spark.read.parquet(f"{self.path}/{table}.parquet")
        require_columns(table, df.schema, schema)
        return df.to(schema)

    def stream(
        self, spark: SparkSession, table: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's files as they arrive, with at most `files_per_batch` per micro-batch."""
        reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source only accepts a single file if the path is a glob pattern.
        return reader.parquet(f"{self.path}/{{{table}.parquet}}")


@dataclass(frozen=True)
class CsvFolder:
    """Tables stored as `<path>/<table>/*.csv` with CRLF line endings.

    Nulls are written as empty fields and empty strings as `""`. Values may contain line breaks, so files are
    not splittable; `rows_per_file` keeps each file small enough for a single task.
    """

    path: str
    rows_per_file: int = 1_000_000

    def write(self, df: DataFrame, table: str) -> None:
        """Export a table to CSV. Existing exports are never overwritten."""
        df.write.options(
            **_CSV_OPTIONS,
            lineSep="\r\n",
            timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            maxRecordsPerFile=self.rows_per_file,
        ).csv(f"{self.path}/{table}")

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table, failing the job if a header or value does not match the declared schema."""
        reader = spark.read.schema(SOURCE_SCHEMAS[table]).options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            # With the default nullValue, quoted empty strings would also be read as null.
            nullValue=uuid4().hex,
            # The default is the NUL character, which the parser would then drop from quoted values.
            charToEscapeQuoteEscaping='"',
        )
        return reader.csv(f"{self.path}/{table}").select(*schema.names)

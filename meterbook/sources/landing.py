"""The delivered tables, read with their declared schemas."""

from collections.abc import Iterator, Mapping
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.folders import Folder
from meterbook.sources.downloads import DOWNLOAD_READERS
from meterbook.sources.schemas import LANDING_SCHEMAS

RawTables = Mapping[str, DataFrame]
"""Raw tables by name: a `Landing` or a plain dict of DataFrames from any source."""

RawSource = str | PathLike | RawTables
"""Raw tables, or the path to a folder that stores them as Parquet."""

# Fail fast on records that do not match the schema instead of reading them as rows of nulls.
_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"encoding": "UTF-8", "mode": "FAILFAST"},
    "csv": {"header": True, "enforceSchema": False, "escape": '"', "mode": "FAILFAST"},
}
DOWNLOADS = "downloads"
FILE_FORMATS = (*_FORMAT_OPTIONS, DOWNLOADS)


class Landing(Mapping[str, DataFrame]):
    """A folder with one file or subfolder named `TABLE.FORMAT` per raw table.

    `formats` overrides the default Parquet format per table. Pages and responses also support
    'downloads': one unmodified file per page or response.

    Tables are opened lazily and their files are listed on first access, so all steps of a job
    see the same rows even while new files arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike,
        formats: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._formats = dict.fromkeys(LANDING_SCHEMAS, "parquet") | dict(formats or {})
        self._opened: dict[str, DataFrame] = {}
        for name, file_format in self._formats.items():
            supported_tables = (
                DOWNLOAD_READERS if file_format == DOWNLOADS else LANDING_SCHEMAS
            )
            if name not in supported_tables or file_format not in FILE_FORMATS:
                raise ValueError(f"cannot read a table {name!r} as {file_format!r}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(LANDING_SCHEMAS)

    def __len__(self) -> int:
        return len(LANDING_SCHEMAS)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.{self._formats[name]}"

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table's subfolder or single file as a streaming DataFrame."""
        file_format = self._formats[name]
        if file_format == DOWNLOADS:
            raise ValueError(
                f"a stream needs one of the formats {list(_FORMAT_OPTIONS)}"
            )
        options = {
            "maxFilesPerTrigger": files_per_batch,
            **_FORMAT_OPTIONS[file_format],
        }
        path = self.path(name)
        file_name = f"{name}.{file_format}"
        if Folder(self._spark, self._folder).has_file(file_name):
            # Spark's file stream source accepts a folder or a glob, but not a plain file path.
            path = f"{self._folder}/{{{file_name}}}"
        return self._spark.readStream.load(
            path, file_format, LANDING_SCHEMAS[name], **options
        )

    def _open(self, name: str) -> DataFrame:
        file_format = self._formats[name]
        if file_format == DOWNLOADS:
            return DOWNLOAD_READERS[name](self._spark, self.path(name))
        options = _FORMAT_OPTIONS[file_format]
        return self._spark.read.load(
            self.path(name), file_format, LANDING_SCHEMAS[name], **options
        )


def open_raw(spark: SparkSession, source: RawSource) -> RawTables:
    """The delivered tables that `source` stands for."""
    return source if isinstance(source, Mapping) else Landing(spark, source)


def filter_landed_by(df: DataFrame, end_date: date | None) -> DataFrame:
    """Return records that landed on or before `end_date`, or all records if it is None."""
    return (
        df
        if end_date is None
        else df.filter(F.col("landed_at").cast("date") <= end_date)
    )


def filter_landed_since(df: DataFrame, start_date: date | None) -> DataFrame:
    """Return records that landed on or after `start_date`, or all records if it is None."""
    return (
        df
        if start_date is None
        else df.filter(F.col("landed_at").cast("date") >= start_date)
    )

"""Collections stored as ``<base_dir>/<name>.<format>``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from keyslice.files import list_names


class CollectionCatalog(Mapping[str, DataFrame]):
    """Maps a directory's collections to DataFrames, loaded lazily with the reader ``options``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        source_format: str = "parquet",
        **options: str,
    ) -> None:
        self._spark = spark
        self._folder = base_dir
        self._format = source_format
        self._reader_options = options
        entries = (entry.rpartition(".") for entry in list_names(spark, base_dir))
        self._names = [name for name, _, suffix in entries if suffix == source_format]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        reader = self._spark.read.options(**self._reader_options)
        return reader.load(f"{self._folder}/{name}.{self._format}", self._format)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

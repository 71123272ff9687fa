"""Input tables in a data directory, each stored as ``<name>.parquet`` (a file or directory)."""

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from staylens.session import apply_codegen_limit
from staylens.sources import files
from staylens.sources.rules import CategoryRules, TagRules

MAX_RULE_ROWS = 20_000


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{description} has more than {max_rows} rows")
    return rows


class Tables:
    """Lazy access to the jobs' input tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = apply_codegen_limit(spark)
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a table from the data directory."""
        return self.spark.read.parquet(self._path(name))

    def has(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        return files.exists(self.spark, self._path(name))

    @cached_property
    def bookings(self) -> DataFrame:
        """Raw historical bookings from the training directory."""
        return self.read("bookings")

    @cached_property
    def incoming(self) -> DataFrame:
        """Raw incoming bookings from the prediction directory, including redelivered duplicates."""
        return self.read("incoming_bookings")

    @cached_property
    def listing(self) -> DataFrame:
        """File listing of the training and prediction directories."""
        return self.read("source_files")

    @cached_property
    def rules(self) -> CategoryRules:
        """Rules mapping category spellings to clean labels, codes and groups."""
        schema = (
            "field_name string, spelling string, clean_label string, "
            "category_code int, group_name string"
        )
        return CategoryRules(self._settings("category_rules", schema))

    @cached_property
    def tag_rules(self) -> TagRules:
        """Keyword rules for tagging comments with business categories."""
        schema = "keyword string, tag_name string, tag_order int"
        return TagRules(self._settings("tag_keywords", schema))

    @cached_property
    def stop_words(self) -> frozenset[str]:
        """Stop words excluded from key phrase extraction."""
        return frozenset(
            row.word for row in self._settings("stop_words", "word string")
        )

    def _settings(self, name: str, schema: str) -> list[Row]:
        config_df = self.spark.read.schema(schema).parquet(self._path(name))
        return collect_at_most(config_df, MAX_RULE_ROWS, name)

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

"""Helpers for filtering documents by ID."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from staylens.functions.core import quoted
from staylens.operators.sizing import can_broadcast
from staylens.sources.store import stage


def exclude_ids(
    docs: DataFrame, excluded_ids: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_ids``, preserving all columns and rows with a null ID.

    Small ID sets are broadcast. Larger ones use a shuffle hash join to avoid sorting the documents.
    """
    ids = stage(excluded_ids.select(id_col))
    build_side = broadcast(ids) if can_broadcast(ids) else ids.hint("shuffle_hash")
    return docs.join(build_side, id_col, "left_anti").select(*map(quoted, docs.columns))

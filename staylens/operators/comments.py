"""Counting, tagging and indexing guest comments."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    size,
    split,
    when,
)

from staylens.functions import text
from staylens.functions.numbers import total
from staylens.functions.ratings import has_service_level, valid_rating
from staylens.operators.columns import unpivot_fields
from staylens.operators.ranking import collect_ranked_list, top_rows
from staylens.operators.sizing import repartition_for_parallelism
from staylens.schema import CATEGORIES
from staylens.sources.rules import TagRules

TOP_COMMENTS = 10
TOP_COMPLAINTS = 20
PHRASE_SHORTLIST_SIZE = 50
NUM_KEY_PHRASES = 5
# Words too generic to appear in a key phrase, regardless of frequency.
GENERIC_WORDS = ("service", "customer")


def with_clean_comment(df: DataFrame) -> DataFrame:
    """Add the cleaned comment text as ``comment_clean``."""
    return df.withColumn("comment_clean", text.clean_comment())


def with_tags(df: DataFrame, tag_rules: TagRules) -> DataFrame:
    """Add ``business_categories``, deriving ``comment_clean`` first if it is missing."""
    cleaned = df if "comment_clean" in df.columns else with_clean_comment(df)
    return cleaned.withColumn("business_categories", tag_rules.tags("comment_clean"))


def is_bad_review() -> Column:
    """Return a predicate matching raw bookings rated 0 to 2."""
    return has_service_level(valid_rating(), "Bad")


def filter_complaints(bookings: DataFrame) -> DataFrame:
    """Return the badly rated bookings whose comment is non-empty after cleaning."""
    return with_clean_comment(bookings.filter(is_bad_review())).filter(
        "comment_clean != ''"
    )


def complaint_funnel(bookings: DataFrame) -> DataFrame:
    """Return one row with the count at each stage, from all bookings to distinct complaints."""
    is_complaint = is_bad_review() & (text.trim_text("comments") != "")
    counts = bookings.groupBy(
        when(is_complaint, text.clean_comment()).alias("complaint")
    ).agg(count("*").alias("rows"), count("comments").alias("commented"))
    complaint = col("complaint")
    return counts.agg(
        total("rows").alias("total_rows"),
        total("commented").alias("with_comment"),
        total("rows", complaint.isNotNull()).alias("bad_reviews"),
        total("rows", complaint != "").alias("after_cleaning"),
        count_if(complaint != "").alias("distinct_comments"),
    )


def top_frequent_values(
    df: DataFrame, column: str, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``k`` most frequent values with ``comment_rank`` and ``row_count``."""
    counts = df.groupBy(*per, column).agg(count("*").alias("row_count"))
    ranked = top_rows(counts, [desc("row_count"), column], k, "comment_rank", per)
    return ranked.select(*per, "comment_rank", column, "row_count")


def top_complaints(bookings: DataFrame, k: int = TOP_COMPLAINTS) -> DataFrame:
    """Return the most frequent cleaned comments among the bad reviews."""
    return top_frequent_values(filter_complaints(bookings), "comment_clean", k)


def top_comments_per_rating(bookings: DataFrame, k: int = TOP_COMMENTS) -> DataFrame:
    """Return the most frequent comments per rating; unrated bookings form their own group."""
    comments = bookings.select(
        valid_rating().alias("rating"), text.comment_text().alias("comment_text")
    )
    return top_frequent_values(comments, "comment_text", k, per=["rating"])


def top_comments_per_client(bookings: DataFrame, k: int = TOP_COMMENTS) -> DataFrame:
    """Return one row per client with their most frequent comments and the count of each."""
    df = bookings.select(
        text.client_key().alias("client_email"),
        text.comment_text().alias("comment_text"),
    )
    return (
        top_frequent_values(
            df.dropna(subset=["client_email"]), "comment_text", k, per=["client_email"]
        )
        .groupBy("client_email")
        .agg(
            collect_ranked_list("comment_text", "comment_rank").alias("top_comments"),
            collect_ranked_list("row_count", "comment_rank").alias("top_counts"),
        )
    )


def index_comments(df: DataFrame) -> DataFrame:
    """Count each comment by rating, once for 'ALL' and once per category value.

    ``df`` must have a valid ``rating`` and the twelve category columns. The index has one row per
    comment because one array per value would not fit in a task. Rows are sorted within partitions
    so that lookups in the saved index can skip most of the data.
    """
    fields = {"ALL": lit("ALL")} | {name: col(name) for name in CATEGORIES}
    entries = unpivot_fields(
        df.dropna(subset=["rating"]),
        fields,
        "rating",
        text.comment_text().alias("comment_text"),
    )
    return (
        entries.groupBy("rating", "field_name", "field_value", "comment_text")
        .agg(count("*").alias("row_count"))
        .sortWithinPartitions("rating", "field_name", "field_value")
    )


def count_items(
    documents: DataFrame,
    items: Column,
    per: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Compute ``occurrences`` and ``document_count`` for each ``item`` in the documents' arrays.

    Each document's distinct items are prepended to its full array, so both counts come from a
    single aggregation and no (document, item) pairs are shuffled. ``copies`` optionally names a
    weight column holding the number of documents each row represents.
    """
    weight = col(copies) if copies else lit(1)
    return (
        documents.select(*per, items.alias("items"), weight.alias("times"))
        .withColumn("different", array_distinct("items"))
        .withColumn("n", size("different"))
        .selectExpr(
            *per, "n", "times", "posexplode(concat(different, items)) AS (place, item)"
        )
        .groupBy(*per, "item")
        .agg(
            expr("sum(if(place >= n, times, 0)) AS occurrences"),
            expr("sum(if(place < n, times, 0)) AS document_count"),
        )
    )


def extract_key_phrases(
    documents: DataFrame,
    group_col: str,
    stop_words: Collection[str],
    prepartitioned: bool = False,
) -> DataFrame:
    """Return the most frequent phrases among each group's distinct ``comment_text`` values.

    Phrases in at least two documents are shortlisted by frequency. Uninformative phrases (a single
    repeated word, or any containing a generic word) are dropped only after shortlisting.

    Set ``prepartitioned`` if the documents are already partitioned by ``group_col``. This skips
    repartitioning and avoids shuffling phrases, which suits many small groups.
    """
    phrases = text.phrases("comment_text", stop_words)
    df = (
        documents
        if prepartitioned
        else repartition_for_parallelism(documents, "comment_text")
    )
    counts = count_items(df, phrases, [group_col])
    recurring = counts.toDF(
        group_col, "phrase", "phrase_count", "document_count"
    ).filter("document_count >= 2")
    order_by = [desc("phrase_count"), "phrase"]
    words = array_distinct(split("phrase", " "))
    is_informative = (size(words) > 1) & ~arrays_overlap(
        words, lit(list(GENERIC_WORDS))
    )
    shortlist = top_rows(
        recurring, order_by, PHRASE_SHORTLIST_SIZE, "_place", [group_col]
    ).filter(is_informative)
    return top_rows(
        shortlist, order_by, NUM_KEY_PHRASES, "phrase_rank", [group_col]
    ).select(group_col, "phrase_rank", "phrase", "phrase_count", "document_count")

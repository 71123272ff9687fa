"""Jobs that vectorize comments: TF-IDF weights, topic vectors and sentence embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, size, xxhash64

from staylens.functions.text import clean_comment
from staylens.models.clusters import text_vectors
from staylens.models.encoders import SentenceEncoder
from staylens.models.sparse import entries
from staylens.models.terms import (
    HashedWeights,
    VocabularyWeights,
    deduplicate_texts,
    vocabulary,
)
from staylens.models.topics import TopicSpace
from staylens.operators.columns import stack
from staylens.operators.dedup import drop_redeliveries
from staylens.operators.sizing import repartition_for_parallelism
from staylens.session import task_count
from staylens.sources.files import temporary_scratch
from staylens.sources.keyed_table import KeyedTable
from staylens.sources.store import Store, stage
from staylens.sources.tables import Tables

SUPPLIED, ENCODED = "supplied", "encoded"


def comment_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent unigrams and bigrams in three or more comments, with IDF."""
    return vocabulary(repartition_for_parallelism(Tables(spark, data_dir).bookings))


def comment_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for historical and incoming comments, fitting on history only."""
    tables = Tables(spark, data_dir)
    history_df = repartition_for_parallelism(tables.bookings)
    documents_df = stack(
        history=history_df, incoming=drop_redeliveries(tables.incoming)
    )
    return VocabularyWeights.fit(history_df).term_rows(documents_df, "origin", "row_id")


def hashed_comment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each comment as a weighted sparse vector over 65,536 hash buckets."""
    bookings_df = repartition_for_parallelism(Tables(spark, data_dir).bookings)
    vector_entries = entries("vector")
    return (
        HashedWeights.fit(bookings_df)
        .transform(bookings_df, "vector")
        .select(
            "row_id",
            size(array_distinct("terms")).alias("distinct_terms"),
            vector_entries["indices"].alias("buckets"),
            vector_entries["values"].alias("weights"),
        )
    )


def comment_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit 30 latent topics, save the model as ``topics`` and return each comment's topic vector."""
    bookings_df = repartition_for_parallelism(Tables(spark, data_dir).bookings)
    topic_model = TopicSpace.fit(deduplicate_texts(bookings_df))
    topic_model.save(Store.open(spark, work_dir).child("topics"))
    term_count = size(entries("term_vector")["indices"])
    return topic_model.transform(bookings_df).select(
        "row_id", term_count.alias("term_count"), "topics"
    )


def embed_comments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute and store a sentence embedding for each distinct cleaned comment that lacks one.

    Uses the model exported to ``model_dir`` if given, otherwise the current model in the
    ``sentence_model`` table. Returns all stored embeddings except the supplied ones.
    """
    embeddings_df = update_text_vectors(
        Tables(spark, data_dir), Store.open(spark, work_dir), model_dir
    )
    return embeddings_df.filter(col("vector_source") == ENCODED)


def update_text_vectors(
    tables: Tables, store: Store, model_dir: str | None = None
) -> DataFrame:
    """Upsert embeddings for historical and incoming comments into ``text_vectors`` and return it.

    ``vector_source`` is 'supplied' when ``comment_vectors`` has a valid vector for the text.
    Any other text is embedded once, when it is first seen, and marked 'encoded'.
    """
    vectors_table = KeyedTable(store.child("text_vectors"), ["comment_clean"])
    if model_dir:
        encoder = SentenceEncoder.from_folder(tables.spark, model_dir)
    else:
        encoder = SentenceEncoder.from_table(tables.read("sentence_model"))
    supplied_df = text_vectors(tables.read("comment_vectors"))
    texts_df = (
        stack(
            history=repartition_for_parallelism(tables.bookings),
            incoming=tables.incoming,
        )
        .select(clean_comment().alias("comment_clean"))
        .distinct()
        .filter("comment_clean != ''")
    )
    if vectors_table.exists:
        existing_df = vectors_table.read()
        supplied_df = _exclude_known_texts(
            supplied_df, existing_df.filter(col("vector_source") == SUPPLIED)
        )
        texts_df = _exclude_known_texts(texts_df, existing_df)
    with temporary_scratch():
        supplied_df = stage(supplied_df)
        new_texts_df = _exclude_known_texts(texts_df, supplied_df)
        new_texts_df = new_texts_df.repartition(
            task_count(tables.spark), xxhash64("comment_clean")
        )
        vectors_by_source = {
            SUPPLIED: supplied_df,
            ENCODED: encoder.transform(new_texts_df),
        }
        vectors_table.upsert(stack("vector_source", **vectors_by_source))
    return vectors_table.read().select("comment_clean", "embedding", "vector_source")


def _exclude_known_texts(texts_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return texts_df.join(existing_df, "comment_clean", "left_anti")

"""Jobs that cluster complaints by semantic similarity using sentence embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode_outer

from staylens.functions.ratings import valid_rating
from staylens.models.clusters import (
    NO_CLUSTER,
    ComplaintClusters,
    cluster_texts,
    describe_clusters,
    text_vectors,
)
from staylens.operators import comments
from staylens.operators.columns import stack
from staylens.operators.dedup import drop_redeliveries
from staylens.operators.joins import join_lookup
from staylens.operators.sizing import repartition_for_parallelism
from staylens.plans.vectors import update_text_vectors
from staylens.sources.store import Store, stage
from staylens.sources.tables import Tables


def cluster_top_complaints(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Group the 20 most frequent complaints into at most 10 clusters, saved as ``clusters``."""
    tables = Tables(spark, data_dir)
    clusters = ComplaintClusters.fit(tables.bookings, _read_text_vectors(tables))
    clusters.save(Store.open(spark, work_dir))
    return clusters.member_rows(spark)


def assign_comment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each booking's comment to the nearest cluster, or -1 if it has no embedding."""
    tables = Tables(spark, data_dir)
    vectors = _read_text_vectors(tables)
    clusters = ComplaintClusters.fit(tables.bookings, vectors)
    assigned = clusters.assign(
        comments.with_clean_comment(repartition_for_parallelism(tables.bookings)),
        vectors,
    )
    return assigned.select("row_id", "cluster_id", "similarity", "sample_comments")


def encode_and_cluster_comments(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute missing embeddings, then assign historical and incoming comments to clusters.

    Embeddings are stored as in ``embed_comments``. Clusters are fitted on the top historical
    complaints and saved as ``clusters``; per-text assignments are saved as ``text_clusters``.
    """
    tables = Tables(spark, data_dir)
    store = Store.open(spark, work_dir)
    vectors = update_text_vectors(tables, store, model_dir)
    clusters = ComplaintClusters.fit(tables.bookings, vectors.drop("vector_source"))
    clusters.save(store)
    text_clusters = store.write(
        "text_clusters", clusters.nearest(vectors).drop("embedding")
    )
    all_bookings = stack(
        history=repartition_for_parallelism(tables.bookings),
        incoming=drop_redeliveries(tables.incoming),
    )
    return clusters.look_up(
        comments.with_clean_comment(all_bookings), text_clusters
    ).select(
        "origin",
        "row_id",
        "vector_source",
        "cluster_id",
        "similarity",
        "sample_comments",
    )


def comment_cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each complaint cluster over all assigned texts, not just those it was fitted on."""
    tables = Tables(spark, data_dir)
    vectors = _read_text_vectors(tables)
    clusters = ComplaintClusters.fit(tables.bookings, vectors)
    comment_counts = _count_by_comment(
        comments.with_clean_comment(repartition_for_parallelism(tables.bookings))
    )
    assigned = stage(clusters.nearest(comment_counts.join(vectors, "comment_clean")))
    return describe_clusters(assigned.dropna(subset="cluster_id"))


def analyze_bad_reviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster and tag all bad reviews, returning one row per review and business category.

    Distinct texts are weighted equally in the clustering. Each row includes the three texts nearest
    to its cluster's centroid. The ``bad_reviews`` report records the row count after each step.
    """
    tables = Tables(spark, data_dir)
    store = Store.open(spark, work_dir)
    bad_reviews = comments.with_clean_comment(
        tables.bookings.filter(comments.is_bad_review())
    )
    bad_reviews = stage(
        bad_reviews.select("row_id", valid_rating().alias("rating"), "comment_clean")
    )
    non_empty_reviews = bad_reviews.filter("comment_clean != ''")
    comment_counts = _count_by_comment(non_empty_reviews)
    store.report_figures(
        "bad_reviews",
        badly_rated=bad_reviews.count(),
        after_cleaning=non_empty_reviews.count(),
        distinct_texts=comment_counts.count(),
    )

    clustered = stage(
        cluster_texts(
            stage(comment_counts.join(_read_text_vectors(tables), "comment_clean"))
        )
    )
    samples = describe_clusters(clustered).selectExpr(
        "cluster_id", "typical_comments AS sample_comments"
    )
    enriched = join_lookup(
        non_empty_reviews,
        clustered.select("comment_clean", "cluster_id"),
        "comment_clean",
    )
    enriched = join_lookup(enriched, stage(samples), "cluster_id").fillna(
        {"cluster_id": NO_CLUSTER}
    )
    return comments.with_tags(enriched, tables.tag_rules).select(
        "row_id",
        explode_outer("business_categories").alias("business_category"),
        "rating",
        "comment_clean",
        "cluster_id",
        "sample_comments",
    )


def _read_text_vectors(tables: Tables) -> DataFrame:
    return text_vectors(tables.read("comment_vectors"))


def _count_by_comment(rows: DataFrame) -> DataFrame:
    return rows.groupBy("comment_clean").agg(count("*").alias("row_count"))

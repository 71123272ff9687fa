"""Jobs that impute missing ratings from comments and missing numeric values from other columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from staylens.functions.ratings import valid_rating
from staylens.models.comment_rating import CommentRatingModel
from staylens.models.imputer import ChainedImputer, with_missing_column_names
from staylens.models.preprocessor import FREE_TEXT, Preprocessor
from staylens.operators import cleaning, metrics, profiling
from staylens.operators.coding import CODE_COLUMNS
from staylens.operators.sampling import TRAIN_TEST, rows_of, split_by_stratum
from staylens.operators.sizing import repartition_for_parallelism
from staylens.plans.loading import union_deduplicated_stays
from staylens.schema import MEASURES
from staylens.session import run_concurrently
from staylens.sources.store import Store
from staylens.sources.tables import Tables


def fill_missing_ratings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Impute missing or invalid ratings with a model trained on booking comments.

    Saves the model as ``comment_rating`` and the result as ``final_ratings``.
    """
    bookings = repartition_for_parallelism(Tables(spark, data_dir).bookings)
    store = Store.open(spark, work_dir)
    model = CommentRatingModel.fit(bookings)
    ratings = model.fill(bookings).select(
        "row_id", "rating", "rating_predicted", "final_rating"
    )
    final_ratings, _ = run_concurrently(
        spark,
        partial(store.write, "final_ratings", ratings),
        partial(model.save, store.child("comment_rating")),
    )
    store.report(
        "final_rating_counts", profiling.distribution(final_ratings, "final_rating")
    )
    return final_ratings


def evaluate_comment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for the comment rating model on a stratified 20% test split."""
    bookings = Tables(spark, data_dir).bookings
    rated_bookings = bookings.withColumn("rating", valid_rating()).dropna(
        subset="rating"
    )
    split_bookings = repartition_for_parallelism(
        split_by_stratum(rated_bookings, "rating", TRAIN_TEST)
    )
    model = CommentRatingModel.fit(rows_of(split_bookings, "train"))
    predictions = model.predict(
        rows_of(split_bookings, "test"), "predicted"
    ).selectExpr("'comment' AS model_name", "rating AS label", "predicted")
    class_metrics = (
        metrics.class_scores(predictions)
        .drop("model_name")
        .withColumnRenamed("label", "rating")
    )
    class_counts = rated_bookings.groupBy("rating").agg(count("*").alias("rated_rows"))
    return class_counts.join(class_metrics, "rating", "left").fillna(0)


def impute_numeric_chained(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values by chained regression and return one row per imputed cell.

    Saves the regression models as ``imputer`` and the imputed bookings as ``completed_bookings``.
    """
    bookings = repartition_for_parallelism(Tables(spark, data_dir).bookings)
    store = Store.open(spark, work_dir)
    imputer = ChainedImputer.fit(bookings)
    imputer.save(store)
    imputed = store.write(
        "completed_bookings", imputer.transform(with_missing_column_names(bookings))
    )
    store.report(
        "measures_with_gaps", profiling.count_remaining_nulls(imputed.select(*MEASURES))
    )
    return imputer.filled_cells(imputed, "row_id")


def preprocess_bookings(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clean and encode all stays, and impute their missing ratings and numeric values.

    The preprocessor is fitted on historical bookings only. Saves its state as ``preprocessor``,
    the result with all columns as ``processed_bookings``, and audit reports on the changes.
    """
    tables = Tables(spark, data_dir)
    store = Store.open(spark, work_dir)
    stays = union_deduplicated_stays(tables)
    preprocessor = Preprocessor(tables.rules).fit(stays.filter("origin = 'history'"))
    invalid_ratings = cleaning.audit_ratings(stays, per=["origin"]).filter(
        "verdict = 'rejected'"
    )
    text_null_counts = profiling.count_remaining_nulls(
        cleaning.clean(stays.select(*FREE_TEXT), tables.rules)
    )
    processed, *_ = run_concurrently(
        spark,
        lambda: store.write("processed_bookings", preprocessor.transform(stays)),
        partial(preprocessor.save, store.child("preprocessor")),
        partial(store.report, "off_scale_ratings", invalid_ratings),
        partial(store.report, "filled_text_gaps", text_null_counts),
    )
    status_counts = profiling.distribution(
        processed, "reservation_status_code"
    ).withColumn(
        "reservation_status",
        tables.rules.decode("reservation_status", "reservation_status_code"),
    )
    run_concurrently(
        spark,
        partial(store.report, "status_counts", status_counts),
        partial(
            store.report,
            "columns_with_nulls",
            profiling.count_remaining_nulls(processed),
        ),
    )
    return processed.select(
        "origin",
        "row_id",
        "client_email",
        "country",
        "is_canceled",
        *CODE_COLUMNS,
        "rating",
        "final_rating",
        "lead_time",
        "adults",
        "adr",
        "filled_cells",
    )

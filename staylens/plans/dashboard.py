"""Jobs that compute dashboard metrics for every combination of service and hotel filters."""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, equal_null, lit

from staylens.functions.ratings import service_level_counts, service_label, valid_rating
from staylens.models.comment_rating import CommentRatingModel
from staylens.models.preprocessor import Preprocessor
from staylens.operators import dashboard, manifests
from staylens.operators.categories import category_columns, display_columns
from staylens.operators.columns import named
from staylens.operators.comments import with_tags
from staylens.operators.dedup import distinct_stays
from staylens.operators.sizing import repartition_for_parallelism
from staylens.schema import CATEGORIES
from staylens.session import run_concurrently
from staylens.sources.rules import CategoryRules
from staylens.sources.state import find_state
from staylens.sources.store import Store, stage
from staylens.sources.tables import Tables

log = logging.getLogger(__name__)

HOTELS = ("Unknown", "airport hotel", "city hotel")
HOTEL_LISTS = tuple(
    "|".join(subset)
    for size in range(len(HOTELS) + 1)
    for subset in combinations(HOTELS, size)
)


def dashboard_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's category display labels and service level."""
    tables = Tables(spark, data_dir)
    labels = display_columns(tables.rules) | {
        "service_label": service_label(valid_rating())
    }
    return tables.bookings.select("row_id", *named(labels))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs: booking count, mean rating and counts of good, neutral and bad ratings."""
    tables = Tables(spark, data_dir)
    return dashboard.headline_figures(
        _add_display_labels(tables.bookings, tables.rules)
    )


def target_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating and reservation status distributions, overall and per hotel."""
    tables = Tables(spark, data_dir)
    return dashboard.target_shares(_add_display_labels(tables.bookings, tables.rules))


def dashboard_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings and statuses by each of the twelve categories, for every service filter."""
    tables = Tables(spark, data_dir)
    return dashboard.category_breakdowns(
        _add_category_labels(tables.bookings, tables.rules)
    )


def top_clients_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by rating count for each service and hotel filter."""
    tables = Tables(spark, data_dir)
    return dashboard.busiest_clients(_add_display_labels(tables.bookings, tables.rules))


def tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bookings and distinct clients per business category of feedback.

    The distinct count keeps one client's repeated feedback from looking like a widespread problem.
    """
    tables = Tables(spark, data_dir)
    bookings = repartition_for_parallelism(tables.bookings).withColumn(
        "rating", valid_rating()
    )
    return dashboard.category_reach(with_tags(bookings, tables.tag_rules))


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per business category for every service and hotel filter."""
    tables = Tables(spark, data_dir)
    bookings = _add_display_labels(
        repartition_for_parallelism(tables.bookings), tables.rules
    )
    return dashboard.sketched_category_reach(with_tags(bookings, tables.tag_rules))


def dashboard_by_hotel_list(
    spark: SparkSession, data_dir: str, hotel_lists: Sequence[str] = HOTEL_LISTS
) -> DataFrame:
    """Compute all dashboard metrics for each hotel list and service level.

    Each list is a '|'-delimited string of hotel names; an empty string selects all hotels.
    """
    tables = Tables(spark, data_dir)
    tagged = with_tags(
        _add_category_labels(
            repartition_for_parallelism(tables.bookings), tables.rules
        ),
        tables.tag_rules,
    )
    columns = (
        "client_email",
        *CATEGORIES,
        "reservation_status",
        "rating",
        "business_categories",
    )
    hotel_filters = {name: name.split("|") if name else [] for name in hotel_lists}
    return dashboard.all_figures(stage(tagged.select(*columns)), hotel_filters)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the dashboard tables for every file in the folder containing the latest database.

    The prediction folder takes precedence over the training folder. Raw rows are deduplicated
    within each file and missing ratings are imputed from the comments; the ``given_`` counts
    reflect ratings before imputation. Writes the tables to ``dashboard/`` and returns the metrics
    per file and hotel.
    """
    tables = Tables(spark, data_dir)
    store = Store.open(spark, work_dir)
    current_file = manifests.dashboard_file(tables.listing).first()
    if current_file is None:
        log.warning(
            "Neither the prediction folder nor the training folder has a database"
        )
        raw = tables.bookings.limit(0)
    else:
        raw = (
            tables.incoming
            if current_file.folder == manifests.PREDICTION_FOLDER
            else tables.bookings
        )

    imputed = _load_or_fit_rating_model(tables, store).fill(
        distinct_stays(raw, within=["source_db"])
    )
    tagged = stage(
        with_tags(
            _add_category_labels(imputed, tables.rules), tables.tag_rules
        ).selectExpr(
            "source_db",
            "client_email",
            *CATEGORIES,
            "reservation_status",
            "business_categories",
            "rating AS given_rating",
            "final_rating AS rating",
        )
    )
    is_current = equal_null(
        "source_db", lit(current_file.file_name if current_file else None)
    )
    group_keys = ["source_db"]
    outputs = {
        "figures": tagged.groupBy("source_db", "hotel").agg(
            is_current.alias("is_current"),
            count("*").alias("total"),
            *service_level_counts("given_rating", prefix="given_"),
            *service_level_counts("rating"),
            avg("rating").alias("avg_rating"),
        ),
        "breakdowns": dashboard.category_breakdowns(tagged, group_keys),
        "top_clients": dashboard.busiest_clients(tagged, group_keys),
        "category_reach": dashboard.category_reach(tagged, group_keys),
    }
    writes = [
        partial(store.write, f"dashboard/{name}", table)
        for name, table in outputs.items()
    ]
    return run_concurrently(spark, *writes)[0]


def _load_or_fit_rating_model(tables: Tables, store: Store) -> CommentRatingModel:
    """Load the saved preprocessor's comment rating model, or fit one on historical bookings."""
    state = find_state(store, ["preprocessor"])
    if state:
        return Preprocessor.load(state.child("preprocessor")).rating_model
    return CommentRatingModel.fit(repartition_for_parallelism(tables.bookings))


def _add_display_labels(bookings: DataFrame, rules: CategoryRules) -> DataFrame:
    labels = display_columns(rules, ("hotel", "reservation_status"))
    return bookings.withColumns(labels | {"rating": valid_rating()})


def _add_category_labels(bookings: DataFrame, rules: CategoryRules) -> DataFrame:
    labels = category_columns(rules) | display_columns(rules, ("reservation_status",))
    return bookings.withColumns(labels | {"rating": valid_rating()})

"""Client history lookup for feature engineering and scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from staylens.functions.numbers import clamp, finite, total
from staylens.functions.ratings import UNKNOWN_CLIENT, bad_client_score, rating_cap
from staylens.functions.text import client_key
from staylens.operators.clients import (
    compute_client_ratings,
    client_totals,
    worst_clients,
)
from staylens.operators.joins import join_lookup
from staylens.operators.ranking import compute_order_statistics
from staylens.schema import RATINGS
from staylens.sources.rules import CategoryRules
from staylens.sources.store import Store, stage

# A historical bad rate at or above this threshold overrides a lower rate reported in a request.
OVERRIDE_RATE = 0.8


@dataclass
class ClientHistory:
    """A table of per-client aggregates and the email addresses of the ten worst clients.

    Rating caps are derived from the same aggregates, or from the ``capped_by`` history if set.
    """

    totals: DataFrame
    worst: list[str]
    capped_by: "ClientHistory | None" = None

    @classmethod
    def fit(
        cls, bookings: DataFrame, rules: CategoryRules | None = None
    ) -> "ClientHistory":
        """Aggregate raw bookings. Cancellation rates are null without rules to parse the flag."""
        canceled = total(rules.cancel_flag()) if rules else lit(None).cast("bigint")
        totals = stage(client_totals(bookings, canceled_count=canceled))
        worst = worst_clients(compute_client_ratings(totals)).collect()
        return cls(totals, [client.client_email for client in sorted(worst)])

    @property
    def table(self) -> DataFrame:
        """The client feature table, with one row per client."""
        return compute_client_ratings(self.totals).select(
            "client_email",
            "history_count",
            "avg_rating",
            zeroifnull("bad_rate").alias("client_bad_rate"),
            col("client_email").isin(self.worst).cast("int").alias("is_top_bad_client"),
            try_divide("canceled_count", "history_count").alias("cancel_rate"),
            "client_segment",
        )

    @property
    def segments(self) -> DataFrame:
        """The ``client_segment`` values that ``attach`` would assign to the historical bookings."""
        null_email_df = self.totals.filter(isnull("client_email"))
        all_clients = self.table.unionByName(null_email_df, allowMissingColumns=True)
        return all_clients.select("client_segment").fillna(UNKNOWN_CLIENT)

    def median_bad_rate(self) -> float:
        """Return the booking-weighted median client bad rate, treating missing rates as 0."""
        rates = self.totals.selectExpr(
            "'' AS group",
            "if(client_email IS NULL OR bad_count = 0, 0D, bad_count / rated_count) AS value",
            "history_count AS weight",
        )
        middle = compute_order_statistics(
            rates, 0.0, 1.0, lambda n: [(n + 1) // 2, n // 2 + 1]
        )
        return sum(middle.get("", [])) / 2

    def attach(self, bookings: DataFrame) -> DataFrame:
        """Normalise ``client_email`` and join the client features and rating cap ``max_rating``."""
        is_flagged = expr("is_top_bad_client = 1 OR client_bad_rate = 1")
        cap = rating_cap(is_flagged, "client_bad_rate").alias("max_rating")
        if self.capped_by:
            caps_df = self.capped_by.table.select("client_email", cap)
            lookup_df = stage(self.table.join(caps_df, "client_email", "full"))
        else:
            lookup_df = self.table.select("*", cap)
        defaults = {
            "client_bad_rate": 0,
            "is_top_bad_client": 0,
            "max_rating": max(RATINGS),
        }
        score = bad_client_score("is_top_bad_client", "client_bad_rate")
        joined = _join_clients(bookings, lookup_df, "row_id").fillna(defaults)
        return joined.withColumn("bad_client_score", score)

    def assess(self, requests: DataFrame) -> DataFrame:
        """Add client features like ``attach``, for requests that report their own rate and flag.

        Reported values are kept unless the history is clearly worse. A missing or non-finite bad
        rate is imputed with the median over all bookings. ``client_segment`` is not added.
        """
        renamed = requests.withColumnsRenamed(
            {"client_bad_rate": "_claimed_rate", "is_top_bad_client": "_claimed_flag"}
        )
        median_rate = lit(self.median_bad_rate())
        reported_rate = clamp(coalesce(finite("_claimed_rate"), median_rate), 0.0, 1.0)
        history_rate = greatest(
            "client_bad_rate", col("is_top_bad_client").cast("double")
        )
        rate = greatest(
            reported_rate, when(history_rate >= OVERRIDE_RATE, history_rate)
        )
        is_flagged = coalesce(
            (col("_claimed_flag") >= 1) | (history_rate == 1), lit(False)
        )
        feature_cols = {
            "email_known": isnotnull("history_count"),
            "history_count": zeroifnull("history_count"),
            "client_bad_rate": rate,
            "is_top_bad_client": is_flagged.cast("int"),
            "bad_client_score": bad_client_score(is_flagged.cast("int"), rate),
            "max_rating": rating_cap(is_flagged, rate),
        }
        joined = _join_clients(renamed, self.table, "request_id").drop("client_segment")
        return joined.withColumns(feature_cols).drop("_claimed_rate", "_claimed_flag")

    def save(self, store: Store) -> None:
        """Save the client aggregates and the list of worst clients to the store."""
        store.write("client_totals", self.totals)
        store.write_record("worst_clients", {"addresses": self.worst})

    @classmethod
    def load(cls, store: Store) -> "ClientHistory":
        """Load a client history written by ``save``."""
        return cls(
            store.read("client_totals"), store.read_record("worst_clients")["addresses"]
        )


def _join_clients(df: DataFrame, lookup_df: DataFrame, id_col: str) -> DataFrame:
    keyed = df.withColumn("client_email", client_key())
    return join_lookup(keyed, lookup_df, "client_email", id_col).fillna(
        {"client_segment": UNKNOWN_CLIENT}
    )

"""Shared DuckDB SQL fragments used to build the jobs' reference queries.

They are written from the job descriptions and share no code with the Spark implementation, so
comparing the two exposes bugs in either. They favor readability over performance.
"""

TEXT = (
    "client_email hotel is_canceled arrival_date_month meal country market_segment "
    "distribution_channel deposit_type agent company customer_type reservation_status promo_code "
    "comments"
).split()
NUMERIC_COLUMNS = (
    "lead_time arrival_date_year arrival_date_week_number arrival_date_day_of_month "
    "stays_in_weekend_nights stays_in_week_nights adults children babies is_repeated_guest "
    "previous_cancellations previous_bookings_not_canceled booking_changes days_in_waiting_list "
    "adr required_car_parking_spaces total_of_special_requests rating"
).split()
ATTRIBUTES = (
    "hotel meal market_segment distribution_channel deposit_type customer_type".split()
)
CODED_FIELDS = [*ATTRIBUTES, "reservation_status"]
CATEGORIES = [
    *ATTRIBUTES,
    "season_group",
    "country_group",
    "adr_group",
    "previous_cancellations_group",
    "days_in_waiting_list_group",
    "guest_group",
]

STAY_KEY = """client_email, hotel, is_canceled, lead_time, arrival_date_year, arrival_date_month,
    arrival_date_week_number, arrival_date_day_of_month, stays_in_weekend_nights,
    stays_in_week_nights, adults, children, babies, meal"""
WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"


def expand_template(template: str, names: list[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing every @ with it, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def union(template: str, names: list[str]) -> str:
    """Render the query template once per name and combine the results with UNION ALL."""
    return "(" + expand_template(template, names, "\nUNION ALL ") + ")"


def trim(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def lower(expr: str) -> str:
    """Lowercase with full Unicode rules, adding the two DuckDB omits: dotted I and final sigma."""
    dotted_i_expr = f"replace({expr}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def normalize_text(expr: str) -> str:
    """Trim and lowercase a string expression."""
    return lower(trim(expr))


def size(expr: str) -> str:
    """Return the absolute value as a double, or null if it is not finite."""
    return f"(CASE WHEN isfinite({expr}::DOUBLE) THEN abs({expr}::DOUBLE) END)"


def rule(field: str, select_expr: str, spelling: str) -> str:
    """Look up ``select_expr`` in the category rule matching the field and spelling."""
    return f"""(SELECT {select_expr} FROM category_rules r
        WHERE r.field_name = '{field}' AND r.spelling = {spelling})"""


def label(field: str) -> str:
    """Map a raw column to its clean label, or to its normalized value if no rule matches."""
    return f"coalesce({rule(field, '[clean_label]', normalize_text(field))}, [{normalize_text(field)}])[1]"


def code(field: str) -> str:
    """Map a raw column to its fixed category code, defaulting to -1."""
    spelling = f"coalesce({normalize_text(field)}, 'missing')"
    return f"coalesce({rule(field, 'category_code', spelling)}, -1)"


def shown(field: str) -> str:
    """Map a raw column to its display label, defaulting to 'Unknown'."""
    label_subquery = """(SELECT min(n.clean_label) FROM category_rules n
        WHERE n.field_name = r.field_name AND n.category_code = r.category_code)"""
    spelling = f"coalesce({normalize_text(field)}, 'missing')"
    return f"coalesce({rule(field, label_subquery, spelling)}, 'Unknown')"


def softmax(scores: str) -> str:
    """Convert a list of scores to probabilities with softmax."""
    exp_scores = f"[exp(s - list_max({scores})) FOR s IN {scores}]"
    return f"[p / list_sum({exp_scores}) FOR p IN {exp_scores}]"


def is_valid_vector(vector: str, length: int) -> str:
    """Check that a list has exactly ``length`` elements and that all are finite."""
    finite_values = f"[v FOR v IN {vector} IF isfinite(v)]"
    return (
        f"coalesce(len({vector}) = {length} AND len({finite_values}) = {length}, false)"
    )


def deduplicate_stays(table: str, partition_by: str = STAY_KEY) -> str:
    """Deduplicate stays, keeping the row with the lowest ``row_id`` per key."""
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY row_id) = 1)"


INCOMING = "(SELECT DISTINCT * FROM incoming_bookings)"
REQUESTS = "(SELECT DISTINCT * FROM score_requests)"

RATING = "(CASE WHEN rating BETWEEN -6 AND 6 THEN abs(rating) END)"
CLIENT = f"nullif({normalize_text('client_email')}, '')"
CANCELED = f"(CASE {label('is_canceled')} WHEN '1' THEN 1 WHEN '0' THEN 0 END)"
COMMENT = f"coalesce({normalize_text('comments')}, '')"
CLEAN_COMMENT = f"""coalesce(trim(regexp_replace(
    regexp_replace({lower("comments")}, 'ðÿ[^{WHITESPACE_CHARS}]*', '', 'g'), '[^a-z0-9]+', ' ', 'g')), '')"""
QUOTABLE = f"""coalesce(length({trim("comments")}) >= 5
    AND len(string_split({trim("comments")}, ' ')) >= 3, false)"""
RISKS = "[100, 90, 75, 60, 40, 20, 0]"
RISK_SEGMENT = """CASE WHEN client_bad_rate >= 0.5 THEN 'high-risk'
    WHEN client_bad_rate >= 0.2 THEN 'medium-risk' ELSE 'low-risk' END"""

SERVICE_FILTERS = """(VALUES ('All', 0, 6), ('Bad', 0, 2), ('Neutral', 3, 3), ('Good', 4, 6))
    filters(service_filter, lowest, highest)"""
SERVICE_FILTER_CONDITION = (
    "(service_filter = 'All' OR rating BETWEEN lowest AND highest)"
)
SERVICE_LEVEL_COUNTS = """count(*) FILTER (rating >= 4) AS good, count(*) FILTER (rating = 3) AS neutral,
    count(*) FILTER (rating <= 2) AS bad"""


def booking_groups(table: str) -> str:
    """Derive the season, country and guest groups and the guest count for each row."""
    return f"""(
    SELECT row_id,
        coalesce({rule("arrival_date_month", "group_name", normalize_text("arrival_date_month"))}, 'others')
            AS season_group,
        coalesce({rule("country", "group_name", normalize_text("country"))}, 'others') AS country_group,
        coalesce(a, 0) + coalesce(c, 0) + coalesce(b, 0) AS total_guests,
        CASE WHEN a = 1 AND c = 0 AND b = 0 THEN 'Single'
             WHEN a = 2 AND c = 0 AND b = 0 THEN 'Couple'
             WHEN c > 0 OR b > 0 THEN 'Family'
             WHEN a >= 3 AND c = 0 AND b = 0 THEN 'Group' ELSE 'Unknown' END AS guest_group
    FROM (SELECT *, abs(adults) AS a, abs(children) AS c, abs(babies) AS b FROM {table}))"""


def bands(table: str) -> str:
    """Bin each row's ADR, previous cancellations, waiting-list days and total nights."""
    return f"""(
    SELECT row_id,
        CASE WHEN a <= 100 THEN 'Low value (≤100)' WHEN a <= 500 THEN 'Mid value (100–500)'
             WHEN a <= 1000 THEN 'High value (500–1k)' WHEN a > 1000 THEN 'Premium (1K+)'
             ELSE 'Unknown' END AS adr_group,
        CASE WHEN c <= 3 THEN 'Low cancellation (≤3)' WHEN c <= 7 THEN 'Medium cancellation (4–7)'
             WHEN c <= 10 THEN 'High cancellation (7–10)'
             WHEN c > 10 THEN 'Very high cancellation (10+)'
             ELSE 'Unknown' END AS previous_cancellations_group,
        CASE WHEN w <= 7 THEN 'Short (0-7 days)' WHEN w <= 14 THEN 'Mid (8–14 days)'
             WHEN w <= 30 THEN 'Long (15–30 days)' WHEN w > 30 THEN 'Extreme Long (30+ days)'
             ELSE 'Unknown' END AS days_in_waiting_list_group,
        CASE WHEN n <= 2 THEN 'Staycation stay (0-2 days)' WHEN n <= 4 THEN 'Mid stay (2–4 days)'
             WHEN n <= 7 THEN 'Mid stay (4–7 days)' WHEN n <= 14 THEN 'Long stay (7–14 days)'
             WHEN n <= 30 THEN 'Long stay (15–30 days)'
             WHEN n > 30 THEN 'Extreme Long stay (30+ days)'
             ELSE 'Unknown' END AS total_nights_group
    FROM (SELECT row_id, {size("adr")} AS a, abs(previous_cancellations) AS c,
              abs(days_in_waiting_list) AS w,
              abs(stays_in_weekend_nights) + abs(stays_in_week_nights) AS n
          FROM {table}))"""


def revenue(table: str) -> str:
    """Compute the revenue metrics for each row."""
    return f"""(
    SELECT row_id,
        abs(stays_in_weekend_nights) + abs(stays_in_week_nights) AS total_nights,
        {size("adr")} * total_nights AS potential_revenue,
        abs(previous_cancellations) + abs(previous_bookings_not_canceled)
            AS total_previous_bookings,
        CASE WHEN total_previous_bookings = 0 THEN 0
             ELSE abs(previous_cancellations) / total_previous_bookings END
            AS historical_cancel_rate,
        potential_revenue * historical_cancel_rate AS revenue_at_risk,
        historical_cancel_rate AS cancellation_history_rate,
        revenue_at_risk AS revenue_cancellation_exposure
    FROM {table})"""


def display_rows(table: str) -> str:
    """Select each row's display labels, groups, bins, valid rating, client and comment."""
    label_columns = ", ".join(f"{shown(field)} AS {field}" for field in CODED_FIELDS)
    return f"""(
    FROM (SELECT row_id, {label_columns}, {RATING} AS rating, {CLIENT} AS client_email,
              {COMMENT} AS comment_text, {QUOTABLE} AS quotable FROM {table})
    JOIN {booking_groups(table)} USING (row_id) JOIN {bands(table)} USING (row_id))"""


def tags(table: str) -> str:
    """Tag each row with business categories by matching keywords in its comment."""
    return f"""(
    SELECT row_id, list(coalesce(tag_name, 'Other / Acceptable Stay') ORDER BY place, tag_name)
        AS business_categories
    FROM (SELECT row_id, tag_name, min(tag_order) AS place
          FROM (SELECT row_id, {CLEAN_COMMENT} AS text FROM {table})
          LEFT JOIN tag_keywords ON contains(text, keyword) GROUP BY ALL)
    GROUP BY row_id)"""


def clients(table: str) -> str:
    """Aggregate booking history per client and rank clients by descending bad-review rate."""
    return f"""(
    SELECT *, (client_rank <= 10)::INT AS is_top_bad_client,
        coalesce(bad_rate, 0) AS client_bad_rate,
        CASE WHEN avg_rating IS NULL THEN 'Client - unknown'
             WHEN avg_rating <= 2 THEN 'Client - bad review'
             WHEN avg_rating = 3 THEN 'Client - neutral review'
             ELSE 'Client - good review' END AS client_segment
    FROM (
        SELECT *, row_number() OVER (
            ORDER BY bad_rate DESC NULLS LAST, rated_count DESC, client_email)::INT AS client_rank
        FROM (
            SELECT client_email, count(*) AS history_count, count(rating) AS rated_count,
                count(*) FILTER (rating <= 2) AS bad_count, avg(rating) AS avg_rating,
                bad_count / nullif(rated_count, 0) AS bad_rate,
                count(*) FILTER (canceled = 1) / count(*) AS cancel_rate
            FROM (SELECT {CLIENT} AS client_email, {RATING} AS rating, {CANCELED} AS canceled
                  FROM {table})
            WHERE client_email IS NOT NULL GROUP BY client_email)))"""


def client_features(table: str, history_table: str) -> str:
    """Join each row to the client features computed from ``history_table``."""
    return f"""(
    SELECT row_id, client_email, coalesce(h.client_segment, 'Client - unknown') AS client_segment,
        coalesce(h.client_bad_rate, 0) AS client_bad_rate,
        coalesce(h.is_top_bad_client, 0) AS is_top_bad_client,
        coalesce(0.7 * h.is_top_bad_client + 0.3 * h.client_bad_rate, 0) AS bad_client_score
    FROM (SELECT row_id, {CLIENT} AS client_email FROM {table})
    LEFT JOIN {clients(history_table)} h USING (client_email))"""


def top_complaints(table: str) -> str:
    """Select the 20 most frequent cleaned comments among bad reviews."""
    return f"""(
    SELECT row_number() OVER (ORDER BY count(*) DESC, comment_clean)::INT AS comment_rank,
        comment_clean, count(*) AS row_count
    FROM (SELECT {CLEAN_COMMENT} AS comment_clean FROM {table} WHERE {RATING} <= 2)
    WHERE comment_clean != '' GROUP BY comment_clean QUALIFY comment_rank <= 20)"""


def key_phrases(documents: str, group_by: str) -> str:
    """Extract the top five key phrases from each group's distinct ``comment_text`` values."""
    rank_expr = f"row_number() OVER (PARTITION BY {group_by} ORDER BY phrase_count DESC, phrase)"
    return rf"""(
    WITH words AS (
        SELECT {group_by}, comment_text, unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM (SELECT *, regexp_extract_all(comment_text, '[\pL\pN_]{{2,}}') AS found
              FROM {documents})),
    runs AS (
        SELECT {group_by}, comment_text, word || ' ' || lead(word) OVER w AS two,
            two || ' ' || lead(word, 2) OVER w AS three
        FROM words ANTI JOIN stop_words USING (word)
        WINDOW w AS (PARTITION BY {group_by}, comment_text ORDER BY place)),
    counted AS (
        SELECT {group_by}, phrase, count(*) AS phrase_count,
            count(DISTINCT comment_text) AS document_count
        FROM (SELECT *, unnest([two, three]) AS phrase FROM runs)
        WHERE phrase IS NOT NULL GROUP BY ALL HAVING document_count >= 2)
    SELECT {group_by}, {rank_expr}::INT AS phrase_rank, phrase, phrase_count, document_count
    FROM (FROM counted QUALIFY {rank_expr} <= 50)
    WHERE list_unique(string_split(phrase, ' ')) > 1
        AND NOT list_has_any(string_split(phrase, ' '), ['service', 'customer'])
    QUALIFY phrase_rank <= 5)"""

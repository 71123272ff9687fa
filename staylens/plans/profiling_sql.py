"""DuckDB SQL equivalents of the ``profiling`` jobs."""

from staylens.plans import shared_sql as sql

_COLUMN_NAMES = f"(SELECT unnest({sql.TEXT + sql.NUMERIC_COLUMNS}) AS column_name)"
_ROW_COUNT = "nullif(count(row_id), 0)"


def _unpivot_cells(table: str) -> str:
    """Build SQL that unpivots the 33 data columns into one row per normalised cell."""
    select_prefix = "SELECT row_id, '@' AS column_name,"
    text_template = f"{select_prefix} {sql.normalize_text('@')} AS text_value, NULL::DOUBLE AS number_value FROM {table}"
    numeric_template = f"{select_prefix} NULL, {sql.size('@')} FROM {table}"
    return f"""
    SELECT *, text_value IS NULL AND number_value IS NULL AS gap
    FROM ({sql.union(text_template, sql.TEXT)} UNION ALL {sql.union(numeric_template, sql.NUMERIC_COLUMNS)})"""


# The p-value (chi-square upper tail) uses the power series of the incomplete gamma function.
_CHI_SQUARE_CTES = """
by_value AS (
    SELECT m.column_name AS missing_column, c.column_name AS compare_column, c.text_value,
        count(*) AS n, count(*) FILTER (m.gap) AS gaps
    FROM cells m JOIN cells c USING (row_id)
    WHERE c.text_value IS NOT NULL AND m.column_name != c.column_name GROUP BY ALL),
expected AS (
    SELECT *, count(*) OVER pair - 1 AS dof, n * sum(gaps) OVER pair / sum(n) OVER pair AS e,
        greatest(abs(gaps - e) - if(dof = 1, 0.5, 0), 0) AS difference
    FROM by_value WINDOW pair AS (PARTITION BY missing_column, compare_column)),
statistics AS (
    SELECT missing_column, compare_column, dof,
        sum(difference ** 2 / e + difference ** 2 / (n - e)) AS chi_square
    FROM expected GROUP BY ALL HAVING dof > 0 AND sum(gaps) > 0 AND sum(gaps) < sum(n)),
tests AS (
    SELECT *,
        CASE WHEN chi_square = 0 THEN 1
             WHEN chi_square > dof + 20 * sqrt(dof) + 100 THEN 0
             ELSE greatest(0, 1 - list_sum([
                 exp((dof / 2 + k) * ln(chi_square / 2) - chi_square / 2 - lgamma(dof / 2 + k + 1))
                 FOR k IN range((30 * sqrt(dof) + 200)::BIGINT)])) END AS p
    FROM statistics)"""

_ATTRIBUTE_VALUES = f"""(
    UNPIVOT (SELECT {sql.CANCELED} AS flag, {sql.label("reservation_status")} AS status,
                 {sql.expand_template("[" + sql.label("@") + "] AS @", sql.ATTRIBUTES)},
                 [abs(arrival_date_year)::VARCHAR] AS arrival_date_year FROM bookings)
    ON COLUMNS(* EXCLUDE (flag, status)) INTO NAME field_name VALUE boxed)"""

MISSING_VALUE_REPORT = f"""
SELECT column_name, count(*) FILTER (gap) AS null_count,
    count(*) FILTER (text_value = 'none') AS none_count, null_count + none_count AS missing_count,
    100 * null_count / {_ROW_COUNT} AS null_pct, 100 * none_count / {_ROW_COUNT} AS none_pct,
    100 * missing_count / {_ROW_COUNT} AS missing_pct,
    row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS null_rank
FROM {_COLUMN_NAMES} LEFT JOIN ({_unpivot_cells("bookings")}) USING (column_name) GROUP BY column_name"""

INCOMPLETE_ROW_SUMMARY = f"""
SELECT count(*) AS total_rows, count(*) FILTER (has_null) AS null_rows,
    count(*) FILTER (has_none) AS none_rows, count(*) FILTER (has_null OR has_none) AS either_rows,
    100 * null_rows / nullif(total_rows, 0) AS null_pct,
    100 * none_rows / nullif(total_rows, 0) AS none_pct
FROM (SELECT bool_or(gap OR booking_id IS NULL) AS has_null,
          bool_or(text_value = 'none' OR {sql.normalize_text("source_db")} = 'none') AS has_none
      FROM ({_unpivot_cells("bookings")}) JOIN bookings USING (row_id) GROUP BY row_id)"""

COLUMN_VALUE_COUNTS = f"""
SELECT column_name, text_value, number_value, count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM bookings) AS share_pct
FROM ({_unpivot_cells("bookings")}) GROUP BY column_name, text_value, number_value"""

MISSINGNESS_CHI_SQUARE = f"""
WITH cells AS MATERIALIZED ({_unpivot_cells("bookings")}), {_CHI_SQUARE_CTES}
SELECT missing_column, compare_column, dof, chi_square, round(p, 5) AS p_value,
    p < 0.05 AS non_random
FROM tests"""

DENSITY_CURVES = """
WITH numbers AS (
    SELECT column_name, abs(x) AS x
    FROM (UNPIVOT (SELECT lead_time, arrival_date_week_number, days_in_waiting_list, adr
                   FROM bookings)
          ON COLUMNS(*) INTO NAME column_name VALUE x)
    WHERE isfinite(x)),
ranges AS (
    SELECT column_name, count(*) AS n, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + if(min(x) = max(x), 0.5, 0) AS hi, (hi - lo) / 40 AS width
    FROM numbers GROUP BY column_name),
counts AS (
    SELECT column_name, least(39, floor((x - lo) * 40 / (hi - lo))) AS bin_no, count(*) AS found
    FROM numbers JOIN ranges USING (column_name) GROUP BY ALL),
bins AS (
    SELECT column_name, bin_no::INT AS bin_no, lo + (bin_no + 0.5) * width AS bin_center,
        coalesce(found, 0) AS row_count, row_count / width / n AS density
    FROM (FROM ranges, range(40) b(bin_no)) LEFT JOIN counts USING (column_name, bin_no))
SELECT b.*, sum(near.density * exp(-k * k / 4.5)) / sum(exp(-k * k / 4.5)) AS smooth_density
FROM bins b, range(-6, 7) offsets(k), bins near
WHERE near.column_name = b.column_name
    AND near.bin_no = CASE WHEN b.bin_no + k < 0 THEN -1 - b.bin_no - k
                           WHEN b.bin_no + k > 39 THEN 79 - b.bin_no - k ELSE b.bin_no + k END
GROUP BY ALL"""

CANCELLATION_RATE_BY_CATEGORY = f"""
SELECT *, row_number() OVER (PARTITION BY field_name
    ORDER BY cancellation_rate DESC NULLS LAST, field_value NULLS LAST)::INT AS rate_rank
FROM (SELECT field_name, boxed[1] AS field_value, count(*) AS row_count,
          count(flag) AS flagged_rows, sum(flag) / count(flag) AS cancellation_rate
      FROM {_ATTRIBUTE_VALUES} GROUP BY ALL)"""

STATUS_CROSSTAB = f"""
SELECT field_name, boxed[1] AS field_value, count(*) FILTER (status = 'canceled') AS canceled,
    count(*) FILTER (status = 'check-out') AS check_out,
    count(*) FILTER (status = 'no-show') AS no_show,
    count(*) - canceled - check_out - no_show AS other_status
FROM {_ATTRIBUTE_VALUES} GROUP BY field_name, field_value"""

DATA_QUALITY_REPORT = f"""
WITH stays AS MATERIALIZED {sql.deduplicate_stays("bookings")},
cells AS MATERIALIZED ({_unpivot_cells("stays")}), {_CHI_SQUARE_CTES}
SELECT column_name, count(*) FILTER (gap) AS null_count,
    count(*) FILTER (text_value = 'none') AS none_count,
    100 * (null_count + none_count) / {_ROW_COUNT} AS missing_pct,
    count(DISTINCT text_value) + count(DISTINCT number_value) AS distinct_values,
    (SELECT count(*) FROM tests WHERE missing_column = column_name AND p < 0.05)::INT
        AS non_random_count,
    (SELECT count(*) FROM tests WHERE missing_column = column_name AND p >= 0.05)::INT
        AS random_count
FROM {_COLUMN_NAMES} LEFT JOIN cells USING (column_name) GROUP BY column_name"""

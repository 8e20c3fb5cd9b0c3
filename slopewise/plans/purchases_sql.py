"""DuckDB reference queries for the `slopewise.plans.purchases` jobs that can be expressed in SQL."""

DATETIME_TEXT = "coalesce(date_text, 'null') || ' ' || coalesce(time_text, 'null') || ' ' || coalesce(tz, 'null')"

DATETIME_BY_PURCHASE = (
    f"SELECT purchase_id, {DATETIME_TEXT} AS datetime_text FROM purchases"
)

DATETIME_BY_CUSTOMER = (
    f"SELECT customer_id, {DATETIME_TEXT} AS datetime_text, amount FROM purchases"
)

CURRENT_PURCHASES = f"""
    SELECT purchase_id, customer_id, {DATETIME_TEXT} AS datetime_text, amount, received_at
    FROM purchases WHERE isfinite(amount)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY purchase_id
        ORDER BY received_at DESC, amount DESC, customer_id DESC NULLS LAST, datetime_text DESC)"""

CUSTOMER_SPENDING = f"""
    SELECT customer_id, count(*) AS purchase_count, sum(amount) AS total, avg(amount) AS mean,
           max(amount) AS maximum, stddev_samp(amount) AS sd
    FROM ({CURRENT_PURCHASES}) GROUP BY customer_id"""

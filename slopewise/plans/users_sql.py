"""DuckDB reference queries for the `slopewise.plans.users` jobs."""

from slopewise.plans.purchases_sql import CURRENT_PURCHASES
from slopewise.plans.shared_sql import exact_fit

MISSING_FIELDS = """
    SELECT uid, missing_fields = '' AS conforms, missing_fields
    FROM (SELECT uid, concat_ws(',', if(age IS NULL, 'age', NULL), if(latitude IS NULL, 'latitude', NULL),
                                if(longitude IS NULL, 'longitude', NULL),
                                if(subscribed IS NULL, 'subscribed', NULL)) AS missing_fields
          FROM user_profiles)"""

NAME_LENGTHS = r"""
    SELECT uid, full_name, length(regexp_replace(full_name, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::INT AS utf16_length,
           length(full_name)::INT AS code_points
    FROM user_profiles"""

_USER_FEATURES = f"""(
    SELECT subscribed, age::DOUBLE AS age,
           (SELECT count(*)::DOUBLE FROM user_actions WHERE user_actions.uid = users.uid) AS actions,
           (SELECT coalesce(sum(amount), 0) FROM ({CURRENT_PURCHASES}) WHERE customer_id = users.uid) AS spend
    FROM user_profiles AS users WHERE age IS NOT NULL AND subscribed IS NOT NULL)"""

SPENDING_MODELS = f"""
    SELECT subscribed, n, intercept, b1 AS b_age, b2 AS b_actions, mse
    FROM {exact_fit(_USER_FEATURES, "subscribed", "spend", ["age", "actions"])}"""

"""Reference SQL (DuckDB dialect) stating what the reports return, over views of the raw tables.

The views are named ``app_users``, ``app_events`` and ``payments``. Each
statement is written independently of the Spark code, from the report's
definition, and the tests compare the Spark result with it.
"""

from __future__ import annotations


def erfc_sql(x: str) -> str:
    """``erfc(x)`` for ``x >= 0`` by the series erf(x) = exp(-x^2) * sum x^(2n+1) / Gamma(n + 3/2).

    Absolute error is below 1e-14 on (0, 6]; erfc(6) is below 3e-17, so 0 above it.
    """
    return (
        f"(CASE WHEN ({x}) IS NULL THEN NULL WHEN ({x}) <= 0 THEN 1.0 WHEN ({x}) > 6 THEN 0.0 ELSE "
        f"1.0 - (SELECT sum(exp(-({x}) * ({x}) + (2 * n + 1) * ln({x}) - lgamma(n + 1.5))) "
        f"FROM range(200) AS terms(n)) END)"
    )


def half_up_ratio_sql(num: str, den: str, places: int) -> str:
    """``num / den`` for counts, rounded half-up on the exact fraction."""
    scale = 10**places
    return f"(CASE WHEN {den} > 0 THEN CAST(({num} * {2 * scale} + {den}) // (2 * {den}) AS DOUBLE) / {scale}.0 END)"


_USERS = "(SELECT DISTINCT * FROM app_users)"
_REVENUE = f"""(
    SELECT u.*, CAST(coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS revenue, coalesce(p.revenue, 0) > 0 AS is_buyer
    FROM {_USERS} u
    LEFT JOIN (SELECT user_id, sum(amount) AS revenue FROM payments GROUP BY user_id) p USING (user_id)
)"""
_ARM_USERS = f"(SELECT * FROM {_REVENUE} WHERE ab_group IN ('control', 'test'))"

_STAGE_FLAGS = """(
    SELECT user_id,
        bool_or(event_name = 'visit') AS visited,
        bool_or(event_name = 'signup') AS signed_up,
        bool_or(event_name = 'onboarding_complete') AS onboarded,
        bool_or(event_name = 'add_payment_method') AS added_payment,
        bool_or(event_name = 'purchase') AS buyers
    FROM app_events WHERE user_id IS NOT NULL GROUP BY user_id
)"""


def _funnel(keys: str, users: str = _USERS) -> str:
    return f"""
WITH c AS (
    SELECT {keys}, count(*) AS users,
        count_if(coalesce(f.visited, false)) AS visited,
        count_if(coalesce(f.signed_up, false)) AS signed_up,
        count_if(coalesce(f.onboarded, false)) AS onboarded,
        count_if(coalesce(f.added_payment, false)) AS added_payment,
        count_if(coalesce(f.buyers, false)) AS buyers
    FROM {users} u LEFT JOIN {_STAGE_FLAGS} f USING (user_id)
    GROUP BY {keys}
)
SELECT {keys}, users, visited, signed_up, onboarded, added_payment, buyers,
    {half_up_ratio_sql('onboarded', 'users', 4)} AS onboarding_rate,
    {half_up_ratio_sql('added_payment', 'users', 4)} AS payment_method_rate,
    {half_up_ratio_sql('buyers', 'users', 4)} AS purchase_conversion
FROM c"""


FUNNEL_BY_GROUP = _funnel("ab_group")
FUNNEL_BY_SEGMENT = _funnel("ab_group, channel, platform")
FUNNEL_BY_COHORT_WEEK = _funnel(
    "ab_group, cohort_week",
    f"(SELECT *, CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week FROM {_USERS})",
)
FUNNEL_STAGES_LONG = f"""
SELECT ab_group, stage, stage_users FROM (
    UNPIVOT ({FUNNEL_BY_GROUP}) ON visited, signed_up, onboarded, added_payment, buyers
    INTO NAME stage VALUE stage_users
)"""

USER_REVENUE = f"SELECT * FROM {_REVENUE}"

GROUP_METRICS = f"""
SELECT ab_group, count(*) AS users, count_if(is_buyer) AS buyers,
    CAST(sum(revenue) AS DOUBLE) AS revenue,
    CAST(sum(revenue) AS DOUBLE) / count(*) AS arpu,
    count_if(is_buyer) / count(*) AS conversion_rate,
    CAST(sum(revenue) AS DOUBLE) / nullif(count_if(is_buyer), 0) AS arppu
FROM {_REVENUE} WHERE ab_group IS NOT NULL GROUP BY ab_group"""

SEGMENT_METRICS = f"""
SELECT channel, platform, count(*) AS users, count_if(is_buyer) AS buyers,
    CAST(sum(revenue) AS DOUBLE) AS revenue,
    count_if(is_buyer) / count(*) AS conversion_rate,
    CAST(sum(revenue) AS DOUBLE) / count(*) AS arpu
FROM {_REVENUE} WHERE channel IS NOT NULL AND platform IS NOT NULL
GROUP BY channel, platform"""

SEGMENT_METRICS_ROUNDED = f"""
SELECT channel, platform, count(*) AS users, count_if(is_buyer) AS buyers,
    CAST(sum(revenue) AS DOUBLE) AS revenue,
    {half_up_ratio_sql('count_if(is_buyer)', 'count(*)', 4)} AS conversion_rate,
    sign(sum(revenue)) * CAST((abs(CAST(sum(revenue) * 100 AS BIGINT)) * 2 + count(*)) // (2 * count(*)) AS DOUBLE)
        / 100.0 AS arpu
FROM {_REVENUE} GROUP BY channel, platform"""

TOP_SEGMENTS = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, channel, platform) AS INTEGER) AS rank,
    channel || ' / ' || platform AS segment, *
FROM ({SEGMENT_METRICS}) ORDER BY revenue DESC, channel, platform LIMIT 10"""

SEGMENT_METRICS_BY_ARM = f"""
SELECT channel, platform, ab_group, count(*) AS users, count_if(is_buyer) AS buyers,
    CAST(sum(revenue) AS DOUBLE) AS revenue,
    CAST(sum(revenue) AS DOUBLE) / count(*) AS arpu,
    count_if(is_buyer) / count(*) AS conversion_rate,
    CAST(sum(revenue) AS DOUBLE) / nullif(count_if(is_buyer), 0) AS arppu
FROM {_REVENUE} WHERE channel IS NOT NULL AND platform IS NOT NULL AND ab_group IS NOT NULL
GROUP BY channel, platform, ab_group"""

ARPU_BY_COHORT_AND_ARM = f"""
SELECT CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week, ab_group, count(*) AS users,
    count_if(is_buyer) AS buyers, CAST(sum(revenue) AS DOUBLE) AS revenue,
    CAST(sum(revenue) AS DOUBLE) / count(*) AS arpu, count_if(is_buyer) / count(*) AS conversion_rate
FROM {_REVENUE} WHERE signup_date IS NOT NULL AND ab_group IS NOT NULL
GROUP BY 1, 2"""

_ARM_TABLE = f"""(
    SELECT count_if(ab_group = 'control' AND is_buyer) AS a,
        count_if(ab_group = 'control' AND NOT is_buyer) AS b,
        count_if(ab_group = 'test' AND is_buyer) AS c,
        count_if(ab_group = 'test' AND NOT is_buyer) AS d,
        CAST(sum(CASE WHEN ab_group = 'control' THEN revenue END) AS DOUBLE) AS rc,
        CAST(sum(CASE WHEN ab_group = 'test' THEN revenue END) AS DOUBLE) AS rt
    FROM {_ARM_USERS}
)"""

CONVERSION_CONTINGENCY = f"""
SELECT 'control' AS ab_group, a AS buyers, b AS non_buyers FROM {_ARM_TABLE}
UNION ALL
SELECT 'test', c, d FROM {_ARM_TABLE}"""


def _yates_sql(a: str, b: str, c: str, d: str) -> str:
    n = f"(CAST({a} AS DOUBLE) + {b} + {c} + {d})"
    margins = f"(CAST({a} + {b} AS DOUBLE) * ({c} + {d}) * ({a} + {c}) * ({b} + {d}))"
    corrected = f"greatest(abs(CAST({a} AS DOUBLE) * {d} - CAST({b} AS DOUBLE) * {c}) - {n} / 2, 0)"
    return f"(CASE WHEN {margins} > 0 THEN {n} * {corrected} * {corrected} / {margins} END)"


CHI_SQUARE_TEST = f"""
SELECT statistic, {erfc_sql('sqrt(statistic / 2)')} AS p_value
FROM (SELECT {_yates_sql('a', 'b', 'c', 'd')} AS statistic FROM {_ARM_TABLE})"""

_HISTOGRAM = f"""(
    SELECT revenue, count_if(ab_group = 'control') AS x, count_if(ab_group = 'test') AS y
    FROM {_ARM_USERS} GROUP BY revenue
)"""
_RANKED = f"""(
    SELECT revenue, x, y,
        coalesce(sum(x) OVER w, 0) AS x_below, coalesce(sum(y) OVER w, 0) AS y_below
    FROM {_HISTOGRAM}
    WINDOW w AS (ORDER BY revenue ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

POOLED_MIDRANKS = f"""
SELECT CAST(revenue AS DECIMAL(28,2)) AS revenue, x AS control_count, y AS test_count,
    CAST(x_below + y_below AS DOUBLE) + (x + y + 1) / 2.0 AS rank
FROM {_RANKED}"""

MANN_WHITNEY_TEST = f"""
WITH s AS (
    SELECT coalesce(sum(CAST(x AS DOUBLE) * (y_below + y / 2.0)), 0) AS u,
        coalesce(CAST(sum(x) AS DOUBLE), 0) AS n1, coalesce(CAST(sum(y) AS DOUBLE), 0) AS n2,
        coalesce(sum(CAST(x + y AS DOUBLE) ^ 3 - (x + y)), 0) AS ties
    FROM {_RANKED}
), z AS (
    SELECT u, n1, n2,
        n1 * n2 / 12 * ((n1 + n2 + 1) - ties / ((n1 + n2) * (n1 + n2 - 1))) AS variance
    FROM s
), zz AS (
    SELECT u, CASE WHEN n1 > 0 AND n2 > 0 AND variance > 0
        THEN (abs(u - n1 * n2 / 2) - 0.5) / sqrt(variance) END AS z
    FROM z
)
SELECT u AS statistic, z,
    CASE WHEN z < 0 THEN 1.0 ELSE {erfc_sql('z / sqrt(2)')} END AS p_value
FROM zz"""

_UPLIFT = f"""
SELECT 'purchase_conversion' AS metric, a / nullif(CAST(a + b AS DOUBLE), 0) AS control,
    c / nullif(CAST(c + d AS DOUBLE), 0) AS test_value FROM {_ARM_TABLE}
UNION ALL
SELECT 'arpu', rc / nullif(a + b, 0), rt / nullif(c + d, 0) FROM {_ARM_TABLE}"""

RELATIVE_UPLIFT = f"""
SELECT metric, control, test_value, CASE WHEN control <> 0 THEN test_value / control - 1 END AS relative_uplift
FROM ({_UPLIFT})"""

AB_TEST_REPORT = f"""
SELECT r.metric, r.control, r.test_value, r.relative_uplift, t.p_value, t.statistical_test
FROM ({RELATIVE_UPLIFT}) r
JOIN (
    SELECT 'purchase_conversion' AS metric, p_value, 'chi_square' AS statistical_test FROM ({CHI_SQUARE_TEST})
    UNION ALL
    SELECT 'arpu', p_value, 'mann_whitney_u' FROM ({MANN_WHITNEY_TEST})
) t USING (metric)"""

SAMPLE_RATIO_CHECK = f"""
WITH c AS (
    SELECT count_if(ab_group = 'control') AS control_users, count_if(ab_group = 'test') AS test_users
    FROM (SELECT DISTINCT user_id, ab_group FROM app_users WHERE ab_group IN ('control', 'test'))
), s AS (
    SELECT *, CAST(control_users - test_users AS DOUBLE) ^ 2 / nullif(control_users + test_users, 0) AS statistic,
        test_users / nullif(CAST(control_users + test_users AS DOUBLE), 0) AS test_share
    FROM c
)
SELECT control_users, test_users, test_share, statistic, {erfc_sql('sqrt(statistic / 2)')} AS p_value FROM s"""

ARM_BALANCE_BY_SEGMENT = f"""
WITH c AS (
    SELECT channel, platform, count_if(ab_group = 'control') AS control_users, count_if(ab_group = 'test') AS test_users
    FROM {_USERS} WHERE ab_group IN ('control', 'test') AND channel IS NOT NULL AND platform IS NOT NULL
    GROUP BY channel, platform
), s AS (
    SELECT *, CAST(control_users - test_users AS DOUBLE) ^ 2 / (control_users + test_users) AS x FROM c
)
SELECT channel, platform, control_users, test_users,
    test_users / CAST(control_users + test_users AS DOUBLE) AS test_share, {erfc_sql('sqrt(x / 2)')} AS p_value
FROM s"""

FUNNEL_STAGE_TESTS = f"""
WITH f AS (
    SELECT u.ab_group, coalesce(s.onboarded, false) AS onboarded,
        coalesce(s.added_payment, false) AS added_payment, coalesce(s.buyers, false) AS buyers
    FROM {_USERS} u LEFT JOIN {_STAGE_FLAGS} s USING (user_id)
    WHERE u.ab_group IN ('control', 'test')
), long AS (
    UNPIVOT f ON onboarded, added_payment, buyers INTO NAME stage VALUE reached
), t AS (
    SELECT stage, count_if(ab_group = 'control') AS control_users, count_if(ab_group = 'test') AS test_users,
        count_if(ab_group = 'control' AND reached) AS a, count_if(ab_group = 'test' AND reached) AS c
    FROM long GROUP BY stage
), s AS (
    SELECT *, control_users - a AS b, test_users - c AS d,
        a / nullif(CAST(control_users AS DOUBLE), 0) AS control_rate,
        c / nullif(CAST(test_users AS DOUBLE), 0) AS test_rate
    FROM t
), x AS (
    SELECT *, {_yates_sql('a', 'b', 'c', 'd')} AS statistic FROM s
)
SELECT stage, control_users, test_users, control_rate, test_rate,
    CASE WHEN control_rate <> 0 THEN test_rate / control_rate - 1 END AS relative_uplift,
    statistic, {erfc_sql('sqrt(statistic / 2)')} AS p_value
FROM x"""

_COHORT_USERS = f"""(
    SELECT user_id, ab_group, channel, CAST(date_trunc('week', signup_date) AS DATE) AS cohort_week
    FROM {_USERS} WHERE signup_date IS NOT NULL
)"""

COHORT_SIZES = f"SELECT cohort_week, count(*) AS cohort_size FROM {_COHORT_USERS} GROUP BY cohort_week"


def _retention(by: tuple[str, ...] = ()) -> str:
    keys = ", ".join(("cohort_week", *by))
    user_keys = ", ".join(f"u.{k}" for k in ("cohort_week", *by))
    where = " AND ".join(f"{c} IS NOT NULL" for c in by)
    return f"""
WITH u AS (SELECT * FROM {_COHORT_USERS} {'WHERE ' + where if where else ''}),
a AS (
    SELECT DISTINCT e.user_id, {user_keys},
        CAST(least(greatest(floor(date_diff('day', u.cohort_week,
            CAST(date_trunc('week', e.event_time) AS DATE)) / 7), 0), 5) AS INTEGER) AS week_number
    FROM app_events e JOIN u USING (user_id)
    WHERE e.event_name IN ('app_open', 'purchase') AND e.event_time IS NOT NULL
),
s AS (SELECT {keys}, count(*) AS cohort_size FROM u GROUP BY {keys})
SELECT {keys}, week_number, count(*) AS active_users, s.cohort_size,
    count(*) / CAST(s.cohort_size AS DOUBLE) AS retention_rate
FROM a JOIN s USING ({keys})
GROUP BY {keys}, week_number, s.cohort_size"""


COHORT_RETENTION = _retention()
COHORT_RETENTION_BY_ARM = _retention(("ab_group",))
COHORT_RETENTION_BY_CHANNEL = _retention(("channel",))

RETENTION_MATRIX = f"""
SELECT cohort_week,
    coalesce(max(CASE WHEN week_number = 0 THEN retention_rate END), 0.0) AS week_0,
    coalesce(max(CASE WHEN week_number = 1 THEN retention_rate END), 0.0) AS week_1,
    coalesce(max(CASE WHEN week_number = 2 THEN retention_rate END), 0.0) AS week_2,
    coalesce(max(CASE WHEN week_number = 3 THEN retention_rate END), 0.0) AS week_3,
    coalesce(max(CASE WHEN week_number = 4 THEN retention_rate END), 0.0) AS week_4,
    coalesce(max(CASE WHEN week_number = 5 THEN retention_rate END), 0.0) AS week_5
FROM ({COHORT_RETENTION}) GROUP BY cohort_week"""

COHORT_ACTIVITY = f"""
SELECT e.event_id, e.user_id, e.event_time, e.event_name, e.ingested_at, u.signup_date,
    CAST(date_trunc('week', u.signup_date) AS DATE) AS cohort_week,
    CAST(date_trunc('week', e.event_time) AS DATE) AS event_week,
    CASE WHEN u.signup_date IS NOT NULL AND e.event_time IS NOT NULL THEN
        CAST(least(greatest(floor(date_diff('day', CAST(date_trunc('week', u.signup_date) AS DATE),
            CAST(date_trunc('week', e.event_time) AS DATE)) / 7), 0), 5) AS INTEGER) END AS week_number
FROM app_events e LEFT JOIN (SELECT DISTINCT user_id, signup_date FROM app_users) u USING (user_id)
WHERE e.event_name IN ('app_open', 'purchase')"""

COHORT_REVENUE_CURVE = f"""
WITH u AS (SELECT * FROM {_COHORT_USERS}),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY cohort_week),
grid AS (SELECT cohort_week, cohort_size, CAST(w AS INTEGER) AS week_number FROM sizes, range(13) t(w)),
cells AS (
    SELECT u.cohort_week, CAST(least(greatest(floor(date_diff('day', u.cohort_week,
        CAST(date_trunc('week', p.payment_date) AS DATE)) / 7), 0), 12) AS INTEGER) AS week_number,
        sum(p.amount) AS revenue
    FROM payments p JOIN u USING (user_id)
    WHERE p.payment_date IS NOT NULL AND p.amount IS NOT NULL
    GROUP BY 1, 2
)
SELECT g.cohort_week, g.week_number, g.cohort_size, CAST(coalesce(c.revenue, 0) AS DOUBLE) AS revenue,
    CAST(sum(coalesce(c.revenue, 0)) OVER w AS DOUBLE) AS cumulative_revenue,
    CAST(sum(coalesce(c.revenue, 0)) OVER w AS DOUBLE) / g.cohort_size AS cumulative_arpu
FROM grid g LEFT JOIN cells c USING (cohort_week, week_number)
WINDOW w AS (PARTITION BY g.cohort_week ORDER BY g.week_number)"""

WEEKLY_ACTIVE_USERS = """
SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, count(DISTINCT user_id) AS active_users
FROM app_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND event_name IN ('app_open', 'purchase')
GROUP BY 1"""

DAILY_ACTIVE_USERS = """
SELECT CAST(event_time AS DATE) AS activity_date, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM app_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1"""

ROLLING_7DAY_ACTIVE_USERS = """
WITH d AS (
    SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM app_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), cal AS (
    SELECT CAST(x AS DATE) AS activity_date
    FROM generate_series(DATE '2026-01-01', DATE '2026-05-31', INTERVAL 1 DAY) t(x)
)
SELECT c.activity_date,
    (SELECT count(DISTINCT user_id) FROM d WHERE d.day = c.activity_date) AS active_users_1d,
    (SELECT count(DISTINCT user_id) FROM d WHERE d.day BETWEEN c.activity_date - 6 AND c.activity_date) AS active_users_7d
FROM cal c"""

TIME_TO_FIRST_PURCHASE = f"""
SELECT u.ab_group, CAST(date_diff('day', u.signup_date, CAST(f.t AS DATE)) AS INTEGER) AS days_to_purchase,
    count(*) AS buyers
FROM {_USERS} u
JOIN (SELECT user_id, min(event_time) AS t FROM app_events
      WHERE event_name = 'purchase' AND event_time IS NOT NULL GROUP BY user_id) f USING (user_id)
WHERE u.signup_date IS NOT NULL AND u.ab_group IS NOT NULL
GROUP BY 1, 2"""

REPEAT_PURCHASE_RATE = f"""
WITH c AS (
    SELECT user_id, count(DISTINCT transaction_id) AS n FROM payments WHERE amount > 0 GROUP BY user_id
)
SELECT u.ab_group, count(*) AS users, count_if(coalesce(c.n, 0) >= 1) AS payers,
    count_if(coalesce(c.n, 0) >= 2) AS repeaters,
    count_if(coalesce(c.n, 0) >= 2) / nullif(CAST(count_if(coalesce(c.n, 0) >= 1) AS DOUBLE), 0) AS repeat_rate
FROM {_USERS} u LEFT JOIN c USING (user_id) WHERE u.ab_group IS NOT NULL GROUP BY u.ab_group"""

PAYMENT_COUNT_DISTRIBUTION = f"""
SELECT u.ab_group, coalesce(c.n, 0) AS payments_per_user, count(*) AS users
FROM {_USERS} u
LEFT JOIN (SELECT user_id, count(DISTINCT transaction_id) AS n FROM payments GROUP BY user_id) c USING (user_id)
WHERE u.ab_group IS NOT NULL GROUP BY 1, 2"""

REVENUE_BY_PRODUCT_TYPE = f"""
SELECT u.ab_group, p.product_type, count(*) AS payment_rows, count(DISTINCT p.user_id) AS payers,
    CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue
FROM payments p JOIN {_USERS} u USING (user_id)
WHERE u.ab_group IS NOT NULL AND p.amount IS NOT NULL GROUP BY 1, 2"""

DAILY_REVENUE = """
WITH d AS (
    SELECT payment_date,
        CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(28,2)) AS gross,
        CAST(coalesce(-sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(28,2)) AS refunds,
        count(DISTINCT CASE WHEN amount > 0 THEN user_id END) AS payers
    FROM payments WHERE payment_date IS NOT NULL AND amount IS NOT NULL GROUP BY payment_date
)
SELECT payment_date, gross, refunds, CAST(gross - refunds AS DECIMAL(28,2)) AS net, payers,
    CAST(sum(gross - refunds) OVER (ORDER BY payment_date) AS DECIMAL(28,2)) AS cumulative_net
FROM d"""

REFUND_SUMMARY = """
SELECT product_type, count_if(amount > 0) AS charges,
    CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(28,2)) AS charge_amount,
    count_if(amount < 0) AS refunds,
    CAST(coalesce(-sum(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(28,2)) AS refund_amount,
    count_if(amount = 0) AS free_rows,
    CAST(coalesce(-sum(CASE WHEN amount < 0 THEN amount END), 0) AS DOUBLE)
        / nullif(CAST(coalesce(sum(CASE WHEN amount > 0 THEN amount END), 0) AS DOUBLE), 0) AS refund_ratio
FROM payments WHERE amount IS NOT NULL GROUP BY product_type"""

USER_ACTIVITY_PROFILE = f"""
SELECT u.user_id, coalesce(e.events, 0) AS events, coalesce(e.distinct_events, 0) AS distinct_events,
    e.first_event_time, e.last_event_time, coalesce(e.active_days, 0) AS active_days,
    coalesce(e.app_opens, 0) AS app_opens, coalesce(p.payments, 0) AS payments,
    CAST(coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM (SELECT DISTINCT user_id FROM app_users) u
LEFT JOIN (
    SELECT user_id, count(*) AS events, count(DISTINCT event_id) AS distinct_events,
        min(event_time) AS first_event_time, max(event_time) AS last_event_time,
        count(DISTINCT CAST(event_time AS DATE)) AS active_days, count_if(event_name = 'app_open') AS app_opens
    FROM app_events GROUP BY user_id
) e USING (user_id)
LEFT JOIN (
    SELECT user_id, count(DISTINCT transaction_id) AS payments, sum(amount) AS revenue FROM payments GROUP BY user_id
) p USING (user_id)"""

EVENT_TRANSITION_COUNTS = """
WITH e AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS k FROM app_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    ) WHERE k = 1
), p AS (
    SELECT user_id, lag(event_name) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS from_event,
        event_name AS to_event,
        lag(event_id) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS prev_id
    FROM e
)
SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT user_id) AS users
FROM p WHERE prev_id IS NOT NULL GROUP BY 1, 2"""

TOP_ACTIVE_USERS = """
WITH c AS (SELECT user_id, count(*) AS events FROM app_events WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events,
    events / (SELECT CAST(count(*) AS DOUBLE) FROM app_events) AS share,
    user_id IN (SELECT user_id FROM app_users) AS known
FROM c ORDER BY events DESC, user_id LIMIT 10"""

TABLE_PROFILE = """
SELECT 'app_users' AS table_name, count(*) AS n_rows, 7 AS n_columns FROM app_users
UNION ALL SELECT 'app_events', count(*), 5 FROM app_events
UNION ALL SELECT 'payments', count(*), 5 FROM payments"""

DUPLICATE_EVENTS_REPORT = """
SELECT event_id, count(*) AS copies, count(DISTINCT ingested_at) AS arrivals,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
    count(DISTINCT (user_id, event_time, event_name)) = 1 AS same_content
FROM app_events GROUP BY event_id HAVING count(*) > 1"""

DUPLICATE_PAYMENTS_REPORT = """
SELECT transaction_id, count(*) AS copies,
    count(DISTINCT (user_id, payment_date, amount, product_type)) = 1 AS same_content,
    CAST(coalesce(sum(amount), 0) - any_value(amount) AS DECIMAL(28,2)) AS excess_amount
FROM payments GROUP BY transaction_id HAVING count(*) > 1"""

ORPHAN_FACTS = """
SELECT 'app_events' AS table_name, count(*) AS orphan_rows, count(DISTINCT user_id) AS orphan_users,
    (SELECT count(*) FROM app_events) AS total_rows, CAST(NULL AS DECIMAL(28,2)) AS orphan_amount
FROM app_events WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)
UNION ALL
SELECT 'payments', count(*), count(DISTINCT user_id), (SELECT count(*) FROM payments),
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2))
FROM payments WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)"""

LATE_EVENT_REPORT = """
WITH b AS (
    SELECT event_id, date_diff('microsecond', event_time, ingested_at) AS lag,
        CASE WHEN event_time IS NULL THEN 'missing_time'
             WHEN date_diff('microsecond', event_time, ingested_at) < 0 THEN 'ahead'
             WHEN date_diff('microsecond', event_time, ingested_at) <= 3600000000 THEN 'on_time'
             WHEN date_diff('microsecond', event_time, ingested_at) <= 86400000000 THEN 'late'
             ELSE 'very_late' END AS bucket
    FROM app_events
), names AS (
    SELECT * FROM (VALUES ('missing_time'), ('ahead'), ('on_time'), ('late'), ('very_late')) t(bucket)
)
SELECT n.bucket, count(b.event_id) AS rows, count(DISTINCT b.event_id) AS distinct_events,
    CAST(floor(max(b.lag) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM names n LEFT JOIN b USING (bucket) GROUP BY n.bucket"""

CLOCK_ANOMALIES = """
SELECT event_id, user_id, event_time, ingested_at,
    CASE WHEN event_time < TIMESTAMP '2025-12-01 00:00:00' THEN 'before_study' ELSE 'after_ingestion' END AS reason
FROM app_events
WHERE event_time IS NOT NULL AND (event_time < TIMESTAMP '2025-12-01 00:00:00' OR event_time > ingested_at)"""

FUNNEL_PAYMENT_CONSISTENCY = f"""
SELECT r.user_id, r.ab_group, coalesce(e.has_purchase_event, false) AS has_purchase_event, r.revenue, r.is_buyer
FROM {_REVENUE} r
LEFT JOIN (SELECT DISTINCT user_id, true AS has_purchase_event FROM app_events WHERE event_name = 'purchase') e
    USING (user_id)
WHERE coalesce(e.has_purchase_event, false) <> r.is_buyer"""

SEQUENTIAL_AB_MONITORING = f"""
WITH u AS (SELECT DISTINCT user_id, ab_group, signup_date FROM app_users
           WHERE ab_group IN ('control', 'test') AND signup_date IS NOT NULL),
cal AS (SELECT CAST(x AS DATE) AS as_of_date
        FROM generate_series(DATE '2026-01-01', DATE '2026-05-31', INTERVAL 1 DAY) t(x)),
s AS (
    SELECT c.as_of_date, u.user_id, u.ab_group,
        coalesce((SELECT sum(amount) FROM payments p WHERE p.user_id = u.user_id
                  AND p.payment_date <= c.as_of_date), 0) > 0 AS buyer
    FROM cal c JOIN u ON u.signup_date <= c.as_of_date
), t AS (
    SELECT c.as_of_date,
        coalesce(count_if(s.ab_group = 'control'), 0) AS control_users,
        coalesce(count_if(s.ab_group = 'test'), 0) AS test_users,
        coalesce(count_if(s.ab_group = 'control' AND s.buyer), 0) AS a,
        coalesce(count_if(s.ab_group = 'test' AND s.buyer), 0) AS c2
    FROM cal c LEFT JOIN s USING (as_of_date) GROUP BY c.as_of_date
), x AS (
    SELECT *, {_yates_sql('a', '(control_users - a)', 'c2', '(test_users - c2)')} AS statistic FROM t
)
SELECT as_of_date, control_users, test_users,
    a / nullif(CAST(control_users AS DOUBLE), 0) AS control_conversion,
    c2 / nullif(CAST(test_users AS DOUBLE), 0) AS test_conversion,
    {erfc_sql('sqrt(statistic / 2)')} AS p_value
FROM x"""

# Building blocks.
REVENUE_ROWS = "SELECT user_id, payment_date, amount AS revenue FROM payments"

BUYER_FLAGS = f"SELECT user_id, ab_group, revenue, is_buyer, NOT is_buyer AS is_non_buyer FROM {_REVENUE}"

CONTROL_USERS = f"SELECT * FROM {_USERS} WHERE ab_group = 'control'"

ACTIVITY_EVENTS = "SELECT * FROM app_events WHERE event_name IN ('app_open', 'purchase')"

USERS_WITH_EVENTS = f"""
SELECT u.*, e.event_id, e.event_time, e.event_name, e.ingested_at
FROM {_USERS} u LEFT JOIN app_events e USING (user_id)"""

USER_EVENT_COUNTS = f"""
SELECT u.user_id, u.ab_group, coalesce(c.events, 0) AS events
FROM {_USERS} u LEFT JOIN (SELECT user_id, count(*) AS events FROM app_events GROUP BY user_id) c USING (user_id)"""

EVENTS_WITH_SIGNUP_DATE = """
SELECT e.*, u.signup_date
FROM app_events e LEFT JOIN (SELECT DISTINCT user_id, signup_date FROM app_users) u USING (user_id)"""

USERS_WITH_COHORT_SIZE = f"""
SELECT user_id, cohort_week, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM {_COHORT_USERS}"""

REVENUE_PER_USER = """
SELECT user_id, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue FROM payments WHERE user_id IS NOT NULL GROUP BY user_id"""

ARM_MEANS = f"""
SELECT ab_group, avg(CAST(revenue AS DOUBLE)) AS mean_revenue, avg(CAST(is_buyer AS INTEGER)) AS mean_is_buyer
FROM {_REVENUE} WHERE ab_group IS NOT NULL GROUP BY ab_group"""

PAYMENT_ROWS_PER_USER = "SELECT user_id, count(*) AS payment_rows FROM payments GROUP BY user_id"

USERS_PER_EVENT_NAME = """
SELECT event_name, count(DISTINCT user_id) AS users FROM app_events WHERE user_id IS NOT NULL GROUP BY event_name"""

STAGE_DISTINCT_COUNTS = f"""
SELECT u.ab_group, count(DISTINCT u.user_id) AS users,
    count(DISTINCT CASE WHEN e.event_name = 'visit' THEN u.user_id END) AS visited,
    count(DISTINCT CASE WHEN e.event_name = 'signup' THEN u.user_id END) AS signed_up,
    count(DISTINCT CASE WHEN e.event_name = 'onboarding_complete' THEN u.user_id END) AS onboarded,
    count(DISTINCT CASE WHEN e.event_name = 'add_payment_method' THEN u.user_id END) AS added_payment,
    count(DISTINCT CASE WHEN e.event_name = 'purchase' THEN u.user_id END) AS buyers
FROM {_USERS} u LEFT JOIN app_events e USING (user_id)
GROUP BY u.ab_group"""

BUYERS_BY_ARM = f"SELECT ab_group, count(*) AS users, count_if(is_buyer) AS buyers FROM {_REVENUE} GROUP BY ab_group"

FIRST_USERS = f"SELECT * FROM {_USERS} ORDER BY user_id LIMIT 5"

BEST_SEGMENT = f"SELECT * FROM ({SEGMENT_METRICS}) ORDER BY revenue DESC, channel, platform LIMIT 1"

EVENT_STAGES = """
SELECT event_id, user_id, event_name,
    CASE WHEN event_name = 'visit' THEN 'visited'
         WHEN event_name = 'signup' THEN 'signed_up'
         WHEN event_name = 'onboarding_complete' THEN 'onboarded'
         WHEN event_name = 'add_payment_method' THEN 'added_payment'
         WHEN event_name = 'purchase' THEN 'buyers' END AS stage
FROM app_events"""

# Jobs that write data, stated by what they return.
ALL_EVENTS = "SELECT * FROM app_events"

EARLIEST_ARRIVAL_PER_EVENT = """
SELECT event_id, user_id, event_time, event_name, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS k FROM app_events
) WHERE k = 1"""

ONE_ROW_PER_TRANSACTION = "SELECT DISTINCT * FROM payments"

EARLIEST_GOOD_ARRIVAL_PER_EVENT = """
SELECT event_id, user_id, event_time, event_name, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS k FROM app_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
) WHERE k = 1"""

DAILY_ACTIVE_USERS_ONLY = """
SELECT CAST(event_time AS DATE) AS activity_date, count(DISTINCT user_id) AS active_users
FROM app_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1"""

HOURLY_EVENT_COUNTS = """
SELECT date_trunc('hour', event_time) AS hour_start, event_name, count(DISTINCT event_id) AS events
FROM app_events WHERE event_time IS NOT NULL GROUP BY 1, 2"""

LATE_EVENT_SPLIT = """
SELECT event_id, event_time, ingested_at,
    CASE WHEN event_time IS NULL OR date_diff('microsecond', event_time, ingested_at) > 172800000000
         THEN 'late' ELSE 'on_time' END AS destination
FROM app_events"""

REVENUE_BY_ARM = f"""
SELECT u.ab_group, count(*) AS payment_rows, count(DISTINCT p.user_id) AS payers,
    CAST(sum(p.amount) AS DECIMAL(28,2)) AS revenue
FROM payments p JOIN {_USERS} u USING (user_id)
WHERE u.ab_group IS NOT NULL AND p.amount IS NOT NULL GROUP BY u.ab_group"""

CSV_ROUND_TRIP = """
SELECT 'app_users' AS table_name, count(*) AS n_rows, true AS same_rows FROM app_users
UNION ALL SELECT 'app_events', count(*), true FROM app_events
UNION ALL SELECT 'payments', count(*), true FROM payments"""

REPORT_BUNDLE = f"""
SELECT 'funnel_by_group' AS dataset, count(*) AS n_rows FROM ({FUNNEL_BY_GROUP})
UNION ALL SELECT 'ab_group_metrics', count(*) FROM ({GROUP_METRICS})
UNION ALL SELECT 'segment_metrics', count(*) FROM ({SEGMENT_METRICS})
UNION ALL SELECT 'ab_test_results', count(*) FROM ({AB_TEST_REPORT})
UNION ALL SELECT 'cohort_retention', count(*) FROM ({COHORT_RETENTION})"""

INGEST_RAW_TABLES = """
WITH u AS (
    SELECT count(*) AS rows_read,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM app_users
                               WHERE signup_date IS NOT NULL AND ab_group IS NOT NULL)) AS rows_clean,
        count_if(signup_date IS NULL OR ab_group IS NULL) AS rows_quarantined
    FROM app_users
), e AS (
    SELECT count(*) AS rows_read,
        (SELECT count(DISTINCT event_id) FROM app_events
         WHERE user_id IS NOT NULL AND event_time IS NOT NULL) AS rows_clean,
        count_if(user_id IS NULL OR event_time IS NULL) AS rows_quarantined
    FROM app_events
), p AS (
    SELECT count(*) AS rows_read,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM payments
                               WHERE payment_date IS NOT NULL AND amount IS NOT NULL)) AS rows_clean,
        count_if(payment_date IS NULL OR amount IS NULL) AS rows_quarantined
    FROM payments
)
SELECT 'app_users' AS table_name, rows_read, rows_clean, rows_quarantined,
    rows_read - rows_clean - rows_quarantined AS rows_dropped_as_repeats FROM u
UNION ALL SELECT 'app_events', rows_read, rows_clean, rows_quarantined, rows_read - rows_clean - rows_quarantined FROM e
UNION ALL SELECT 'payments', rows_read, rows_clean, rows_quarantined, rows_read - rows_clean - rows_quarantined FROM p"""

VALIDATE_INPUTS = """
WITH u AS (SELECT * FROM app_users), e AS (SELECT * FROM app_events), p AS (SELECT * FROM payments),
ku AS (SELECT DISTINCT user_id FROM app_users),
checks AS (
    SELECT 'app_users' AS table_name, 'null_signup_date' AS rule, count_if(signup_date IS NULL) AS violations FROM u
    UNION ALL SELECT 'app_users', 'null_ab_group', count_if(ab_group IS NULL) FROM u
    UNION ALL SELECT 'app_users', 'unknown_ab_group', count_if(ab_group NOT IN ('control', 'test')) FROM u
    UNION ALL SELECT 'app_users', 'repeated_user_id',
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM u WHERE user_id IS NOT NULL
                                          GROUP BY user_id HAVING count(*) > 1))
    UNION ALL SELECT 'app_events', 'null_user_id', count_if(user_id IS NULL) FROM e
    UNION ALL SELECT 'app_events', 'null_event_time', count_if(event_time IS NULL) FROM e
    UNION ALL SELECT 'app_events', 'unknown_user',
        count_if(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ku)) FROM e
    UNION ALL SELECT 'app_events', 'unknown_event_name',
        count_if(event_name NOT IN ('visit', 'signup', 'onboarding_complete', 'add_payment_method', 'purchase',
                                    'app_open', 'screen_view', 'push_open', 'error', 'logout')) FROM e
    UNION ALL SELECT 'app_events', 'repeated_event_id',
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM e WHERE event_id IS NOT NULL
                                          GROUP BY event_id HAVING count(*) > 1))
    UNION ALL SELECT 'app_events', 'event_time_out_of_range',
        count_if(event_time < TIMESTAMP '2025-12-01 00:00:00' OR event_time >= TIMESTAMP '2026-07-01 00:00:00') FROM e
    UNION ALL SELECT 'payments', 'null_payment_date', count_if(payment_date IS NULL) FROM p
    UNION ALL SELECT 'payments', 'null_amount', count_if(amount IS NULL) FROM p
    UNION ALL SELECT 'payments', 'unknown_user',
        count_if(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ku)) FROM p
    UNION ALL SELECT 'payments', 'repeated_transaction_id',
        (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM p WHERE transaction_id IS NOT NULL
                                          GROUP BY transaction_id HAVING count(*) > 1))
    UNION ALL SELECT 'payments', 'negative_amount', count_if(amount < 0) FROM p
)
SELECT c.table_name, c.rule, CAST(c.violations AS BIGINT) AS violations, t.n AS table_rows
FROM checks c JOIN (
    SELECT 'app_users' AS table_name, count(*) AS n FROM app_users
    UNION ALL SELECT 'app_events', count(*) FROM app_events
    UNION ALL SELECT 'payments', count(*) FROM payments
) t USING (table_name)"""

_EDGE_SPACE = r"[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+"


def _variants(table: str, column: str, labels: tuple[str, ...]) -> str:
    known = ", ".join(f"'{v}'" for v in labels)
    canonical = f"lower(regexp_replace({column}, '^{_EDGE_SPACE}|{_EDGE_SPACE}$', '', 'g'))"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
        {canonical} AS canonical_value, count(*) AS rows, {canonical} IN ({known}) AS canonical_known
    FROM {table} WHERE {column} IS NOT NULL AND {column} <> {canonical} GROUP BY {column}"""


LABEL_VARIANTS_AUDIT = " UNION ALL ".join(
    [
        _variants("app_users", "ab_group", ("control", "test")),
        _variants("app_users", "channel", ("organic", "paid_search", "social_ads", "referral", "email")),
        _variants("app_users", "platform", ("web", "ios", "android")),
        _variants(
            "app_events",
            "event_name",
            ("visit", "signup", "onboarding_complete", "add_payment_method", "purchase", "app_open",
             "screen_view", "push_open", "error", "logout"),
        ),
        _variants("payments", "product_type", ("basic", "plus", "premium")),
    ]
)


def _ordered_step(prev: str, stage: str) -> str:
    return f"""(
    SELECT e.user_id, min(e.event_time) AS t, any_value(p.deadline) AS deadline
    FROM ev e JOIN {prev} p USING (user_id)
    WHERE e.event_name = '{stage}' AND e.event_time >= p.t AND e.event_time <= p.deadline
    GROUP BY e.user_id
)"""


ORDERED_FUNNEL = f"""
WITH ev AS (
    SELECT user_id, event_name, event_time FROM app_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      AND event_name IN ('visit', 'signup', 'onboarding_complete', 'add_payment_method', 'purchase')
),
step1 AS (SELECT user_id, min(event_time) AS t, min(event_time) + INTERVAL 7 DAY AS deadline
       FROM ev WHERE event_name = 'visit' GROUP BY user_id),
step2 AS {_ordered_step('step1', 'signup')},
step3 AS {_ordered_step('step2', 'onboarding_complete')},
step4 AS {_ordered_step('step3', 'add_payment_method')},
step5 AS {_ordered_step('step4', 'purchase')}
SELECT u.ab_group, count(*) AS users,
    count(step1.user_id) AS step_visit, count(step2.user_id) AS step_signup, count(step3.user_id) AS step_onboarding,
    count(step4.user_id) AS step_payment_method, count(step5.user_id) AS step_purchase
FROM {_USERS} u
LEFT JOIN step1 USING (user_id) LEFT JOIN step2 USING (user_id) LEFT JOIN step3 USING (user_id)
LEFT JOIN step4 USING (user_id) LEFT JOIN step5 USING (user_id)
GROUP BY u.ab_group"""

_CHANNEL_USERS = f"(SELECT * FROM {_ARM_USERS} WHERE channel IS NOT NULL)"
_CHANNEL_TABLE = f"""(
    SELECT channel,
        count_if(ab_group = 'control' AND is_buyer) AS a, count_if(ab_group = 'control' AND NOT is_buyer) AS b,
        count_if(ab_group = 'test' AND is_buyer) AS c, count_if(ab_group = 'test' AND NOT is_buyer) AS d,
        CAST(sum(CASE WHEN ab_group = 'control' THEN revenue END) AS DOUBLE) AS rc,
        CAST(sum(CASE WHEN ab_group = 'test' THEN revenue END) AS DOUBLE) AS rt
    FROM {_CHANNEL_USERS} GROUP BY channel
)"""
_CHANNEL_RANKED = f"""(
    SELECT channel, revenue, x, y,
        coalesce(sum(x) OVER w, 0) AS x_below, coalesce(sum(y) OVER w, 0) AS y_below
    FROM (SELECT channel, revenue, count_if(ab_group = 'control') AS x, count_if(ab_group = 'test') AS y
          FROM {_CHANNEL_USERS} GROUP BY channel, revenue)
    WINDOW w AS (PARTITION BY channel ORDER BY revenue ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

AB_TEST_BY_CHANNEL = f"""
WITH t AS (SELECT * FROM {_CHANNEL_TABLE}),
uplift AS (
    SELECT channel, 'purchase_conversion' AS metric, a / nullif(CAST(a + b AS DOUBLE), 0) AS control,
        c / nullif(CAST(c + d AS DOUBLE), 0) AS test_value FROM t
    UNION ALL
    SELECT channel, 'arpu', rc / nullif(a + b, 0), rt / nullif(c + d, 0) FROM t
),
chi AS (
    SELECT channel, {erfc_sql('sqrt(statistic / 2)')} AS p_value
    FROM (SELECT channel, {_yates_sql('a', 'b', 'c', 'd')} AS statistic FROM t)
),
s AS (
    SELECT channel, sum(CAST(x AS DOUBLE) * (y_below + y / 2.0)) AS u,
        CAST(sum(x) AS DOUBLE) AS n1, CAST(sum(y) AS DOUBLE) AS n2,
        sum(CAST(x + y AS DOUBLE) ^ 3 - (x + y)) AS ties
    FROM {_CHANNEL_RANKED} GROUP BY channel
),
z AS (
    SELECT channel, CASE WHEN n1 > 0 AND n2 > 0
        AND n1 * n2 / 12 * ((n1 + n2 + 1) - ties / ((n1 + n2) * (n1 + n2 - 1))) > 0
        THEN (abs(u - n1 * n2 / 2) - 0.5)
             / sqrt(n1 * n2 / 12 * ((n1 + n2 + 1) - ties / ((n1 + n2) * (n1 + n2 - 1)))) END AS z
    FROM s
),
mwu AS (SELECT channel, CASE WHEN z < 0 THEN 1.0 ELSE {erfc_sql('z / sqrt(2)')} END AS p_value FROM z),
tests AS (
    SELECT channel, 'purchase_conversion' AS metric, p_value, 'chi_square' AS statistical_test FROM chi
    UNION ALL SELECT channel, 'arpu', p_value, 'mann_whitney_u' FROM mwu
),
channels AS (
    SELECT DISTINCT channel, metric FROM app_users, (VALUES ('purchase_conversion'), ('arpu')) m(metric)
    WHERE channel IS NOT NULL
)
SELECT ch.channel, ch.metric, u.control, u.test_value,
    CASE WHEN u.control <> 0 THEN u.test_value / u.control - 1 END AS relative_uplift,
    ts.p_value, ts.statistical_test
FROM channels ch
LEFT JOIN uplift u ON u.channel = ch.channel AND u.metric = ch.metric
LEFT JOIN tests ts ON ts.channel = ch.channel AND ts.metric = ch.metric"""


def _pct_text(x: str) -> str:
    return f"(CAST(CAST(round(CAST({x} AS DECIMAL(38,12)) * 100, 2) AS DECIMAL(38,2)) AS VARCHAR) || '%')"


def _fixed_text(x: str, places: int) -> str:
    return f"CAST(CAST(round(CAST({x} AS DECIMAL(38,12)), {places}) AS DECIMAL(38,{places})) AS VARCHAR)"


EXECUTIVE_SUMMARY = f"""
WITH g AS ({GROUP_METRICS}), r AS ({AB_TEST_REPORT}), s AS ({TOP_SEGMENTS}),
n AS (
    SELECT
        (SELECT conversion_rate FROM g WHERE ab_group = 'control') AS control_conversion,
        (SELECT conversion_rate FROM g WHERE ab_group = 'test') AS test_conversion,
        (SELECT relative_uplift FROM r WHERE metric = 'purchase_conversion') AS conversion_uplift,
        (SELECT p_value FROM r WHERE metric = 'purchase_conversion') AS conversion_p_value,
        (SELECT arpu FROM g WHERE ab_group = 'control') AS control_arpu,
        (SELECT arpu FROM g WHERE ab_group = 'test') AS test_arpu,
        (SELECT relative_uplift FROM r WHERE metric = 'arpu') AS arpu_uplift,
        (SELECT p_value FROM r WHERE metric = 'arpu') AS arpu_p_value,
        (SELECT segment FROM s WHERE rank = 1) AS best_segment,
        (SELECT revenue FROM s WHERE rank = 1) AS best_segment_revenue
)
SELECT *,
    {_pct_text('control_conversion')} AS control_conversion_text,
    {_pct_text('test_conversion')} AS test_conversion_text,
    {_pct_text('conversion_uplift')} AS conversion_uplift_text,
    {_fixed_text('conversion_p_value', 4)} AS conversion_p_value_text,
    {_fixed_text('control_arpu', 2)} AS control_arpu_text,
    {_fixed_text('test_arpu', 2)} AS test_arpu_text,
    {_pct_text('arpu_uplift')} AS arpu_uplift_text,
    {_fixed_text('arpu_p_value', 4)} AS arpu_p_value_text,
    {_fixed_text('best_segment_revenue', 2)} AS best_segment_revenue_text
FROM n"""


GUARDRAIL_METRICS = f"""
WITH f AS (
    SELECT u.ab_group, coalesce(s.error, false) AS error, coalesce(s.logout, false) AS logout,
        coalesce(s.push_open, false) AS push_open
    FROM {_USERS} u LEFT JOIN (
        SELECT user_id, bool_or(event_name = 'error') AS error, bool_or(event_name = 'logout') AS logout,
            bool_or(event_name = 'push_open') AS push_open
        FROM app_events WHERE user_id IS NOT NULL GROUP BY user_id
    ) s USING (user_id)
    WHERE u.ab_group IN ('control', 'test')
), long AS (
    UNPIVOT f ON error, logout, push_open INTO NAME metric VALUE reached
), t AS (
    SELECT metric, count_if(ab_group = 'control') AS control_users, count_if(ab_group = 'test') AS test_users,
        count_if(ab_group = 'control' AND reached) AS a, count_if(ab_group = 'test' AND reached) AS c
    FROM long GROUP BY metric
), s AS (
    SELECT *, control_users - a AS b, test_users - c AS d,
        a / nullif(CAST(control_users AS DOUBLE), 0) AS control_rate,
        c / nullif(CAST(test_users AS DOUBLE), 0) AS test_rate
    FROM t
), x AS (
    SELECT *, {_yates_sql('a', 'b', 'c', 'd')} AS statistic FROM s
)
SELECT metric, control_users, test_users, control_rate, test_rate,
    CASE WHEN control_rate <> 0 THEN test_rate / control_rate - 1 END AS relative_uplift,
    statistic, {erfc_sql('sqrt(statistic / 2)')} AS p_value
FROM x"""


CONVERSION_BY_SIGNUP_WEEKDAY = f"""
WITH t AS (
    SELECT CAST(isodow(signup_date) AS INTEGER) AS signup_weekday,
        count_if(ab_group = 'control') AS control_users, count_if(ab_group = 'test') AS test_users,
        count_if(ab_group = 'control' AND is_buyer) AS a, count_if(ab_group = 'test' AND is_buyer) AS c
    FROM {_ARM_USERS} WHERE signup_date IS NOT NULL GROUP BY 1
), s AS (
    SELECT *, a / nullif(CAST(control_users AS DOUBLE), 0) AS control_conversion,
        c / nullif(CAST(test_users AS DOUBLE), 0) AS test_conversion,
        {_yates_sql('a', '(control_users - a)', 'c', '(test_users - c)')} AS statistic
    FROM t
)
SELECT signup_weekday, control_users, test_users, a AS control_buyers, c AS test_buyers,
    control_conversion, test_conversion,
    CASE WHEN control_conversion <> 0 THEN test_conversion / control_conversion - 1 END AS relative_uplift,
    {erfc_sql('sqrt(statistic / 2)')} AS p_value
FROM s"""


USER_SESSIONS = """
WITH e AS (
    SELECT user_id, event_time FROM app_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), g AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS opens
    FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
), s AS (
    SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM g
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
    date_diff('microsecond', min(event_time), max(event_time)) / 1e6 AS duration_seconds
FROM s GROUP BY user_id, session"""


MONTHLY_REVENUE_MOVEMENTS = """
WITH m AS (
    SELECT user_id, date_trunc('month', payment_date) AS month, sum(amount) AS r
    FROM payments WHERE payment_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
), months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m
), g AS (
    SELECT u.user_id, months.month, greatest(coalesce(m.r, 0), 0) AS r
    FROM (SELECT DISTINCT user_id FROM m) u CROSS JOIN months LEFT JOIN m USING (user_id, month)
), h AS (
    SELECT *, coalesce(lag(r) OVER w, 0) AS p, coalesce(max(r) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS known
    FROM g WINDOW w AS (PARTITION BY user_id ORDER BY month)
)
SELECT month, count_if(r > 0) AS payers, sum(r) AS revenue,
    sum(CASE WHEN NOT known THEN r ELSE 0 END) AS new_revenue,
    sum(CASE WHEN known AND p = 0 THEN r ELSE 0 END) AS returning_revenue,
    sum(CASE WHEN p > 0 AND r > p THEN r - p ELSE 0 END) AS expansion,
    sum(CASE WHEN r > 0 AND p > r THEN p - r ELSE 0 END) AS contraction,
    sum(CASE WHEN r = 0 THEN p ELSE 0 END) AS lost_revenue
FROM h GROUP BY month"""


UPLIFT_BY_WEEKS_SINCE_SIGNUP = f"""
WITH u AS (
    SELECT user_id, ab_group, date_trunc('week', signup_date) AS cohort
    FROM {_USERS} WHERE signup_date IS NOT NULL AND ab_group IN ('control', 'test')
), b AS (
    SELECT user_id, ab_group, least(greatest(date_diff('day', cohort, date_trunc('week', payment_date)) // 7, 0), 5) AS week_number
    FROM payments JOIN u USING (user_id) WHERE payment_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL HAVING sum(amount) > 0
), t AS (
    SELECT CAST(w AS INTEGER) AS week_number,
        (SELECT count(*) FROM b WHERE ab_group = 'control' AND b.week_number = w) AS a,
        (SELECT count(*) FROM b WHERE ab_group = 'test' AND b.week_number = w) AS c,
        (SELECT count(*) FROM u WHERE ab_group = 'control') AS n1,
        (SELECT count(*) FROM u WHERE ab_group = 'test') AS n2
    FROM range(6) AS weeks(w)
), x AS (
    SELECT *, a / nullif(CAST(n1 AS DOUBLE), 0) AS p1, c / nullif(CAST(n2 AS DOUBLE), 0) AS p2, {_yates_sql('a', '(n1 - a)', 'c', '(n2 - c)')} AS statistic
    FROM t
)
SELECT week_number, a AS control_buyers, c AS test_buyers, p1 AS control_conversion, p2 AS test_conversion,
    CASE WHEN p1 <> 0 THEN p2 / p1 - 1 END AS relative_uplift, {erfc_sql('sqrt(statistic / 2)')} AS p_value
FROM x"""


CUPED_ARPU_TEST = f"""
WITH f AS (
    SELECT u.ab_group, CAST(u.revenue AS DOUBLE) AS y, CAST(count(DISTINCT CAST(e.event_time AS DATE)) AS DOUBLE) AS x
    FROM {_ARM_USERS} u LEFT JOIN app_events e ON e.user_id = u.user_id AND e.event_name = 'app_open'
        AND CAST(e.event_time AS DATE) BETWEEN u.signup_date AND u.signup_date + 6
    WHERE u.signup_date IS NOT NULL GROUP BY u.user_id, u.ab_group, u.revenue
), k AS (
    SELECT avg(x) AS mean_x, CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) ELSE 0 END AS theta FROM f
), v AS (
    SELECT 'unadjusted' AS method, ab_group, y AS v FROM f
    UNION ALL SELECT 'cuped', ab_group, y - theta * (x - mean_x) FROM f, k
), a AS (
    SELECT method, avg(v) FILTER (ab_group = 'control') AS control, avg(v) FILTER (ab_group = 'test') AS test_value,
        sqrt(var_samp(v) FILTER (ab_group = 'control') / count_if(ab_group = 'control')
            + var_samp(v) FILTER (ab_group = 'test') / count_if(ab_group = 'test')) AS standard_error
    FROM v GROUP BY method
), d AS (
    SELECT *, test_value - control AS difference, abs(test_value - control) / (nullif(standard_error, 0) * sqrt(2)) AS z FROM a
)
SELECT method, control, test_value, difference, standard_error, difference - 1.959964 * standard_error AS ci_low,
    difference + 1.959964 * standard_error AS ci_high, {erfc_sql('z')} AS p_value
FROM d"""


def _canonical(column: str) -> str:
    return f"lower(regexp_replace({column}, '^{_EDGE_SPACE}|{_EDGE_SPACE}$', '', 'g'))"


CLEAN_USER_FACTS = f"""
WITH e AS (
    SELECT user_id, event_time, {_canonical('event_name')} AS name FROM app_events
    WHERE event_time >= TIMESTAMP '2025-12-01 00:00:00' AND event_time <= ingested_at
), s AS (
    SELECT user_id, min(event_time) FILTER (name = 'visit') AS visited_at, min(event_time) FILTER (name = 'signup') AS signed_up_at,
        min(event_time) FILTER (name = 'onboarding_complete') AS onboarded_at,
        min(event_time) FILTER (name = 'add_payment_method') AS payment_method_at,
        min(event_time) FILTER (name = 'purchase') AS purchased_at
    FROM e GROUP BY user_id
), p AS (
    SELECT user_id, count(*) AS payments, coalesce(sum(amount), 0) AS revenue FROM (SELECT DISTINCT * FROM payments) GROUP BY user_id
)
SELECT u.user_id, signup_date, {_canonical('ab_group')} AS ab_group, {_canonical('channel')} AS channel,
    {_canonical('platform')} AS platform, region, age_group,
    visited_at, signed_up_at, onboarded_at, payment_method_at, purchased_at,
    coalesce(payments, 0) AS payments, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, coalesce(revenue, 0) > 0 AS is_buyer
FROM {_USERS} u LEFT JOIN s USING (user_id) LEFT JOIN p USING (user_id)"""

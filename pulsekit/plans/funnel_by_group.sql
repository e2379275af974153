-- The arm funnel as one SQL statement over the views users and events.
-- A user counts at a stage when any of their events has that name; rates
-- divide by all users of the arm and round half-up on the exact fraction.
WITH stage_flags AS (
    SELECT
        user_id,
        bool_or(event_name = 'visit')               AS visited,
        bool_or(event_name = 'signup')              AS signed_up,
        bool_or(event_name = 'onboarding_complete') AS onboarded,
        bool_or(event_name = 'add_payment_method')  AS added_payment,
        bool_or(event_name = 'purchase')            AS buyers
    FROM events
    WHERE user_id IS NOT NULL
      AND event_name IN ('visit', 'signup', 'onboarding_complete', 'add_payment_method', 'purchase')
    GROUP BY user_id
),
distinct_users AS (
    SELECT user_id, first(ab_group) AS ab_group
    FROM users
    GROUP BY user_id
),
counts AS (
    SELECT
        u.ab_group,
        count(*)                                      AS users,
        count_if(coalesce(f.visited, false))          AS visited,
        count_if(coalesce(f.signed_up, false))        AS signed_up,
        count_if(coalesce(f.onboarded, false))        AS onboarded,
        count_if(coalesce(f.added_payment, false))    AS added_payment,
        count_if(coalesce(f.buyers, false))           AS buyers
    FROM distinct_users u
    LEFT JOIN stage_flags f ON u.user_id = f.user_id
    GROUP BY u.ab_group
)
SELECT
    ab_group,
    users,
    visited,
    signed_up,
    onboarded,
    added_payment,
    buyers,
    CAST((onboarded * 20000 + users) div (2 * users) AS DOUBLE) / 10000.0     AS onboarding_rate,
    CAST((added_payment * 20000 + users) div (2 * users) AS DOUBLE) / 10000.0 AS payment_method_rate,
    CAST((buyers * 20000 + users) div (2 * users) AS DOUBLE) / 10000.0        AS purchase_conversion
FROM counts
ORDER BY ab_group

"""Each user's chance of becoming a buyer, from their first days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.models.features import ATTRIBUTES, BEHAVIOUR, dated_users, early_behaviour, fit_chance, in_holdout, with_chance
from pulsekit.operators.users import with_revenue
from pulsekit.sources.storage import kept

#: Days of behaviour, the day of signup included.
DAYS = 3


def purchase_propensity(app_users: DataFrame, app_events: DataFrame, payments: DataFrame, days: int = DAYS) -> DataFrame:
    """``user_id, score, in_holdout`` of every user with a signup date.

    ``score`` is the chance that the user's payments sum to more than zero. It
    is learned from users outside the holdout and uses no payment as a feature.
    Arms other than control and test count as half.
    """
    users = early_behaviour(dated_users(app_users), app_events, days).fillna(0.5, subset=["in_test"])
    rows = kept(with_revenue(users, payments).withColumn("buys", F.col("is_buyer").cast("double")), "purchase_propensity_model")
    columns = [*ATTRIBUTES, *BEHAVIOUR, "in_test"]
    model = fit_chance(rows.where(~in_holdout()), columns, "buys")
    return with_chance(rows, model, columns, "score").select("user_id", "score", in_holdout().alias("in_holdout"))

"""When users stop opening the app: the chance of each week being the last, from the first two weeks.

Many users signed up too recently to tell whether they are gone. They count
for every week they were seen to survive, and for no later one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.models.features import ATTRIBUTES, BEHAVIOUR, dated_users, early_behaviour, fit_chance, in_holdout, with_chance
from pulsekit.operators.clean import possible_time
from pulsekit.operators.quality import canonical_label
from pulsekit.sources.storage import kept

#: Weeks of behaviour that the model sees.
SEEN_WEEKS = 2
#: The last week whose end is forecast, counted from signup.
LAST_WEEK = 6
#: Users count as gone after this many days without opening the app.
QUIET_DAYS = 14


def followed_users(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """Users with their early behaviour, ``last_week`` and ``known_weeks``.

    ``last_week`` is the week of the last app opening, at least ``SEEN_WEEKS``.
    ``known_weeks`` says up to which week the log is long enough to tell
    whether it was the last.
    """
    possible = app_events.where(possible_time())
    log_end = possible.agg(F.max(F.to_date("event_time"))).first()[0]
    users = dated_users(app_users).fillna(0.5, subset=["in_test"])
    opens = possible.where(canonical_label(F.col("event_name")) == "app_open").groupBy("user_id").agg(F.max(F.to_date("event_time")).alias("last_open"))
    week = F.floor(F.datediff("last_open", "signup_date") / 7).cast("int") + 1
    known = F.floor((F.datediff(F.lit(log_end), "signup_date") + 1 - QUIET_DAYS) / 7).cast("int")
    users = early_behaviour(users, app_events, 7 * SEEN_WEEKS).join(opens, "user_id", "left")
    return users.withColumn("last_week", F.greatest(week, F.lit(SEEN_WEEKS))).withColumn("known_weeks", F.coalesce(known, F.lit(0))).drop("last_open")


def user_weeks(users: DataFrame) -> DataFrame:
    """One row for each week that could have been a user's last and of which that is known: ``week, stops`` (0 or 1)."""
    until = F.least("last_week", "known_weeks", F.lit(LAST_WEEK))
    weeks = F.when(until >= SEEN_WEEKS, F.sequence(F.lit(SEEN_WEEKS), until))
    return with_week(users.withColumn("week", F.explode(weeks))).withColumn("stops", (F.col("week") == F.col("last_week")).cast("double"))


def with_week(rows: DataFrame) -> DataFrame:
    """Adds a 0/1 column for each week but the first, so every week has a level of its own."""
    return rows.withColumns({f"week_{w}": (F.col("week") == w).cast("double") for w in range(SEEN_WEEKS + 1, LAST_WEEK + 1)})


def observed_survival(users: DataFrame) -> DataFrame:
    """``week, at_risk, stopped, survival``: the share still opening the app after each week, among all who were followed that far."""
    weeks = user_weeks(users).groupBy("week").agg(F.count("*").alias("at_risk"), F.sum("stops").cast("long").alias("stopped"))
    # At most one row a week is left here.
    stay = F.collect_list(F.struct("week", "at_risk", "stopped"))
    rows = weeks.agg(F.sort_array(stay).alias("w")).select(F.posexplode("w").alias("at", "own"), "w")
    share = F.aggregate(F.slice("w", 1, F.col("at") + 1), F.lit(1.0), lambda s, x: s * (1 - x["stopped"] / x["at_risk"]))
    return rows.select("own.*", share.alias("survival"))


def churn_risk(app_users: DataFrame, app_events: DataFrame) -> DataFrame:
    """One row per user with a signup date.

    * ``churn_risk``: chance that the app is never opened after the second week
    * ``survival``: chances of opening it again after week 2, 3, ... ``LAST_WEEK``
    * ``stopped``: whether the user did stop after the second week; null if it is too early to say
    * ``in_holdout``: whether the user was kept out of training
    """
    users = kept(followed_users(app_users, app_events), "churn_risk_model")
    weeks = range(SEEN_WEEKS, LAST_WEEK + 1)
    columns = [*ATTRIBUTES, *BEHAVIOUR, "in_test", *(f"week_{w}" for w in weeks if w > SEEN_WEEKS)]
    model = fit_chance(user_weeks(users.where(~in_holdout())), columns, "stops")
    every = with_week(users.withColumn("week", F.explode(F.array(*map(F.lit, weeks)))))
    hazards = with_chance(every, model, columns, "hazard").groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("week", "hazard")))["hazard"].alias("h"), F.first("last_week").alias("last_week"), F.first("known_weeks").alias("known_weeks"))
    return hazards.select(
        "user_id",
        F.col("h")[0].alias("churn_risk"),
        F.array(*(_survived(F.col("h"), i + 1) for i in range(len(weeks)))).alias("survival"),
        F.when(F.col("known_weeks") >= SEEN_WEEKS, F.col("last_week") <= SEEN_WEEKS).alias("stopped"),
        in_holdout().alias("in_holdout"),
    )


def _survived(hazards: Column, weeks: int) -> Column:
    return F.aggregate(F.slice(hazards, 1, weeks), F.lit(1.0), lambda s, h: s * (1 - h))

"""What is known of a user after a few days: attributes, and behaviour up to a cut in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.quality import canonical_label
from pulsekit.operators.users import distinct_users
from pulsekit.schemas import CHANNELS, EVENT_NAMES, PLATFORMS, TEST

AGE_GROUPS = ("18-24", "25-34", "35-44", "45+")

#: Behaviour: events by name (on a log scale), days with an event, and the last of these days.
BEHAVIOUR = (*(f"did_{name}" for name in EVENT_NAMES), "active_days", "last_day")

#: Attributes as 0 or 1; a missing or unknown label is all zeros.
ATTRIBUTES = (*(f"channel_{c}" for c in CHANNELS), *(f"platform_{p}" for p in PLATFORMS), *(f"age_{i}" for i in range(len(AGE_GROUPS))))


def in_holdout() -> Column:
    """Every tenth user id is kept out of all training."""
    return F.col("user_id") % 10 == 0


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over all shuffle partitions, each of which stays a task of its own.

    Counts by user take many times the memory of the shuffled rows they come
    from. Adaptive execution goes by the size of those rows and would join
    partitions into tasks that hold ever more users as the tables grow.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def dated_users(app_users: DataFrame) -> DataFrame:
    """``user_id, signup_date, in_test`` and the attributes of every user with a signup date.

    ``in_test`` is null where the arm is neither control nor test once case and outer white space are removed.
    """
    arm = canonical_label(F.col("ab_group"))
    known = {
        "in_test": F.when(arm.isin(TEST, "control"), (arm == TEST).cast("double")),
        **{f"channel_{c}": canonical_label(F.col("channel")) == c for c in CHANNELS},
        **{f"platform_{p}": canonical_label(F.col("platform")) == p for p in PLATFORMS},
        **{f"age_{i}": F.col("age_group") == a for i, a in enumerate(AGE_GROUPS)},
    }
    flags = [known["in_test"].alias("in_test"), *(F.coalesce(known[a], F.lit(False)).cast("double").alias(a) for a in ATTRIBUTES)]
    return distinct_users(dealt_out(app_users.where("signup_date is not null"), "user_id")).select("user_id", "signup_date", *flags)


def early_behaviour(users: DataFrame, app_events: DataFrame, days: int) -> DataFrame:
    """Adds ``BEHAVIOUR`` before midnight ``days`` days after signup; users without events have zeros.

    Events are first counted by user and day, so a user with millions of events
    joins as a few hundred rows. They are dealt out before that: most users have
    few events a day, so counting where the events are read would hold nearly
    as many rows as there are events. Both joins look users up by id instead of
    sorting: a user has one row there, so the tables looked into stay small.
    """
    place = F.array_position(F.array(*map(F.lit, EVENT_NAMES)), canonical_label(F.col("event_name")))
    events = app_events.where("user_id is not null and event_time is not null").select("user_id", F.to_date("event_time").alias("day"), place.cast("int").alias("name"))
    daily = dealt_out(events, "user_id", "day").groupBy("user_id", "day").agg(*(F.count_if(F.col("name") == i).alias(name) for i, name in enumerate(EVENT_NAMES, 1)))
    age = F.datediff("day", "signup_date")
    # A visit comes shortly before the signup; anything much earlier is a wrong clock.
    early = daily.join(users.select("user_id", "signup_date").hint("shuffle_hash"), "user_id").where(age.between(-30, days - 1))
    measured = early.groupBy("user_id").agg(
        *(F.log1p(F.sum(name)).alias(f"did_{name}") for name in EVENT_NAMES),
        F.count("*").cast("double").alias("active_days"),
        F.greatest(F.max(age), F.lit(0)).cast("double").alias("last_day"),
    )
    return users.join(measured.hint("shuffle_hash"), "user_id", "left").fillna(0.0, subset=list(BEHAVIOUR))


def assembled(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the columns as one vector ``features``."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows)


def fit_chance(rows: DataFrame, columns: Sequence[str], label: str) -> LogisticRegressionModel | float:
    """A logistic regression of a 0/1 label; the plain share of ones if the rows hold one kind of label only."""
    labels = rows.agg(F.min(label), F.max(label)).first()
    if labels[0] == labels[1]:
        return float(labels[0] or 0.0)
    model = LogisticRegression(labelCol=label, regParam=1e-4, maxIter=60, probabilityCol="chance", rawPredictionCol="raw", predictionCol="class")
    return model.fit(assembled(rows, columns).select("features", label))


def with_chance(rows: DataFrame, model: LogisticRegressionModel | float, columns: Sequence[str], name: str) -> DataFrame:
    """``rows`` with the model's chance of a 1 in column ``name``."""
    if isinstance(model, float):
        return rows.withColumn(name, F.lit(model))
    # The model's formula as a column: no vectors have to be built to score a row.
    terms = (F.col(f"`{c}`") * float(weight) for c, weight in zip(columns, model.coefficients, strict=True))
    return rows.withColumn(name, 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept))))))

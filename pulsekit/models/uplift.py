"""How much the test arm raises each user's chance of buying.

Nobody is seen in both arms, so effects are estimated from scores that are
right on average: the difference of two predicted chances, corrected by what
the user really did. Users are dealt into three folds, and a user's effect
comes from models that never saw that user's outcome.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.models.features import ATTRIBUTES, BEHAVIOUR, assembled, dated_users, early_behaviour, fit_chance, with_chance
from pulsekit.operators.users import with_revenue
from pulsekit.sources.storage import kept

FOLDS = 3

#: Behaviour up to the end of the day of signup, when the arm has hardly had time to change it.
DAYS = 1


def user_effects(users: DataFrame, columns: Sequence[str], treated: str, outcome: str) -> DataFrame:
    """Adds ``uplift``, the user's expected effect, and ``effect_score``, an unbiased but noisy measurement of it.

    ``treated`` and ``outcome`` are 0 or 1, and treatment is dealt at random.
    Averages of ``effect_score`` over any group chosen by ``uplift`` show what
    the treatment really did there. Rows need a ``user_id``.
    """
    rows = users.withColumn("fold", F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)).cast("int"))
    share = rows.agg(F.avg(treated)).first()[0]
    if not share or share == 1:
        return users.withColumn("uplift", F.lit(None).cast("double")).withColumn("effect_score", F.lit(None).cast("double"))
    crossed = [f"treated {i}" for i in range(len(columns))]

    def in_arm(frame: DataFrame, arm: object) -> DataFrame:
        arm = F.lit(arm) if isinstance(arm, float) else F.col(arm)
        return frame.withColumns({"arm": arm, **{name: arm * F.col(c) for name, c in zip(crossed, columns, strict=True)}})

    scored = []
    for fold in range(FOLDS):
        inputs = [*columns, "arm", *crossed]
        model = fit_chance(in_arm(rows.where(F.col("fold") == fold), treated), inputs, outcome)
        others = rows.where(F.col("fold") != fold)
        for arm, name in ((1.0, "if treated"), (0.0, "if not")):
            others = with_chance(in_arm(others, arm).select(*others.columns, "arm", *crossed), model, inputs, name).drop("arm", *crossed)
        missed = F.when(F.col(treated) == 1, (F.col(outcome) - F.col("if treated")) / share).otherwise((F.col("if not") - F.col(outcome)) / (1 - share))
        scored.append(others.select(*rows.columns, F.lit(fold).alias("judge"), (F.col("if treated") - F.col("if not") + missed).alias("score")))
    scored = kept(reduce(DataFrame.unionByName, scored), "user_effects")

    effects = []
    for fold in range(FOLDS):
        learn = scored.where((F.col("fold") != fold) & (F.col("judge") != fold))
        model = LinearRegression(labelCol="score", predictionCol="uplift", regParam=0.01, solver="normal").fit(assembled(learn, columns).select("features", "score"))
        # Two models judged each user; either score would do, and their mean varies less.
        own = scored.where(F.col("fold") == fold)
        mean = own.groupBy("user_id").agg(F.avg("score").alias("effect_score"))
        first = own.where(F.col("judge") == (fold + 1) % FOLDS)
        effects.append(model.transform(assembled(first, columns)).join(mean, "user_id").select(*users.columns, "uplift", "effect_score"))
    return reduce(DataFrame.unionByName, effects)


def gain_curve(effects: DataFrame, steps: int = 10) -> DataFrame:
    """``top_share, users, effect``: the measured mean effect among the users with the highest ``uplift``.

    Ranking at random would give the same effect at every share.
    """
    cuts = effects.approxQuantile("uplift", [1 - (i + 1) / steps for i in range(steps - 1)], 0.001)
    tops = [effects.where(F.col("uplift") >= cut) for cut in cuts] + [effects]
    rows = [top.agg(F.lit((i + 1) / steps).alias("top_share"), F.count("*").alias("users"), F.avg("effect_score").alias("effect")) for i, top in enumerate(tops)]
    return reduce(DataFrame.unionByName, rows)


def treatment_effect_by_user(app_users: DataFrame, app_events: DataFrame, payments: DataFrame) -> DataFrame:
    """``user_id, in_test, bought, uplift, effect_score`` of every dated user of the two arms."""
    users = early_behaviour(dated_users(app_users).where("in_test is not null"), app_events, DAYS)
    users = kept(with_revenue(users, payments).withColumn("bought", F.col("is_buyer").cast("double")), "treatment_effect_by_user_model")
    found = user_effects(users, [*ATTRIBUTES, *BEHAVIOUR], "in_test", "bought")
    return found.select("user_id", F.col("in_test").cast("boolean").alias("in_test"), F.col("bought").cast("boolean").alias("bought"), "uplift", "effect_score")

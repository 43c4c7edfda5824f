"""Learned views of the ball grain: chase win probability, player roles and adjusted ratings.

All use Spark MLlib estimators, which train with distributed passes over
the examples (gradient aggregation for logistic regression, per-partition
assignment sums for k-means); only model coefficients and the k centroids
reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.records import ball_total, is_legal, played_balls
from crease.sources.tables import stored

#: Legal balls in a T20 innings, and wickets a side can lose.
T20_BALLS = 120
WICKETS = 10

STATE_FEATURES = ("runs_needed", "balls_left", "wickets_left", "required_rate", "pressure")


def chase_states(balls: DataFrame, results: DataFrame) -> DataFrame:
    """The state after every second-innings ball of T20 chases with a stated winner.

    ``results`` are match-result rows (first and second team, first-innings
    runs, stated winner). The running score and balls are windows over the
    match-partitioned balls, so no shuffle is added.
    """
    chases = results.filter(F.col("stated_winner").isNotNull()).select(
        "match_id", "first_runs", "second_team", (F.col("stated_winner") == F.col("second_team")).cast("double").alias("label")
    )
    second = played_balls(balls).filter((F.col("innings_no") == 2) & (F.col("match_type") == "T20"))
    upto = Window.partitionBy("match_id", "innings_no").orderBy("over", "ball_no").rowsBetween(Window.unboundedPreceding, 0)
    fallen = F.size(F.filter("wickets", lambda w: ~F.coalesce(w["kind"] == "retired hurt", F.lit(False))))
    state = second.select(
        "match_id", "over", "ball_no", "season",
        F.sum(ball_total()).over(upto).alias("_scored"),
        F.sum(F.when(is_legal(), 1).otherwise(0)).over(upto).alias("_legal"),
        F.sum(fallen).over(upto).alias("_fallen"),
    ).join(chases, "match_id")
    runs_needed = (F.col("first_runs") + 1 - F.col("_scored")).cast("bigint")
    balls_left = F.greatest(F.lit(T20_BALLS) - F.col("_legal"), F.lit(0)).cast("bigint")
    wickets_left = F.greatest(F.lit(WICKETS) - F.col("_fallen"), F.lit(0)).cast("bigint")
    out = state.select(
        "match_id", "over", "ball_no", "season", "label",
        runs_needed.alias("runs_needed"), balls_left.alias("balls_left"), wickets_left.alias("wickets_left"),
    )
    return out.withColumn(
        "required_rate", 6.0 * F.greatest(F.col("runs_needed"), F.lit(0)) / (F.col("balls_left") + 1)
    ).withColumn("pressure", F.col("required_rate") / (F.col("wickets_left") + 1))


def _decided(df: DataFrame):
    won = F.col("runs_needed") <= 0
    lost = (F.col("runs_needed") > 0) & ((F.col("balls_left") <= 0) | (F.col("wickets_left") <= 0))
    return won, lost


def win_probability(states: DataFrame, train_until: int = 2020, score_from: int = 2021) -> DataFrame:
    """Fit a logistic model on chases up to ``train_until`` and score later seasons.

    A finished chase is decided by the rules (target reached: 1; balls or
    wickets exhausted short of it: 0); the model scores every other state.
    """
    assembler = VectorAssembler(inputCols=list(STATE_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_prob", maxIter=100, regParam=1e-4)
    train = states.filter(F.col("season") <= train_until)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(states.filter(F.col("season") >= score_from))
    won, lost = _decided(scored)
    p = F.when(won, 1.0).when(lost, 0.0).otherwise(vector_to_array("_prob")[1])
    return scored.select(
        "match_id", "over", "ball_no", "runs_needed", "balls_left", "wickets_left", p.alias("p_win"), "label"
    )


def held_out_quality(scored: DataFrame, base_rate: float) -> dict[str, float]:
    """Log-loss of the scores and of the constant base rate, and the ROC area."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    eps = 1e-12
    p = F.least(F.greatest(F.col("p_win"), F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    bl = -(F.col("label") * F.log(F.lit(base_rate)) + (1 - F.col("label")) * F.log(F.lit(1 - base_rate)))
    row = scored.agg(F.avg(ll).alias("ll"), F.avg(bl).alias("bl")).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_win", labelCol="label").evaluate(scored)
    return {"log_loss": float(row["ll"]), "base_log_loss": float(row["bl"]), "auc": float(auc)}


ROLE_FEATURES = ("bat_runs_per_innings", "bat_strike_rate", "bowl_balls_per_innings", "bowl_wickets_per_innings",
                 "bowl_economy")


def career_features(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Per player, batting and bowling figures over all match types (0 where a side is missing)."""
    bat = batting.groupBy(F.col("batter").alias("player")).agg(
        F.sum("innings").alias("bat_innings"), F.sum("runs").alias("bat_runs"), F.sum("balls").alias("bat_balls")
    )
    bowl = bowling.groupBy(F.col("bowler").alias("player")).agg(
        F.sum("innings").alias("bowl_innings"), F.sum("legal_balls").alias("bowl_balls"),
        F.sum("runs_conceded").alias("bowl_runs"), F.sum("wickets").alias("bowl_wickets"),
    )
    j = bat.join(bowl, "player", "full").na.fill(0)

    def ratio(a, b, scale=1.0):
        return F.when(F.col(b) > 0, scale * F.col(a) / F.col(b)).otherwise(0.0)

    return j.select(
        "player", "bat_innings", "bowl_innings",
        ratio("bat_runs", "bat_innings").alias("bat_runs_per_innings"),
        ratio("bat_runs", "bat_balls", 100.0).alias("bat_strike_rate"),
        ratio("bowl_balls", "bowl_innings").alias("bowl_balls_per_innings"),
        ratio("bowl_wickets", "bowl_innings").alias("bowl_wickets_per_innings"),
        ratio("bowl_runs", "bowl_balls", 6.0).alias("bowl_economy"),
    )


def role_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means over standardised career figures, clusters named by their centroids.

    The cluster whose centroid leans most to bowling is ``bowler``, most to
    batting ``batter``, the strongest at both of the rest ``all-rounder``,
    and any other ``lower order``.
    """
    # Scaling, each pass of the clustering and the result read the features.
    features = stored(features, "career_features")
    assembler = VectorAssembler(inputCols=list(ROLE_FEATURES), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    km = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed)
    model = Pipeline(stages=[assembler, scaler, km]).fit(features)
    centers = model.stages[-1].clusterCenters()
    bat = {i: float(c[0] + c[1]) for i, c in enumerate(centers)}
    bowl = {i: float(c[2] + c[3] - c[4]) for i, c in enumerate(centers)}
    names: dict[int, str] = {}
    left = set(bat)
    for label, score in (
        ("bowler", lambda i: bowl[i] - bat[i]),
        ("batter", lambda i: bat[i] - bowl[i]),
        ("all-rounder", lambda i: bat[i] + bowl[i]),
    ):
        if left:
            best = max(left, key=score)
            names[best] = label
            left.discard(best)
    for i in left:
        names[i] = "lower order"
    role = F.create_map(*[x for i, n in names.items() for x in (F.lit(i), F.lit(n))])
    out = model.transform(features)
    return out.select("player", F.col("cluster").cast("int").alias("cluster"), role[F.col("cluster")].alias("role"),
                      *ROLE_FEATURES)


def opposition_adjusted_ratings(balls: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Runs per 100 balls of batters and bowlers with the strength of their opponents taken out.

    In each match type a ball's runs are a mean plus an effect of its batter
    and one of its bowler, all fitted together by least squares with
    ``penalty`` on the squares of the effects. Balls of one pair count as one
    weighted row, so the fit works on far fewer rows than there are balls.
    """
    known = played_balls(balls).filter(
        "batter is not null and bowler is not null and runs is not null and coalesce(extras_wides, 0) <= 0"
    )
    pairs = stored(
        known.groupBy("match_type", "batter", "bowler").agg(F.count(F.lit(1)).alias("balls"), F.avg("runs").alias("mean")), "batter_bowler_pairs"
    )
    sides = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("player")) for role in ("batter", "bowler")])
    players = pairs.select("match_type", "balls", F.inline(sides)).groupBy("match_type", "role", "player").agg(F.sum("balls").alias("balls"))
    place = F.row_number().over(Window.partitionBy("match_type", "role").orderBy("player")) - 1
    players = stored(players.withColumn("place", place), "rated_players")
    kinds = players.groupBy("match_type").agg(
        *[F.sum((F.col("role") == role).cast("int")).alias(f"{role}s") for role in ("batter", "bowler")]
    )
    ratings = [players.select("match_type", "role", "player", "balls", F.lit(None).cast("double").alias("rating")).limit(0)]
    # The index after the last player stands for none.
    encoder = OneHotEncoder(inputCols=["batter_at", "bowler_at"], outputCols=["batter_is", "bowler_is"], dropLast=True)
    assembler = VectorAssembler(inputCols=["is_ball", "batter_is", "bowler_is"], outputCol="players")
    fit = LinearRegression(featuresCol="players", labelCol="mean", weightCol="balls", fitIntercept=False, solver="l-bfgs", tol=1e-12, maxIter=1000)
    for kind in kinds.collect():
        own, cells = (df.filter(F.col("match_type").eqNullSafe(kind["match_type"])) for df in (players, pairs))
        none = {"batter": kind["batters"], "bowler": kind["bowlers"]}
        at = {role: F.when(F.col("role") == role, F.col("place")).otherwise(n).alias(f"{role}_at") for role, n in none.items()}
        # One more row for each player, without the mean: an effect of 0 seen in ``penalty`` balls is the penalty.
        pulls = own.select(F.lit(0.0).alias("is_ball"), *at.values(), F.lit(0.0).alias("mean"), F.lit(float(penalty)).alias("balls"))
        for role in none:
            cells = cells.join(own.filter(F.col("role") == role).select(F.col("player").alias(role), F.col("place").alias(f"{role}_at")), role)
        cells = cells.select(F.lit(1.0).alias("is_ball"), *[f"{role}_at" for role in none], "mean", F.col("balls").cast("double").alias("balls"))
        mean, *effects = Pipeline(stages=[encoder, assembler, fit]).fit(cells.union(pulls)).stages[-1].coefficients.toArray().tolist()
        found = players.sparkSession.createDataFrame(list(enumerate(effects)), "effect_at int, effect double")
        place = F.col("place") + F.when(F.col("role") == "bowler", kind["batters"]).otherwise(0)
        rating = (100 * (F.lit(mean) + F.col("effect"))).alias("rating")
        ratings.append(own.join(found, place == F.col("effect_at")).select("match_type", "role", "player", "balls", rating))
    return reduce(DataFrame.union, ratings)

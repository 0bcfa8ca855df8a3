"""Logistic regression model for the probability that a user completes a started game."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame

from playshelf.functions import named_exprs
from playshelf.functions.predicates import PLAYED, RECENTLY_PLAYED
from playshelf.learning import held_out
from playshelf.operators.catalog import deduplicate_games
from playshelf.operators.skew import lookup_join

_LOG_MINUTES = "ln(playtime_forever)"
_STARTED = f"({PLAYED} AND broken = 0 AND endless = 0)"


def _completion_log_odds_sql(entity: str) -> str:
    """Return SQL for the smoothed leave-one-out log-odds of completion over a user's or game's training examples."""
    positives = f"{entity}_completed - if(trains, completed, 0)"
    negatives = f"{entity}_examples - {entity}_completed - if(trains, 1 - completed, 0)"
    return f"ln(({positives} + 1) / ({negatives} + 1))"


_RELATIVE_LOG_MINUTES = f"coalesce({_LOG_MINUTES} - try_divide(game_log_minutes - {_LOG_MINUTES}, game_players - 1), 0)"

FEATURES = {
    "log_minutes": _LOG_MINUTES,
    "log_minutes_squared": f"pow({_LOG_MINUTES} - 5, 2)",
    "past_first_hours": f"tanh({_LOG_MINUTES} - 5)",
    "above_other_players": f"tanh({_RELATIVE_LOG_MINUTES})",
    "above_own_games": f"{_LOG_MINUTES} - user_log_minutes / user_players",
    "user_odds": _completion_log_odds_sql("user"),
    "game_odds": _completion_log_odds_sql("game"),
    "log_players": "ln(game_players)",
    "log_started": "ln(user_players)",
    "is_recent": f"int({RECENTLY_PLAYED})",
    "is_selected": "selected",
    "costs_nothing": "int(is_free <=> true)",
    "critics_liking": "coalesce((metacritic_score - 70) / 10, 0)",
}


def _build_stat_aggregates(entity: str, train_filter: str) -> list[Column]:
    """Build aggregates over a user's or game's started rows. Label counts only use rows matching ``train_filter``."""
    aggregates = {
        "players": f"count_if({_STARTED})",
        "log_minutes": f"sum(if({_STARTED}, {_LOG_MINUTES}, 0))",
        "examples": f"count_if({_STARTED} AND {train_filter})",
        "completed": f"count_if({_STARTED} AND {train_filter} AND completed = 1)",
    }
    return named_exprs(**{f"{entity}_{name}": sql for name, sql in aggregates.items()})


def build_training_examples(library: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build features and a ``held_out`` flag for the started, finishable games of users who track completions.

    ``trains`` is true if the example is not held out and its user has completed a game outside the holdout set.
    To avoid label leakage, neither ``trains`` nor any feature depends on a held-out label, and no feature depends
    on the row's own label.
    """
    rows = library.selectExpr("*", f"{held_out('user_id', 'game_id')} AS held_out")
    completion_flags = named_exprs(
        keeps_list="max(completed) = 1",
        shows_list="bool_or(completed = 1 AND NOT held_out)",
    )
    user_stats = rows.groupBy("user_id").agg(
        *_build_stat_aggregates("user", "NOT held_out"), *completion_flags
    )
    started = lookup_join(
        rows.filter(_STARTED), user_stats.filter("keeps_list"), ["user_id"], "left"
    )
    started = started.selectExpr("*", "shows_list AND NOT held_out AS trains")
    game_stats = (
        started.groupBy("game_id")
        .agg(*_build_stat_aggregates("game", "trains"))
        .join(
            deduplicate_games(catalog, "is_free", "metacritic_score"), "game_id", "left"
        )
    )
    examples = lookup_join(started.filter("keeps_list"), game_stats, ["game_id"])
    return examples.select(
        "user_id",
        "game_id",
        "completed",
        "held_out",
        "trains",
        *named_exprs(**FEATURES),
    )


def fit(examples: DataFrame) -> PipelineModel | None:
    """Fit the model on the training examples. Return None if there are none."""
    training = examples.filter("trains")
    if training.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(
        labelCol="completed", family="binomial", regParam=1e-3, maxIter=40, tol=1e-4
    )
    return Pipeline(stages=[assembler, regression]).fit(training)


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Compute each example's completion ``probability`` as a plain SQL expression, or 0.5 if there is no model."""
    log_odds = ["0D"]
    if model is not None:
        regression = model.stages[-1]
        terms = (
            f"{weight}D * {name}"
            for name, weight in zip(FEATURES, regression.coefficients.toArray())
        )
        log_odds = [f"double('{regression.intercept}')", *terms]
    probability = f"1 / (1 + exp(-({' + '.join(log_odds)})))"
    return examples.selectExpr(
        "user_id", "game_id", "completed", "held_out", f"{probability} AS probability"
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, mean predicted probability and observed completion rate on the holdout set."""
    bins = (
        predictions.filter("held_out")
        .groupBy("held_out", *named_exprs(bin="int(probability * 10000)"))
        .agg(
            *named_exprs(
                wins="sum(completed)",
                losses="sum(1 - completed)",
                expected="sum(probability)",
            )
        )
        .selectExpr(
            "*",
            "sum(losses) OVER (PARTITION BY held_out ORDER BY bin) - losses / 2 AS losses_below",
        )
    )
    return bins.select(
        *named_exprs(
            examples="coalesce(sum(wins + losses), 0)",
            area_under_roc="try_divide(sum(wins * losses_below), double(sum(wins)) * sum(losses))",
            mean_probability="sum(expected) / sum(wins + losses)",
            completed_share="sum(wins) / sum(wins + losses)",
        )
    )

"""Disruption-model jobs: training rows, sampling, fitted recipes and their exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import modeling as ml
from contrail.plans.weather_jobs import flight_weather_table
from contrail.session import cut_lineage, cut_lineage_spread, scratch_path
from contrail.sources.files import write_csv, write_parquet

# Partitions of a forest's training rows at least; large inputs have more.
FOREST_PARTITIONS = 8


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Modelling rows with their stable row key, materialised in the checkpoint folder.

    Iterative fits re-read their input many times; cutting the lineage here
    keeps them from re-running the flight-weather join and survives executor loss.
    """
    return cut_lineage_spread(ml.training_set(flight_weather_table(spark, root, with_row_id=True)), ml.ROW_KEY)


def disruption_training_set(spark: SparkSession, root: str) -> DataFrame:
    return ml.training_set(flight_weather_table(spark, root, with_row_id=True)).drop(ml.ROW_KEY)


def carrier_indicators(spark: SparkSession, root: str) -> DataFrame:
    return ml.carrier_indicators(disruption_training_set(spark, root))


def undersample_classes(spark: SparkSession, root: str, label: str = "cancelled",
                        seed: int = 42) -> DataFrame:
    return ml.undersample(training_rows(spark, root), label, seed).drop(ml.ROW_KEY)


def train_test_split(spark: SparkSession, root: str, test_fraction: float | None = None,
                     stratify_by: str | None = None, seed: int = 42) -> DataFrame:
    if test_fraction is None:
        test_fraction = 0.2 if stratify_by else 0.3
    return ml.split_train_test(training_rows(spark, root), test_fraction, seed,
                               stratify_by).drop(ml.ROW_KEY)


def class_weights(spark: SparkSession, root: str, label: str = "weather_delayed") -> DataFrame:
    return ml.class_weights(disruption_training_set(spark, root), label)


@dataclass
class FittedRecipe:
    name: str
    recipe: ml.Recipe
    model: PipelineModel
    train: DataFrame
    test: DataFrame
    features: list[str]
    scored_test: DataFrame


def fit_recipe(spark: SparkSession, root: str, name: str, model_path: str | None = None) -> FittedRecipe:
    """Sample, fit, save and reload one recipe; the reloaded model must predict the same."""
    recipe = ml.RECIPES[name]
    rows = training_rows(spark, root)
    train, test, features = ml.prepare(rows, recipe)
    # Every pass of a forest's fit builds statistics of all its nodes in every partition,
    # and deep trees have thousands of nodes a level: few partitions make far fewer of them.
    if recipe.model == "forest":
        train = cut_lineage_spread(train, ml.ROW_KEY, fewest=FOREST_PARTITIONS)
        # Every task that predicts unpacks the whole forest.
        test = test.coalesce(train.rdd.getNumPartitions())
    else:
        train = cut_lineage(train)
    model = ml.fit(train, recipe, features)
    model_path = model_path or scratch_path(spark, f"model_{name}")
    model.write().overwrite().save(model_path)
    reloaded = PipelineModel.load(model_path)
    # Reports, exports and checks all read the predictions: large trees are walked once for them.
    scored = cut_lineage(ml.score(model, test).drop("features", "rawPrediction"))
    both = ml.score(reloaded, scored.select(*features, F.col("prediction").alias("_first")))
    if not both.filter(F.col("_first") != F.col("prediction")).isEmpty():
        raise RuntimeError(f"reloaded model {name} predicts differently")
    return FittedRecipe(name, recipe, reloaded, train, test, features, scored)


def recipe_report(spark: SparkSession, root: str, name: str, export_root: str | None = None) -> DataFrame:
    """Held-out classification report of one recipe, exporting predictions and importances."""
    fitted = fit_recipe(spark, root, name)
    export_root = export_root or scratch_path(spark, f"export_{name}")
    write_csv(ml.prediction_table(fitted.scored_test, fitted.recipe.label, fitted.features),
              f"{export_root}/predictions")
    ml.feature_importance(fitted.model, fitted.features).write.mode("overwrite").parquet(
        f"{export_root}/importances")
    return ml.classification_report(fitted.scored_test, fitted.recipe.label,
                                     with_auc=fitted.recipe.model == "forest")


def cancel_tree_balanced(spark, root):
    return recipe_report(spark, root, "cancel_tree_balanced")


def weather_cancel_tree_among_cancelled(spark, root):
    return recipe_report(spark, root, "weather_cancel_tree_among_cancelled")


def cancel_tree_carriers(spark, root):
    return recipe_report(spark, root, "cancel_tree_carriers")


def cancel_tree_depth10(spark, root):
    return recipe_report(spark, root, "cancel_tree_depth10")


def weather_cancel_tree_balanced(spark, root):
    return recipe_report(spark, root, "weather_cancel_tree_balanced")


def weather_delay_tree(spark, root):
    return recipe_report(spark, root, "weather_delay_tree")


def cancel_tree_balanced_depth10(spark, root):
    return recipe_report(spark, root, "cancel_tree_balanced_depth10")


def weather_delay_forest(spark, root):
    return recipe_report(spark, root, "weather_delay_forest")


def weather_cancel_forest(spark, root):
    return recipe_report(spark, root, "weather_cancel_forest")


def score_unseen_flights_job(spark: SparkSession, root: str, model_path: str, output_path: str,
                             recipe: str = "cancel_tree_depth10") -> DataFrame:
    """Learn from all years but the latest, score the latest, and compare forecast and outcome by month.

    Saves the fitted model and scores with the reloaded one; writes every scored
    flight with its label, prediction and probabilities. Empty with one year only.
    """
    chosen, rows = ml.RECIPES[recipe], training_rows(spark, root)
    latest = rows.agg(F.max("Year")).first()[0]
    past, features = rows.where(F.col("Year") < F.lit(latest)), list(chosen.features)
    if past.isEmpty():
        return spark.createDataFrame([], "Year int, Month int, flights bigint, cancelled bigint, predicted bigint, "
                                         "expected double, roc_auc double")
    ml.fit(past, chosen, features).write().overwrite().save(model_path)
    scored = ml.score(PipelineModel.load(model_path), rows.where(F.col("Year") == F.lit(latest)))
    more = [f for f in features if f not in ("Year", "Month")]
    write_parquet(scored.select(F.col("Year").cast("int"), F.col("Month").cast("int"), chosen.label, "prediction", "prob_0", "prob_1", *more), output_path)
    return ml.forecast_by_month(spark.read.parquet(output_path), chosen.label)


def score_unseen_flights(spark: SparkSession, root: str) -> DataFrame:
    return score_unseen_flights_job(spark, root, scratch_path(spark, "past_model"), scratch_path(spark, "scored_flights"))


def prediction_table(spark: SparkSession, root: str, recipe: str = "cancel_tree_balanced",
                     output_path: str | None = None) -> DataFrame:
    """Test rows of a recipe with actual label, prediction and class probabilities, as CSV."""
    fitted = fit_recipe(spark, root, recipe)
    table = ml.prediction_table(fitted.scored_test, fitted.recipe.label, fitted.features)
    output_path = output_path or scratch_path(spark, f"predictions_{recipe}")
    write_csv(table, output_path)
    return table


def feature_importance(spark: SparkSession, root: str, recipe: str = "cancel_tree_balanced") -> DataFrame:
    fitted = fit_recipe(spark, root, recipe)
    return ml.feature_importance(fitted.model, fitted.features)


def partial_dependence(spark: SparkSession, root: str, recipe: str = "cancel_tree_balanced") -> DataFrame:
    fitted = fit_recipe(spark, root, recipe)
    return ml.partial_dependence(fitted.model, fitted.train, fitted.features)


def tree_rules(spark: SparkSession, root: str, recipe: str = "cancel_tree_balanced") -> DataFrame:
    fitted = fit_recipe(spark, root, recipe)
    return ml.tree_rules(fitted.model, fitted.train, fitted.recipe.label, fitted.features)

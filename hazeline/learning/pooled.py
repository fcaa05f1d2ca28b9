"""Next-day models trained on data pooled across cities, using Spark's distributed optimisers."""

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p

from hazeline.config import ALERT_PM25, SENSOR_ERROR_PM25
from hazeline.functions.numeric import clamp, rmse
from hazeline.learning.examples import HISTORY_FEATURES, WEATHER_FEATURES

FEATURES = [*HISTORY_FEATURES, *WEATHER_FEATURES]

# Just enough L2 regularisation to handle collinear features and perfectly separable classes.
_RIDGE = 1e-4


def fit_level_model(training: DataFrame) -> PipelineModel:
    """Regress the log of the next day's mean; without labelled examples, predict today's level."""
    labelled = training.where(col("actual_pm25") >= 0).withColumn(
        "label", log1p("actual_pm25")
    )
    if labelled.isEmpty():
        return PipelineModel([_sql_column_transformer("avg_pm25 AS level")])
    stages = _fit_stages(LinearRegression(regParam=_RIDGE, solver="normal"), labelled)
    return PipelineModel(
        [*stages, _sql_column_transformer("expm1(prediction) AS level")]
    )


def forecast_levels(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the model forecast, the naive forecast and the actual value for each example."""
    return model.transform(examples).select(
        "city",
        "forecast_date",
        "actual_pm25",
        col("avg_pm25").alias("naive_pm25"),
        clamp(col("level"), 0.0, float(SENSOR_ERROR_PM25)).alias("predicted_pm25"),
    )


def level_accuracy(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of the persistence baseline (tomorrow equals today)."""
    actual = col("actual_pm25")
    return forecasts.agg(
        count("*").alias("examples"),
        rmse(col("predicted_pm25"), actual).alias("model_rmse"),
        rmse(col("naive_pm25"), actual).alias("naive_rmse"),
    )


def spike_base_rate(examples: DataFrame, level: int = ALERT_PM25) -> float | None:
    """Return the fraction of examples whose next day exceeds ``level``, or None for empty input."""
    return examples.agg(avg((col("actual_pm25") > level).cast("double"))).first()[0]


def fit_spike_model(training: DataFrame, level: int = ALERT_PM25) -> PipelineModel:
    """Fit a logistic regression for whether the next day exceeds ``level``.

    Falls back to a persistence forecast unless the training data contains both classes.
    """
    if spike_base_rate(training, level) in (None, 0.0, 1.0):
        return PipelineModel(
            [
                _sql_column_transformer(
                    f"CAST(avg_pm25 > {level} AS DOUBLE) AS prediction"
                )
            ]
        )
    labelled = training.withColumn("label", (col("actual_pm25") > level).cast("double"))
    return PipelineModel(_fit_stages(LogisticRegression(regParam=_RIDGE), labelled))


def forecast_spikes(
    model: PipelineModel, examples: DataFrame, level: int = ALERT_PM25
) -> DataFrame:
    """Return the predicted spike probability and the actual outcome for each example."""
    scored = model.transform(examples)
    has_probability = "probability" in scored.columns
    probability = (
        vector_to_array(col("probability"))[1] if has_probability else col("prediction")
    )
    return scored.select(
        "city",
        "forecast_date",
        (col("actual_pm25") > level).alias("is_spike"),
        (col("avg_pm25") > level).alias("was_spike"),
        probability.alias("spike_probability"),
    )


def spike_accuracy(forecasts: DataFrame, training_base_rate: float | None) -> DataFrame:
    """Compute the Brier score of the model and of the persistence and base-rate baselines."""
    predictions = {
        "model_brier": col("spike_probability"),
        "no_change_brier": col("was_spike").cast("double"),
        "base_rate_brier": lit(training_base_rate).cast("double"),
    }
    outcome = col("is_spike").cast("double")
    return forecasts.agg(
        count("*").alias("examples"),
        *(
            avg(F.pow(prob - outcome, 2)).alias(name)
            for name, prob in predictions.items()
        ),
    )


def _fit_stages(estimator: Estimator, labelled: DataFrame) -> list[Transformer]:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return [assembler, estimator.fit(assembler.transform(labelled))]


def _sql_column_transformer(column_expr: str) -> Transformer:
    return SQLTransformer(statement=f"SELECT *, {column_expr} FROM __THIS__")

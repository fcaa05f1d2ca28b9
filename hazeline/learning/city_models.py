"""Per-city linear regression models for next-day PM2.5.

A standard aggregation computes each city's covariance matrix, and the normal equations are then
solved with column expressions for all cities at once.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    lit,
    try_divide,
    when,
)

from hazeline.functions.numeric import clamp_non_negative, rmse

PREDICTORS = ("avg_pm25", "temperature", "humidity", "wind_speed")
MIN_TRAINING_DAYS = 15

_VARIABLES = (*PREDICTORS, "actual_pm25")
_TARGET = len(PREDICTORS)
# A predictor is collinear if earlier ones leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_city_models(
    train_df: DataFrame, min_days: int = MIN_TRAINING_DAYS
) -> DataFrame:
    """Fit a least-squares ``intercept`` and ``<predictor>_weight`` coefficients for each city.

    Predictors that are constant in the training data get a weight of 0. If the remaining predictors
    are collinear, the solution is not unique and all coefficients are null.
    """
    solution_df = _gaussian_eliminate(
        _compute_moments(train_df).where(col("train_days") >= min_days)
    )
    weights = [col(f"{name}_weight") for name in PREDICTORS]
    for i in reversed(range(_TARGET)):
        solved_terms = sum(_cov(i, j) * weights[j] for j in range(i + 1, _TARGET))
        weight = try_divide(_cov(i, _TARGET) - solved_terms, _cov(i, i))
        solution_df = solution_df.withColumn(
            f"{PREDICTORS[i]}_weight", when(col("is_unique"), weight)
        )
    weighted_mean_sum = sum(
        weight * col(f"mean_{i}") for i, weight in enumerate(weights)
    )
    intercept = (col(f"mean_{_TARGET}") - weighted_mean_sum).alias("intercept")
    return solution_df.select("city", "train_days", intercept, *weights)


def city_model_accuracy(coefficients_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Compute each fitted city's holdout RMSE for the model and a naive persistence baseline."""
    weighted_sum = sum(col(name) * col(f"{name}_weight") for name in PREDICTORS)
    predicted = clamp_non_negative(col("intercept") + weighted_sum)
    actual = col("actual_pm25")
    return (
        holdout_df.join(coefficients_df, "city")
        .groupBy("city", "train_days")
        .agg(
            count("*").alias("test_days"),
            rmse(predicted, actual).alias("model_rmse"),
            rmse(col("avg_pm25"), actual).alias("naive_rmse"),
        )
    )


def _cov(i: int, j: int) -> Column:
    return col(f"cov_{i}_{j}")


def _compute_moments(train_df: DataFrame) -> DataFrame:
    """Compute means and covariances per city.

    Constant variables get variance 1 and covariance 0, which decouples them from the equations.
    """
    pairs = list(combinations_with_replacement(range(len(_VARIABLES)), 2))
    moments_df = train_df.groupBy("city").agg(
        count("*").alias("train_days"),
        *(avg(name).alias(f"mean_{i}") for i, name in enumerate(_VARIABLES)),
        *(
            (F.min(name) < F.max(name)).alias(f"varies_{i}")
            for i, name in enumerate(_VARIABLES)
        ),
        *(
            covar_pop(_VARIABLES[i], _VARIABLES[j]).alias(f"cov_{i}_{j}")
            for i, j in pairs
        ),
    )
    return moments_df.withColumns(
        {
            f"cov_{i}_{j}": expr(
                f"IF(varies_{i} AND varies_{j}, cov_{i}_{j}, {int(i == j)})"
            )
            for i, j in pairs
        }
    )


def _gaussian_eliminate(moments_df: DataFrame) -> DataFrame:
    """Apply Gaussian elimination and add ``is_unique``. A covariance matrix needs no pivoting."""
    df = moments_df.withColumns({f"variance_{i}": _cov(i, i) for i in range(_TARGET)})
    is_unique = lit(True)
    for pivot in range(_TARGET):
        is_unique &= _cov(pivot, pivot) > _COLLINEARITY_TOLERANCE * col(
            f"variance_{pivot}"
        )
        df = df.withColumns(
            {
                f"cov_{i}_{j}": _cov(i, j)
                - try_divide(_cov(pivot, i) * _cov(pivot, j), _cov(pivot, pivot))
                for i, j in combinations_with_replacement(
                    range(pivot + 1, _TARGET + 1), 2
                )
            }
        )
    return df.withColumn("is_unique", is_unique)

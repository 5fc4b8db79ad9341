"""Linear models that impute a record's fall category and mass.

Both models bin their features, with a separate bin for missing or malformed values so that no
record is dropped. They train on one weighted row per combination of bins rather than on individual
records, and hash the bins into a fixed-size feature vector, so training scans the catalogue once.
"""

import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.numbers import parse_double
from wordfall.functions.records import FELL, FOUND, flat_position, parse_year
from wordfall.functions.sphere import is_usable
from wordfall.operators.common.lineage import materialize, with_columns_evaluated_once

N_FEATURES = 1024

# Years outside this range are too rare or unreliable to get their own bins.
FIRST_YEAR, LAST_YEAR = 1790, 2030

# Ensures that a predicted mass is a finite, positive double.
_MAX_LOG_MASS = math.log(1e300)

_SHARED_INPUTS = ("class_bin", "decade_bin", "latitude_bin", "area_bin")


def is_held_out() -> Column:
    """Return whether a record is held out for evaluation, i.e. its id ends in 0 or 5."""
    return F.right("id", F.lit(1)).isin("0", "5").eqNullSafe(True)


def classify_falls(records: DataFrame) -> DataFrame:
    """Predict each record's probability `p_fell` of being an observed fall rather than a find.

    Trains on the mass, year, class and position of the 'Fell' and 'Found' records that are not
    `held_out`. Defaults to 0.5 if there is no training data.
    """
    feature_columns = [*_SHARED_INPUTS, "has_mass", "doublings"]
    binned = _with_bins(records).withColumns(
        {
            "has_mass": F.col("mass").isNotNull(),
            "doublings": F.zeroifnull(F.rint(F.log2("mass"))),
        }
    )
    training = (
        binned.filter(~F.col("held_out") & F.col("fall").isin(FELL, FOUND))
        .groupBy(
            *feature_columns, (F.col("fall") == FELL).cast("double").alias("label")
        )
        .agg(F.count("*").alias("weight"))
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-3, maxIter=25
    )
    p_fell = F.lit(0.5)
    if model := _fit(estimator, training, feature_columns):
        binned = model.transform(binned)
        p_fell = vector_to_array("probability")[1]
    return binned.select("id", "name", "fall", "held_out", p_fell.alias("p_fell"))


def impute_masses(records: DataFrame) -> DataFrame:
    """Return each record's `mass` (null unless a positive number) and `predicted_mass` in grams.

    Regresses log mass on class, fall, year and position, using the records that have a mass and
    are not `held_out`. Defaults to one gram if there is no training data.
    """
    feature_columns = [*_SHARED_INPUTS, "fall_bin"]
    binned = _with_bins(records).withColumn(
        "fall_bin", _bin_label(F.lower(F.trim("fall")))
    )
    training = (
        binned.filter(~F.col("held_out") & F.col("mass").isNotNull())
        .groupBy(*feature_columns)
        .agg(F.avg(F.log("mass")).alias("label"), F.count("*").alias("weight"))
    )
    log_mass = F.lit(0.0)
    if model := _fit(
        LinearRegression(weightCol="weight", regParam=1e-2), training, feature_columns
    ):
        binned = model.transform(binned)
        log_mass = F.col("prediction")
    predicted_mass = F.exp(_clamp(log_mass, -_MAX_LOG_MASS, _MAX_LOG_MASS))
    return binned.select(
        "id", "name", "mass", "held_out", predicted_mass.alias("predicted_mass")
    )


def _with_bins(records: DataFrame) -> DataFrame:
    """Add the `_SHARED_INPUTS` bins and `held_out`, and parse `mass` to a positive number or null."""
    parsed = with_columns_evaluated_once(
        records,
        mass=parse_double("mass"),
        year=parse_year(),
        **flat_position()._asdict(),
    )
    mass, year = F.col("mass"), F.col("year")
    lat, lon = (
        F.when(is_usable(F.col("lat"), F.col("lon")), F.col(c)) for c in ("lat", "lon")
    )
    decade = F.when(year.isNotNull(), F.floor(_clamp(year, FIRST_YEAR, LAST_YEAR) / 10))
    return parsed.withColumns(
        {
            "mass": F.when(mass > 0, mass),
            "held_out": is_held_out(),
            "class_bin": _bin_label(F.col("recclass")),
            "decade_bin": _bin_label(decade),
            "latitude_bin": _bin_label(F.floor(lat / 10)),
            "area_bin": _bin_label(F.floor(lat / 30), F.floor(lon / 30)),
        }
    )


def _fit(
    estimator: Estimator, training: DataFrame, feature_columns: list[str]
) -> PipelineModel | None:
    training = materialize(training)
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=N_FEATURES
    )
    return (
        None
        if training.isEmpty()
        else Pipeline(stages=[hasher, estimator]).fit(training)
    )


def _bin_label(*values: Column) -> Column:
    return F.concat_ws("/", *(value.cast("string") for value in values))


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))

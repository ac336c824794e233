"""Candidate classifiers, scoring and feature importance with MLlib.

The feature vector is fitted once (see :mod:`leadlens.operators.encoding`)
and shared by every candidate; each candidate is a stock MLlib estimator,
so a fitted champion saves and loads as a plain ``PipelineModel``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, LogisticRegressionModel, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.features import present
from leadlens.functions.rules import predicted_class
from leadlens.operators.encoding import Encoder, Profile, fit_feature_encoding, prepare
from leadlens.schema import CANDIDATE_ORDER, LABEL

SEED = 42


@dataclass(frozen=True)
class Preset:
    """Tree sizes: ``full`` for the training job, ``quick`` for exploration."""

    forest_trees: int
    forest_depth: int
    boost_rounds: int
    boost_depth: int


PRESETS = {"full": Preset(50, 10, 50, 4), "quick": Preset(25, 8, 25, 3)}


#: The most features for which second derivatives are summed; beyond it the slower gradient method is used.
NEWTON_FEATURES = 1024


#: The most rows that one task of a fit holds; in any model their features stay well under a gigabyte.
ROWS_PER_TASK = 200_000
#: Fewer rows are not worth a task of their own.
LEAST_ROWS_PER_TASK = 5_000


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """``rows`` in equal parts for the passes of a fit.

    Lead files pack well, so one scan task may get millions of rows, whose
    features are many times larger.  Here the parts follow the number of rows
    and fill the cores.  More parts than that would cost: every task of a
    forest sends statistics of all its nodes.
    """
    n = rows.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    full_rounds = math.ceil(n / (ROWS_PER_TASK * cores))
    return rows.repartition(max(1, min(full_rounds * cores, math.ceil(n / LEAST_ROWS_PER_TASK))))


def _blocks(data: DataFrame) -> DataFrame:
    """The rows in blocks of thousands, each a matrix with a last column of ones, of which all but the zeros are stored.

    Most features are indicators, so a block is about a third of its matrix, and a
    pass over blocks costs little beside the sums made from them.
    """

    def pack(batches):
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            y = batch.column("y").to_numpy(zero_copy_only=False)
            features = batch.column("x").flatten().to_numpy().reshape(n, -1)
            x = np.column_stack([features, np.ones(n)]).ravel()
            place = np.flatnonzero(x)
            parts = {"n": n, "positive": float(y.sum()), "width": features.shape[1], "y": y.tobytes(), "place": place.astype("u4").tobytes(), "value": x[place].tobytes()}
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in parts.items()})

    rows = data.select(F.col(LABEL).cast("double").alias("y"), vector_to_array("features").alias("x"))
    return rows.mapInArrow(pack, "n long, positive double, width long, y binary, place binary, value binary")


def _loss_at(blocks: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed log loss of the rows, its gradient and its second derivatives at ``weights``, the intercept last."""
    width = len(weights)

    def add_up(batches):
        sums = np.zeros((width, width + 2))
        for batch in batches:
            for block in zip(*batch.columns):
                y, place, value = (np.frombuffer(part.as_buffer(), kind) for part, kind in zip(block, ("f8", "u4", "f8")))
                x = np.zeros(len(y) * width)
                x[place] = value
                x = x.reshape(len(y), width)
                z = x @ weights
                p = 0.5 * (1 + np.tanh(z / 2))
                sums[:, width] += x.T @ (p - y)
                sums[0, width + 1] += np.sum(np.logaddexp(0, z) - y * z)
                x *= np.sqrt(p * (1 - p))[:, None]
                sums[:, :width] += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": np.arange(width), "sums": list(sums)})

    parts = blocks.select("y", "place", "value").mapInArrow(add_up, "i long, sums array<double>").select("i", array_to_vector("sums").alias("sums"))
    # One row per feature.
    total = np.array([r["sums"].toArray() for r in parts.groupBy("i").agg(Summarizer.sum(F.col("sums")).alias("sums")).orderBy("i").collect()])
    return total[0, width + 1], total[:, width], total[:, :width]


def _newton(blocks: DataFrame, loss_weights: Sequence[float], start: np.ndarray, precision: float) -> list[np.ndarray]:
    """Per loss weight the weights of least |w|^2 / 2 + loss weight x loss, the intercept last and free.

    Each search starts where the one before ended, with the derivatives found
    there.  A step that would raise the sum is halved.  The last step, shorter
    than ``precision``, leaves an error of about its square.
    """
    ridge = np.r_[np.ones(len(start) - 1), 0.0]
    at, found = start, []
    loss, gradient, curvature = _loss_at(blocks, at)
    for c in loss_weights:
        while True:
            step = np.linalg.solve(c * curvature + np.diag(ridge), c * gradient + ridge * at)
            if np.abs(step).max() <= precision:
                found.append(at - step)
                break
            highest = (c * loss + ridge @ at**2 / 2) * (1 + 1e-9)
            while True:
                there = _loss_at(blocks, at - step)
                if c * there[0] + ridge @ (at - step) ** 2 / 2 <= highest or np.abs(step).max() <= precision:
                    break
                step = step / 2
            at = at - step
            loss, gradient, curvature = there
    return found


def _logistic_of(spark: SparkSession, weights: np.ndarray) -> LogisticRegressionModel:
    """MLlib's model with given weights, the intercept last: a fit that is bounded to them from both sides."""
    width = len(weights) - 1
    slopes, intercept = Matrices.dense(1, width, weights[:-1].tolist()), Vectors.dense([weights[-1]])
    ends = spark.createDataFrame([(float(y), Vectors.dense([float(y)] * width)) for y in (0, 1)], [LABEL, "features"])
    return LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        standardization=False,
        maxIter=1,
        lowerBoundsOnCoefficients=slopes,
        upperBoundsOnCoefficients=slopes,
        lowerBoundsOnIntercepts=intercept,
        upperBoundsOnIntercepts=intercept,
    ).fit(ends)


def fit_logistics(
    data: DataFrame, loss_weights: Sequence[float], precision: float = 1e-4, near: LogisticRegressionModel | None = None
) -> list[LogisticRegressionModel]:
    """One L2 logistic regression per loss weight: the least |w|^2 / 2 + loss weight x (sum of log losses), the intercept free.

    Fitted by Newton's method, a few passes over the rows for the first and one
    or two for each further one.  ``near`` is a model of similar rows to start
    from.  Inputs are already standardised.
    """
    blocks = _blocks(data).persist(StorageLevel.MEMORY_AND_DISK)
    n, positive, width = blocks.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("positive"), F.max("width")).first()
    if not n or width > NEWTON_FEATURES or positive in (0, n):
        blocks.unpersist()
        return [_gradient_logistic(max(n, 1) * c).fit(data) for c in loss_weights]
    start = np.r_[np.zeros(width), math.log(positive / (n - positive))]
    if near is not None and near.numFeatures == width:
        start = np.r_[near.coefficients.toArray(), near.intercept]
    found = _newton(blocks, loss_weights, start, precision)
    blocks.unpersist()
    return [_logistic_of(data.sparkSession, w) for w in found]


def fit_logistic(data: DataFrame, loss_weight: float = 1.0) -> LogisticRegressionModel:
    """The logistic regression of :func:`fit_logistics` for one loss weight."""
    return fit_logistics(data, [loss_weight])[0]


def _gradient_logistic(weight: float) -> LogisticRegression:
    """The same model by gradients.  MLlib minimises mean loss + regParam/2 |w|^2."""
    return LogisticRegression(
        featuresCol="features", labelCol=LABEL, maxIter=1000, regParam=1.0 / weight, elasticNetParam=0.0, standardization=False, tol=1e-12
    )


def forest(preset: Preset) -> RandomForestClassifier:
    """Gini forest with bootstrap rows and sqrt(features) per split.

    Node ids are cached between levels, which keeps deep trees from
    re-walking every tree per row on large tables.
    """
    return RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=preset.forest_trees,
        maxDepth=preset.forest_depth,
        impurity="gini",
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        cacheNodeIds=True,
        seed=SEED,
    )


def boosted(preset: Preset) -> GBTClassifier:
    """Log-loss boosting; predictions are checkpointed to the shared folder
    every 10 rounds so a long fit survives the loss of an executor."""
    return GBTClassifier(
        featuresCol="features",
        labelCol=LABEL,
        maxIter=preset.boost_rounds,
        maxDepth=preset.boost_depth,
        stepSize=0.1,
        lossType="logistic",
        subsamplingRate=0.9,
        featureSubsetStrategy="0.9",
        checkpointInterval=10,
        seed=SEED,
    )


NEURAL_NETWORK = "Neural Network"


def fit_network(data: DataFrame):
    """Feed-forward network with one hidden layer of sixteen units."""
    width = len(data.select("features").first()["features"])
    network = MultilayerPerceptronClassifier(featuresCol="features", labelCol=LABEL, layers=[width, 16, 2], maxIter=60, seed=SEED)
    return network.fit(data)


def candidates(preset: str = "full") -> dict[str, Callable[[DataFrame], object]]:
    """How to fit each candidate; the first three, in tie-breaking order, are the usual ones."""
    p = PRESETS[preset]
    return {
        CANDIDATE_ORDER[0]: fit_logistic,
        CANDIDATE_ORDER[1]: lambda data: forest(p).fit(data),
        CANDIDATE_ORDER[2]: lambda data: boosted(p).fit(data),
        NEURAL_NETWORK: fit_network,
    }


def with_label_double(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, F.col(LABEL).cast("double"))


@dataclass
class FittedEncoding:
    profile: Profile
    encoder: Encoder
    pipeline: PipelineModel

    def features(self, df: DataFrame) -> DataFrame:
        """Fill, derive and encode ``df`` into a ``features`` vector column."""
        return self.pipeline.transform(prepare(df, self.profile))


def fit_encoding(train: DataFrame, profile: Profile | None = None) -> FittedEncoding:
    """Fit scaling and vocabularies on ``train``.

    ``profile`` (fill defaults and median income) is usually fitted on the
    whole lead table, as scoring uses it; without one it is fitted on
    ``train`` too.
    """
    if profile is None:
        profile, enc = fit_feature_encoding(train)
    else:
        from leadlens.operators.encoding import fit_encoder

        enc = fit_encoder(prepare(train, profile))
    return FittedEncoding(profile, enc, enc.pipeline(train.sparkSession))


def conversion_probability(predictions: DataFrame) -> Column:
    """Probability of class 1 in the output of any candidate; a regression gives it as its prediction."""
    return vector_to_array("probability")[1] if "probability" in predictions.columns else F.col("prediction")


def score_columns(predictions: DataFrame) -> dict:
    """``lead_score`` (probability of class 1) and ``prediction`` (score > 0.5)."""
    score = conversion_probability(predictions)
    return {"lead_score": score, "prediction": predicted_class(score)}


def predict(model, featured: DataFrame, keep: Sequence[str] = ("lead_id", LABEL)) -> DataFrame:
    out = model.transform(featured)
    cols = score_columns(out)
    return out.select(*keep, cols["lead_score"].alias("lead_score"), cols["prediction"].alias("prediction"))


def fit_candidates(
    train_features: DataFrame, names: Sequence[str] | None = None, preset: str = "full"
) -> dict[str, object]:
    """Fit the chosen candidates on one feature table."""
    names = list(names or CANDIDATE_ORDER)
    data = with_label_double(train_features.select("lead_id", LABEL, "features"))
    if names != [CANDIDATE_ORDER[0]]:  # the logistic fit reads its rows once, into blocks of its own
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
    fit = candidates(preset)
    fitted = {name: fit[name](data) for name in names}
    data.unpersist()
    return fitted


def importance_table(spark, names: Sequence[str], values: Sequence[float]) -> DataFrame:
    """(feature, importance, rank) by importance descending, ties by name."""
    from pyspark.sql import Window

    df = spark.createDataFrame(list(zip(names, [float(v) for v in values])), "feature string, importance double")
    # One row per encoded slot: a model-sized table.
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w))


def forest_importance(model, names: Sequence[str]) -> DataFrame:
    """Mean decrease in impurity, normalised to sum to 1."""
    from pyspark.sql import SparkSession

    return importance_table(SparkSession.active(), names, model.featureImportances.toArray())


def linear_importance(model, names: Sequence[str]) -> DataFrame:
    """Absolute coefficients of a linear model."""
    from pyspark.sql import SparkSession

    return importance_table(SparkSession.active(), names, [abs(x) for x in model.coefficients.toArray()])


def feature_importance(model, names: Sequence[str]) -> DataFrame:
    """Importances as the model offers them: by impurity, else by coefficient, else equal shares."""
    if hasattr(model, "featureImportances"):
        return forest_importance(model, names)
    if hasattr(model, "coefficients"):
        return linear_importance(model, names)
    from pyspark.sql import SparkSession

    return importance_table(SparkSession.active(), names, [1 / len(names)] * len(names))


def coefficient_table(model, names: Sequence[str]) -> DataFrame:
    from pyspark.sql import SparkSession

    rows = list(zip(names, [float(x) for x in model.coefficients.toArray()]))
    rows.append(("__intercept__", float(model.intercept)))
    return SparkSession.active().createDataFrame(rows, "feature string, coefficient double")


def weighted_score(encoder: Encoder, intercept: float, weights: dict) -> Column:
    """Score of prepared rows by a logistic model given by its weights, from the input columns.

    Null if any numeric input is missing.  A null or unknown category adds
    nothing, and neither does a weight whose name is not a slot.
    """
    scale = dict(zip(encoder.numeric, zip(encoder.means, encoder.stds)))
    z, complete = F.lit(float(intercept)), F.lit(True)
    for c in encoder.numeric:
        complete = complete & present(F.col(c).cast("double"))
    slots = {name: (column, kind) for name, column, kind in encoder.slots}
    for name, weight in weights.items():
        if name not in slots:
            continue
        column, kind = slots[name]
        if kind == "numeric":
            mean, deviation = scale[column]
            x = (F.col(column).cast("double") - F.lit(mean)) / F.lit(deviation)
        else:
            x = F.when(F.col(column) == F.lit(name[len(column) + 1 :]), 1.0).otherwise(0.0)
        z = z + F.lit(float(weight)) * x
    return F.when(complete, F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


def fixed_weight_scores(featured: DataFrame, encoder: Encoder, intercept: float, weights: dict) -> DataFrame:
    """Score with a logistic model given as literals: 1 / (1 + exp(-z)).

    ``featured`` carries the encoded ``features`` vector; a weight whose
    name is not a slot counts as 0.
    """
    slots = {name: i for i, name in enumerate(encoder.names)}
    x = vector_to_array("features")
    z = F.lit(float(intercept))
    for name, w in weights.items():
        if name in slots and w != 0:
            z = z + F.lit(float(w)) * x[slots[name]]
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return featured.select("lead_id", score.alias("lead_score"), predicted_class(score).alias("predicted_conversion"))

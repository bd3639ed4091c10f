"""Classifiers over the four component features, each with its own scaling and encoding.

Input rows contain the features and the ``embedding`` of the cleaned text, so all classifiers can share a single
pass of an expensive encoder.
"""

import json
import logging
import math
import pickle
import pkgutil
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from packlens.functions.arrays import string_array
from packlens.models.encoders import (
    EMBEDDING,
    MODEL_ENCODER,
    NO_ENCODER,
    TextEncoder,
    serialize_encoder,
    deserialize_encoder,
)
from packlens.models.scaling import FeatureScaling
from packlens.sources import filesystem
from packlens.sources.scratch import materialize
from packlens.sources.versions import VersionedDataset

log = logging.getLogger(__name__)

# Relative convergence tolerance for the loss.
_TOLERANCE = 1e-3
# Only a safeguard against non-convergence. Each iteration is one pass over the training rows.
MAX_ITERATIONS = 1_000
# Each task returns a full gradient per iteration, so it needs enough rows to amortise that cost.
_MIN_ROWS_PER_TASK = 50_000
# L2 penalty weight relative to the summed loss, so regularisation weakens as the training set grows.
_PENALTY = 0.3
# Floating-point sums across tasks vary slightly between runs; rounding to this precision is reproducible.
_CONFIDENCE_DECIMALS = 6
_ABOUT_FILE = "model.json"
_ENCODER_FILE = "encoder.pickle"


class Classifier(ABC):
    """Predicts one level of the classification. Any importable subclass can be saved and loaded by name."""

    @abstractmethod
    def predict(self, embedded_df: DataFrame) -> DataFrame:
        """Add ``prediction``: a struct of the most probable ``label`` and its probability as ``confidence``."""

    @abstractmethod
    def write(self, spark: SparkSession, folder: str) -> dict:
        """Write any model artifacts to ``folder`` and return the JSON-serialisable metadata that ``read`` needs."""

    @classmethod
    @abstractmethod
    def read(
        cls, spark: SparkSession, folder: str, about: dict, encoder: TextEncoder
    ) -> Self:
        """Restore the model from the artifacts and metadata (``about``) produced by ``write``."""

    def save(
        self,
        spark: SparkSession,
        registry: str,
        name: str,
        encoder: TextEncoder | None = None,
    ) -> None:
        """Save the model as the next version of ``name``, along with ``encoder`` (by default the model's own)."""
        folder = VersionedDataset.named(spark, registry, name).next_path()
        metadata = {
            "kind": f"{type(self).__module__}:{type(self).__qualname__}",
            **self.write(spark, folder),
        }
        if encoder := encoder or getattr(self, "encoder", None):
            metadata["encoder"] = encoder.name
            try:
                filesystem.write_bytes(
                    spark,
                    filesystem.join(folder, _ENCODER_FILE),
                    serialize_encoder(encoder),
                )
            except (pickle.PicklingError, PySparkException, TypeError) as error:
                log.warning(
                    "The encoder of %s cannot be stored and must be given on loading: %s",
                    name,
                    error,
                )
        filesystem.write_text(
            spark, filesystem.join(folder, _ABOUT_FILE), json.dumps(metadata, indent=2)
        )
        filesystem.write_success_marker(spark, folder)

    @staticmethod
    def load(
        spark: SparkSession,
        registry: str,
        name: str,
        encoder: TextEncoder | None = None,
    ) -> "Classifier":
        """Load the latest version of ``name``, of any subclass, with its saved encoder or one of the same name.

        Loading executes code from the saved model's class, so only use trusted registries.
        """
        folder, metadata = _load_model_metadata(spark, registry, name)
        encoder = encoder or load_stored_encoder(spark, registry, [name])
        if metadata.get("encoder") not in (None, NO_ENCODER.name, encoder.name):
            raise ValueError(
                f"Model {name} was trained with the encoder {metadata['encoder']}, not {encoder.name}"
            )
        model_class = (
            pkgutil.resolve_name(metadata["kind"])
            if "kind" in metadata
            else LinearClassifier
        )
        return model_class.read(spark, folder, metadata, encoder)


def _load_model_metadata(
    spark: SparkSession, registry: str, name: str
) -> tuple[str, dict]:
    folder = VersionedDataset.named(spark, registry, name).path()
    return folder, json.loads(
        filesystem.read_text(spark, filesystem.join(folder, _ABOUT_FILE))
    )


def load_stored_encoder(
    spark: SparkSession, registry: str, names: Sequence[str]
) -> TextEncoder:
    """Load the first encoder saved with the named models. Defaults to ``MODEL_ENCODER`` unless none needs one."""
    models = (_load_model_metadata(spark, registry, name) for name in names)
    folders = [
        folder
        for folder, metadata in models
        if metadata.get("encoder") != NO_ENCODER.name
    ]
    for path in (filesystem.join(folder, _ENCODER_FILE) for folder in folders):
        if filesystem.exists(spark, path):
            return deserialize_encoder(filesystem.read_bytes(spark, path))
    return MODEL_ENCODER if folders else NO_ENCODER


def with_prediction(
    rows: DataFrame,
    keep: list[str],
    classes: list[str],
    probabilities: Column,
    decimals: int = _CONFIDENCE_DECIMALS,
) -> DataFrame:
    """Select the ``keep`` columns and a ``prediction`` from the argmax of an array of class probabilities."""
    max_probability = F.array_max("_chances")
    label = F.get(
        string_array(classes),
        (F.array_position("_chances", max_probability) - 1).cast("int"),
    )
    prediction = F.struct(
        label.alias("label"), F.round(max_probability, decimals).alias("confidence")
    )
    return rows.withColumn("_chances", probabilities).select(
        *keep, prediction.alias("prediction")
    )


def _vector_size_metadata(size: int) -> dict:
    """Return column metadata declaring a vector's size, so MLlib does not run a job to infer it."""
    return {"ml_attr": {"num_attrs": size}}


def _with_input_vector(
    embedded_df: DataFrame, scaling: FeatureScaling, encoder: TextEncoder
) -> DataFrame:
    """Add the ``_inputs`` vector. Categorical features are one-hot encoded, since their order is meaningless."""
    extra_features = F.array_prepend(scaling.indicators(), scaling.scaled_length())
    extra_count = 1 + len(scaling.unit_groups) + len(scaling.type_categories)
    vectors_df = embedded_df.select(
        "*",
        F.col(EMBEDDING).alias(
            "_text", metadata=_vector_size_metadata(encoder.dimensions)
        ),
        array_to_vector(extra_features).alias(
            "_extras", metadata=_vector_size_metadata(extra_count)
        ),
    )
    assembled_df = VectorAssembler(
        inputCols=["_text", "_extras"], outputCol="_assembled"
    ).transform(vectors_df)
    # Replace the assembler's metadata, which names every dimension and would be serialised with every task.
    inputs = F.col("_assembled").alias(
        "_inputs", metadata=_vector_size_metadata(encoder.dimensions + extra_count)
    )
    return assembled_df.select(*embedded_df.columns, inputs)


def _occurring(inputs: DataFrame) -> list[int] | None:
    """Return the indices of ``_inputs`` that are non-zero in at least one row, or None if all or none are."""
    counts = (
        inputs.select(Summarizer.numNonZeros(F.col("_inputs"))).first()[0].toArray()
    )
    return (
        np.flatnonzero(counts).tolist() if counts.any() and not counts.all() else None
    )


def _slice_input_vector(inputs: DataFrame, places: list[int] | None) -> DataFrame:
    """Slice ``_inputs`` to the feature indices in ``places``. None keeps all features."""
    if places is None:
        return inputs
    sliced_df = VectorSlicer(
        inputCol="_inputs", outputCol="_sliced", indices=places
    ).transform(inputs)
    return sliced_df.drop("_inputs").withColumnRenamed("_sliced", "_inputs")


@dataclass(frozen=True)
class LinearClassifier(Classifier):
    """Multinomial logistic regression. With fewer than two classes, nothing is fitted and ``regression`` is None.

    ``places`` lists the feature indices that were non-zero in training, and only those get weights (all do if it is
    None). Most hash buckets are never used. Their weights would stay 0 but still be sent to and from every task in
    every iteration, and would inflate the solver's history on the driver.
    """

    classes: list[str]
    scaling: FeatureScaling
    encoder: TextEncoder
    regression: LogisticRegressionModel | None
    places: list[int] | None = None

    @classmethod
    def fit(
        cls,
        embedded_df: DataFrame,
        label: str,
        encoder: TextEncoder,
        max_iterations: int = MAX_ITERATIONS,
    ) -> Self:
        """Fit on a non-null label column until the loss converges. The input is scanned more than once."""
        class_sizes = dict(embedded_df.groupBy(label).count().collect())
        classes = sorted(class_sizes)
        num_rows = sum(class_sizes.values())
        scaling = FeatureScaling.fit(embedded_df)
        if len(classes) < 2:
            return cls(classes, scaling, encoder, None)
        estimator = LogisticRegression(
            featuresCol="_inputs",
            labelCol="_class",
            probabilityCol="_probabilities",
            rawPredictionCol="",
            predictionCol="",
            family="multinomial",
            standardization=False,
            regParam=_PENALTY / num_rows,
            tol=_TOLERANCE,
            maxIter=max_iterations,
        )
        indexed_df = embedded_df.withColumn(
            "_class", F.array_position(string_array(classes), F.col(label)) - 1
        )
        inputs_df = materialize(
            _with_input_vector(indexed_df, scaling, encoder).select("_class", "_inputs")
        )
        indices = _occurring(inputs_df)
        model = estimator.fit(
            _slice_input_vector(inputs_df, indices).coalesce(
                math.ceil(num_rows / _MIN_ROWS_PER_TASK)
            )
        )
        if model.summary.totalIterations >= max_iterations:
            log.warning(
                "The model of %s had not settled when it reached its limit of %d passes",
                label,
                max_iterations,
            )
        return cls(classes, scaling, encoder, model, indices)

    def predict(self, embedded_df: DataFrame) -> DataFrame:
        """Add ``prediction``. A model fitted on no examples predicts null with confidence 0."""
        if self.regression is None:
            scored_df = embedded_df
            probabilities = F.array(F.lit(1.0 if self.classes else 0.0))
        else:
            inputs_df = _with_input_vector(embedded_df, self.scaling, self.encoder)
            scored_df = self.regression.transform(
                _slice_input_vector(inputs_df, self.places)
            )
            probabilities = vector_to_array(F.col("_probabilities"))
        return with_prediction(
            scored_df, embedded_df.columns, self.classes, probabilities
        )

    def write(self, spark: SparkSession, folder: str) -> dict:
        if self.regression is not None:
            self.regression.write().session(spark).save(
                filesystem.join(folder, "regression")
            )
        self.scaling.save(spark, folder)
        return {"classes": self.classes, "places": self.places}

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, about: dict, encoder: TextEncoder
    ) -> Self:
        regression = None
        if len(about["classes"]) > 1:
            regression = (
                LogisticRegressionModel.read()
                .session(spark)
                .load(filesystem.join(folder, "regression"))
            )
        return cls(
            about["classes"],
            FeatureScaling.load(spark, folder),
            encoder,
            regression,
            about.get("places"),
        )


@dataclass(frozen=True)
class BatchClassifier(Classifier):
    """Applies a user-supplied trained model, such as boosted trees, to ``FeatureScaling.feature_array`` vectors.

    ``start`` runs once per Python worker and returns a function that maps a feature matrix to a matrix of class
    probabilities, like ``predict_proba`` in scikit-learn. Saving the model pickles ``start``.
    """

    classes: list[str]
    scaling: FeatureScaling
    encoder: TextEncoder
    start: Callable[[], Callable[[np.ndarray], np.ndarray]]
    batch_size: int = 4096

    def predict(self, embedded_df: DataFrame) -> DataFrame:
        predict_udf = predict_batch_udf(
            self.start,
            return_type=ArrayType(DoubleType()),
            batch_size=self.batch_size,
            input_tensor_shapes=[
                [self.encoder.dimensions + len(self.scaling.columns())]
            ],
        )
        return with_prediction(
            embedded_df,
            embedded_df.columns,
            self.classes,
            predict_udf(self.scaling.feature_array()),
        )

    def write(self, spark: SparkSession, folder: str) -> dict:
        filesystem.write_bytes(
            spark,
            filesystem.join(folder, "start.pickle"),
            cloudpickle.dumps(self.start),
        )
        self.scaling.save(spark, folder)
        return {"classes": self.classes, "batch_size": self.batch_size}

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, about: dict, encoder: TextEncoder
    ) -> Self:
        make_predict_fn = cloudpickle.loads(
            filesystem.read_bytes(spark, filesystem.join(folder, "start.pickle"))
        )
        return cls(
            about["classes"],
            FeatureScaling.load(spark, folder),
            encoder,
            make_predict_fn,
            about["batch_size"],
        )

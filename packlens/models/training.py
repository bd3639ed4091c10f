"""Trains the models and evaluates them on held-out components.

Throughout, ``examples_df`` holds the labelled components returned by ``prepare_examples``.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.functions.labels import (
    CONFIDENCE_THRESHOLD,
    ROUTED_CATEGORIES,
    DEFAULT_LABEL,
)
from packlens.models.classifiers import MAX_ITERATIONS, Classifier, LinearClassifier
from packlens.models.encoders import MODEL_ENCODER, TextEncoder
from packlens.models.scoring import CATEGORY_MODEL, ModelNames, subcategory_model_name
from packlens.operators.rows import union_all
from packlens.schemas import CLEAN_DESCRIPTION, COMPONENT
from packlens.session import map_concurrently
from packlens.sources.scratch import materialize

NUM_FOLDS = 5


class Task(NamedTuple):
    """A model's prediction target: the category, or the subcategory within ``category``."""

    category: str | None = None

    @property
    def model_name(self) -> str:
        return (
            CATEGORY_MODEL
            if self.category is None
            else subcategory_model_name(self.category)
        )

    @property
    def label(self) -> str:
        return "true_category" if self.category is None else "true_subcategory"

    def rows(self, examples_df: DataFrame) -> DataFrame:
        """Return the examples used to train and evaluate this task's model."""
        if self.category is None:
            return examples_df
        return examples_df.filter(
            (F.col("true_category") == self.category) & F.isnotnull(self.label)
        )


CATEGORY_TASK = Task()
SUBCATEGORY_TASKS = tuple(Task(category) for category in ROUTED_CATEGORIES)
ALL_TASKS = (CATEGORY_TASK, *SUBCATEGORY_TASKS)


def _fold_id() -> Column:
    """Assign a deterministic fold by hashing the component ID. Fold 0 is the holdout set for saved models."""
    return F.pmod(F.xxhash64(COMPONENT), NUM_FOLDS)


def prepare_examples(
    labelled_df: DataFrame, encoder: TextEncoder = MODEL_ENCODER
) -> DataFrame:
    """Encode the output of ``labelled_components`` and materialise it, since every model rereads it."""
    return materialize(encoder.encode(labelled_df, CLEAN_DESCRIPTION))


def train(
    examples_df: DataFrame,
    tasks: Sequence[Task],
    registry: str,
    encoder: TextEncoder,
    max_iterations: int,
) -> None:
    """Fit each task's model on all but the holdout fold and save it to the registry."""
    spark = examples_df.sparkSession

    def fit_and_save(task: Task) -> None:
        model = LinearClassifier.fit(
            task.rows(examples_df).filter(_fold_id() != 0),
            task.label,
            encoder,
            max_iterations,
        )
        model.save(spark, registry, task.model_name)

    map_concurrently(spark, fit_and_save, tasks)


def train_custom_models(
    labelled_df: DataFrame,
    fit_fn: Callable[[DataFrame, str], Classifier],
    registry: str,
    names: ModelNames,
) -> None:
    """Fit each named model with ``fit_fn(df, label)`` on all of its labelled components and save it."""
    spark = labelled_df.sparkSession
    materialized_df = materialize(labelled_df)
    name_by_task = dict(
        zip([CATEGORY_TASK, *map(Task, names.subcategories)], names.all)
    )

    def fit_and_save(task: Task) -> None:
        fit_fn(task.rows(materialized_df), task.label).save(
            spark, registry, name_by_task[task]
        )

    map_concurrently(spark, fit_and_save, list(name_by_task))


def evaluate(
    examples_df: DataFrame,
    tasks: Sequence[Task],
    registry: str,
    encoder: TextEncoder = MODEL_ENCODER,
) -> DataFrame:
    """Score each task's examples with its saved model, adding ``prediction``, ``model``, ``truth`` and ``held_out``."""
    spark = examples_df.sparkSession

    def predict(task: Task) -> DataFrame:
        predicted_df = Classifier.load(
            spark, registry, task.model_name, encoder
        ).predict(task.rows(examples_df))
        eval_columns = {
            "model": F.lit(task.model_name),
            "truth": F.col(task.label),
            "held_out": _fold_id() == 0,
        }
        return predicted_df.withColumns(eval_columns)

    return union_all(*map_concurrently(spark, predict, tasks))


def held_out_accuracy(evaluated_df: DataFrame) -> DataFrame:
    """Return each model's held-out component count and its accuracy on those components."""
    is_correct = F.col("prediction.label").eqNullSafe(F.col("truth")).cast("int")
    held_out_df = evaluated_df.filter("held_out")
    return held_out_df.groupBy("model").agg(
        F.count("*").alias("components"), F.avg(is_correct).alias("accuracy")
    )


def cross_validate(
    examples_df: DataFrame,
    encoder: TextEncoder = MODEL_ENCODER,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add an out-of-fold category ``prediction`` to each example using k-fold cross-validation."""

    def predict_fold(fold: int) -> DataFrame:
        model = LinearClassifier.fit(
            examples_df.filter(_fold_id() != fold),
            CATEGORY_TASK.label,
            encoder,
            max_iterations,
        )
        return model.predict(examples_df.filter(_fold_id() == fold))

    return union_all(
        *map_concurrently(examples_df.sparkSession, predict_fold, range(NUM_FOLDS))
    )


def confusion_matrix(
    predicted_df: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Count each pair of true and predicted category after thresholding, including pairs with a zero count."""
    final_label = F.when(
        F.col("prediction.confidence") < threshold, DEFAULT_LABEL
    ).otherwise(F.col("prediction.label"))
    pair_counts_df = materialize(
        predicted_df.groupBy("true_category", final_label.alias("decided")).count()
    )
    # From here on, data size is bounded by the number of classes.
    matrix_rows_df = pair_counts_df.groupBy("true_category").agg(
        F.map_from_entries(F.collect_list(F.struct("decided", "count"))).alias(
            "counts"
        ),
        F.sum("count").alias("true_total"),
    )
    categories = F.array_union(
        pair_counts_df.agg(F.collect_set("true_category")).scalar(),
        F.lit([DEFAULT_LABEL]),
    )
    cells_df = matrix_rows_df.withColumn("columns", categories).withColumn(
        "predicted_category", F.explode("columns")
    )
    cell_count = F.coalesce(F.try_element_at("counts", "predicted_category"), F.lit(0))
    return cells_df.select(
        "true_category",
        "predicted_category",
        cell_count.alias("components"),
        "true_total",
    )


def threshold_sweep(
    predicted_df: DataFrame, threshold_pcts: Sequence[int] = range(0, 100, 5)
) -> DataFrame:
    """Count accepted and correct predictions and compute accuracy at each confidence threshold, in a single pass."""
    is_correct = F.col("prediction.label") == F.col("true_category")

    def compute_metrics(threshold_pct: int) -> Column:
        is_accepted = F.col("prediction.confidence") >= threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count("*").alias("labelled"),
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(is_accepted & is_correct).alias("correct"),
        )

    metrics_df = predicted_df.agg(
        F.array(*map(compute_metrics, threshold_pcts)).alias("steps")
    ).select(F.inline("steps"))
    return metrics_df.withColumn("accuracy", F.try_divide("correct", "accepted"))

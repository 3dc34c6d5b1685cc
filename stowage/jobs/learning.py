"""Machine learning jobs: feature engineering, model training, scoring and labelling."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lit, when

from stowage.errors import EmptyTrainingSet
from stowage.functions.columns import not_null
from stowage.functions.linalg import vector_cells
from stowage.functions.numeric import deterministic_uniform
from stowage.jobs.inputs import TargetWarehouse, load, prepare_warehouse
from stowage.ml import classifier
from stowage.ml.scaling import with_scaled_vector
from stowage.operators.annotation import annotate
from stowage.operators.encoding import one_hot_encode, build_one_hot_index
from stowage.operators.sets import union_with_label
from stowage.session import create_scratch_folder

POPULAR_SCORE = 10
HOLDOUT_FRACTION = 0.1
HOLDOUT_SEED = 7
OPEN_LICENSE = "https://licenses.example/by/2.0/"
NO_LABELS = "No labels detected"

LabelRule = Callable[[str | None], list[str]]


def story_score_classifier(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train a popularity classifier on 90% of the stories and score all of them.

    ``held_out`` flags the 10% holdout set for evaluation. The split is derived from the story ID,
    so it is deterministic across runs.
    """
    is_holdout = deterministic_uniform("story_id", HOLDOUT_SEED) < HOLDOUT_FRACTION
    stories = _load_labelled_stories(spark, data_dir).withColumn("held_out", is_holdout)
    return _train_and_score(stories.filter(~col("held_out")), stories, model_folder)


def saved_model_scoring(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Save a model trained on all stories, load it, and score stories and question titles.

    The saved model includes its text preprocessing, so scoring applies the same transformations
    as training.
    """
    stories = _load_labelled_stories(spark, data_dir)
    questions = load(spark, data_dir, "questions").filter(not_null("title"))
    texts_by_source = {
        "story": stories.select("story_id", "text").toDF("text_id", "text"),
        "question": questions.select("question_id", "title").toDF("text_id", "text"),
    }
    return _train_and_score(
        stories, union_with_label("source", texts_by_source), model_folder
    )


def _train_and_score(
    training_df: DataFrame, texts: DataFrame, model_folder: str | None
) -> DataFrame:
    """Train and score. If the training set is empty, save no model and assign probability 0.5."""
    model_folder = model_folder or f"{create_scratch_folder(texts.sparkSession)}/model"
    try:
        classifier.train(training_df, model_folder)
    except EmptyTrainingSet:
        return texts.drop("text").withColumns(
            {"probability": lit(0.5), "prediction": lit(0.0)}
        )
    return classifier.score(texts, model_folder).drop("text")


def _load_labelled_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    label = when(col("score") > POPULAR_SCORE, 1.0).otherwise(0.0)
    stories = load(spark, data_dir, "stories").filter(not_null("body"))
    return stories.select("story_id", col("body").alias("text"), label.alias("label"))


def scaled_feature_vectors(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """Write each question's score and view count as a feature vector scaled to [0, 1].

    Scaling keeps the larger feature from dominating a model. Questions missing either feature are
    dropped. The stored vectors are read back and returned with one column per element.
    """
    warehouse = prepare_warehouse(spark, into=into)
    questions = load(spark, data_dir, "questions")
    scaled_df = with_scaled_vector(questions, ["score", "view_count"], "features")
    warehouse.write(scaled_df.select("question_id", "features"), "question_features")
    feature_values = vector_cells(col("features"))
    return warehouse.read("question_features").select(
        "question_id",
        feature_values[0].alias("score_scaled"),
        feature_values[1].alias("views_scaled"),
    )


def county_dummies(
    spark: SparkSession, data_dir: str, into: TargetWarehouse = None
) -> DataFrame:
    """One-hot encode the county reports' categorical columns as sparse indicator variables.

    The indicator indices and names are written to the ``indicators`` table.
    """
    warehouse = prepare_warehouse(spark, into=into)
    reports = load(spark, data_dir, "county_cases")
    categorical_columns = ["county", "state_name", "county_code"]
    warehouse.write(build_one_hot_index(reports, categorical_columns), "indicators")
    return one_hot_encode(reports, categorical_columns, warehouse.read("indicators"))


def make_label_rule(score_threshold: float = 0.9) -> LabelRule:
    """Build a rule that extracts labels scoring above ``score_threshold`` from a service response.

    The rule is a closure, so it is serialized by value and executors do not need this package.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def is_high_confidence(annotation: object) -> bool:
        match annotation:
            case {"description": str(), "score": int() | float() as score}:
                return not isinstance(score, bool) and score > score_threshold
        return False

    def extract_labels(response: str | None) -> list[str]:
        try:
            label_annotations = json.loads(response, parse_constant=reject_constant)[
                "label_annotations"
            ]
            labels = [
                entry["description"]
                for entry in label_annotations
                if is_high_confidence(entry)
            ]
        except (TypeError, ValueError, KeyError, RecursionError):
            labels = []
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        return [label.encode(errors="replace").decode() for label in labels] or [
            NO_LABELS
        ]

    return extract_labels


def image_label_annotation(
    spark: SparkSession, data_dir: str, rule: LabelRule | None = None
) -> DataFrame:
    """Label openly licensed images using ``rule`` and flag those with a bird label.

    The rule represents an external service call, so it runs once per image and its results are
    materialized. The default rule extracts high-confidence labels from the recorded response.
    """
    images = load(spark, data_dir, "images").filter(col("license") == OPEN_LICENSE)
    images = images.select("image_id", "original_url", "title", "service_reply")
    rule = rule or make_label_rule()
    labelled_df = annotate(images, "labels", rule, ["service_reply"], "array<string>")
    return labelled_df.withColumn(
        "has_bird", exists("labels", lambda label: label.contains("Bird"))
    )

"""Test the invariants of jobs with random, approximate or implementation-dependent results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lower, when

from stowage.jobs import aggregates, history, learning, rankings, reads, scalars
from stowage.jobs.inputs import load, table_path
from tests.support import assert_rows_equal, run_duckdb_query, collect_rows


def read_column(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(table_path(data_dir, table), columns=[column])[
        column
    ].to_pylist()


def compute_roc_auc(scored_pdf: pd.DataFrame) -> float:
    is_positive = scored_pdf.label == 1
    u_statistic = (
        scored_pdf.probability.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / is_positive.sum() / (~is_positive).sum()


def test_splits_are_balanced_and_complete(spark, data_dir):
    durations = read_column(data_dir, "bike_trips", "duration_sec")
    split_ids, row_counts, duration_sums = zip(
        *collect_rows(reads.read_balanced_splits(spark, data_dir))
    )
    assert split_ids == (0, 1, 2, 3, 4)
    assert (sum(row_counts), sum(duration_sums)) == (
        len(durations),
        sum(filter(None, durations)),
    )
    assert max(row_counts) - min(row_counts) <= 10


def test_table_statistics_have_exact_counts_and_positive_sizes(spark, data_dir):
    subscriber_types = [
        *read_column(data_dir, "bike_trips", "subscriber_type"),
        *read_column(data_dir, "trip_reloads", "subscriber_type"),
    ]
    filter_masks = {
        "trips": [
            subscriber_type == "Customer" for subscriber_type in subscriber_types
        ],
        "words": [
            count > 3 for count in read_column(data_dir, "corpus_words", "word_count")
        ],
        "cases": [
            (deaths or 0) > 0
            for deaths in read_column(data_dir, "county_cases", "deaths")
        ],
    }
    result_df = history.table_statistics(spark, data_dir)
    assert_rows_equal(
        result_df.withColumn("size_bytes", col("size_bytes") > 0),
        [
            (table, len(mask), sum(mask), bool(mask))
            for table, mask in filter_masks.items()
        ],
    )


def test_metrics_count_rows_read_and_written(spark, data_dir):
    bike_numbers = read_column(data_dir, "bike_trips", "bike_number")
    read_metrics, write_metrics = collect_rows(
        history.read_write_metrics(spark, data_dir)
    )
    assert (read_metrics[:2], write_metrics[:2]) == (
        ("read", len(bike_numbers)),
        ("write", len(set(bike_numbers))),
    )
    assert not bike_numbers or min(*read_metrics[2:], *write_metrics[2:]) > 0


def test_describe_returns_exact_statistics_and_approximate_quartiles(spark, data_dir):
    for row in aggregates.county_cases_describe(spark, data_dir).collect():
        column = read_column(data_dir, "county_cases", row.column_name)
        values = sorted(value for value in column if value is not None)
        if not values:
            assert row[1:] == (0, *[None] * 7)
            continue
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert (row.mean, row.std) == pytest.approx(
            (np.mean(values), np.std(values, ddof=1))
        )
        for fraction, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            min_rank = bisect_left(values, quartile) + 1
            max_rank = bisect_right(values, quartile)
            tolerance = 0.001 * row.n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * row.n <= max_rank + tolerance
            )


def test_ten_percent_sample_is_uniform_and_reproducible(spark, data_dir):
    sample_pdf = rankings.random_row_sample(spark, data_dir).toPandas()
    sql = "SELECT question_id, year(creation_date) AS asked FROM questions"
    questions_pdf = run_duckdb_query(data_dir, sql).to_pandas()
    questions_pdf["kept"] = questions_pdf.question_id.isin(sample_pdf.question_id)
    for group_pdf in [
        questions_pdf,
        *(year_pdf for _, year_pdf in questions_pdf.groupby("asked")),
    ]:
        assert (
            abs(group_pdf.kept.sum() - len(group_pdf) / 10)
            <= 1.5 * math.sqrt(len(group_pdf)) + 3
        )
    assert sample_pdf.draw.between(0, 0.1, inclusive="left").all()
    assert abs(sample_pdf.draw.sum() - 0.05 * len(sample_pdf)) <= 0.15 * math.sqrt(
        len(sample_pdf)
    )

    def get_sampled_ids(seed: int) -> set:
        return {
            row[0]
            for row in rankings.random_row_sample(spark, data_dir, seed=seed).collect()
        }

    assert get_sampled_ids(1) == set(sample_pdf.question_id)
    assert questions_pdf.empty or get_sampled_ids(2) != get_sampled_ids(1)


def reshaped_title(question_id: int, title: str | None) -> tuple:
    if title is None:
        return (question_id, *[None] * 14)
    return (
        question_id,
        len(title),
        ord(title[0]) if title else 0,
        title.lower(),
        title.upper(),
        " ".join(word.capitalize() for word in title.split(" ")),
        title.strip(" "),
        title.lstrip(" "),
        title.rstrip(" "),
        title[:30].rjust(30, "*"),
        title[:30].ljust(30, "*"),
        title.translate(str.maketrans("-_", "  ", "?")),
        title.find("the") + 1,
        title[2:12],
        f"{question_id}:{title}",
    )


def test_string_functions_match_python(spark, data_dir):
    ids, titles = (
        read_column(data_dir, "questions", name) for name in ("question_id", "title")
    )
    assert_rows_equal(
        scalars.string_functions(spark, data_dir), map(reshaped_title, ids, titles)
    )


def test_string_functions_follow_full_unicode_rules(spark, tmp_path):
    titles = [
        "",
        " ",
        "ßeta ǆungla ﬁn",
        "ΟΔΟΣ Σ",
        "İstanbul ıI",
        "😀the\tTHE  o'x",
        "a-b_c?" * 9,
    ]
    questions_df = spark.createDataFrame(
        enumerate(titles), "question_id long, title string"
    )
    questions_df.write.parquet(table_path(str(tmp_path), "questions"))
    expected = [
        reshaped_title(question_id, title) for question_id, title in enumerate(titles)
    ]
    assert_rows_equal(scalars.string_functions(spark, str(tmp_path)), expected)


def test_classifier_generalizes_to_held_out_stories(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_pdf = learning.story_score_classifier(spark, data_dir).toPandas()
    assert len(scored_pdf) == sum(
        body is not None for body in read_column(data_dir, "stories", "body")
    )
    assert abs(scored_pdf.held_out.mean() - 0.1) < 5 * 0.3 / math.sqrt(len(scored_pdf))
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    assert compute_roc_auc(scored_pdf[scored_pdf.held_out]) >= 0.7


@pytest.mark.parametrize("kind", ["extreme", "empty"])
def test_saved_model_scores_all_non_null_texts_in_edge_case_data(
    spark, data_folders, kind
):
    scored_pdf = learning.saved_model_scoring(spark, data_folders[kind]).toPandas()
    texts = [
        *read_column(data_folders[kind], "stories", "body"),
        *read_column(data_folders[kind], "questions", "title"),
    ]
    assert len(scored_pdf) == len(texts) - texts.count(None)
    assert scored_pdf.probability.between(0, 1).all()


def test_classifier_labels_edge_cases_and_scores_duplicate_texts_equally(
    spark, data_folders
):
    data_dir = data_folders["extreme"]
    stories_pdf = (
        load(spark, data_dir, "stories").select("story_id", "body", "score").toPandas()
    )
    scored_pdf = (
        learning.story_score_classifier(spark, data_dir).toPandas().merge(stories_pdf)
    )
    assert len(scored_pdf) == stories_pdf.body.count()
    assert (scored_pdf.label == (scored_pdf.score > 10)).all()
    assert (
        scored_pdf.groupby(scored_pdf.body.str.lower()).probability.nunique().max() == 1
    )


def test_held_out_scores_do_not_affect_the_model(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    scored_df = learning.story_score_classifier(spark, data_dir)
    stories_df = load(spark, data_dir, "stories").join(scored_df, "story_id")
    inflated_df = stories_df.withColumn(
        "score", when(col("held_out"), 99).otherwise(col("score"))
    )
    inflated_df.select("story_id", "body", "score").write.parquet(
        table_path(str(tmp_path), "stories")
    )
    rescored_df = learning.story_score_classifier(spark, str(tmp_path))
    assert_rows_equal(rescored_df.drop("label"), scored_df.drop("label"))


def test_saved_model_scores_duplicate_texts_equally(spark, data_root, tmp_path):
    stories_df = load(spark, str(data_root / "sf0.01"), "stories")
    stories_df.write.parquet(table_path(str(tmp_path), "stories"))
    questions_df = stories_df.select("story_id", lower("body")).toDF(
        "question_id", "title"
    )
    questions_df.write.parquet(table_path(str(tmp_path), "questions"))

    scored_pdf = learning.saved_model_scoring(
        spark, str(tmp_path), str(tmp_path / "model")
    ).toPandas()
    probabilities_pdf = scored_pdf.pivot(
        index="text_id", columns="source", values="probability"
    )
    assert (probabilities_pdf.story == probabilities_pdf.question).all()
    assert (tmp_path / "model" / "stages").is_dir()

    labels = (
        stories_df.select("story_id", "score").toPandas().set_index("story_id").score
        > 10
    )
    evaluation_pdf = pd.DataFrame(
        {
            "probability": probabilities_pdf.story,
            "label": labels[probabilities_pdf.index],
        }
    )
    assert compute_roc_auc(evaluation_pdf) >= 0.8


@pytest.mark.parametrize(
    ("reply", "labels"),
    [
        (None, None),
        ("", None),
        ("[]", None),
        ('{"label_annotations": [{"descri', None),
        ('{"label_annotations": {"description": "Sky", "score": 1}}', None),
        ('{"label_annotations": [{"description": "Sky", "score": 0.9}]}', None),
        ('{"label_annotations": [{"description": "Sky", "score": Infinity}]}', None),
        ('{"label_annotations": [{"description": "Sky", "score": true}]}', None),
        ('{"label_annotations": [{"description": "Sky", "score": "0.95"}]}', None),
        ('{"label_annotations": [null, 3, {"description": "", "score": 1}]}', [""]),
        ('{"label_annotations": [{"description": 7, "score": 1}, {"score": 1}]}', None),
    ],
)
def test_label_rule_handles_malformed_and_edge_case_responses(reply, labels):
    # All responses, including the truncated one, are synthetic test data.
    assert learning.make_label_rule()(reply) == (labels or ["No labels detected"])


def test_custom_label_rule_is_called_once_per_image(spark, data_root):
    call_count = spark.sparkContext.accumulator(0)

    def stub_label_rule(response):
        call_count.add(1)
        return ["Bird of prey"]

    labelled_df = learning.image_label_annotation(
        spark, str(data_root / "sf0.001"), stub_label_rule
    )
    assert (
        labelled_df.where("has_bird").count()
        == len(labelled_df.collect())
        == call_count.value
        > 0
    )

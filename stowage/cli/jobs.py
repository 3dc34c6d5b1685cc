"""Commands that run the built-in jobs."""

from __future__ import annotations

import inspect
from datetime import date

from pyspark.sql import DataFrame

from stowage.cli.arguments import (
    EXPORT,
    Arguments,
    CommandGroup,
    argument,
    open_session,
    open_warehouse,
    key_value_argument,
    read_source,
    schema,
)
from stowage.errors import InvalidOption
from stowage.functions.columns import not_null
from stowage.jobs import exports, streams
from stowage.jobs.registry import JOBS, Job
from stowage.ml import classifier

WORDS = argument("--words", default="source.corpus_words", help="the table of words")

command = CommandGroup()


@command(argument("output_table", nargs="?", default=exports.WORD_COUNT_TABLE), WORDS)
def word_count(arguments: Arguments) -> DataFrame:
    """Aggregate word counts and write them to a new table."""
    warehouse = open_warehouse(arguments)
    return exports.save_word_counts(warehouse, arguments.words, arguments.output_table)


@command("output_folder", argument("--word", default=exports.MENTIONED_WORD), WORDS)
def word_mentions(arguments: Arguments) -> DataFrame:
    """Export the total mentions of one word as a single CSV file."""
    words_df = open_warehouse(arguments).read(arguments.words)
    return exports.export_mentions(words_df, arguments.word, arguments.output_folder)


@command("table", "output_folder")
def export_decimals(arguments: Arguments) -> DataFrame:
    """Export a table's 38-digit decimals to CSV."""
    warehouse = open_warehouse(arguments)
    return exports.export_wide_decimals(
        warehouse, arguments.table, arguments.output_folder
    )


@command(
    argument("source", help="a landing folder, or a Parquet archive of its files"),
    "target_dataset",
    "table",
    "staging_folder",
    schema(default=streams.JSON_RECORDS),
    argument("--files-per-batch", type=int),
)
def stream_json(arguments: Arguments) -> DataFrame:
    """Append new JSON files from a landing folder to a table."""
    return streams.load_json_files(
        open_warehouse(arguments),
        arguments.source,
        arguments.target_dataset,
        arguments.table,
        arguments.staging_folder,
        arguments.schema,
        arguments.files_per_batch,
    )


@command("source", "model_folder")
def train(arguments: Arguments) -> None:
    """Train a classifier on the text and label columns of a table or query, and save it."""
    training_df = read_source(open_warehouse(arguments), arguments.source)
    classifier.train(
        training_df.filter(not_null("text", "label")), arguments.model_folder
    )


@command("source", "model_folder", *EXPORT)
def score(arguments: Arguments) -> DataFrame:
    """Score the text column with a saved classifier, and print ROC AUC if a label column exists."""
    texts_df = read_source(open_warehouse(arguments), arguments.source).filter(
        not_null("text")
    )
    scored_df = classifier.score(texts_df, arguments.model_folder)
    if "label" in scored_df.columns:
        roc_auc = classifier.area_under_roc(scored_df.filter(not_null("label")))
        print(f"Area under the ROC curve: {roc_auc:.3f}")
    return scored_df


@command()
def jobs(arguments: Arguments) -> None:
    """List the built-in jobs and their parameters."""
    for name, job in JOBS.items():
        print(
            f"{name}({', '.join(_get_job_defaults(job))}): {inspect.getdoc(job).splitlines()[0]}"
        )


@command(
    "job", "data_dir", key_value_argument("--set", "a parameter of the job"), *EXPORT
)
def run(arguments: Arguments) -> DataFrame:
    """Run a job on a folder of Parquet tables. Use --warehouse to persist the tables it creates."""
    if arguments.job not in JOBS:
        raise InvalidOption(
            f"There is no job {arguments.job}; the command 'jobs' lists them"
        )
    job = JOBS[arguments.job]
    job_kwargs = {
        name: _parse_job_parameter(job, name, text) for name, text in arguments.set
    }
    if arguments.warehouse is not None and "into" in _get_job_defaults(job):
        job_kwargs["into"] = open_warehouse(arguments, default_dataset=arguments.job)
    return job(open_session(arguments), arguments.data_dir, **job_kwargs)


def _get_job_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _parse_job_parameter(job: Job, name: str, text: str) -> object:
    """Parse ``text`` as the type of the parameter's default. Only folders may default to None."""
    defaults = _get_job_defaults(job)
    if name in defaults and name.endswith("folder"):
        return text
    if defaults.get(name) is None:
        raise InvalidOption(
            f"Job {job.__name__} has no parameter {name} that --set can give"
        )
    param_type = type(defaults[name])
    try:
        return (
            param_type.fromisoformat(text)
            if issubclass(param_type, date)
            else param_type(text)
        )
    except ValueError as error:
        raise InvalidOption(
            f"Parameter {name} takes a {param_type.__name__}, not {text!r}"
        ) from error

"""Main-text extraction from web pages using per-host wrapper induction."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, pmod, struct, xxhash64

from stowage.llm.articles import extract_article_text
from stowage.llm.frames import sanitize_text, with_lookup
from stowage.llm.markup import parse
from stowage.llm.urls import url_host
from stowage.llm.workers import apply_in_batches, ship_library
from stowage.llm.wrappers import Pattern, build_page_pattern
from stowage.operators.joins import skew_safe_join
from stowage.session import materialize, shuffle_partition_count

_WRAPPER_SCHEMA = "host string, wrapper string"

# A host's partial wrappers are merged in two stages: in up to this many tasks, then in one.
_NUM_MERGE_TASKS = 256
# Larger wrappers are sent once to each task that has the host's pages, not joined to every page.
_LONG_WRAPPER_BYTES = 2**16
_ROWS_PER_BATCH = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` in ``url``, with a ``wrapper`` inferred from all its ``html``.

    Parse a wrapper with ``Pattern.from_json`` and call ``str`` on it to see its regular expression.
    Each batch of pages is reduced map-side to one partial wrapper per host. Only those are shuffled
    and they are merged incrementally, so a host may have any number of pages. Pages without a host
    are skipped, null pages are treated as empty, and duplicate pages have no effect.

    A wrapper retains every layout, however rare, so it grows with the host's distinct markup.
    """
    ship_library(pages.sparkSession)
    host_pages_df = pages.select(
        url_host(col("url")).alias("host"), sanitize_text("html")
    )
    wrappers = host_pages_df.filter(col("host") != "").mapInArrow(
        _infer_in_batches, _WRAPPER_SCHEMA
    )
    for num_tasks in (_NUM_MERGE_TASKS, 1):
        salted_df = wrappers.repartition("host", pmod(xxhash64("wrapper"), num_tasks))
        wrappers = salted_df.sortWithinPartitions("host", "wrapper").mapInArrow(
            _merge_runs, _WRAPPER_SCHEMA
        )
    return materialize(wrappers)


def extract_articles(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article blocks from the full ``html``, joined by spaces.

    Each page is matched against its host's wrapper. Pages without a wrapper, and sections that the
    wrapper does not match, fall back to their own pattern. The text is empty if the page is null
    or has no article. All rows are preserved, and an existing ``text`` column is replaced.
    """

    def build_columns(wrapper_row: Column) -> dict[str, Column]:
        udf_input = struct(
            sanitize_text("html").alias("html"), wrapper_row["wrapper"].alias("wrapper")
        )
        return {"text": apply_in_batches(_extract, udf_input, "string")}

    host = url_host(col("url"))
    is_long = octet_length("wrapper") > _LONG_WRAPPER_BYTES
    long_wrappers_df = wrappers.filter(is_long).select("host", "wrapper")
    if long_wrappers_df.isEmpty():
        return with_lookup(pages, host, wrappers, "host", build_columns)
    host_pages_df = pages.select(struct("*").alias("row"), host.alias("host"))
    hosts_df = materialize(long_wrappers_df.select("host"))
    shuffle_df, remaining_df = (
        skew_safe_join(host_pages_df, hosts_df, ["host"], how)
        for how in ("semi", "anti")
    )
    extracted_df = with_lookup(
        remaining_df.select("row.*"),
        host,
        wrappers.filter(~is_long),
        "host",
        build_columns,
    )
    return extracted_df.union(_extract_with_shuffle(shuffle_df, long_wrappers_df))


def _extract_with_shuffle(host_pages_df: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add ``text`` to each ``row``, grouping by host and salt with the wrapper sorted first."""
    salt = pmod(
        xxhash64("row.url", "row.html"),
        shuffle_partition_count(host_pages_df.sparkSession),
    )
    salted_df = host_pages_df.withColumn("run", salt)
    replicated_wrappers_df = (
        salted_df.select("host", "run").distinct().join(wrappers, "host")
    )
    return (
        salted_df.unionByName(replicated_wrappers_df, allowMissingColumns=True)
        .repartition("host", "run")
        .sortWithinPartitions("host", "run", col("wrapper").isNull())
        .select("row", "wrapper", sanitize_text("row.html").alias("html"))
        .mapInArrow(
            _extract_runs,
            host_pages_df.select("row").schema.toNullable().add("text", "string"),
        )
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _infer_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_by_host(
            [batch.sort_by("host")], lambda html: build_page_pattern(parse(html))
        )


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge_by_host(batches, Pattern.from_json)


def _merge_by_host(
    batches: Iterable[pa.RecordBatch], parse_pattern: Callable[[str], Pattern]
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive rows with the same host into one wrapper, parsing their second column."""

    def merge_patterns(rows: Iterator[tuple[str, str]]) -> str:
        wrapper = parse_pattern(next(rows)[1])
        for _, text in rows:
            wrapper.absorb(parse_pattern(text))
        return wrapper.to_json()

    rows = (
        (host.as_py(), text.as_py())
        for batch in batches
        for host, text in zip(*batch.columns)
    )
    wrappers = (
        (host, merge_patterns(group))
        for host, group in groupby(rows, key=itemgetter(0))
    )
    while chunk := list(islice(wrappers, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), names=["host", "wrapper"])


_parse_wrapper_cached = lru_cache(maxsize=128)(Pattern.from_json)


def _extract(pages: pa.StructArray) -> pa.Array:
    texts = [
        extract_article_text(
            build_page_pattern(parse(html)), wrapper and _parse_wrapper_cached(wrapper)
        )
        for html, wrapper in zip(*(column.to_pylist() for column in pages.flatten()))
    ]
    return pa.array(texts, pa.string())


def _extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrapper = None
    for batch in batches:
        texts = []
        for wrapper_json, html in zip(batch["wrapper"], batch["html"]):
            if wrapper_json.is_valid:
                wrapper = Pattern.from_json(wrapper_json.as_py())
            else:
                texts.append(
                    extract_article_text(
                        build_page_pattern(parse(html.as_py())), wrapper
                    )
                )
        rows = batch["row"].filter(batch["wrapper"].is_null())
        yield pa.record_batch(
            [rows, pa.array(texts, pa.string())], names=["row", "text"]
        )

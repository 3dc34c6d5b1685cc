"""Model-based tests that check random commit sequences against an in-memory list of rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest

from stowage.session import create_small_dataframe
from tests.support import assert_rows_equal, parse_utc

SCHEMA = "id long, at timestamp, step long"
START_TIME = parse_utc("1969-12-30")
TIMESTAMPS = [
    None,
    *(START_TIME + timedelta(hours=hours) for hours in (0, 23, 24, 47, 48, 100)),
]
OPERATIONS = (
    "append",
    "append",
    "dynamic",
    "named",
    "static",
    "merge",
    "compact",
    "restore",
)


def day_of(row):
    return row[1] and row[1].date()


class TableModel:
    """Applies operations to a warehouse table and tracks the expected rows after each commit."""

    def __init__(self, warehouse, rng: random.Random, **layout_options):
        self.warehouse = warehouse
        self.rng = rng
        self.rows = []
        table = warehouse.create_table(
            "t", SCHEMA, partition_field="at", **layout_options
        )
        self.states = {table.commit_time_ms: []}

    def apply(self, operation: str, delivery: list) -> None:
        self.rows = getattr(self, operation)(delivery)
        self.states[self.warehouse.table("t").commit_time_ms] = self.rows

    def append(self, delivery):
        self.write(delivery, "append")
        return self.rows + delivery

    def static(self, delivery):
        self.write(delivery, "overwrite")
        return delivery

    def dynamic(self, delivery):
        self.write(delivery, "overwrite", partition_overwrite_mode="dynamic")
        overwritten_days = set(map(day_of, delivery)) - {None}
        return [
            row for row in self.rows if day_of(row) not in overwritten_days
        ] + delivery

    def named(self, delivery):
        partition_rows = [row for row in delivery if day_of(row) == START_TIME.date()]
        self.write(partition_rows, "overwrite", date_partition="19691230")
        return [
            row for row in self.rows if day_of(row) != START_TIME.date()
        ] + partition_rows

    def merge(self, delivery):
        latest_by_key = {row[0]: row for row in delivery if row[0] is not None}
        delivery = [
            *latest_by_key.values(),
            *(row for row in delivery if row[0] is None),
        ]
        self.warehouse.merge(
            create_small_dataframe(self.warehouse.spark, delivery, SCHEMA), "t", ["id"]
        )
        source_keys = {row[0] for row in delivery} - {None}
        return [row for row in self.rows if row[0] not in source_keys] + delivery

    def compact(self, _):
        self.warehouse.compact("t")
        return self.rows

    def restore(self, _):
        commit_time_ms = self.rng.choice(list(self.states))
        self.warehouse.restore("t", commit_time_ms)
        return self.states[commit_time_ms]

    def write(self, rows, mode, **options):
        self.warehouse.write(
            create_small_dataframe(self.warehouse.spark, rows, SCHEMA),
            "t",
            mode,
            **options,
        )


@pytest.mark.parametrize(("seed", "clustering"), [(0, []), (1, []), (2, ["id"])])
def test_every_snapshot_matches_model(warehouse, seed, clustering):
    rng = random.Random(seed)
    model = TableModel(warehouse, rng, clustered_fields=clustering)
    for step, operation in enumerate(["append", *rng.sample(OPERATIONS * 2, 12)]):
        keys = rng.choices([None, *range(8)], k=rng.randrange(7))
        model.apply(operation, [(key, rng.choice(TIMESTAMPS), step) for key in keys])

    for commit_time_ms, expected_rows in model.states.items():
        assert_rows_equal(
            warehouse.read("t", snapshot_time_millis=commit_time_ms), expected_rows
        )
        assert warehouse.count("t", snapshot_time_millis=commit_time_ms) == len(
            expected_rows
        )
    commit_time_ms = rng.choice(list(model.states))
    old = Counter(model.states[commit_time_ms])
    new = Counter(model.rows)
    expected_changes = [
        (*row, old[row], new[row]) for row in old | new if old[row] != new[row]
    ]
    assert_rows_equal(warehouse.changes("t", commit_time_ms), expected_changes)

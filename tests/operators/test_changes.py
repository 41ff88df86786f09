"""Tests for updates, deletes and incremental counts on tables unrelated to the student registry."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from rollbook.operators.constraints import ConstraintViolation, require_integrity
from rollbook.operators.counts import StoredCount
from rollbook.operators.deletes import delete_rows
from rollbook.operators.merging import net_changes
from rollbook.operators.updates import UpdateStatus, Update, update_or_raise, try_update
from rollbook.sources.scratch import materialize
from rollbook.spec import Field, ForeignKey, OnDelete, TableSpec
from tests.support import collect_multiset, final_plan, create_df, collect_rows


def make_child_spec(name: str, parent: str, on_delete: OnDelete) -> TableSpec:
    fields = (Field(f"{name}_id", "int"), Field(f"{parent}_id", "int"))
    foreign_key = ForeignKey(parent, f"{parent}_id", parent, on_delete)
    return TableSpec(name, fields, key=(f"{name}_id",), foreign_keys=(foreign_key,))


SPECS = [
    make_child_spec("room", "site", OnDelete.CASCADE),
    make_child_spec("desk", "room", OnDelete.CASCADE),
    make_child_spec("lamp", "room", OnDelete.SET_NULL),
    make_child_spec("booking", "desk", OnDelete.RESTRICT),
]


@pytest.fixture
def campus(spark):
    rows = {
        "room": [(10, 1), (20, 2), (30, None)],
        "desk": [(100, 10), (200, 20)],
        "lamp": [(7, 10), (8, 20)],
        "booking": [(9, 200)],
    }
    child_tables = {
        spec.name: create_df(spark, spec.supplied_schema, rows[spec.name])
        for spec in SPECS
    }
    sites_df = create_df(
        spark, "site_id int, closed boolean", [(1, True), (2, False), (3, None)]
    )
    return {"site": sites_df, **child_tables}


def test_delete_cascades_recursively_without_orphans(campus):
    updated_tables = delete_rows(campus, SPECS, "site", F.col("closed"))
    assert {name: sorted(collect_rows(df)) for name, df in updated_tables.items()} == {
        "site": [(2, False), (3, None)],
        "room": [(20, 2), (30, None)],
        "desk": [(200, 20)],
        "lamp": [(7, None), (8, 20)],
        "booking": [(9, 200)],
    }
    require_integrity(updated_tables, SPECS)


def test_on_delete_restrict_blocks_cascade(campus):
    with pytest.raises(ConstraintViolation, match="booking.desk_id"):
        delete_rows(campus, SPECS, "site", ~F.col("closed"))


def test_integrity_check_reports_violated_constraints(campus):
    invalid_tables = campus | {
        "room": campus["room"].filter("room_id = 10").union(campus["room"].limit(1))
    }
    with pytest.raises(ConstraintViolation) as exc_info:
        require_integrity(invalid_tables, SPECS)
    assert "key of room" in str(exc_info.value) and "desk.room_id" in str(
        exc_info.value
    )


@pytest.mark.parametrize(
    ("highest", "max_rows", "status"),
    [
        (9, 2, UpdateStatus.COMMITTED),
        (9, 1, UpdateStatus.TOO_MANY_ROWS),
        (8, 1, UpdateStatus.RULE_BROKEN),
    ],
)
def test_try_update_validates_only_matched_rows_before_checking_row_limit(
    spark, highest, max_rows, status
):
    input_rows = [(1, 9), (2, 3), (99, 0), (None, 5)]
    swap = Update("swap", F.col("a") < 3, {"a": F.col("b"), "b": F.col("a")})
    rules = {"small": F.col("a") > highest}
    result_df, outcome = try_update(
        create_df(spark, "a int, b int", input_rows), swap, rules, max_rows
    )
    assert (outcome.status, outcome.matched_rows) == (status, 2)
    assert collect_rows(result_df) == (
        [(9, 1), (3, 2), *input_rows[2:]] if outcome.committed else input_rows
    )


def test_update_or_raise_reports_violated_rule(spark):
    double = Update("double", F.lit(True), {"id": F.col("id") * 2})
    with pytest.raises(ConstraintViolation, match="'small' in 2 rows"):
        update_or_raise(spark.range(5), double, {"small": F.col("id") > 4})


def test_incremental_counts_handle_late_duplicate_and_noop_changes(spark):
    rng = Random(1)
    table_rows = [(0, 0), (0, 0), (0, 1), (1, 0), (2, 2)]
    feed = [
        (rng.randrange(4), rng.randrange(3), n, rng.random() < 0.4) for n in range(40)
    ]
    batches = [rng.sample(feed, 15) for _ in range(3)]
    schema = "shelf int, slot int, turn int, present boolean"
    base_df = create_df(spark, "shelf int, slot int", table_rows)
    count = StoredCount("c", ("shelf",))

    counts_df, applied_df, seen = (
        count.count(base_df.distinct()),
        create_df(spark, schema, []),
        [],
    )
    for batch in [*batches, batches[0]]:
        net_df = net_changes(
            base_df, applied_df, create_df(spark, schema, batch * 2), ["turn"]
        )
        counts_df = count.adjust(counts_df, net_df)
        applied_df = applied_df.unionByName(net_df.drop("delta"))
        seen += batch
        present = dict.fromkeys(table_rows, True)
        present.update(
            (change[:2], change[3]) for change in sorted(seen, key=lambda c: c[2])
        )
        expected_counts = Counter(
            shelf for (shelf, _), exists in present.items() if exists
        )
        assert collect_multiset(counts_df) == Counter(expected_counts.items())
    assert net_df.isEmpty()


@pytest.mark.parametrize("keep_zeros", [False, True])
def test_low_cardinality_adjust_matches_general_path_with_one_scan_per_table(
    spark, keep_zeros
):
    counts_df = materialize(
        create_df(spark, "shelf int, total bigint", [(1, 2), (2, 1), (None, 3)])
    )
    deltas = [(1, -1), (1, -1), (None, 1), (4, 1), (5, 1), (5, -1), (6, None)]
    changes_df = materialize(create_df(spark, "shelf int, delta int", deltas))
    low_cardinality_df, general_df = (
        StoredCount("c", ("shelf",), few_groups=few_groups).adjust(
            counts_df, changes_df, keep_zeros
        )
        for few_groups in (True, False)
    )
    assert collect_multiset(low_cardinality_df) == collect_multiset(general_df)
    assert final_plan(low_cardinality_df).count("FileScan") == 2

"""Tests for the balance and stability of the shard lookup table, and for writing shards."""

from collections import Counter

import pytest

from barlab.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.support import make_documents_df, with_extra_columns


def test_lookup_table_is_balanced_and_order_independent():
    table = build_lookup_table(shard_names(64))
    assert set(Counter(table).values()) == {1024, 1025}
    assert table == build_lookup_table(shard_names(64)[::-1])


@pytest.mark.parametrize("changed", [shard_names(21), shard_names(20)[1:]])
def test_adding_or_removing_shard_remaps_few_slots_between_other_shards(changed):
    common_shards = set(changed) & set(shard_names(20))
    assignments = zip(build_lookup_table(shard_names(20)), build_lookup_table(changed))
    assert (
        sum(old != new and {old, new} <= common_shards for old, new in assignments)
        < 0.01 * 65_537
    )


@pytest.mark.parametrize(
    "shards, size", [(["a"], 100), ([], 7), (["a", "a"], 7), (shard_names(8), 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_writes_each_row_to_its_assigned_shard(spark, tmp_path):
    rows = [(doc_id, "same") for doc_id in range(600)] + [
        (None, f"text {i}") for i in range(300)
    ]
    rows += [(1, "same"), (1, None), (None, None), (2, ""), (3, "long " * 200_000)]
    sharded_df = assign_shards(
        with_extra_columns(make_documents_df(spark, rows), "shard", "slot", "a.b"),
        shard_names(3),
        table_size=101,
    )
    assert (
        "Exchange hash"
        not in sharded_df._jdf.queryExecution().executedPlan().toString()
    )
    written = write_shards(sharded_df, str(tmp_path / "shards")).collect()

    table = build_lookup_table(shard_names(3), 101)
    assert Counter((row.doc_id, row.text) for row in written) == Counter(rows)
    assert all(row.shard == table[row.slot] and row["a.b"] == "a.b" for row in written)
    assert len({row.shard for row in written if row.doc_id == 1}) == 1
    assert (
        min(Counter(row.shard for row in written if row.doc_id is None).values()) > 70
    )

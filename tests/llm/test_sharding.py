"""Tests that the shard lookup table is balanced and stable, and that rows are written to their assigned shards."""

import hashlib
import re
from collections import Counter

import pytest

from buyodds.llm import jobs, sharding
from buyodds.llm.sharding import ShardTable, preferences
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_sentences
from tests.support import get_physical_plan, run_sql, to_sorted_tuples

SHARD_NAMES = [f"shard-{i:05d}" for i in range(64)]


def get_slot_and_shard(table: ShardTable, key) -> tuple[int, str]:
    slot = int(hashlib.md5(str(key).encode()).hexdigest()[:15], 16) % len(table.owners)
    return slot, table.shards[table.owners[slot]]


def test_assigns_slots_round_robin_in_preference_order(monkeypatch):
    preferences_by_shard = {
        "a": [3, 0, 4, 1, 5, 2, 6],
        "b": [0, 2, 4, 6, 1, 3, 5],
        "c": [3, 4, 5, 6, 0, 1, 2],
    }
    monkeypatch.setattr(
        sharding, "preferences", lambda shard, slots: iter(preferences_by_shard[shard])
    )
    assert ShardTable.fill("cabba", slots=7).owners == (1, 0, 1, 0, 2, 2, 0)


def test_lookup_table_matches_reference():
    owners, names = {}, SHARD_NAMES[:7]
    while len(owners) < 211:
        digest = hashlib.sha256(names[len(owners) % 7].encode()).digest()
        slot, stride = (
            int.from_bytes(digest[:8]) % 211,
            int.from_bytes(digest[8:16]) % 210 + 1,
        )
        while slot in owners:
            slot = (slot + stride) % 211
        owners[slot] = len(owners) % 7
    assert ShardTable.fill(names, slots=211).owners == tuple(
        owners[slot] for slot in range(211)
    )


def test_preferences_are_permutations_and_shards_are_balanced():
    assert all(
        sorted(preferences(name, 101)) == list(range(101)) for name in SHARD_NAMES
    )
    assert set(Counter(ShardTable.fill(SHARD_NAMES).owners).values()) == {1024, 1025}


def test_removing_shard_reassigns_few_other_slots():
    tables = ShardTable.fill(SHARD_NAMES), ShardTable.fill(SHARD_NAMES[1:])
    before, after = (
        [table.shards[owner] for owner in table.owners] for table in tables
    )
    assert sum(
        old not in (new, SHARD_NAMES[0]) for old, new in zip(before, after, strict=True)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [("ab", 9), ("ab", 1), ("", 7), ("abc", 2), ("ab", 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(shards, slots)


def test_assigns_shards_without_python_udf_or_shuffle(spark):
    plan = get_physical_plan(ShardTable.fill(SHARD_NAMES).place(spark.range(9), "id"))
    assert "BroadcastHashJoin" in plan and not re.search(
        "hashpartitioning|Python|Arrow|ExistingRDD", plan
    )


def test_writes_all_edge_case_rows(spark, tmp_path):
    table = ShardTable.fill(["a b", "it's", "007"], slots=101)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-1, random_sentences(100_000, 1)),
        (3, "x"),
        *((None, str(n)) for n in range(60)),
    ]
    docs_df = make_documents_df(spark, rows)
    written_df = table.write(docs_df, str(tmp_path / "shards"))
    assert to_sorted_tuples(written_df.drop("slot", "shard")) == to_sorted_tuples(
        docs_df.drop("slot")
    )
    assignments = to_sorted_tuples(written_df.select("doc_id", "slot", "shard"))
    assert all(
        row[1:] == get_slot_and_shard(table, row[0])
        for row in assignments
        if row[0] is not None
    )
    assert {shard for key, _, shard in assignments if key is None} == set(table.shards)
    assert table.write(make_documents_df(spark, []), str(tmp_path / "none")).isEmpty()


def test_job_writes_each_document_to_assigned_shard(spark, tiny_data):
    table = ShardTable.fill(SHARD_NAMES)
    doc_sizes = to_sorted_tuples(
        run_sql(tiny_data, "SELECT doc_id, strlen(text) FROM documents")
    )
    expected = [
        (doc_id, *get_slot_and_shard(table, doc_id)[::-1], size)
        for doc_id, size in doc_sizes
    ]
    assert to_sorted_tuples(jobs.sharded_documents(spark, tiny_data)) == expected

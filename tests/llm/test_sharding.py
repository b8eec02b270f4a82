"""Test slot map balancing, rebalancing and versioning, and the shard manifest."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import length

from admart.llm.jobs import shard_manifest
from admart.llm.sharding import (
    UNPLACED,
    SlotMap,
    SlotMapStore,
    find_moved_records,
    plan_shards,
    write_shards,
)
from tests.compare import get_physical_plan
from tests.data import values
from tests.llm.corpus import (
    conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def get_shard_sizes(shards, sizes) -> list[int]:
    totals = Counter()
    for shard, size in zip(shards, sizes):
        totals[shard] += size
    return [totals[shard] for shard in sorted(totals)]


def test_rebalancing_keeps_data_movement_near_minimum():
    rng = random.Random(1)
    slot_sizes = [rng.randrange(1000) for _ in range(4096)]
    base_map = SlotMap("text", "doc_id", 8, (UNPLACED,) * 4096).rebalanced(slot_sizes)
    scaled_up_map = base_map.rebalanced(slot_sizes, 9)
    scaled_down_map = base_map.rebalanced(slot_sizes, 7)
    for slot_map in (base_map, scaled_up_map, scaled_down_map):
        shard_sizes = get_shard_sizes(slot_map.shards, slot_sizes)
        assert len(shard_sizes) == slot_map.shard_count and max(
            shard_sizes
        ) <= 1.011 * min(shard_sizes)
    assert {
        new for old, new in zip(base_map.shards, scaled_up_map.shards) if old != new
    } == {8}
    assert {
        old for old, new in zip(base_map.shards, scaled_down_map.shards) if old != new
    } == {7}
    assert base_map.rebalanced(slot_sizes).shards == base_map.shards
    assert (base_map.version, scaled_up_map.version) == (1, 2)
    with pytest.raises(ValueError):
        base_map.rebalanced(slot_sizes, 0)


def test_manifest_handles_edge_case_rows_and_key_skew(spark, warehouse):
    rows = [(i, generate_text(i // 2, 20 + i // 2 % 50)) for i in range(2000)]
    rows += [(i, generate_text(-1, 45) + "é") for i in range(2000, 3000)]
    rows += [
        (None, "no id"),
        (3001, None),
        (3002, ""),
        (3003, generate_text(0, 8000)),
        *[(3004, "x")] * 2,
    ]
    warehouse.write(
        "input", "documents", with_conflicting_columns(make_documents_df(spark, rows))
    )
    manifest_df = shard_manifest(spark, warehouse.folder("input"))
    manifest_rows = manifest_df.collect()

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(
        (row.doc_id, row.size, row.text_crc32) for row in manifest_rows
    ) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    shard_sizes = get_shard_sizes(
        *zip(*[(row.shard, row.size) for row in manifest_rows])
    )
    assert len(shard_sizes) == 8 and max(shard_sizes) <= 1.011 * min(shard_sizes)
    for shard in range(8):
        slots = sorted(row.slot for row in manifest_rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    shard_by_doc_id = {row.doc_id: row.shard for row in manifest_rows}
    assert all(shard_by_doc_id[i] == shard_by_doc_id[i + 1] for i in range(0, 2000, 2))
    assert "Python" not in get_physical_plan(
        manifest_df
    ) and "Arrow" not in get_physical_plan(manifest_df)


def test_each_run_saves_new_version_without_overwriting(spark, small_dir, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    assert store.load() is None
    initial_assignments = dict(
        values(shard_manifest(spark, small_dir, str(tmp_path)), "virtual_slot", "shard")
    )
    scaled_up_df = shard_manifest(spark, small_dir, str(tmp_path), shard_count=9)
    assert store.versions() == [1, 2] and set(values(scaled_up_df, "shard")) == set(
        range(9)
    )
    assert initial_assignments.items() <= dict(enumerate(store.load(1).shards)).items()
    with pytest.raises(FileExistsError):
        store.save(store.load(1))


def test_writes_all_records_and_finds_moved_records(spark, tmp_path):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(n, generate_text(n, 9)) for n in range(500)])
    )
    slot_map = plan_shards(docs_df, 2, length("text"))
    write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df, "doc_id", "shard") == values(
        slot_map.assign(docs_df), "doc_id", "shard"
    )
    assert conflicting_columns_preserved(written_df.collect())
    moved_df = find_moved_records(
        docs_df,
        slot_map,
        slot_map.rebalanced(slot_map.measure(docs_df, length("text")), 3),
    )
    assert set(values(moved_df, "shard")) == {2} and 140 < moved_df.count() < 180


def test_empty_input(spark, warehouse):
    warehouse.write("input", "documents", make_documents_df(spark, []))
    assert shard_manifest(
        spark, warehouse.folder("input"), warehouse.folder("maps")
    ).isEmpty()
    slots_per_shard = Counter(
        SlotMapStore(spark, warehouse.folder("maps")).load().shards
    )
    assert slots_per_shard == dict.fromkeys(range(8), 512)

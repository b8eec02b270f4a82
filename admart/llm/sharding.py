"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's slot is derived from a hash and never changes. Balance depends only on the map, so
adding, removing or rebalancing shards updates a few entries and moves only those slots' records.
Records are processed with built-in functions only. The map is planned from per-slot byte totals.
"""

import heapq
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, split, when, xxhash64

from admart.sources.files import HadoopFileSystem

SLOT_COUNT = 4096
UNPLACED = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard assignment. `shards` has an entry for each virtual slot.

    Records with the same `key` value share a slot, and therefore a shard. The exception is records
    that hash to a skewed (`crowded`) slot: they are salted with `record_id` and spread over all
    slots. Null keys and ids are treated as ordinary values, and duplicate rows are co-located.
    """

    key: str
    record_id: str
    shard_count: int
    shards: Sequence[int]
    crowded: Sequence[int] = ()
    version: int = 0

    def slot(self) -> Column:
        """Return an expression for a record's virtual slot."""
        slot_count = lit(len(self.shards))
        base_slot = pmod(xxhash64(self.key), slot_count)
        salted_slot = pmod(xxhash64(self.key, self.record_id), slot_count)
        return (
            when(base_slot.isin(list(self.crowded)), salted_slot)
            .otherwise(base_slot)
            .cast("int")
        )

    def shard(self) -> Column:
        """Return an expression for a record's shard."""
        slot_to_shard = split(lit(",".join(map(str, self.shards))), ",").cast(
            "array<int>"
        )
        return slot_to_shard[self.slot()]

    def assign(self, records: DataFrame) -> DataFrame:
        """Add or replace the `virtual_slot` and `shard` columns, without a shuffle."""
        return records.withColumns({"virtual_slot": self.slot(), "shard": self.shard()})

    def measure(self, records: DataFrame, size: Column) -> list[int]:
        """Return the total bytes in each slot. A null size counts as 0."""
        totals = dict(records.groupBy(self.slot()).agg(F.sum(size)).collect())
        return [totals.get(slot) or 0 for slot in range(len(self.shards))]

    def rebalanced(
        self,
        slot_bytes: Sequence[int],
        shard_count: int | None = None,
        tolerance: float = 0.01,
    ) -> "SlotMap":
        """Return the next version, rebalanced for new slot sizes or a new shard count.

        Unassigned slots go to the smallest shard, largest first. Slots then move to the smallest
        shard until shard sizes differ by at most `tolerance` times the mean, or no move helps.
        """
        target_count = self.shard_count if shard_count is None else shard_count
        if not 1 <= target_count <= len(self.shards):
            raise ValueError("There must be at least one shard, and a slot for each.")
        shard_slots: list[list[int]] = [[] for _ in range(target_count)]
        unassigned_slots = []
        for slot, shard in enumerate(self.shards):
            (
                shard_slots[shard] if 0 <= shard < target_count else unassigned_slots
            ).append(slot)
        _assign_slots(unassigned_slots, shard_slots, slot_bytes)
        _rebalance_shards(
            shard_slots, slot_bytes, tolerance * sum(slot_bytes) / target_count
        )
        slot_to_shard = {
            slot: shard for shard, slots in enumerate(shard_slots) for slot in slots
        }
        shards = tuple(slot_to_shard[slot] for slot in range(len(self.shards)))
        return replace(
            self, shard_count=target_count, shards=shards, version=self.version + 1
        )


def plan_shards(
    records: DataFrame,
    shard_count: int,
    size: Column,
    key: str = "text",
    record_id: str = "doc_id",
    slot_count: int = SLOT_COUNT,
) -> SlotMap:
    """Build the initial slot map. For empty input, slots are assigned round-robin.

    A slot is skewed if it would fill more than half a shard, e.g. due to a large duplicate group.
    Records are never split, and a null size counts as 0. Ties between slots or shards go to the
    lower index. Columns other than the key, the id and those used by `size` are ignored.
    """
    initial_map = SlotMap(key, record_id, shard_count, (UNPLACED,) * slot_count)
    slot_bytes = initial_map.measure(records, size)
    total_bytes = sum(slot_bytes)
    skewed_slots = tuple(
        slot
        for slot, load in enumerate(slot_bytes)
        if 2 * shard_count * load > total_bytes
    )
    if skewed_slots:
        initial_map = replace(initial_map, crowded=skewed_slots)
        slot_bytes = initial_map.measure(records, size)
    return initial_map.rebalanced(slot_bytes)


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return records whose shard differs between two versions, with `old_shard` and `shard`."""
    assigned_df = records.withColumns(
        {"old_shard": old_map.shard(), "shard": new_map.shard()}
    )
    return assigned_df.filter(col("old_shard") != col("shard"))


def write_shards(records: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Tasks are split by slot, not by shard."""
    rebalanced_df = slot_map.assign(records).hint("rebalance", "virtual_slot")
    rebalanced_df.write.parquet(output_dir, partitionBy="shard")


class SlotMapStore:
    """Stores each slot map version as a small, immutable JSON file in a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFileSystem(spark)
        self._folder = folder

    def versions(self) -> list[int]:
        matches = (
            re.fullmatch(r"v(\d+)\.json", name)
            for name in self._files.children(self._folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load a version (the latest by default), or return None if it does not exist."""
        target_version = max(self.versions(), default=0) if version is None else version
        fields = self._files.read_json(self._path(target_version))
        if fields is None:
            return None
        return SlotMap(
            **fields | {name: tuple(fields[name]) for name in ("shards", "crowded")}
        )

    def save(self, slot_map: SlotMap) -> None:
        if slot_map.version in self.versions():
            raise FileExistsError(
                f"Version {slot_map.version} is already in {self._folder}."
            )
        self._files.write_json(self._path(slot_map.version), asdict(slot_map))

    def _path(self, version: int) -> str:
        return f"{self._folder}/v{version}.json"


def _assign_slots(
    slots: list[int], shard_slots: list[list[int]], slot_bytes: Sequence[int]
) -> None:
    loads = [
        (sum(slot_bytes[slot] for slot in assigned), shard)
        for shard, assigned in enumerate(shard_slots)
    ]
    heapq.heapify(loads)
    for slot in sorted(slots, key=lambda slot: -slot_bytes[slot]):
        if slot_bytes[slot]:
            load, shard = loads[0]
            heapq.heapreplace(loads, (load + slot_bytes[slot], shard))
        else:
            # Assign empty slots round-robin so that future records are evenly distributed.
            shard = slot % len(shard_slots)
        shard_slots[shard].append(slot)


def _rebalance_shards(
    shard_slots: list[list[int]], slot_bytes: Sequence[int], max_imbalance: float
) -> None:
    loads = [sum(slot_bytes[slot] for slot in assigned) for assigned in shard_slots]
    while True:
        target_shard, *other_shards = sorted(
            range(len(shard_slots)), key=loads.__getitem__
        )
        for source_shard in reversed(other_shards):
            imbalance = loads[source_shard] - loads[target_shard]
            candidates = [
                slot
                for slot in shard_slots[source_shard]
                if 0 < slot_bytes[slot] < imbalance
            ]
            if imbalance > max_imbalance and candidates:
                break
        else:
            return
        slot = min(candidates, key=lambda slot: abs(2 * slot_bytes[slot] - imbalance))
        shard_slots[source_shard].remove(slot)
        shard_slots[target_shard].append(slot)
        loads[source_shard] -= slot_bytes[slot]
        loads[target_shard] += slot_bytes[slot]

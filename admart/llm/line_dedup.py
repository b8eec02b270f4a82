"""Remove exact and near-duplicate lines using a partition-based edit distance join.

If two lines are within t edits and the shorter is split into t + 1 segments, the longer contains
one of them unchanged near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each
distinct line is therefore indexed by its segments and probes with the few substrings that could be
another line's segment. This step shuffles only hashes; text is fetched only for colliding lines.
Many lines can share one segment, as in templated text. Such hot buckets are split again by content.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from admart.llm import buckets
from admart.llm.alignment import bounded_edit_distance
from admart.llm.documents import (
    select_keyed_texts,
    text_or_empty,
    join_document_results,
)
from admart.llm.segments import SegmentKeys
from admart.llm.steps import let, checkpoint_and_cleanup
from admart.llm.words import split_batches

NOT_BLANK = r"[^\x20\x09-\x0D]"
COUNT_COLUMNS = ("lines_kept", "exact_lines_removed", "near_lines_removed")
PROFILE_BITS = 8
HOT_BUCKET_SIZE = 128
TILE_SIDE_BYTES = 1 << 19


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance limit: one edit per `chars_per_edit` of the shorter line, up to `max_edits`."""

    max_edits: int = 3
    chars_per_edit: int = 16

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.chars_per_edit:
            raise ValueError("max_edits must be at least 0 and below chars_per_edit.")

    def accepts(self, line: str, other: str) -> bool:
        limit = min(self.max_edits, min(len(line), len(other)) // self.chars_per_edit)
        return bounded_edit_distance(line, other, limit) is not None


def dedup_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    with_counts: bool = True,
    tile_bytes: int = TILE_SIDE_BYTES,
) -> DataFrame:
    """Remove every line that is within the edit tolerance of an earlier line in the corpus.

    Lines are split on line feeds and ordered by `doc_id` (nulls last), then by position; a text
    hash breaks ties between documents that share an id. Edits are counted in code points. No two
    remaining lines are within the tolerance, with two exceptions: blank lines are always kept, and
    rows with the same id and text are treated as one document and all get the same result.

    Every row is returned with its original columns and updated `text`. Null stays null, and a text
    with all lines removed becomes empty. `with_counts` adds or replaces `lines_kept` (excluding
    blank lines), `exact_lines_removed` and `near_lines_removed`. Lines and texts are compared in
    full regardless of length. Empty input produces empty output.
    """
    first_occurrences = buckets.assign_node_ids(
        _find_first_occurrences(docs, tolerance), "document", "line_no"
    )
    candidates = checkpoint_and_cleanup(_find_candidates(docs, first_occurrences))
    near_duplicates = candidates.join(
        _find_near_duplicate_nodes(candidates, tolerance, tile_bytes),
        "node",
        "left_semi",
    )
    decisions = (
        first_occurrences.select("document", col("line_no").alias("first"))
        .unionByName(
            near_duplicates.select("document", col("line_no").alias("variant")),
            allowMissingColumns=True,
        )
        .groupBy("document")
        .agg(
            collect_list("first").alias("firsts"),
            collect_list("variant").alias("variants"),
        )
    )
    joined, result_col = join_document_results(docs, checkpoint_and_cleanup(decisions))
    rewritten = let(
        split(text_or_empty(), "\n"), partial(_rewrite_text, col(result_col))
    )
    output_cols = ("text", *COUNT_COLUMNS) if with_counts else ("text",)
    return (
        joined.withColumn(result_col, rewritten)
        .withColumns({name: col(result_col)[name] for name in output_cols})
        .drop(result_col)
    )


def _find_first_occurrences(docs: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Deduplicate lines by 128-bit hash; return each line's first position and segment keys."""
    lines = (
        select_keyed_texts(docs)
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(col("line").rlike(NOT_BLANK))
    )

    @arrow_udf("array<bigint>")
    def compute_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segment_keys = SegmentKeys(tolerance.max_edits, tolerance.chars_per_edit)
        for batch in batches:
            chunks = split_batches([pa.record_batch({"line": batch})], "line")
            yield pa.concat_arrays([segment_keys.of(chunk["line"]) for chunk in chunks])

    return (
        lines.select(
            xxhash64("line").alias("high"),
            xxhash64(lit(1), "line").alias("low"),
            struct("document", "line_no", compute_keys("line").alias("keys")).alias(
                "occurrence"
            ),
        )
        .groupBy("high", "low")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _find_candidates(docs: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the lines that collide with another line in any bucket, along with their text."""
    collisions = buckets.find_bucket_collisions(
        first_occurrences.select("node", explode("keys").alias("key")).withColumns(
            {"bucket": shiftright("key", 1), "indexed": col("key") % 2 != 0}
        )
    )
    candidates_by_doc = (
        first_occurrences.join(collisions, "node")
        .groupBy("document")
        .agg(collect_list(struct("node", "line_no", "meetings")).alias("wanted"))
    )

    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda line: line.withField("text", lines[line["line_no"]])
        )

    candidate_docs = select_keyed_texts(docs).join(
        checkpoint_and_cleanup(candidates_by_doc), "document"
    )
    return candidate_docs.select(
        "document", inline(let(split("text", "\n"), attach_text))
    )


def _find_near_duplicate_nodes(
    candidates: DataFrame, tolerance: EditTolerance, tile_bytes: int
) -> DataFrame:
    """Return the nodes within the tolerance of an earlier line. A node may appear more than once."""

    def match_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch["text"].to_pylist()
            leaders = batch["leader_text"].to_pylist()
            is_match = pa.array(map(tolerance.accepts, lines, leaders), pa.bool_())
            yield batch.select(["node"]).filter(is_match)

    leader_matches = buckets.pair_with_leaders(candidates).mapInArrow(
        match_leaders, "node bigint"
    )
    leader_matches = checkpoint_and_cleanup(leader_matches.distinct())
    members = (
        buckets.select_followers(_split_hot_buckets(candidates, tolerance))
        .join(leader_matches.withColumn("done", lit(True)), "node", "left")
        .withColumns({"seeks": isnull("done"), "offered": lit(True)})
        .drop("done")
    )
    tiles = buckets.replicate_to_tiles(members, tile_bytes).join(
        candidates.select("node", "text"), "node"
    )
    tile_matches = buckets.links_in_tiles(tiles, partial(_match_tile, tolerance))
    return leader_matches.unionByName(tile_matches.select("node"))


def _split_hot_buckets(candidates: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Replace a line's hot buckets with buckets derived from its full text, without losing matches.

    Partition the alphabet into 2t + 1 classes. An edit affects at most two classes, so two lines
    within t edits are identical when filtered to the characters of at least one class.
    """
    class_count = 2 * tolerance.max_edits + 1

    def bucket_by_class(code_points: Column) -> Column:
        def build_collision(class_id: Column) -> Column:
            subsequence = F.filter(
                code_points, lambda code: code % class_count == class_id
            )
            return buckets.leaderless_collision(xxhash64(class_id, subsequence))

        return transform(sequence(lit(0), lit(class_count - 1)), build_collision)

    small_buckets = F.filter(
        "meetings", lambda collision: collision["members"] <= HOT_BUCKET_SIZE
    )
    rebucketed = concat(
        small_buckets, let(transform(split("text", ""), F.ascii), bucket_by_class)
    )
    has_hot_bucket = size(small_buckets) < size("meetings")
    return candidates.withColumn(
        "meetings", when(has_hot_bucket, rebucketed).otherwise(small_buckets)
    )


def _match_tile(
    tolerance: EditTolerance,
    node: Sequence[int],
    text: Sequence[str],
    seeks: Sequence[bool],
    offered: Sequence[bool],
) -> Iterator[tuple[int, int]]:
    """Find one earlier match per probe line, pruning impossible pairs before edit distance checks."""
    nodes = np.array(node)
    probes = np.flatnonzero(seeks)
    candidates = np.flatnonzero(offered)
    profiles = _bigram_parities(text)
    hamming_distances = (
        profiles.shape[1] - profiles[probes] @ profiles[candidates].T
    ) / 2
    # Each edit removes at most two bigrams and adds at most two.
    may_match = (hamming_distances <= 4 * tolerance.max_edits) & (
        nodes[candidates] < nodes[probes, None]
    )
    for row in np.flatnonzero(may_match.any(axis=1)):
        probe = probes[row]
        for candidate in candidates[may_match[row]]:
            if tolerance.accepts(text[probe], text[candidate]):
                yield node[probe], node[candidate]
                break


def _bigram_parities(lines: Sequence[str]) -> np.ndarray:
    """Return the parity of each line's hashed bigram counts: -1 for odd, 1 for even."""
    code_points = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le"), "<u4")
    bigram_hashes = (
        code_points * np.uint32(65_599) + np.roll(code_points, 1)
    ) * np.uint32(2_654_435_761)
    line_indices = np.repeat(np.arange(len(lines)), [len(line) + 1 for line in lines])
    bins = (line_indices << PROFILE_BITS) + (bigram_hashes >> (32 - PROFILE_BITS))
    is_odd = np.bincount(bins, minlength=len(lines) << PROFILE_BITS) & 1
    return (1 - 2 * is_odd).astype(np.float32).reshape(len(lines), -1)


def _rewrite_text(decision: Column, lines: Column) -> Column:
    first_occurrences, near_duplicates = (
        coalesce(decision[name], array()) for name in ("firsts", "variants")
    )
    unique_line_nos = array_except(first_occurrences, near_duplicates)
    duplicate_or_blank = array_except(
        sequence(lit(0), size(lines) - 1), first_occurrences
    )
    blank_line_nos = F.filter(
        duplicate_or_blank, lambda line_no: ~lines[line_no].rlike(NOT_BLANK)
    )
    output_lines = transform(
        sort_array(concat(unique_line_nos, blank_line_nos)),
        lambda line_no: lines[line_no],
    )
    return struct(
        when(isnotnull("text"), array_join(output_lines, "\n")).alias("text"),
        size(unique_line_nos).alias("lines_kept"),
        (size(duplicate_or_blank) - size(blank_line_nos)).alias("exact_lines_removed"),
        size(near_duplicates).alias("near_lines_removed"),
    )

"""Co-locate identical windows of a corpus in shards small enough to index in memory.

No task can index a whole corpus, and scanning the corpus against every shard's index would take
quadratic time. Instead, every byte or word window is partitioned by its content:

1. A window's anchor is the shorter n-gram inside it with the minimum hash (winnowing; Schleimer,
   Wilkerson and Aiken, 2003). Identical windows have the same anchor, and adjacent windows usually
   share one, so a run of windows needs only one row. A window with a unique anchor cannot repeat.
2. A rare anchor is assigned to the group of the first region, in hash order, that contains it.
   Copies of a document therefore land in one group, where adjacent runs merge into long passages.
3. A frequent anchor gets its own group, and passages are deduplicated within each group.
4. A group that is still too large is repartitioned by longer anchors, and finally by whole windows.
   This would fragment periodic text, so its windows go to a group of a few canonical pieces.

Every window is in at most one passage, and identical windows are in the same group. Hashes only
select candidates for comparison, so a collision costs time but does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from tillmark.llm import arrays
from tillmark.llm.corpus import (
    KEY,
    Columns,
    broadcast_if_small,
    select_keyed_texts,
    map_chunks,
    map_groups,
    stage,
)
from tillmark.llm.words import Words
from tillmark.plans.grouping import aggregate
from tillmark.plans.joins import splittable
from tillmark.plans.parallel import get_shuffle_partitions, repartition_by_keys
from tillmark.plans.scratch import release

SHARD_BYTES = 1 << 18

# A group of rare anchors holds at most RARE copies of a region of a document.
RARE, REGION_BYTES = 64, 4096

# A group is split when its text exceeds the size of this many shards.
_HOT_GROUP_SHARDS = 4
_MERGED_REPEATS = 32
_MAX_PASSAGE_BYTES = 1 << 15
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``size`` bytes, or of ``size`` words delimited by ASCII whitespace."""

    size: int
    of_words: bool = False

    def anchor_sizes(self) -> list[int]:
        """Return increasing anchor sizes, from about a third of the window to the full window."""
        slacks = [2 * self.size // 3]
        while slacks[-1]:
            slacks.append(slacks[-1] // 5)
        return [self.size - slack for slack in slacks]

    def stretches(
        self, texts: pa.Array, anchor_size: int, part_periodic: bool = False
    ) -> Columns:
        """Return row, byte range, anchor and occurrence count for each run of same-anchor windows.

        With ``part_periodic``, fully periodic windows get a different anchor from their neighbors.
        """
        if self.of_words:
            words = Words(texts)
            offsets, values = words.offsets, words.hashes()
        else:
            offsets, values = arrays.unpack(texts)
        hashes = arrays.window_hashes(values, anchor_size)
        width = self.size - anchor_size + 1
        argmins = _sliding_argmin(hashes, width)
        periodic = (
            _is_periodic(hashes, width)
            if part_periodic
            else np.zeros(len(argmins), bool)
        )

        eligible_rows = np.flatnonzero(np.diff(offsets) >= self.size)
        text_bounds = offsets[eligible_rows], offsets[eligible_rows + 1] - self.size + 1
        bounds, _ = arrays.value_counts(
            np.concatenate([arrays.run_offsets(argmins, periodic), *text_bounds])
        )
        rows = offsets.searchsorted(bounds[:-1], "right") - 1
        in_text = bounds[:-1] + self.size <= offsets[rows + 1]
        rows = rows[in_text]
        firsts = bounds[:-1][in_text]
        lasts = bounds[1:][in_text] - 1
        anchors = hashes[argmins[firsts]] + periodic[firsts]

        starts = firsts - offsets[rows]
        ends = lasts + self.size - offsets[rows]
        if self.of_words:
            starts = words.starts[firsts] - words.text_offsets[rows]
            ends = words.ends[lasts + self.size - 1] - words.text_offsets[rows]

        # Periodic text repeats the same anchor many times. Merging the interior repeats in
        # fixed-size batches produces pieces that are identical across texts.
        runs = arrays.run_offsets(rows, anchors)
        piece_ids = (arrays.concat_ranges(0, np.diff(runs)) - 1) // _MERGED_REPEATS
        piece_ids[runs[1:] - 1] = -2
        runs = arrays.run_offsets(rows, anchors, piece_ids)
        run_starts = runs[:-1]
        return {
            "row": rows[run_starts],
            "number": arrays.concat_ranges(0, np.bincount(rows[run_starts])),
            "start": starts[run_starts],
            "end": ends[runs[1:] - 1],
            "anchor": anchors[run_starts].view(np.int64),
            "times": np.diff(runs),
        }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes."""
    keys = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.uint32)


def _is_periodic(hashes: np.ndarray, width: int) -> np.ndarray:
    """Flag each window of ``width`` hashes whose first and last hash repeat at the same period."""
    mask = np.zeros(max(len(hashes) - width + 1, 0), bool)
    for period in range(1, width if len(mask) else 0):
        repeats = hashes[:-period] == hashes[period:]
        mask |= repeats[: len(mask)] & repeats[-len(mask) :]
    return mask


def search_shards(
    docs: DataFrame,
    windows: WindowConfig,
    search: Callable[[pa.Table], Columns],
    extra_schema: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Run ``search`` on each shard and map its matches back to their positions in ``docs``.

    ``search`` receives deduplicated passages: ``text`` as bytes, its number of ``copies`` in the
    corpus, and their ``first_doc_id`` and ``last_doc_id``. It returns the passage ``row``, the
    ``start`` and ``end`` byte offsets within it, and the columns declared in ``extra_schema``.

    The result has (key, start, end) plus the ``extra_schema`` columns.
    """
    occurrences, passages = _partition_passages(
        docs, windows, shard_bytes * _HOT_GROUP_SHARDS
    )
    total_bytes = passages.selectExpr("sum(size)").first()[0] or 0
    num_shards = max(
        total_bytes // shard_bytes, get_shuffle_partitions(docs.sparkSession)
    )
    sharded = passages.withColumn("shard", pmod(xxhash64("group"), lit(num_shards)))

    def search_shard(shard: pa.Table) -> Columns:
        result = search(shard)
        return {
            **result,
            **{name: shard[name].take(result["row"]) for name in ("group", "digest")},
        }

    schema = f"group bigint, digest bigint, start int, end int, {extra_schema}"
    matches = stage(
        map_groups(repartition_by_keys(sharded, "shard"), "shard", search_shard, schema)
    )
    release(passages)
    doc_matches = occurrences.drop("text").join(matches, ["group", "digest"])
    doc_offsets = {name: col("offset") + col(name) for name in ("start", "end")}
    return doc_matches.withColumns(doc_offsets).drop("group", "digest", "offset")


def _partition_passages(
    docs: DataFrame, windows: WindowConfig, max_group_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return all occurrences as (key, offset, group, text, digest), and the distinct passages."""
    initial_size, *remaining_sizes = windows.anchor_sizes()
    assigned = _extract_initial_passages(
        select_keyed_texts(docs), windows, initial_size
    )
    previous_stages = ()
    while True:
        occurrences = stage(assigned.withColumn("digest", xxhash64("text")))
        release(*previous_stages)
        passages = stage(
            aggregate(
                occurrences,
                ["group", "digest", "text"],
                copies="count(*)",
                first_doc_id="min(key.doc_id)",
                last_doc_id="max(key.doc_id)",
            ).withColumn("size", length("text"))
        )
        sizes = aggregate(passages, ["group"], size="sum(size)")
        hot_groups = splittable(
            sizes.filter(col("size") > max_group_bytes).select("group"), "group"
        )
        if not remaining_sizes or hot_groups.isEmpty():
            return occurrences, passages
        split = map_chunks(
            occurrences.join(hot_groups, "group", "left_semi"),
            partial(
                _split_passages, windows=windows, anchor_size=remaining_sizes.pop(0)
            ),
            f"{KEY}, group bigint, offset int, text binary",
            _CHUNK_BYTES,
        )
        assigned = (
            occurrences.join(hot_groups, "group", "left_anti")
            .drop("digest")
            .unionByName(split)
        )
        previous_stages = (occurrences, passages)


def _extract_initial_passages(
    texts: DataFrame, windows: WindowConfig, anchor_size: int
) -> DataFrame:
    """Return (key, group, offset, text) for the passages whose anchors occur more than once."""

    def find_anchor_runs(chunk: pa.RecordBatch) -> Columns:
        runs = windows.stretches(chunk["text"], anchor_size)
        return {**runs, "key": chunk["key"].take(runs["row"])}

    schema = f"{KEY}, number int, start int, end int, anchor bigint, times int"
    chunk_bytes = _CHUNK_BYTES * (4 if windows.of_words else 1)
    anchor_runs = stage(map_chunks(texts, find_anchor_runs, schema, chunk_bytes))
    region = f"xxhash64(key, start DIV {REGION_BYTES})"
    groups = (
        aggregate(anchor_runs, ["anchor"], times="sum(times)", region=f"min({region})")
        .filter("times > 1")
        .selectExpr("anchor", f"IF(times <= {RARE}, region, anchor) AS group")
    )

    def is_boundary_sql(left: str, right: str) -> str:
        return f"""NOT coalesce(
            {left}.number + 1 = {right}.number AND {left}.group = {right}.group
            AND {left}.start DIV {_MAX_PASSAGE_BYTES} = {right}.start DIV {_MAX_PASSAGE_BYTES},
            false)"""

    merge_runs_sql = f"""zip_with(
        filter(parts, (part, i) -> {is_boundary_sql("get(parts, i - 1)", "part")}),
        filter(parts, (part, i) -> {is_boundary_sql("part", "get(parts, i + 1)")}),
        (head, tail) -> named_struct('group', head.group, 'start', head.start, 'end', tail.end))"""
    bounds = stage(
        aggregate(
            anchor_runs.join(splittable(groups, "anchor"), "anchor"),
            ["key"],
            parts="sort_array(collect_set(struct(number, start, end, group)))",
        ).selectExpr("key", f"{merge_runs_sql} AS parts")
    )
    release(anchor_runs)

    extract_sql = """transform(parts, part -> named_struct(
        'group', part.group,
        'offset', part.start,
        'text', substring(bytes, part.start + 1, part.end - part.start)))"""
    return (
        texts.selectExpr("key", "binary(text) AS bytes")
        .join(broadcast_if_small(bounds, "100 + 40 * size(parts)"), "key")
        .selectExpr("key", f"inline({extract_sql})")
    )


def _split_passages(
    chunk: pa.RecordBatch, windows: WindowConfig, anchor_size: int
) -> Columns:
    """Split passages into runs by longer anchors, with one group per anchor."""
    runs = windows.stretches(chunk["text"], anchor_size, part_periodic=True)
    offsets, data = arrays.unpack(chunk["text"])
    rows = runs["row"]
    sizes = runs["end"] - runs["start"]
    run_data = data[arrays.concat_ranges(offsets[rows] + runs["start"], sizes)]
    return {
        "key": chunk["key"].take(rows),
        "group": runs["anchor"],
        "offset": chunk["offset"].to_numpy()[rows] + runs["start"],
        "text": arrays.pack(arrays.lengths_to_offsets(sizes), run_data),
    }

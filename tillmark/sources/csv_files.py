"""Parallel CSV reader that supports line breaks inside quoted fields.

Spark's built-in reader processes each multiline CSV file in a single task. This module reads files
as splittable text and reassembles the multiline records. A task cannot know whether its block
starts inside a quoted field, so it tracks both cases. The actual state is then resolved from one
summary row per block, and only the lines of multiline records are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from tillmark.files import HadoopFileSystem, is_hidden, escape_glob
from tillmark.functions.csv_fields import (
    UNCLOSED_QUOTE_PATTERN,
    QUOTE,
    has_unclosed_quote,
)
from tillmark.operators.records import CsvExport
from tillmark.plans.grouping import aggregate
from tillmark.plans.literal import create_local_df
from tillmark.plans.parallel import union_all
from tillmark.plans.scratch import materialize, create_working_folder

_PEEK_BYTES = 1 << 16
_BODY_SQL = "IF(endswith(line, char(13)), left(line, length(line) - 1), line)"
_BLOCK_KEY = ["file_path", "part", "block"]
_RECORD_SCHEMA = "record_id bigint, file_path string, body string"


class CsvFormatError(ValueError):
    """Raised when a file cannot be parsed into a header and records."""


def list_csv_files(spark: SparkSession, csv_dir: str) -> list[str]:
    """Return the sorted names in a folder that end in ``.csv`` (case-insensitive)."""
    fs = HadoopFileSystem(spark)
    if not fs.is_folder(csv_dir):
        raise FileNotFoundError(f"No folder {csv_dir}")
    return [
        name for name in fs.names(csv_dir, hidden=True) if name.lower().endswith(".csv")
    ]


def compute_folder_fingerprint(spark: SparkSession, csv_dir: str) -> str:
    """Fingerprint a folder's CSV files using only their names, sizes and modification times."""
    names = list_csv_files(spark, csv_dir)
    fs = HadoopFileSystem(spark)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    parts = reader.load([escape_glob(f"{csv_dir}/{name}") for name in names])
    (digest,) = parts.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    hidden_stamps = [fs.stamp(f"{csv_dir}/{name}") for name in filter(is_hidden, names)]
    return "/".join([str(digest), *hidden_stamps, *names])


def appears_single_line_csv(fs: HadoopFileSystem, path: str) -> bool:
    """Return whether ``path`` is a single file whose leading bytes have one record per line."""
    if fs.is_folder(path):
        return False
    head = fs.head(path, _PEEK_BYTES)
    *full_lines, last_line = head.decode("utf-8-sig", "replace").split("\n")
    lines = (
        full_lines
        if full_lines and len(head) == _PEEK_BYTES
        else [*full_lines, last_line]
    )
    return not any(
        '"' in line and re.fullmatch(UNCLOSED_QUOTE_PATTERN, line) for line in lines
    )


def read_csv_files(
    spark: SparkSession,
    root: str,
    file_paths: Sequence[str],
    *,
    numbered: bool = False,
    presumed_plain: Collection[str] | None = None,
) -> CsvExport:
    """Read UTF-8 CSV files with headers. All paths must be at the same depth below ``root``.

    A path may also be a folder of part files that each repeat the header, as Spark writes them.
    Record ids are line numbers if ``numbered`` is set, otherwise null. Empty lines are skipped.

    Files with one record per line are scanned in place, without a shuffle or copy. Detecting them
    takes an extra pass, which callers can skip by listing them in ``presumed_plain``. Records then
    include an ``is_doubtful`` column; the assumption holds for a file if only its header is flagged.
    """
    fs = HadoopFileSystem(spark)
    root = fs.qualified(root)
    headers = {path: fs.first_line(f"{root}/{path}") for path in file_paths}
    first_lines = {path: line for path, line in headers.items() if line is not None}
    records = create_local_df(spark, [], f"{_RECORD_SCHEMA}, is_doubtful boolean")
    if first_lines:
        lines = _read_lines(spark, root, first_lines)
        if numbered:
            to_assemble = list(first_lines)
        elif presumed_plain is None:
            to_assemble = _find_irregular_files(lines, list(first_lines))
        else:
            remaining = [path for path in first_lines if path not in presumed_plain]
            folders = [path for path in remaining if fs.is_folder(f"{root}/{path}")]
            to_assemble = sorted({*remaining} - {*folders}) + _find_irregular_files(
                lines, folders
            )

        single_line = lines.filter(~col("file_path").isin(to_assemble))
        branches = (
            []
            if numbered
            else [_extract_single_line_records(single_line, presumed_plain or ())]
        )
        if to_assemble:
            multiline = lines.filter(col("file_path").isin(to_assemble))
            assembled, assembled_headers = _assemble_multiline_records(multiline)
            headers |= assembled_headers
            # Unlike isin(), equality predicates let Spark prune this union branch for other files.
            assembled = assembled.filter(
                reduce(or_, [col("file_path") == path for path in to_assemble])
            )
            unnumbered = assembled.withColumn("record_id", expr("bigint(NULL)"))
            branches.append(assembled if numbered else unnumbered)
        records = union_all(branches)

    records = records.filter("body != '' OR is_doubtful")
    files_df = create_local_df(
        spark, headers.items(), "file_path string, header string"
    )
    return CsvExport(
        files_df, records.drop("is_doubtful") if presumed_plain is None else records
    )


def _read_lines(
    spark: SparkSession, root: str, first_lines: Mapping[str, str]
) -> DataFrame:
    """Read the files as rows of (file_path, part, block, line, first_line).

    Spark will not read files whose names start with a dot or underscore, so those are copied first.
    """
    scans = []
    if visible := [path for path in first_lines if not is_hidden(path)]:
        scans.append(_scan(spark, root, visible))
    if hidden := list(filter(is_hidden, first_lines)):
        fs = HadoopFileSystem(spark)
        temp_dir = fs.qualified(create_working_folder(spark).path)
        for index, path in enumerate(hidden):
            fs.copy(f"{root}/{path}", f"{temp_dir}/{index}")
            scans.append(
                _scan(spark, temp_dir, [str(index)]).withColumn("file_path", lit(path))
            )
    first_line_map = map_from_arrays(
        lit(list(first_lines)), lit(list(first_lines.values()))
    )
    return union_all(scans).withColumn("first_line", first_line_map[col("file_path")])


def _scan(spark: SparkSession, root: str, file_paths: Sequence[str]) -> DataFrame:
    """Scan files as text, deriving ``file_path`` from metadata so filters on it prune files."""
    (depth,) = {path.count("/") + 1 for path in file_paths}
    uri_sql = (
        f"substring_index(_metadata.file_path, '/', {root.count('/') + 1 + depth})"
    )
    file_path_sql = (
        f"url_decode(replace(substring_index({uri_sql}, '/', -{depth}), '+', '%2B'))"
    )
    input_paths = [escape_glob(f"{root}/{path}") for path in file_paths]
    return spark.read.text(
        input_paths, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        f"{file_path_sql} AS file_path",
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _find_irregular_files(lines: DataFrame, file_paths: list[str]) -> list[str]:
    """Find files with an unclosed quote on any line, or without exactly one header per part."""
    if not file_paths:
        return []
    parts = aggregate(
        lines.filter(col("file_path").isin(file_paths)),
        ["file_path", "part"],
        is_irregular=f"bool_or({has_unclosed_quote('line')}) OR count_if({_BODY_SQL} = first_line) != 1",
    )
    irregular = parts.filter("is_irregular").select("file_path").distinct()
    return sorted(path for (path,) in irregular.collect())


def _extract_single_line_records(
    lines: DataFrame, unverified_paths: Collection[str]
) -> DataFrame:
    records = lines.selectExpr(
        "bigint(NULL) AS record_id",
        "file_path",
        f"{_BODY_SQL} AS body",
        f"{_BODY_SQL} = first_line OR {has_unclosed_quote('line')} AS is_doubtful",
    )
    return records.filter(
        col("file_path").isin(*unverified_paths) | ~col("is_doubtful")
    )


def _track_quote_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each block's lines and track quote state, starting outside (0) and inside (1) quotes.

    On input, ``ends_0`` and ``ends_1`` indicate whether a line ends inside quotes, given the state
    at the start of the line. On output, they assume that state at the start of the block instead.
    ``start_0`` and ``start_1`` hold the record's first line number, or 0 if it precedes the block.
    """
    block_key = None
    for batch in filter(len, batches):
        parts = pc.dictionary_encode(batch["part"]).indices
        blocks = batch["block"]
        boundaries = np.flatnonzero(np.diff(parts) | np.diff(blocks)) + 1
        for begin, end in pairwise([0, *boundaries, len(batch)]):
            lines = batch[begin:end]
            if block_key != (block_key := (lines["part"][0], lines["block"][0])):
                line_offset = 0
                in_quotes = [False, True]
                record_start = [0, 0]
            opens_quote = np.asarray(lines["ends_0"])
            stays_quoted = np.asarray(lines["ends_1"])
            positions = np.arange(1, len(lines) + 1)
            # Each line resets the quote state to a fixed value, toggles it, or leaves it unchanged.
            toggled = np.logical_xor.accumulate(opens_quote & ~stays_quoted)
            last_reset = np.maximum.accumulate(
                positions * (opens_quote == stays_quoted)
            )

            columns = {"number": line_offset + positions}
            for case in (0, 1):
                ends_quoted = (
                    np.append(in_quotes[case], opens_quote ^ toggled)[last_reset]
                    ^ toggled
                )
                continues = np.append(in_quotes[case], ends_quoted[:-1])
                starts = np.maximum.accumulate(
                    np.where(continues, record_start[case], columns["number"])
                )
                columns |= {f"ends_{case}": ends_quoted, f"start_{case}": starts}
                in_quotes[case], record_start[case] = ends_quoted[-1], starts[-1]
            line_offset += len(lines)
            yield pa.record_batch(
                {name: lines[name] for name in (*_BLOCK_KEY, "line")} | columns
            )


def _resolve_block_states(line_states: DataFrame) -> DataFrame:
    """Resolve each block's initial quote state (``inside``), line offset in its file (``before``),
    first line of any carried-over record, and whether its part ends in an ``unclosed`` quote.
    """
    last_line_aggs = {
        f"{name}_{case}": f"max_by({name}_{case}, number)"
        for name in ("ends", "start")
        for case in (0, 1)
    }
    part_window = "OVER (PARTITION BY file_path, part ORDER BY block)"
    last_reset_sql = (
        f"last(IF(ends_0 = ends_1, int(ends_0) + flips, NULL), true) {part_window}"
    )
    record_start_sql = "before + nullif(IF(inside, start_1, start_0), 0)"
    return materialize(
        aggregate(line_states, _BLOCK_KEY, lines="count(*)", **last_line_aggs)
        .selectExpr(
            "*",
            "sum(lines) OVER (PARTITION BY file_path ORDER BY part, block) AS through",
        )
        .selectExpr("*", "through - lines AS before")
        .selectExpr("*", f"count_if(ends_0 > ends_1) {part_window} AS flips")
        .selectExpr("*", f"(coalesce({last_reset_sql}, 0) + flips) % 2 = 1 AS ends")
        .selectExpr("*", f"lag(ends, 1, false) {part_window} AS inside")
        .selectExpr("*", f"max({record_start_sql}) {part_window} AS start")
        .selectExpr(
            *_BLOCK_KEY,
            "inside",
            "before",
            f"lag(start) {part_window} AS carried_start",
            f"ends AND lead(block) {part_window} IS NULL AS unclosed",
        )
    )


def _assemble_multiline_records(lines: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return reassembled records, identified by their first line number, and each file's header."""
    flagged_lines = lines.selectExpr(
        *_BLOCK_KEY,
        "line",
        f"{has_unclosed_quote('line')} AS ends_0",
        f"NOT contains(line, {QUOTE}) OR {has_unclosed_quote(f'({QUOTE} || line)')} AS ends_1",
    )
    schema = """file_path string, part string, block bigint, line string, number bigint,
        ends_0 boolean, start_0 bigint, ends_1 boolean, start_1 bigint"""
    line_states = materialize(flagged_lines.mapInArrow(_track_quote_state, schema))
    blocks = _resolve_block_states(line_states)
    resolved = line_states.join(blocks, _BLOCK_KEY).selectExpr(
        "file_path",
        "line",
        "block = 0 AND number = 1 AS is_header",
        "coalesce(before + nullif(IF(inside, start_1, start_0), 0), carried_start) AS record_id",
        "before + number AS line_number",
        "IF(inside, ends_1 OR start_1 != number, ends_0 OR start_0 != number) AS is_wrapped",
    )
    assembled = materialize(
        aggregate(
            resolved.filter("is_wrapped OR is_header"),
            ["file_path", "record_id"],
            is_header="bool_or(is_header)",
            line="listagg(line, char(10)) WITHIN GROUP (ORDER BY line_number)",
        )
    )
    all_records = (
        resolved.filter("NOT is_wrapped")
        .select(*assembled.columns)
        .unionByName(assembled)
    )
    records = all_records.filter("NOT is_header").selectExpr(
        "record_id", "file_path", f"{_BODY_SQL} AS body", "false AS is_doubtful"
    )
    return records, _collect_headers(assembled, blocks)


def _collect_headers(assembled: DataFrame, blocks: DataFrame) -> dict[str, str]:
    headers = assembled.filter("is_header").selectExpr(
        "file_path", f"{_BODY_SQL} AS body"
    )
    combined = headers.unionByName(
        blocks.select("file_path", "unclosed"), allowMissingColumns=True
    )
    aggs = {
        "header": "min(body)",
        "other": "max(body)",
        "unclosed": "bool_or(unclosed)",
    }
    summaries = sorted(aggregate(combined, ["file_path"], **aggs).collect())
    if unclosed_paths := [row.file_path for row in summaries if row.unclosed]:
        raise CsvFormatError(
            f"A quoted field is never closed in {', '.join(unclosed_paths)}"
        )
    for row in summaries:
        if row.header != row.other:
            raise CsvFormatError(f"The parts of {row.file_path} have different headers")
    return {row.file_path: row.header for row in summaries}

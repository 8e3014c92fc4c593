"""Exact substring deduplication using a suffix array built in independent partitions.

A *window* is a substring of `length` bytes within one document. The first occurrence of each window
is kept, and the bytes of all later occurrences are removed.

1. Equal windows have equal anchors, so only runs of windows whose anchor occurs more than once in
   the corpus are *candidates*. The bytes of such a run form a *piece*.
2. Pieces are partitioned by their *core*, the bytes common to all their windows, which co-locates
   equal windows. If a core is skewed, its pieces are deduplicated and split into narrower pieces
   with longer cores, which bounds the memory used per task.
3. Each task sorts the suffixes of its pieces by bucket-pointer refinement. Equal windows are then
   adjacent, and the earliest in each group is the first occurrence.
4. All other candidates are duplicates. Because only first occurrences are emitted, pieces can be
   deduplicated at any point by keeping the earliest copy, including before a shuffle.

Hashes are only used to route text. Equality is always checked on the bytes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.anchors import anchored_runs
from marketlake.llm.arrays import (
    Batches,
    as_binary,
    rebatch_by_bytes,
    rebatch_by_key,
    concat_text_bytes,
    offsets_to_segment_ids,
    run_start_mask,
)
from marketlake.llm.corpus import DOCUMENT_KEYS, read_corpus, select_texts
from marketlake.llm.staging import Stage, materialize_result, working_tables
from marketlake.llm.suffix_array import MAX_TEXT_BYTES, suffix_array
from marketlake.sources.scratch import broadcast_if_small

REPEAT_BYTES = 100
GROUP_BYTES = 1 << 18

# Maximum windows per piece: initially, then after each split of the skewed groups.
_WIDTHS = (64, 16, 4, 1)
_PIECE_SCHEMA = "doc_id long, variant int, start int, lead int, bytes binary"
_PIECE_BYTES_PER_BATCH = 1 << 22


def remove_repeats(
    documents: DataFrame, length: int = REPEAT_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `length`-byte substring that also starts earlier.

    Occurrences are ordered by `doc_id`, then by byte offset, and may overlap. For each input row,
    returns its `doc_id`, its input columns in the struct `row`, the maximal removed `spans`
    (0-based `start`, exclusive `end`), the `kept` bytes, and those bytes decoded as `text`,
    dropping partial characters at span boundaries. `group_bytes` limits the size of the pieces
    that must be sorted together and does not affect the result.

    Null text is treated as empty, and long text is not truncated. Rows with a null id are excluded
    from matching and have nothing removed. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash. Empty input returns
    no rows.
    """
    if not 0 < length <= group_bytes <= MAX_TEXT_BYTES // 4:
        raise ValueError(f"Need 0 < length <= group_bytes <= {MAX_TEXT_BYTES // 4}.")
    texts = select_texts(documents)
    spans = _find_repeated_spans(
        texts.filter("doc_id IS NOT NULL"), length, group_bytes
    )
    with_spans = texts.join(spans, DOCUMENT_KEYS, "left").select(
        "doc_id", "row", F.coalesce("spans", F.array()).alias("spans")
    )
    text = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    return with_spans.withColumns(
        {
            "kept": F.udf(_remove_spans_as_bytes, "binary", useArrow=True)(
                text, "spans.start", "spans.end"
            ),
            "text": F.udf(_remove_spans_as_text, "string", useArrow=True)(
                text, "spans.start", "spans.end"
            ),
        }
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document stats and a digest of kept bytes."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(row.text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _find_repeated_spans(texts: DataFrame, length: int, group_bytes: int) -> DataFrame:
    max_width, *split_widths = [
        width for width in _WIDTHS if width == 1 or 3 * width <= 2 * length
    ]
    max_group_rows = max(1, group_bytes // (length + max_width))
    with working_tables(texts.sparkSession) as stage:
        candidates = _find_candidate_runs(
            anchored_runs(texts, length, max_width), stage
        )
        pieces = _extract_pieces(
            texts.join(candidates, DOCUMENT_KEYS), length, max_width
        )
        pieces = stage(pieces.withColumn("core", _core_hash(length, max_width)))
        pieces = _split_skewed_groups(
            pieces, length, split_widths, max_group_rows, stage
        )
        candidate_edges = candidates.select(
            *DOCUMENT_KEYS, F.inline("runs")
        ).selectExpr(*DOCUMENT_KEYS, "explode(array(start, start + windows)) AS edge")
        first_edges = _first_occurrences(pieces, length, max_group_rows)
        return materialize_result(
            _edges_to_spans(candidate_edges.unionByName(first_edges), length)
        )


def _find_candidate_runs(runs: DataFrame, stage: Stage) -> DataFrame:
    """Collect, per document, the `runs` whose anchor occurs more than once in the corpus."""
    duplicate_anchors = stage(
        runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return stage(
        runs.join(duplicate_anchors, "anchor", "left_semi")
        .repartition(*DOCUMENT_KEYS)
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.collect_set(F.struct("start", "windows", "lead")).alias("runs"))
    )


def _extract_pieces(candidates: DataFrame, length: int, width: int) -> DataFrame:
    max_bytes = length + width - 1
    batch_size = _PIECE_BYTES_PER_BATCH // max_bytes

    def extract(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            data, offsets = concat_text_bytes(batch["text"])
            slices = sliding_window_view(np.pad(data, (0, max_bytes)), max_bytes)
            all_runs = batch["runs"].flatten()
            all_row_ids = offsets_to_segment_ids(batch["runs"].offsets.to_numpy())
            for start in range(0, len(all_runs), batch_size):
                runs, row_ids = (
                    all_runs[start:][:batch_size],
                    all_row_ids[start:][:batch_size],
                )
                sizes = runs.field("windows").to_numpy() + length - 1
                padded = slices[offsets[row_ids] + runs.field("start").to_numpy()]
                columns = {
                    **{name: batch[name].take(row_ids) for name in DOCUMENT_KEYS},
                    **{name: runs.field(name) for name in ("start", "lead")},
                    "bytes": as_binary(
                        padded[np.arange(max_bytes) < sizes[:, None]], sizes
                    ),
                }
                yield _deduplicate_batch(pa.record_batch(columns))

    return candidates.select(*DOCUMENT_KEYS, "text", "runs").mapInArrow(
        extract, _PIECE_SCHEMA
    )


def _core_hash(length: int, width: int) -> Column:
    """Hash the bytes shared by all windows whose anchor is in the same band of `width` offsets."""
    core_expr = f"substring(bytes, lead % {width} + 1, {length - width + 1})"
    return F.expr(f"xxhash64({width}, lead DIV {width}, {core_expr})")


def _split_skewed_groups(
    pieces: DataFrame, length: int, widths: list[int], max_group_rows: int, stage: Stage
) -> DataFrame:
    """Split pieces until no core exceeds `max_group_rows`. At width 1, a core is a full window."""
    unskewed_dfs = []
    for width in widths:
        sizes = pieces.groupBy("core").count()
        skewed_keys = broadcast_if_small(
            sizes.filter(f"count > {max_group_rows}").select("core")
        )
        if skewed_keys.isEmpty():
            break
        unskewed_dfs.append(pieces.join(skewed_keys, "core", "left_anti"))
        splits = _split_by_anchor_offset(
            pieces.join(skewed_keys, "core", "left_semi"), length, width
        )
        earliest = splits.groupBy("lead", "bytes").agg(
            F.min(F.struct(*DOCUMENT_KEYS, "start")).alias("place")
        )
        core = _core_hash(length, width).alias("core")
        pieces = stage(earliest.select("place.*", "lead", "bytes", core))
    return reduce(DataFrame.unionByName, unskewed_dfs, pieces)


def _split_by_anchor_offset(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Split each piece by grouping its windows into bands of `width` anchor offsets."""
    last_lead = f"(lead - length(bytes) + {length})"
    bands = F.expr(f"explode(sequence({last_lead} DIV {width}, lead DIV {width}))")
    splits = pieces.withColumn("band", bands).selectExpr(
        "*",
        f"int(greatest(0, lead - (band + 1) * {width} + 1)) AS skip",
        f"int(lead - band * {width} + {length}) AS stop",
    )
    return splits.selectExpr(
        *DOCUMENT_KEYS,
        "start + skip AS start",
        "lead - skip AS lead",
        "substring(bytes, skip + 1, stop - skip) AS bytes",
    )


def _first_occurrences(
    pieces: DataFrame, length: int, max_group_rows: int
) -> DataFrame:
    """Return the start and end offsets (edges) of each run of first-occurrence windows."""

    def find_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "core", max_group_rows):
            batch = _deduplicate_batch(batch)
            data, offsets = concat_text_bytes(batch["bytes"])
            piece_ids = offsets_to_segment_ids(offsets)
            is_window = np.arange(len(data)) + length <= offsets[1:][piece_ids]
            order = suffix_array(data, length)
            order = order[is_window[order]]
            windows = (
                sliding_window_view(data, length)[order].view(f"V{length}").ravel()
            )
            is_first = np.zeros(len(data), bool)
            is_first[
                np.minimum.reduceat(order, np.flatnonzero(run_start_mask(windows)))
            ] = True
            bounds = np.append(
                np.flatnonzero(run_start_mask(is_first) | run_start_mask(piece_ids)),
                len(data),
            )
            runs = np.flatnonzero(is_first[bounds[:-1]])
            edges = np.append(bounds[runs], bounds[runs + 1])
            rows = np.tile(piece_ids[bounds[runs]], 2)
            edges += batch["start"].to_numpy()[rows] - offsets[rows]
            yield batch.select(DOCUMENT_KEYS).take(rows).append_column(
                "edge", edges.astype(np.int32)
            )

    partitioned = pieces.repartition("core").sortWithinPartitions("core").drop("lead")
    return partitioned.mapInArrow(find_edges, "doc_id long, variant int, edge int")


def _deduplicate_batch(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort pieces in corpus order and drop duplicates, keeping the first occurrence."""
    pieces = pieces.sort_by([(name, "ascending") for name in (*DOCUMENT_KEYS, "start")])
    codes = pieces["bytes"].dictionary_encode().indices.to_numpy()
    return pieces.filter(run_start_mask(np.maximum.accumulate(codes)))


def _edges_to_spans(edges: DataFrame, length: int) -> DataFrame:
    """Build duplicate byte spans from the edges of candidate runs and first-occurrence runs.

    Edges at the same offset cancel in pairs. The rest alternately open and close duplicate runs.
    """
    boundaries = (
        edges.groupBy(*DOCUMENT_KEYS, "edge")
        .count()
        .filter("count % 2 = 1")
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("edge")).alias("turns"))
    )
    gap = "if(i % 2 = 0, turn - get(turns, i - 1), get(turns, i + 1) - turn)"
    span = f"struct(turns[2 * i] AS start, turns[2 * i + 1] + {length - 1} AS end)"
    return boundaries.selectExpr(
        *DOCUMENT_KEYS,
        f"filter(turns, (turn, i) -> coalesce({gap} >= {length}, true)) AS turns",
    ).selectExpr(
        *DOCUMENT_KEYS,
        f"transform(sequence(0, int(size(turns) / 2) - 1), i -> {span}) AS spans",
    )


def _slices_outside_spans(
    text: bytes, starts: list[int], ends: list[int]
) -> list[bytes]:
    return [text[start:stop] for start, stop in zip([0, *ends], [*starts, len(text)])]


def _remove_spans_as_bytes(text: bytes, starts: list[int], ends: list[int]) -> bytes:
    return b"".join(_slices_outside_spans(text, starts, ends))


def _remove_spans_as_text(text: bytes, starts: list[int], ends: list[int]) -> str:
    return "".join(
        part.decode(errors="ignore")
        for part in _slices_outside_spans(text, starts, ends)
    )

"""Deduplicate lines across documents, such as menus, footers and quoted passages.

Only line fingerprints are shuffled. They are range-partitioned and sorted by fingerprint, document
and position, so each line's earliest document comes first and a task can flag duplicates in one
pass. A hot key, such as a line in a third of all documents, spans many partitions instead of
causing skew. The result is one small bitmap per document, applied wherever the text is read.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lastword.llm.frames import (
    broadcast_if_small,
    store,
    sanitized_text,
    with_batch_columns,
)
from lastword.operators.joins import lookup_join, union_all

MIN_LENGTH = 10

_DUPLICATE_FLAG_SCHEMA = (
    "doc_id long, text_hash long, position int, doubtful_line binary"
)


def line_keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_lines`, `n_dropped` and `keep_bitmap` for each document.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased; keys are compared by 128-bit fingerprint. A key of at least `min_length` code points
    is kept only in the smallest `doc_id` that contains it, including repeats within that document.
    `keep_bitmap` is run-length encoded; see `encode_bitmap`.

    Null or empty text counts as one empty line, and long text is not truncated. Rows that share an
    id count as one document, with one bitmap per distinct text, identified by `text_hash`. Rows
    with a null id keep all their lines and do not affect other documents. Extra columns are
    ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    fingerprinted = with_batch_columns(
        texts.withColumn("text_hash", xxhash64("text")),
        lambda batch: _fingerprint_lines(batch, min_length),
        "n_lines long, lines array<struct<line: binary, position: int>>",
        col("text"),
    )
    doc_lines = store(fingerprinted.drop("text"), "line-fingerprints")
    sort_keys = ["line", "doc_id", "position"]
    lines = doc_lines.filter(isnotnull("doc_id")).select(
        "doc_id", "text_hash", inline("lines")
    )
    sorted_lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    dropped = _resolve_dropped_lines(
        store(
            sorted_lines.mapInArrow(_flag_duplicate_lines, _DUPLICATE_FLAG_SCHEMA),
            "line-verdicts",
        )
    )
    per_document = (
        union_all([doc_lines.drop("lines"), dropped])
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_lines").alias("n_lines"), collect_set("position").alias("dropped")
        )
        .withColumn("n_dropped", size("dropped").cast("long"))
    )
    inputs = col("n_lines"), sort_array("dropped")
    return with_batch_columns(
        per_document, _build_bitmaps, "keep_bitmap binary", *inputs
    ).drop("dropped")


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter `text` to the lines its bitmap keeps, and add `n_lines` and `n_dropped`.

    Every row is preserved, even if all its lines are dropped. Text with no dropped lines is
    unchanged, including nulls. Existing `n_lines` and `n_dropped` columns are replaced; all other
    columns pass through.
    """
    df = _with_kept_text(docs, bitmaps)
    added = ["text", "n_lines", "n_dropped"]
    passthrough = [
        col("row")[c].alias(c) for c in docs.columns if c.lower() not in added
    ]
    return df.select(*passthrough, *added)


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the duplicate lines found by `line_keep_bitmaps`, preserving all rows and columns."""
    df = _with_kept_text(docs, line_keep_bitmaps(docs, min_length))
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def encode_bitmap(n_lines: int, dropped: Iterable[int]) -> bytes:
    """Encode ascending `dropped` positions as alternating kept/dropped run lengths in LEB128."""
    boundaries: list[int] = []
    for position in dropped:
        if boundaries and boundaries[-1] == position:
            boundaries[-1] += 1
        else:
            boundaries += [position, position + 1]
    encoded = bytearray()
    for start, end in pairwise([0, *boundaries, n_lines]):
        run_length = end - start
        while run_length >= 0x80:
            encoded.append(run_length & 0x7F | 0x80)
            run_length >>= 7
        encoded.append(run_length)
    return bytes(encoded)


def kept_ranges(bitmap: bytes) -> list[range]:
    """Decode a bitmap into the ranges of line positions to keep."""
    run_lengths, run_length, shift = [], 0, 0
    for byte in bitmap:
        run_length |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            run_lengths.append(run_length)
            run_length = shift = 0
    boundaries = list(accumulate(run_lengths, initial=0))
    return [range(start, end) for start, end in zip(boundaries[::2], boundaries[1::2])]


def _fingerprint_lines(texts: pa.Array, min_length: int) -> pa.StructArray:
    split_texts = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim_whitespace(split_texts.flatten())
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    text_offsets = split_texts.offsets.to_numpy()
    bounds = eligible.searchsorted(text_offsets)
    positions = pa.array(
        eligible - np.repeat(text_offsets[:-1], np.diff(bounds)), pa.int32()
    )
    digests = map(
        xxhash.xxh3_128_digest, keys.take(eligible).cast(pa.binary()).to_pylist()
    )
    lines = pa.StructArray.from_arrays(
        [pa.array(digests, pa.binary()), positions], ["line", "position"]
    )
    n_lines = pa.array(np.diff(text_offsets), pa.int64())
    lines_per_text = pa.ListArray.from_arrays(bounds, lines)
    return pa.StructArray.from_arrays([n_lines, lines_per_text], ["n_lines", "lines"])


def _flag_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit the rows of a sorted partition whose line already appeared in an earlier document.

    A line's owner is the smallest `doc_id` that contains it. The partition's first and last lines
    may cross partition boundaries, so their local owners are also emitted, with the fingerprint in
    `doubtful_line`, to be resolved later.
    """
    first_line = last_line = last_owner_id = None
    for batch in filter(len, batches):
        lines = batch["line"]
        doc_ids = batch["doc_id"].to_numpy()
        first_line = lines[0] if first_line is None else first_line
        line_changed = pc.not_equal(lines[1:], lines[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_group_start = np.append(True, line_changed)
        owner_ids = doc_ids[is_group_start]
        if lines[0].as_py() == last_line:
            owner_ids[0] = last_owner_id
        last_line = lines[-1].as_py()
        last_owner_id = owner_ids[-1]
        is_duplicate = doc_ids != owner_ids[np.cumsum(is_group_start) - 1]
        is_unresolved = pc.and_(pc.equal(lines, first_line), ~is_duplicate)
        flags = batch.select(["doc_id", "text_hash", "position"]).append_column(
            "doubtful_line", pc.if_else(is_unresolved, lines, None)
        )
        yield flags.filter(pc.or_(is_unresolved, is_duplicate))
    if last_line is not None:
        boundary_row = {"doc_id": last_owner_id, "doubtful_line": last_line}
        yield pa.RecordBatch.from_pylist([boundary_row], flags.schema)


def _resolve_dropped_lines(flags: DataFrame) -> DataFrame:
    """Return lines to drop: confirmed duplicates and those owned in an earlier partition."""
    confirmed = flags.filter(isnull("doubtful_line"))
    unresolved = flags.filter(isnotnull("doubtful_line"))
    owners = unresolved.groupBy("doubtful_line").agg(F.min("doc_id").alias("owner"))
    candidates = lookup_join(
        unresolved.filter(isnotnull("position")), owners, ["doubtful_line"], "inner"
    )
    return union_all([confirmed, candidates.filter("doc_id > owner")]).select(
        "doc_id", "text_hash", "position"
    )


def _build_bitmaps(n_lines: pa.Array, dropped: pa.Array) -> pa.StructArray:
    bitmaps = pa.array(
        map(encode_bitmap, n_lines.to_pylist(), dropped.to_pylist()), pa.binary()
    )
    return pa.StructArray.from_arrays([bitmaps], ["keep_bitmap"])


def _with_kept_text(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each document as a `row` struct with filtered `text`, `n_lines` and `n_dropped`."""
    join_keys = ["doc_id", "text_hash"]
    changed = store(
        bitmaps.filter("n_dropped > 0").select(*join_keys, "keep_bitmap"),
        "keep-bitmaps",
    )
    df = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )
    df = df.join(broadcast_if_small(changed, length("keep_bitmap")), join_keys, "left")
    df = df.withColumn("text", col("row.text"))
    schema = "kept string, n_lines long, n_dropped long"
    df = with_batch_columns(
        df, _filter_lines, schema, sanitized_text(), col("keep_bitmap")
    )
    return df.withColumn("text", coalesce("kept", "text"))


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.StructArray:
    def apply_bitmap(text: str, bitmap: bytes | None) -> tuple[str | None, int, int]:
        if bitmap is None:
            return None, text.count("\n") + 1, 0
        lines = text.split("\n")
        kept_lines = [
            lines[position] for run in kept_ranges(bitmap) for position in run
        ]
        return "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)

    fields = {"kept": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
    return pa.array(
        list(map(apply_bitmap, texts.to_pylist(), bitmaps.to_pylist())),
        pa.struct(fields),
    )

"""Compute word shingle sets as 64-bit hashes and count the shingles unique to each text.

Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer words
than the shingle width yields one shingle of all its words. A text with no words yields none.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from aeromart.llm.batches import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    Words,
    build_list_array,
    lengths_to_offsets,
    mix_hash64,
    mark_run_starts,
    slice_text_batches,
)

WHITE_SPACE = b" \t\n\v\f\r"
SHINGLES_PER_BUCKET = 4_000_000


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = Words(pc.ascii_lower(texts), WHITE_SPACE)
    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    offsets = lengths_to_offsets(words.per_text + width - 1)
    padded_hashes = np.zeros(offsets[-1] + width - 1, np.uint64)
    padded_hashes[
        np.arange(len(words.lengths)) + words.text_numbers() * (width - 1)
    ] = words.hashes()
    shingles = padded_hashes[: offsets[-1]]
    for shift in range(1, width):
        shingles = (
            shingles * GOLDEN_RATIO_64 + padded_hashes[shift : offsets[-1] + shift]
        )
    shingles = mix_hash64(shingles).view(np.int64)
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(offsets.tolist(), counts.tolist())
    )
    return [hashes[mark_run_starts(hashes)] for hashes in sorted_shingles]


def fingerprint_shingle_sets(
    texts: DataFrame, width: int, with_shingles: bool = False
) -> DataFrame:
    """Replace non-null ``text`` with its shingle set's ``size``, 128-bit ``fingerprint`` and optional ``shingles``."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], width)
            sizes = [len(hashes) for hashes in shingle_sets]
            result = batch.drop_columns("text").append_column(
                "size", pa.array(sizes, pa.int64())
            )
            result = result.append_column(
                "fingerprint",
                pa.array([xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]),
            )
            if with_shingles:
                result = result.append_column(
                    "shingles", build_list_array(np.concatenate(shingle_sets), sizes)
                )
            yield result

    fields = [f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes] + [
        "size bigint",
        "fingerprint binary",
    ]
    return texts.mapInArrow(
        fingerprint_batches,
        ", ".join(fields + ["shingles array<bigint>"] * with_shingles),
    )


def count_private_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``private``, a lower bound on the shingles unique to each ``text``, keyed by its integer ``owner``.

    This is the only step that shuffles every shingle, so they are truncated to 32 bits, packed into arrays
    and hash-partitioned into buckets of about ``SHINGLES_PER_BUCKET``. Hash collisions within a bucket count
    as shared. A shingle found in several texts of a batch is shuffled once, without an owner.
    """
    buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        -(-total_shingles // SHINGLES_PER_BUCKET),
    )
    counts_schema = "bucket bigint, owners array<bigint>, counts array<int>"
    assign_buckets = partial(_bucket_shingles, width=width, buckets=buckets)
    bucketed = texts.select("owner", "text").mapInArrow(
        assign_buckets, f"{counts_schema}, owned array<int>, shared array<int>"
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        lambda bucket: _count_private(bucket, buckets), counts_schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        _sum_private, "owner bigint, private bigint"
    )


def _bucket_shingles(
    batches: Iterable[pa.RecordBatch], width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each batch's shingles into one row per bucket.

    ``owned`` holds the shingles found in a single text of the batch, with their owners run-length
    encoded as ``owners`` and ``counts``. ``shared`` holds those found in several texts.
    """
    for batch in slice_text_batches(batches, 2 * SLICE_BYTES):
        shingle_sets, shared_sentinel = compute_shingle_sets(batch["text"], width), len(
            batch
        )
        shingles = np.concatenate(shingle_sets)
        order = np.argsort(shingles)
        shingles = shingles[order]
        rows = np.repeat(
            np.arange(shared_sentinel), [len(hashes) for hashes in shingle_sets]
        )[order]
        is_run_start = mark_run_starts(shingles)
        shingles = shingles[is_run_start]
        rows = np.where(np.roll(is_run_start, -1), rows, shared_sentinel)[is_run_start]
        group_keys = (shingles >> 32) % buckets * (shared_sentinel + 1) + rows
        order = np.argsort(group_keys)
        hashes32 = shingles.astype(np.int32)[order]
        group_keys = group_keys[order]
        is_owned = (rows != shared_sentinel)[order]
        run_starts = np.flatnonzero(mark_run_starts(group_keys))
        (run_buckets, run_rows), counts = np.divmod(
            group_keys[run_starts], shared_sentinel + 1
        ), np.diff(run_starts, append=len(group_keys))
        bucket_starts = np.flatnonzero(mark_run_starts(run_buckets))
        is_owned_run = run_rows != shared_sentinel
        owners_per_bucket = np.add.reduceat(is_owned_run, bucket_starts)
        yield pa.record_batch(
            {
                "bucket": run_buckets[bucket_starts],
                "owners": build_list_array(
                    batch["owner"].to_numpy()[run_rows[is_owned_run]], owners_per_bucket
                ),
                "counts": build_list_array(
                    counts[is_owned_run].astype(np.int32), owners_per_bucket
                ),
                "owned": build_list_array(
                    hashes32[is_owned],
                    np.add.reduceat(counts * is_owned_run, bucket_starts),
                ),
                "shared": build_list_array(
                    hashes32[~is_owned],
                    np.add.reduceat(counts * ~is_owned_run, bucket_starts),
                ),
            }
        )


def _count_private(bucket: pa.Table, buckets: int) -> pa.Table:
    """Count the shingles unique to each owner within a bucket, then re-bucket the counts by owner."""
    owners, counts, owned, shared = (
        _flatten_list_column(bucket, name)
        for name in ("owners", "counts", "owned", "shared")
    )
    # Pack the shingle into the high 32 bits and its run index into the low 32, so one in-place sort is enough.
    packed = np.empty((len(owned) + len(shared), 2), "<i4")
    packed[:, 0] = np.repeat(
        np.arange(len(owners) + 1, dtype=np.int32), np.append(counts, len(shared))
    )
    packed[:, 1] = np.concatenate([owned, shared])
    packed.view("<i8").sort(axis=0)
    is_run_start = mark_run_starts(packed[:, 1])
    private_counts = np.bincount(
        packed[:, 0][is_run_start & np.roll(is_run_start, -1)], minlength=len(owners)
    )[: len(owners)]
    owner_buckets = (mix_hash64(owners.view(np.uint64)) % buckets).view(np.int64)
    order = np.lexsort([owners, owner_buckets])
    bucket_ids, lengths = np.unique(owner_buckets, return_counts=True)
    return pa.table(
        {
            "bucket": bucket_ids,
            "owners": build_list_array(owners[order], lengths),
            "counts": build_list_array(private_counts[order].astype(np.int32), lengths),
        }
    )


def _sum_private(bucket: pa.Table) -> pa.Table:
    partial_counts = pa.table(
        {
            "owner": _flatten_list_column(bucket, "owners"),
            "count": _flatten_list_column(bucket, "counts"),
        }
    )
    totals = partial_counts.group_by("owner", use_threads=False).aggregate(
        [("count", "sum")]
    )
    return totals.rename_columns({"count_sum": "private"})


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()

"""Cross-document passage deduplication with a count-min sketch prefilter.

Almost all word windows in a corpus are unique, and grouping all of them would shuffle many times the corpus size.
Instead, documents are hash-partitioned into chunks, and each chunk takes part in two exchanges:

1. The chunk sends its count-min sketch in sparse form, at four bytes per window. The sketches are merged, and the
   replies flag the windows that may be duplicates. The sketch never underestimates, so there are no false negatives.
2. The chunk sends 96-bit fingerprints for those candidates only. They are grouped by exact fingerprint, and the
   replies flag the windows that also occur in a document with a smaller id.

The sketch is sharded by hash and the shard count scales with the corpus, so it never saturates and is neither
collected nor broadcast. A chunk sends each distinct window at most twice, so even a passage shared by a third of
all documents does not skew its shard. For a large corpus, messages go through an intermediate merge stage; see
:mod:`tallymart.llm.window_exchange`.
"""

import math
import re
from collections.abc import Callable
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.llm import workers
from tallymart.llm.arrays import (
    odd_numbers,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    sliding_hashes,
)
from tallymart.llm.text import SPACE_PATTERN, WORD_PATTERN, text_or_empty
from tallymart.llm.window_exchange import (
    ENTRY_INDEX_DTYPE,
    FAN_OUT,
    MESSAGE_SCHEMA,
    WindowExchange,
    get_selected_entries,
    combine_into_entries,
    exceeds_run_min_rank,
)
from tallymart.llm.words import HashedWords
from tallymart.scaling.staging import materialize

CHUNK_BYTES = 4 << 20
CHUNKS_PER_SHARD = 2
# Per-row overhead excluding the text, and the fraction of a chunk above which a row's duplicates form a hot key.
ROW_BYTES = 32
HOT_KEY_SHARE = 0.25
# A depth of three with four counters per entry gives a false positive rate of about 1% on unique windows.
SKETCH_DEPTH = 3
COUNTERS_PER_ENTRY = 4

SKETCH_KEY_DTYPE = np.dtype([("key", "<u4")])
CANDIDATE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u4"), ("entry", ENTRY_INDEX_DTYPE), ("doc_id", "<i8")]
)
WORD_AND_SPACE_PATTERN = re.compile(f"{WORD_PATTERN}{SPACE_PATTERN}*")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    chunk_bytes: int = CHUNK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Returns every row with its cleaned ``text``, original ``n_words`` and ``n_removed``. Windows are matched against
    the original input. Texts with nothing to remove, including null, empty and short ones, are unchanged; otherwise
    each remaining word keeps its trailing whitespace. Rows with the same id are not deduplicated against each
    other, and null ids sort last. The result does not depend on ``chunk_bytes`` or ``fan_out``.
    """
    spark = docs.sparkSession
    workers.prepare_workers(spark)
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max)).alias(
            "precedence"
        ),
        F.struct("*").dropFields("text").alias("others"),
        "text",
    )
    key_bytes = F.sum(F.octet_length(text_or_empty()).cast("long") + ROW_BYTES)
    is_hot_key = (F.count("*") > 1) & (key_bytes > HOT_KEY_SHARE * chunk_bytes)
    key_sizes = rows.groupBy("key").agg(
        key_bytes.alias("size"), is_hot_key.alias("is_flood")
    )
    corpus_bytes, has_hot_keys = key_sizes.agg(
        F.sum("size"), F.bool_or("is_flood")
    ).first()
    chunks = max(
        math.ceil((corpus_bytes or 0) / chunk_bytes),
        spark.sparkContext.defaultParallelism,
    )

    clean = partial(_cleaned, window=window, chunks=chunks, fan_out=fan_out)
    result = (
        _clean_via_representatives(
            rows, key_sizes.filter("is_flood").select("key"), clean
        )
        if has_hot_keys
        else clean(rows)
    )
    doc_cols = [
        name for name in docs.columns if name.lower() not in ("n_words", "n_removed")
    ]
    return result.select(
        *(
            (
                F.col("text")
                if name.lower() == "text"
                else F.col("others")[name].alias(name)
            )
            for name in doc_cols
        ),
        "n_words",
        "n_removed",
    )


def _cleaned(rows: DataFrame, window: int, chunks: int, fan_out: int) -> DataFrame:
    """Deduplicate passages and return each row's ``others``, cleaned ``text``, ``n_words`` and ``n_removed``."""
    n_shards = math.ceil(chunks / CHUNKS_PER_SHARD)
    sketch_exchange, candidate_exchange = (
        WindowExchange(dtype, n_shards, fan_out)
        for dtype in (SKETCH_KEY_DTYPE, CANDIDATE_DTYPE)
    )
    # All three passes group the same columns by the same key, so Spark shuffles the documents only once.
    by_chunk = (
        rows.withColumn("chunk", F.pmod("key", F.lit(chunks)))
        .drop("key")
        .groupBy("chunk")
    )
    sketches = by_chunk.applyInArrow(
        lambda chunk: _build_sketch(chunk, window, sketch_exchange), MESSAGE_SCHEMA
    )
    sketch_replies = sketch_exchange.answer(sketches, _flag_possible_repeats)
    candidates = by_chunk.cogroup(sketch_replies.groupBy("sender")).applyInArrow(
        lambda chunk, replies: _select_candidates(
            chunk, replies, window, candidate_exchange
        ),
        MESSAGE_SCHEMA,
    )
    candidate_replies = candidate_exchange.answer(
        candidates, _occurs_in_earlier_document
    )

    schema = (
        StructType([rows.schema["others"]])
        .add("text", "string")
        .add("n_words", "long")
        .add("n_removed", "long")
    )
    return by_chunk.cogroup(candidate_replies.groupBy("sender")).applyInArrow(
        lambda chunk, replies: _rewrite_chunk(chunk, replies, window), schema
    )


def _clean_via_representatives(
    rows: DataFrame, hot_keys: DataFrame, clean: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Clean the rows, processing one representative per hot key and joining its result back to all duplicates.

    Rows with the same id and text cannot be spread across chunks by hashing. The small side of each join is
    materialized so Spark knows whether it can be broadcast; if not, adaptive query execution splits the skewed join.
    """
    hot_keys = materialize(hot_keys)
    hot_rows = rows.join(hot_keys, "key", "left_semi")
    rows_to_clean = rows.join(hot_keys, "key", "left_anti").unionByName(
        hot_rows.drop("others").distinct(), True
    )
    cleaned = clean(rows_to_clean.withColumn("others", F.struct("key", "others")))
    cleaned = materialize(cleaned.select("others.*", "text", "n_words", "n_removed"))
    hot_results = materialize(cleaned.filter("others IS NULL").drop("others"))
    return cleaned.filter("others IS NOT NULL").unionByName(
        hot_rows.select("key", "others").join(hot_results, "key")
    )


class _WindowEntries:
    """A chunk's window occurrences, grouped into entries that are kept or removed together.

    Each distinct window has one entry for the chunk's earliest document containing it, and a second for all later
    documents. Entries are indexed in hash order, so indices are stable across passes regardless of row order.
    """

    def __init__(self, rows: pa.Table, window: int):
        self.words = words = HashedWords.of(rows["text"].combine_chunks().fill_null(""))
        window_counts = np.maximum(words.counts - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        high = sliding_hashes(words.high, window)[starts]
        order = np.argsort(high)
        self.starts, high = starts[order], high[order]
        low = (sliding_hashes(words.low, window) >> 32).astype(np.uint32)[self.starts]
        doc_ids = np.repeat(rows["precedence"].to_numpy(), window_counts)[order]

        self.of_occurrence, representatives = combine_into_entries(
            run_offsets(high, low), doc_ids
        )
        self.high = high[representatives]
        self.low = low[representatives]
        self.doc_id = doc_ids[representatives]


def count_min_estimates(keys: np.ndarray) -> np.ndarray:
    """Build a count-min sketch of 32-bit keys and return each key's estimate, an upper bound on its true count."""
    width = np.uint64(COUNTERS_PER_ENTRY * len(keys))
    estimates = np.full(len(keys), len(keys))
    for multiplier in odd_numbers(SKETCH_DEPTH, seed=7):
        buckets = ((keys * multiplier >> 32) * width >> 32).view(np.int64)
        np.minimum(estimates, np.bincount(buckets)[buckets], out=estimates)
    return estimates


def _build_sketch(chunk: pa.Table, window: int, exchange: WindowExchange) -> pa.Table:
    """Build messages containing the chunk's sparse sketch: the keys whose counters it increments."""
    high = _WindowEntries(chunk, window).high
    return exchange.ask(
        chunk["chunk"][0].as_py(), high, high.astype("<u4").view(SKETCH_KEY_DTYPE)
    )


def _flag_possible_repeats(sketches: np.ndarray) -> np.ndarray:
    """Merge one shard's sparse sketches and flag the keys with an estimated count above one."""
    return count_min_estimates(sketches["key"]) > 1


def _select_candidates(
    chunk: pa.Table, sketch_replies: pa.Table, window: int, exchange: WindowExchange
) -> pa.Table:
    """Build messages containing the full fingerprints of the chunk's entries flagged as possible duplicates."""
    entries = _WindowEntries(chunk, window)
    indices = get_selected_entries(sketch_replies)
    records = np.rec.fromarrays(
        [entries.high[indices], entries.low[indices], indices, entries.doc_id[indices]],
        CANDIDATE_DTYPE,
    )
    return exchange.ask(chunk["chunk"][0].as_py(), records["high"], records)


def _occurs_in_earlier_document(candidates: np.ndarray) -> np.ndarray:
    """Group one shard's candidates by fingerprint and flag those that also occur in a document with a smaller id."""
    order = np.lexsort((candidates["low"], candidates["high"]))
    group_offsets = run_offsets(candidates["high"][order], candidates["low"][order])
    is_repeat = np.empty(len(candidates), bool)
    is_repeat[order] = exceeds_run_min_rank(group_offsets, candidates["doc_id"][order])
    return is_repeat


def _rewrite_chunk(
    chunk: pa.Table, candidate_replies: pa.Table, window: int
) -> pa.Table:
    """Remove the words covered by duplicate windows from the chunk's documents."""
    entries = _WindowEntries(chunk, window)
    starts = entries.starts[
        np.isin(entries.of_occurrence, get_selected_entries(candidate_replies))
    ]
    offsets = entries.words.offsets
    coverage_deltas = np.zeros(offsets[-1] + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    remove_mask = np.cumsum(coverage_deltas[:-1]) > 0
    n_removed = np.diff(lengths_to_offsets(remove_mask)[offsets])

    texts = chunk["text"].to_pylist()
    for row in np.flatnonzero(n_removed):
        keep_mask = ~remove_mask[offsets[row] : offsets[row + 1]]
        texts[row] = "".join(
            compress(WORD_AND_SPACE_PATTERN.findall(texts[row]), keep_mask.tolist())
        )
    counts = {"n_words": entries.words.counts, "n_removed": n_removed}
    return pa.table(
        {"others": chunk["others"], "text": pa.array(texts, pa.string()), **counts}
    )

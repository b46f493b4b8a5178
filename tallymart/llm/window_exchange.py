"""Shuffle window records from corpus chunks to hash-partitioned shards, and route the replies back.

Records for each sender-receiver pair are packed into one row to avoid a Spark row per window. With millions of
chunks and shards, each such row would hold a single window, and a common passage would reach its shard from every
chunk. So when the shard count exceeds ``fan_out``, records are routed through relays. A relay combines the records
of ``fan_out`` chunks for a range of shards and forwards each window at most twice. Relays do not change the result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_binary_array,
    to_ragged,
)

# With 4 MB chunks, each sketch row holds over a hundred windows on both hops, for corpora up to 100 TB.
FAN_OUT = 4096

MESSAGE_SCHEMA = "sender long, receiver long, first_entry long, payload binary"
ENTRY_INDEX_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class WindowExchange:
    """A single request-reply exchange of records with the structured dtype ``kind``.

    A sender identifies a record by its ``entry`` field if present, otherwise by position. An optional ``doc_id``
    field ranks the records of a window, and all other fields form the window key.
    """

    kind: np.dtype
    shards: int
    fan_out: int = FAN_OUT

    def ask(self, sender: int, hashes: np.ndarray, records: np.ndarray) -> pa.Table:
        """Build a sender's request messages. Records must be in ascending order of their 64-bit ``hashes``."""
        shard = ((hashes >> 32) * np.uint64(self.shards) >> 32).astype(np.int64)
        if self._lanes == 1:
            return _serialize_messages(sender, shard, records)
        relayed = np.empty(len(records), self._relayed_kind)
        relayed["lane"], relayed["record"] = shard % self._lanes, records
        return _serialize_messages(sender, shard // self._lanes, relayed)

    def answer(
        self, messages: DataFrame, selector: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Apply ``selector`` to all records in each shard and reply to each ``sender`` with its selected entries."""

        def process_shard(requests: pa.Table) -> pa.Table:
            records, offsets = _deserialize_records(requests, self.kind)
            return _build_replies(requests, offsets, records, selector(records))

        if self._lanes == 1:
            return messages.groupBy("receiver").applyInArrow(
                process_shard, MESSAGE_SCHEMA
            )
        relay = F.col("sender") - F.col("sender") % self.fan_out + F.col("receiver")
        by_relay = messages.withColumn("relay", relay).groupBy("relay")
        forwarded = by_relay.applyInArrow(
            lambda requests: self.forward(requests), MESSAGE_SCHEMA
        )
        replies_by_relay = (
            forwarded.groupBy("receiver")
            .applyInArrow(process_shard, MESSAGE_SCHEMA)
            .groupBy("sender")
        )
        return by_relay.cogroup(replies_by_relay).applyInArrow(
            lambda requests, replies: self._hand_back(requests, replies), MESSAGE_SCHEMA
        )

    def forward(self, requests: pa.Table) -> pa.Table:
        """Combine the records received by one ``relay`` and build the messages for its shards."""
        relayed, _ = _deserialize_records(requests, self._relayed_kind)
        merged = relayed[self._merge(relayed)[1]]
        if "entry" in self.kind.names:
            merged["record"]["entry"] = np.arange(len(merged))
        shard = requests["receiver"][0].as_py() * self._lanes + merged["lane"].astype(
            np.int64
        )
        return _serialize_messages(
            requests["relay"][0].as_py(), shard, merged["record"]
        )

    def _hand_back(self, requests: pa.Table, replies: pa.Table) -> pa.Table:
        relayed, offsets = _deserialize_records(requests, self._relayed_kind)
        return _build_replies(
            requests,
            offsets,
            relayed["record"],
            np.isin(self._merge(relayed)[0], get_selected_entries(replies)),
        )

    def _merge(self, relayed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply :func:`combine_into_entries` to a relay's records. Entry indices are independent of arrival order."""
        records = relayed["record"]
        window_keys = [
            relayed["lane"],
            *(
                records[name]
                for name in self.kind.names
                if name not in ("entry", "doc_id")
            ),
        ]
        order = np.lexsort(window_keys[::-1])
        ranks = (
            records["doc_id"][order]
            if "doc_id" in self.kind.names
            else np.arange(len(order))
        )
        entries = np.empty_like(order)
        entries[order], representatives = combine_into_entries(
            run_offsets(*(key[order] for key in window_keys)), ranks
        )
        return entries, order[representatives]

    @property
    def _lanes(self) -> int:
        """The number of shards per relay."""
        return math.ceil(self.shards / self.fan_out)

    @property
    def _relayed_kind(self) -> np.dtype:
        return np.dtype(
            [("lane", np.min_scalar_type(self._lanes)), ("record", self.kind)]
        )


def exceeds_run_min_rank(offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return whether each record's rank exceeds the minimum rank in its run."""
    return ranks > np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets))


def combine_into_entries(
    offsets: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each window's run into one entry for its minimum rank and one for the rest, which get the same reply.

    Returns each record's entry index, and the position of a representative record for each entry.
    """
    exceeds_min = exceeds_run_min_rank(offsets, ranks)
    entry_offsets = lengths_to_offsets(
        1 + np.logical_or.reduceat(exceeds_min, offsets[:-1])
    )
    entries = np.repeat(entry_offsets[:-1], np.diff(offsets)) + exceeds_min
    representatives = np.empty(entry_offsets[-1], np.int64)
    representatives[entries] = np.arange(len(ranks))
    return entries, representatives


def get_selected_entries(replies: pa.Table) -> np.ndarray:
    """Return the entry indices in the replies to one sender, in ascending order."""
    return np.sort(_deserialize_records(replies, ENTRY_INDEX_DTYPE)[0])


def _build_replies(
    requests: pa.Table, offsets: np.ndarray, records: np.ndarray, selected: np.ndarray
) -> pa.Table:
    sizes = np.diff(offsets)
    entries = (
        records["entry"]
        if "entry" in records.dtype.names
        else concat_ranges(requests["first_entry"].to_numpy(), sizes)
    )
    senders = np.repeat(requests["sender"].to_numpy(), sizes)
    return _serialize_messages(
        senders[selected],
        requests["receiver"][0].as_py(),
        entries[selected].astype(ENTRY_INDEX_DTYPE),
    )


def _serialize_messages(
    sender: np.ndarray | int, receiver: np.ndarray | int, records: np.ndarray
) -> pa.Table:
    sender, receiver = np.broadcast_arrays(sender, receiver)
    offsets = run_offsets(sender, receiver)
    starts = offsets[:-1]
    payload = to_binary_array(records, offsets)
    return pa.table(
        {
            "sender": sender[starts],
            "receiver": receiver[starts],
            "first_entry": starts,
            "payload": payload,
        }
    )


def _deserialize_records(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = to_ragged(messages["payload"].combine_chunks())
    return content.view(dtype), offsets // dtype.itemsize

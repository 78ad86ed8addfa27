"""Compact sharded lookup tables, probed with keys extracted from documents.

Small tables are broadcast to avoid shuffling the documents. For larger tables, each block of documents shuffles
its keys to the shards, and the responses are joined back. Both strategies return the same results.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopgrid.llm.batches import map_batches, pack, run_offsets, slice_batches, unpack
from stopgrid.llm.words import hash_to_bucket
from stopgrid.shipping import ship_library
from stopgrid.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.stopgrid.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 192 << 20
BLOCK_BYTES = 2 << 20


class Shard(Protocol):
    """Maps keys of the structured dtype ``KEY`` to ``ANSWER`` values. A key's ``hash`` field selects its shard.

    ``TOTALS`` lists the integer attributes that can be summed across shards without deserialising them.
    """

    KEY: np.dtype
    ANSWER: np.dtype
    TOTALS: tuple[str, ...]

    @classmethod
    def of(cls, entries: pa.Table) -> Shard: ...

    def probe(self, keys: np.ndarray) -> np.ndarray: ...


# A document block's distinct keys sorted by hash, and a callback that builds output rows from the lookup results.
PendingLookup = tuple[np.ndarray, Callable[[np.ndarray], pa.RecordBatch]]
LookupBuilder = Callable[[pa.RecordBatch], PendingLookup]


@dataclass(frozen=True)
class ShardedTable:
    """A lookup table of ``count`` shards. ``stored`` has one row per non-empty shard; empty shards return zeros."""

    kind: type[Shard]
    count: int
    stored: DataFrame

    @classmethod
    def build(cls, kind: type[Shard], count: int, entries: DataFrame) -> ShardedTable:
        """Group ``entries`` by the ``shard`` column and build one shard per group."""

        def build_shard(rows: pa.Table) -> pa.Table:
            shard = kind.of(rows)
            content = pickle.dumps(shard, pickle.HIGHEST_PROTOCOL)
            totals = {name: [getattr(shard, name)] for name in kind.TOTALS}
            return pa.table(
                {
                    "content": [content],
                    "shard": rows["shard"][:1],
                    "bytes": [len(content)],
                    **totals,
                }
            )

        ship_library(entries.sparkSession)
        schema = ", ".join(
            [
                "content binary",
                *(f"{name} long" for name in ("shard", "bytes", *kind.TOTALS)),
            ]
        )
        return cls(
            kind,
            count,
            materialize(
                entries.groupBy("shard").applyInArrow(build_shard, schema),
                large_rows=True,
            ),
        )

    def total(self, name: str) -> int:
        """Sum ``bytes`` or one of the ``TOTALS`` columns across all shards."""
        return self.stored.agg(F.sum(name)).first()[0] or 0

    def consult(
        self, docs: DataFrame, ask: LookupBuilder, schema: StructType | str
    ) -> DataFrame:
        """Look up the keys that ``ask`` extracts from each document block and return the rows its callback builds."""
        broadcast_threshold = int(
            docs.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        return (
            self._by_broadcast
            if self.total("bytes") <= broadcast_threshold
            else self._by_requests
        )(docs, ask, schema)

    def _by_broadcast(
        self, docs: DataFrame, ask: LookupBuilder, schema: StructType | str
    ) -> DataFrame:
        sc = docs.sparkSession.sparkContext
        count = self.count
        answer_type = self.kind.ANSWER
        shards = {
            row.shard: sc.broadcast(pickle.loads(row.content))
            for row in self.stored.toLocalIterator()
        }

        def probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for keys, build_output in map(ask, slice_batches(batches, BLOCK_BYTES)):
                results = np.zeros(len(keys), answer_type)
                shard_ids, bounds = split_by_shard(keys["hash"], count)
                for shard_id, (start, stop) in zip(
                    shard_ids.tolist(), pairwise(bounds)
                ):
                    if shard_id in shards:
                        results[start:stop] = shards[shard_id].value.probe(
                            keys[start:stop]
                        )
                yield build_output(results)

        return map_batches(docs, probe_shards, schema)

    def _by_requests(
        self, docs: DataFrame, ask: LookupBuilder, schema: StructType | str
    ) -> DataFrame:
        """Shuffle lookup requests to the shards. Keys are deduplicated per block, so hot keys cause little skew."""
        blocks = map_batches(docs, _serialise_blocks, "documents binary").withColumn(
            "block", F.monotonically_increasing_id()
        )
        blocks = materialize(blocks, large_rows=True)
        requests = map_batches(
            blocks,
            partial(_build_shard_requests, ask, self.count),
            "block long, shard long, content binary",
        )

        # Replicate shards across tasks when there are fewer shards than cores. Each shard sorts before its requests.
        num_replicas = -(
            -docs.sparkSession.sparkContext.defaultParallelism // self.count
        )
        replicas = self.stored.select(
            "shard",
            "content",
            F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias("lane"),
        )
        queue = requests.withColumn(
            "lane", F.pmod(F.xxhash64("block"), F.lit(num_replicas))
        )
        queue = queue.unionByName(replicas, allowMissingColumns=True).repartition(
            "shard", "lane"
        )
        queue = queue.sortWithinPartitions("shard", F.asc_nulls_first("block"))
        responses = map_batches(
            queue,
            partial(_process_shard_requests, self.kind),
            "block long, shard long, content binary",
        )

        sorted_responses = F.sort_array(F.collect_list(F.struct("shard", "content")))[
            "content"
        ]
        joined = blocks.join(
            responses.groupBy("block").agg(sorted_responses.alias("answers")),
            "block",
            "left",
        )
        return map_batches(
            joined, partial(_apply_shard_responses, ask, self.kind.ANSWER), schema
        )


def split_by_shard(
    sorted_hashes: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shard ids for ``sorted_hashes`` and the offsets that delimit each shard's hashes."""
    shard_ids = hash_to_bucket(sorted_hashes, count)
    bounds = run_offsets(shard_ids)
    return shard_ids[bounds[:-1]], bounds


def _serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block in slice_batches(batches, BLOCK_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield pa.record_batch({"documents": [sink.getvalue().to_pybytes()]})


def _deserialise_block(documents: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(documents.as_buffer()).read_next_batch()


def _build_shard_requests(
    ask: LookupBuilder, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, documents in zip(batch["block"], batch["documents"]):
            keys, _ = ask(_deserialise_block(documents))
            shard_ids, bounds = split_by_shard(keys["hash"], count)
            block_ids = pa.repeat(block_id, len(shard_ids))
            yield pa.record_batch(
                {"block": block_ids, "shard": shard_ids, "content": pack(keys, bounds)}
            )


def _process_shard_requests(
    kind: type[Shard], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_cache: dict[int, Shard] = {}
    for batch in batches:
        responses = []
        for block_id, shard_id, content in zip(
            *(batch[name].to_pylist() for name in ("block", "shard", "content"))
        ):
            if block_id is None:
                shard_cache = {shard_id: pickle.loads(content)}
                continue
            keys = np.frombuffer(content, kind.KEY)
            results = (
                shard_cache[shard_id].probe(keys)
                if shard_id in shard_cache
                else np.zeros(len(keys), kind.ANSWER)
            )
            responses.append(results.tobytes())
        requests = batch.select(["block", "shard"]).drop_null()
        yield requests.append_column("content", pa.array(responses, pa.binary()))


def _apply_shard_responses(
    ask: LookupBuilder, answer_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for documents, responses in zip(batch["documents"], batch["answers"]):
            _, build_output = ask(_deserialise_block(documents))
            yield build_output(
                unpack(responses.values, answer_type)[0]
                if responses.is_valid
                else np.zeros(0, answer_type)
            )

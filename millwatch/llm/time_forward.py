"""Build Merkle trees and inclusion proofs with time-forward processing (Chiang et al., 1995).

Nodes are keyed so that children sort before their parent, and are visited in key order. This avoids
random lookups: each node pops its children's digests from a priority queue under its own key, and
pushes its digest under its parent's key. A reverse sweep then passes each node its proof suffix,
to which the node prepends one step for each of its children.

The queue uses external memory. Levels are processed in groups called *bands*, and each band's
messages are stored in a table on shared storage. Spark's sort streams them to each task in key
order, where they are merged with a heap of the messages the task itself produces. The key is
``tree, block, level, index``, where a block is one subtree of the band, so the heap holds at most
one level of one block, and the blocks of a large tree are distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, lit, struct

from millwatch.workspace import as_work_table

# A proof has one step per level, from leaf to root, holding the left and right sibling digests.
PROOF_SCHEMA = "ARRAY<STRUCT<before: STRING, after: STRING>>"
DIGEST_CHARS = 64

_NODE_KEY = ["tree", "block", "level", "index"]
_NODE_SCHEMA = (
    "tree BIGINT, block BIGINT, level BIGINT, index BIGINT, width BIGINT, children STRING, "
    "digest STRING"
)
_NODE_TYPE = pa.struct(
    dict.fromkeys([*_NODE_KEY, "width"], pa.int64())
    | {"children": pa.string(), "digest": pa.string()}
)
_ROWS_PER_BATCH = 2_000


@dataclass(frozen=True)
class HashForest:
    """Merkle trees in which every ``arity`` consecutive nodes share a parent, up to a single root.

    A parent's digest is the SHA-256 of its children's concatenated hex digests. The last parent in
    a level may have fewer children, possibly just one.

    Attributes:
        leaves: one row per leaf, with its ``tree``, zero-based ``index``, the tree's leaf count
            ``width``, its ``digest``, and an arbitrary ``row`` payload.
        bands: the internal nodes of each band of ``levels`` levels, with their child digests in
            ``children``. Only the root of each block stores its own ``digest``.
    """

    leaves: DataFrame
    bands: list[DataFrame]
    arity: int
    levels: int

    @classmethod
    def grow(cls, leaves: DataFrame, arity: int, levels: int) -> HashForest:
        """Build the trees bottom-up with a forward sweep.

        Runs one shuffle per band, each ``arity ** levels`` times smaller than the previous one.
        """
        bands, pending = [], leaves.filter("width > 1")
        while not bands or not pending.isEmpty():
            key_exprs = "tree", f"index DIV {arity**levels} AS block", "1L AS level"
            messages = pending.selectExpr(
                *key_exprs,
                f"index DIV {arity} AS index",
                "index AS sender",
                "width",
                "digest",
            )
            sorted_run = messages.repartition("tree", "block").sortWithinPartitions(
                *_NODE_KEY, "sender"
            )
            bands.append(
                as_work_table(
                    sorted_run.mapInArrow(
                        partial(_sweep_up, arity, levels), _NODE_SCHEMA
                    )
                )
            )
            pending = bands[-1].filter("digest IS NOT NULL AND width > 1")
        return cls(leaves, bands, arity, levels)

    def roots(self) -> DataFrame:
        """Return the ``digest``, ``band`` and ``level`` of each ``tree``'s root.

        The root of a single-leaf tree is the leaf itself.
        """
        nodes_by_band = [
            (0, self.leaves.withColumn("level", lit(0))),
            *enumerate(self.bands),
        ]
        roots = (
            nodes.filter("width = 1").select(
                "tree", "digest", lit(band).alias("band"), "level"
            )
            for band, nodes in nodes_by_band
        )
        return reduce(DataFrame.union, roots)

    def proofs(self, beyond: DataFrame | None = None) -> DataFrame:
        """Return each leaf's ``row``, inclusion ``proof`` and tree ``root`` using a reverse sweep.

        ``beyond`` maps each ``tree`` to a ``proof`` suffix appended to all of its leaves' proofs.
        """
        if beyond is None:
            roots = self.roots().withColumn("proof", array().cast(PROOF_SCHEMA))
        else:
            roots = self.roots().join(beyond, "tree")
        roots = as_work_table(
            roots.selectExpr(
                "band", "tree", "0L AS block", "level", "digest AS root", "proof"
            )
        )
        block_proofs = roots.drop("band").limit(0)
        for band in range(len(self.bands) - 1, 0, -1):
            block_roots = self.bands[band - 1].filter(
                "digest IS NOT NULL AND width > 1"
            )
            block_roots = block_roots.withColumn(
                "row", struct("tree", "block", "level")
            )
            block_proofs = self._deliver(band, roots, block_proofs, block_roots)
            block_proofs = block_proofs.select("row.*", "root", "proof")
        return self._deliver(0, roots, block_proofs, self.leaves)

    def _deliver(
        self,
        band: int,
        roots: DataFrame,
        block_proofs: DataFrame,
        target_nodes: DataFrame,
    ) -> DataFrame:
        """Propagate proofs from each block root in a band to the ``target_nodes`` below it."""
        messages = (
            roots.filter(col("band") == band).drop("band").unionByName(block_proofs)
        )
        block_expr = f"index DIV {self.arity**self.levels} AS block"
        sorted_run = (
            target_nodes.selectExpr("tree", block_expr, "0L AS level", "index", "row")
            .unionByName(
                self.bands[band].select(*_NODE_KEY, "children"),
                allowMissingColumns=True,
            )
            .unionByName(
                messages.withColumn("index", col("block")), allowMissingColumns=True
            )
            .repartition("tree", "block")
            .sortWithinPartitions(*map(desc, _NODE_KEY), col("root").isNull())
        )
        return sorted_run.mapInArrow(
            partial(_sweep_down, self.arity),
            sorted_run.select("row", "root", "proof").schema,
        )


class _MessageQueue:
    """A priority queue that merges a key-sorted input stream with a heap of messages sent later."""

    def __init__(self, run: Iterator[tuple]) -> None:
        self._run = run
        self._head = next(run, None)
        self._sent = []

    def send(self, *message) -> None:
        heappush(self._sent, message)

    def __iter__(self) -> Iterator[tuple[tuple, list[tuple]]]:
        """Yield ``(key, messages)`` in key order, including messages sent during iteration."""
        while self._head or self._sent:
            key = min(
                message[0] for message in [self._head, *self._sent[:1]] if message
            )
            messages = []
            while self._head and self._head[0] == key:
                messages.append(self._head)
                self._head = next(self._run, None)
            while self._sent and self._sent[0][0] == key:
                messages.append(heappop(self._sent))
            yield key, messages


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def _sweep_up(
    arity: int, levels: int, run: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_len = len(_NODE_KEY)
    queue = _MessageQueue(
        (row[:key_len], *row[key_len:]) for batch in run for row in _iter_rows(batch)
    )

    def visit_node(key: tuple, messages: list[tuple]) -> tuple:
        tree, block, level, index = key
        *_, widths, digests = zip(*messages)
        children = "".join(digests)
        width = -(-widths[0] // arity)
        digest = sha256(children.encode()).hexdigest()
        if width == 1 or level == levels:
            return *key, width, children, digest
        queue.send((tree, block, level + 1, index // arity), index, width, digest)
        return *key, width, children, None

    nodes = (visit_node(*entry) for entry in queue)
    while batch_rows := list(islice(nodes, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, _NODE_TYPE))


def _sweep_down(arity: int, run: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Keys are negated so that the min-heap pops messages in the input's descending order.
    queue: list[tuple] = []
    for input_batch in run:
        for start in range(0, input_batch.num_rows, _ROWS_PER_BATCH):
            batch = input_batch.slice(start, _ROWS_PER_BATCH)
            roots = []
            proofs = []
            entries = batch.select(["level", "index", "children", "root", "proof"])
            for level, index, children, root, proof in _iter_rows(entries):
                if root is not None:
                    steps = [(step["before"], step["after"]) for step in proof]
                    heappush(queue, (-level, -index, root, steps))
                    continue
                *_, root, steps = heappop(queue)
                if level == 0:
                    roots.append(root)
                    proofs.append(steps)
                    continue
                for child_index, offset in enumerate(
                    range(0, len(children), DIGEST_CHARS)
                ):
                    step = children[:offset], children[offset + DIGEST_CHARS :]
                    heappush(
                        queue,
                        (1 - level, -index * arity - child_index, root, [step, *steps]),
                    )
            is_target = pc.and_(pc.equal(batch["level"], 0), batch["root"].is_null())
            rows = batch["row"].filter(is_target)
            columns = [
                rows,
                pa.array(roots, pa.string()),
                pa.array(proofs, batch["proof"].type),
            ]
            yield pa.record_batch(columns, names=["row", "root", "proof"])

"""Near duplicates: documents whose sets of word 5-grams have a Jaccard similarity of at least 0.8.

1. Each text becomes its set of 5-word shingles (case and punctuation folded) and
   a MinHash signature. Texts with equal sets form one node, so exact copies cost
   one row from here on.
2. The signature is cut into bands; bands and rows are chosen for a target recall
   at the threshold. Nodes that share a band hash are candidates. Buckets with
   the same members in several bands are kept once.
3. Nodes of a bucket meet in cells of bounded size: a large bucket is dealt into
   blocks and every pair of blocks is a cell of its own, so no bucket is skipped,
   capped or gathered in one task. A cell compares the full shingle sets and
   returns one row per node (its number of links and its group within the cell),
   never one row per pair. A pair that shares several bands counts in its first.
4. Groups are joined across cells by connected components on the few linked nodes.

A text with one to four words is a single shingle. NULL texts and texts without
words have no links. Repeated rows count as documents of their own in the number
of links. Ids may be NULL or repeat; other columns are ignored. An empty table gives
no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.bytetext import BASES, folded_words, mix, rolled, texts
from linetally.llm.rows import wrapped
from linetally.sinks.workspace import saved
from linetally.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 144
#: Most nodes and shingles that one block of a large bucket should hold.
BLOCK_NODES = 400
BLOCK_SHINGLES = 2_000_000


def choose_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find a pair at the threshold with the given probability."""
    for rows in range(32, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("max_hashes is too small for this recall")


def shingle_set(data: np.ndarray, width: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a text."""
    _, _, words = folded_words(data)
    return np.unique(rolled(words, min(width, len(words)))) if len(words) else words


def band_hashes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of the MinHash signature."""
    seeds = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    factor = (seeds[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    mask = (seeds[1::2] >> np.uint64(32)).astype(np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 1 << 14):
        part = (short[None, at : at + (1 << 14)] ^ mask[:, None]) * factor[:, None]
        part ^= part >> np.uint32(15)
        np.minimum(least, (part * np.uint32(0x2C1B3C6D)).min(axis=1), out=least)
    total = np.zeros(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        total = total * np.uint64(BASES[0]) + column
    return mix(total + np.uint64(1))


def _signatures(docs: DataFrame, id_col: str, text_col: str, bands: int, rows: int) -> DataFrame:
    """Per row its key, id, node (a digest of the shingle set), number of shingles and band hashes."""
    kind = docs.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, hashes = [], [], []
            for data in texts(batch.column(3)):
                own = shingle_set(data) if data is not None else ()
                sizes.append(len(own))
                if len(own):
                    digest = np.array([mix(own).sum(), mix(own ^ np.uint64(BASES[1])).sum()], dtype=np.uint64)
                    nodes.append(digest.tobytes())
                    hashes.append(band_hashes(own, bands, rows).view(np.int64))
                else:
                    nodes.append(None)
                    hashes.append(None)
            columns = [batch.column(i) for i in range(3)]
            columns += [pa.array(nodes, pa.binary()), pa.array(sizes, pa.int32()), pa.array(hashes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["k1", "k2", "doc_id", "node", "size", "bands"])

    chosen = wrapped(docs, id_col, text_col).select(
        "k1", "k2", F.col(f"row.`{id_col}`").alias("doc_id"), F.col(f"row.`{text_col}`").alias("text")
    )
    return chosen.mapInArrow(sign, f"k1 long, k2 long, doc_id {kind}, node binary, size int, bands array<long>")


def _places(nodes: DataFrame) -> DataFrame:
    """For each candidate node its buckets: band, hash, and into how many blocks the bucket is dealt."""
    entries = nodes.select("node", "size", F.posexplode("bands").alias("band", "hash"))
    buckets = entries.groupBy("band", "hash").agg(
        F.count("*").alias("n"),
        F.sum("size").alias("shingles"),
        F.bit_xor(F.xxhash64("node")).alias("x1"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("x2"),
    )
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_NODES, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    kept = (
        buckets.where("n > 1")
        .groupBy("x1", "x2", "n", "shingles")
        .agg(F.min(F.struct("band", "hash")).alias("first"))
        .select("first.band", "first.hash", blocks.alias("blocks"))
    )
    members = entries.join(kept, ["band", "hash"])
    return members.groupBy("node").agg(F.collect_list(F.struct("band", "hash", "blocks")).alias("places"))


_CELL = ["band", "hash", "i", "j"]


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each cell that a node takes part in, with its shingle set."""
    schema = pa.schema([
        ("band", pa.int32()), ("hash", pa.int64()), ("i", pa.int32()), ("j", pa.int32()), ("block", pa.int32()),
        ("node", pa.binary()), ("copies", pa.int64()), ("bands", pa.binary()), ("shingles", pa.binary()),
    ])
    last = None
    for batch in batches:
        out: list[list] = [[] for _ in schema]
        size = 0
        nodes, copies = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        bands, places = batch.column(2), batch.column(3).to_pylist()
        for k, data in enumerate(texts(batch.column(4))):
            if nodes[k] == last:
                continue
            last = nodes[k]
            own = shingle_set(data).tobytes()
            signature = np.asarray(bands[k].values).tobytes()
            for p in places[k]:
                mine = int.from_bytes(last[:4], "little") % p["blocks"]
                for other in range(p["blocks"]):
                    row = (p["band"], p["hash"], min(mine, other), max(mine, other), mine, last, copies[k], signature, own)
                    for column, value in zip(out, row):
                        column.append(value)
                    size += len(own)
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pydict(dict(zip(schema.names, out)), schema=schema)
                        out, size = [[] for _ in schema], 0
        if out[0]:
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, out)), schema=schema)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])
    owner = np.repeat(np.arange(n), [len(x) for x in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    number = np.cumsum(common) - 1
    use = common[column]
    owner, column = owner[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((n, n), dtype=np.float64)
    step = 4096
    for at in range(0, int(common.sum()), step):
        a, b = np.searchsorted(column, (at, at + step))
        part = np.zeros((n, step), dtype=np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        total += part @ part.T
    return np.rint(total).astype(np.int64)


def linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which two of the sets have at least the given Jaccard similarity."""
    size = np.array([len(x) for x in sets])
    both = shared_counts(sets)
    found = both >= threshold * (size[:, None] + size[None, :] - both) - 1e-9
    np.fill_diagonal(found, False)
    return found


def _groups(found: np.ndarray) -> np.ndarray:
    """The least member that each node is connected to."""
    label = np.arange(len(found))
    while True:
        near = np.where(found, label[None, :], len(found)).min(axis=1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(threshold: float):
    """Rows of a cell arrive together; returns node, number of linked documents, and the node it is grouped with."""

    def cell(rows: list[dict]) -> tuple[list, list, list]:
        rows = list({r["node"]: r for r in rows}.values())
        if len(rows) < 2:
            return [], [], []
        found = linked([np.frombuffer(r["shingles"], dtype=np.uint64) for r in rows], threshold)
        bands = np.stack([np.frombuffer(r["bands"], dtype=np.int64) for r in rows])
        for k in range(rows[0]["band"]):
            found &= bands[:, k][:, None] != bands[:, k][None, :]
        if rows[0]["i"] != rows[0]["j"]:
            block = np.array([r["block"] for r in rows])
            found &= block[:, None] != block[None, :]
        links = found @ np.array([r["copies"] for r in rows])
        group = _groups(found)
        some = np.flatnonzero(links)
        return [rows[k]["node"] for k in some], links[some].tolist(), [rows[group[k]]["node"] for k in some]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            out = ([], [], [])
            for row in batch.to_pylist():
                if (here := tuple(row[c] for c in _CELL)) != key:
                    for column, more in zip(out, cell(held)):
                        column.extend(more)
                    key, held = here, []
                held.append(row)
            yield _link_batch(*out)
        yield _link_batch(*cell(held))

    return compare


def _link_batch(nodes: list, links: list, group: list) -> pa.RecordBatch:
    columns = [pa.array(nodes, pa.binary()), pa.array(links, pa.int64()), pa.array(group, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["node", "links", "near"])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (``a``, ``b``): each node with the least node of its component.

    Alternates two star steps: every node's greater neighbours are hung below its
    least neighbour, then the smaller ones too. The edge table is saved each time
    and the loop ends when it no longer changes.
    """

    def low(e: DataFrame) -> DataFrame:
        return e.join(e.groupBy("a").agg(F.min("b").alias("low")), "a")

    def mark(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = mark(edges)
    while True:
        both = low(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        large = both.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        small = low(large)
        hung = small.select("a", F.col("low").alias("b")).unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = saved(hung.where("a != b").distinct(), "links")
        if (now := mark(edges)) == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def similarity_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
    recall: float = RECALL, max_hashes: int = MAX_HASHES,
) -> DataFrame:
    """Every row's key and id, its class (``first``: key and id of the class's first document) and number of links."""
    signed = saved(_signatures(docs, id_col, text_col, *choose_bands(threshold, recall, max_hashes)), "signatures")
    nodes = saved(
        signed.where("node is not null").groupBy("node").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc_id", "k1", "k2")).alias("first"),
            F.first("size").alias("size"), F.first("bands").alias("bands"),
        ),
        "nodes",
    )
    asked = nodes.join(_places(nodes), "node").select("first.k1", "first.k2", "node", "copies", "bands", "places")
    read = wrapped(docs, id_col, text_col).select("k1", "k2", F.col(f"row.`{text_col}`").alias("text"))
    dealt = asked.join(read, ["k1", "k2"]).select("node", "copies", "bands", "places", "text").mapInArrow(
        _deal, "band int, hash long, i int, j int, block int, node binary, copies long, bands binary, shingles binary"
    )
    cells = dealt.repartition(*_CELL).sortWithinPartitions(*_CELL)
    links = saved(cells.mapInArrow(_compare(threshold), "node binary, links long, near binary"), "links")
    roots = components(links.select(F.col("node").alias("a"), F.col("near").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        nodes.select("node", "copies", "first").join(counts, "node", "left").join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    heads = known.groupBy("root").agg(F.min("first").alias("head"))
    classes = known.join(heads, "root").select(
        "node", "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    own = F.struct("doc_id", "k1", "k2")
    return signed.select("k1", "k2", "doc_id", "node").join(classes, "node", "left").select(
        "k1", "k2", "doc_id", F.coalesce("head", own).alias("first"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The first document of each class, with its columns as they were; of repeated rows one stays."""
    classes = similarity_classes(docs, id_col, text_col)
    heads = classes.where("first.k1 = k1 and first.k2 = k2").select("k1", "k2").distinct()
    kept = wrapped(docs, id_col, text_col).join(heads, ["k1", "k2"], "left_semi")
    return kept.dropDuplicates(["k1", "k2"]).select("row.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class (the id of the class's first document) and its number of near duplicates."""
    classes = similarity_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return classes.select("doc_id", F.col("first.doc_id").alias("class_id"), "n_links")

"""Remove byte strings that stand in an earlier document, found by sorting suffixes deep-shallow."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.common import texts, written
from campuslens.llm.hashing import mixed, run_hashes
from campuslens.llm.links import by_task
from campuslens.llm.repeats import anchored_runs, covered

GRAM = 20
SHALLOW = 24
# Runs that a task deals out together, and those that meet in a bucket.
HELD_RUNS = 1_000_000
BUCKET_RUNS = 1_000_000
BYTES_PER_RUN = 14
RUNS = pa.schema(
    {
        "id": pa.int64(),
        "part": pa.int32(),
        "start": pa.int32(),
        "count": pa.int32(),
        "anchor": pa.uint32(),
        "content": pa.uint64(),
    }
)
PACKED = pa.ipc.IpcWriteOptions(compression="zstd")
COPIED = "id long, part int, start int, count int"
STRETCHES = "bucket int, id long, part int, start int, stretch binary"
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def tokens(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def blind_trie_groups(suffixes: list[bytes]) -> list[list[int]]:
    """Groups of equal suffixes, in order.  All suffixes have one length.

    An inner node holds the place at which its suffixes first differ and a child for each byte there.  A new
    suffix goes down by these bytes alone, is compared once with a suffix found there, and hangs in where
    the two part.
    """
    root: list = [suffixes[0], [0]]  # a leaf: its suffix and their numbers; an inner node: a place and a dict
    for number, suffix in enumerate(suffixes[1:], 1):
        node = root
        while isinstance(node[1], dict):
            node = node[1].get(suffix[node[0]]) or next(iter(node[1].values()))
        other = node[0]
        if suffix == other:
            node[1].append(number)
            continue
        # The first bit in which two numbers differ tells the first byte in which the suffixes do.
        apart = int.from_bytes(suffix, "big") ^ int.from_bytes(other, "big")
        place = len(suffix) - (apart.bit_length() + 7) // 8
        parent, node = None, root
        while isinstance(node[1], dict) and node[0] < place:
            parent, node = node, node[1][suffix[node[0]]]
        if isinstance(node[1], dict) and node[0] == place:
            node[1][suffix[place]] = [suffix, [number]]
            continue
        inner = [place, {other[place]: node, suffix[place]: [suffix, [number]]}]
        if parent is None:
            root = inner
        else:
            parent[1][suffix[parent[0]]] = inner
    groups, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        if isinstance(node[1], dict):
            open_nodes += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            groups.append(node[1])
    return groups


def deep_shallow_groups(suffixes: np.ndarray) -> list[np.ndarray]:
    """Row numbers of equal suffixes, the rows of a byte matrix, for those that occur more than once.

    A multikey sort takes eight bytes at a time, each only among suffixes still tied, down to the shallow
    depth.  Blind tries order the groups that share more than that.
    """
    order = np.arange(len(suffixes))
    groups = np.zeros(len(suffixes), np.int64)
    for depth in range(0, SHALLOW, 8):
        part = np.ascontiguousarray(suffixes[order, depth : depth + 8])
        part = np.pad(part, ((0, 0), (0, 8 - part.shape[1]))) if part.shape[1] < 8 else part
        keys = part.view(">u8").ravel().astype(np.uint64)
        within = np.lexsort((keys, groups))
        order, keys, groups = order[within], keys[within], groups[within]
        new = np.concatenate(([True], (groups[1:] != groups[:-1]) | (keys[1:] != keys[:-1])))
        groups = np.cumsum(new)
        sizes = np.bincount(groups)
        tied = sizes[groups] > 1
        order, groups = order[tied], groups[tied]
        if not len(order):
            return []
    bounds = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    found = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        rows = order[begin:end]
        tails = [bytes(suffix) for suffix in suffixes[rows, SHALLOW:]]
        found += [rows[group] for group in blind_trie_groups(tails) if len(group) > 1]
    return found


def remove_copied_strings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 50,
    bucket_rows: int = 500_000,
    crowd: int = 50_000,
) -> DataFrame:
    """One row per document: its UTF-8 bytes, those removed, the removed spans and a digest of the rest.

    A byte goes if a string of `length` bytes around it also starts in a document with a smaller doc_id.
    Stretches copied whole are told by their hashes, which travel packed; around the ends of copies, stretches of
    text are dealt out by anchor and their suffixes sorted; where more than `crowd` stretches share an anchor, each
    suffix is dealt out by itself.  Texts are judged as given, not by what is left of others.  Null and short texts
    lose nothing; a row with a null id is no reference and loses nothing; rows that repeat an id don't count as
    earlier.
    """
    # `id` and `part` are never null, so both joins below read one shuffle of the texts.
    rows = texts(docs, id_col, text_col).select(
        "*", F.coalesce("doc_id", F.lit(0)).alias("id"), F.hash("text", F.isnull("doc_id")).alias("part")
    )
    size = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    buckets = size // (BYTES_PER_RUN * BUCKET_RUNS) + 1
    dealt = rows.where("doc_id is not null").select("id", "part", "text")
    dealt = dealt.mapInArrow(_dealt_runs(length, buckets), "bucket int, copied boolean, runs binary")
    compared = written(by_task(dealt, ["bucket"], _compared_runs(crowd), f"{COPIED}, anchor long, crowded boolean"))
    open_runs = compared.where("anchor is not null")
    windows = open_runs.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    near = rows.join(_by_document(open_runs, "start", "count", "anchor", "crowded"), ["id", "part"])
    stretches = near.select("id", "part", "text", "runs").mapInArrow(
        _stretches(length, windows // bucket_rows + 1), STRETCHES
    )
    copied = compared.where("anchor is null").select("id", "part", "start", "count")
    copied = copied.union(by_task(stretches, ["bucket"], _sorted_bucket(length), COPIED))
    found = rows.join(_by_document(copied, "start", "count"), ["id", "part"], "left")
    return found.select("doc_id", "text", "runs").mapInArrow(_kept(length), KEPT)


def _by_document(runs: DataFrame, *columns: str) -> DataFrame:
    return runs.groupBy("id", "part").agg(F.collect_list(F.struct(*columns)).alias("runs"))


def _copied(content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which rows have content that a row with a smaller id has too."""
    order = np.lexsort((ids, content))
    new = np.concatenate(([True], content[order][1:] != content[order][:-1]))
    later = np.zeros(len(order), bool)
    later[order] = ids[order] > ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return later


def _joined(runs: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Runs in order of their places, those that follow each other without a gap as one."""
    end = runs["start"] + runs["count"]
    same = (runs["id"][1:] == runs["id"][:-1]) & (runs["part"][1:] == runs["part"][:-1])
    first = np.flatnonzero(np.append(True, ~same | (runs["start"][1:] != end[:-1]))[: len(end)])
    last = np.append(first[1:], len(end))[: len(first)] - 1
    return {n: runs[n][first] for n in ("id", "part", "start")} | {"count": end[last] - runs["start"][first]}


def _dealt_runs(length: int, buckets: int):
    """Runs of neighbouring windows by their anchor, packed for each bucket; copies found on the way come apart."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                found = [anchored_runs(tokens(t), length, GRAM) for t in part["text"].to_pylist()]
                sizes = [len(f[0]) for f in found]
                owners = [np.repeat(part[c].to_numpy(), sizes) for c in ("id", "part")]
                anchor, content, start, count = (np.concatenate(c) for c in zip(*found, strict=True))
                held.append((*owners, start, count, anchor, content))
                size += len(start)
                if size >= HELD_RUNS:
                    yield pack(held)
                    held, size = [], 0
        if size:
            yield pack(held)

    def pack(held: list[tuple]) -> pa.RecordBatch:
        runs = dict(zip(RUNS.names, map(np.concatenate, zip(*held, strict=True)), strict=True))
        known = _copied(runs["content"] + mixed(runs["anchor"]), runs["id"])
        copies = _joined({name: values[known] for name, values in runs.items()})
        copies |= {name: np.zeros(len(copies["id"]), np.uint64) for name in ("anchor", "content")}
        runs = {name: values[~known] for name, values in runs.items()}
        # The bucket and what is left of the anchor tell anchors apart; a chance meeting only costs a comparison.
        bucket = (runs["anchor"] >> np.uint64(32)) % np.uint64(buckets)
        runs["anchor"] = runs["anchor"] & np.uint64(0xFFFFFFFF)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        packed = [(int(runs["id"][0]) % buckets, True, _packed(copies))] if len(copies["id"]) else []
        for number, (begin, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if begin < end:
                packed.append((number, False, _packed({n: v[order[begin:end]] for n, v in runs.items()})))
        columns = zip(zip(*packed, strict=True), (pa.int32(), pa.bool_(), pa.binary()), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["bucket", "copied", "runs"])

    return deal


def _packed(runs: dict[str, np.ndarray]) -> bytes:
    columns = [pa.array(runs[field.name].astype(field.type.to_pandas_dtype())) for field in RUNS]
    batch = pa.RecordBatch.from_arrays(columns, schema=RUNS)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, RUNS, options=PACKED) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(rows: pa.Table) -> pa.Table:
    return pa.concat_tables([pa.ipc.open_stream(data.as_buffer()).read_all() for data in rows["runs"]])


def _compared_runs(crowd: int):
    def compare(task: tuple, rows: pa.Table) -> pa.RecordBatch | None:
        """Runs copied whole from an earlier document, and those to look at closely, which have an `anchor`.

        The second are first occurrences of runs whose anchor other documents have in other surroundings: some of
        their windows may still be equal.
        """
        parts = []
        known = rows.filter(rows["copied"])
        if known.num_rows:
            parts.append(_unpacked(known).select(["id", "part", "start", "count"]))
        runs = rows.filter(pa.compute.invert(rows["copied"]))
        if runs.num_rows:
            runs = _unpacked(runs)
            ids, anchor, content = (runs[c].to_numpy() for c in ("id", "anchor", "content"))
            order = np.lexsort((ids, content, anchor))
            ids, anchor, content = ids[order], anchor[order], content[order]
            met = np.concatenate(([True], anchor[1:] != anchor[:-1]))
            kind = met | np.concatenate(([True], content[1:] != content[:-1]))
            later = ids > ids[kind][np.cumsum(kind) - 1]
            begins, group = np.flatnonzero(met), np.cumsum(met) - 1
            varied = (np.add.reduceat(kind.astype(np.int64), begins) > 1) & (
                np.minimum.reduceat(ids, begins) < np.maximum.reduceat(ids, begins)
            )
            unclear = varied[group] & ~later
            crowded = np.add.reduceat(unclear.astype(np.int64), begins) > crowd
            parts.append(runs.select(["id", "part", "start", "count"]).take(order[later]))
            near = runs.select(["id", "part", "start", "count"]).take(order[unclear])
            # Anchors of one bucket are spread over all buckets of the sort.
            spread = mixed(anchor[unclear].astype(np.uint64) + np.uint64(task[0]) * np.uint64(1 << 32))
            near = near.append_column("anchor", pa.array(spread.view(np.int64)))
            parts.append(near.append_column("crowded", pa.array(crowded[group][unclear])))
        found = pa.concat_tables(parts, promote_options="default")
        for name, kind in (("anchor", pa.int64()), ("crowded", pa.bool_())):
            if name not in found.column_names:
                found = found.append_column(name, pa.nulls(found.num_rows, kind))
        return found.combine_chunks().to_batches()[0] if found.num_rows else None

    return compare


def _stretches(length: int, buckets: int):
    """The text of open runs; equal windows come to one bucket, since they share their anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in STRETCHES.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part, found = batch.slice(at, 100), []
                for row in part.to_pylist():
                    text, hashes = row["text"], None
                    for run in row["runs"]:
                        start, count = run["start"], run["count"]
                        if not run["crowded"]:
                            stretch = text[start : start + count + length - 1]
                            found.append((run["anchor"] % buckets, row["id"], row["part"], start, stretch))
                            continue
                        hashes = run_hashes(tokens(text), length) if hashes is None else hashes
                        for place in range(start, start + count):
                            bucket = int(hashes[place]) % buckets
                            found.append((bucket, row["id"], row["part"], place, text[place : place + length]))
                types = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
                columns = zip(zip(*found, strict=True), types, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    return cut


def _sorted_bucket(length: int):
    def sort(task: tuple, rows: pa.Table) -> pa.RecordBatch | None:
        """Windows of the bucket's stretches that an earlier document has too."""
        stretches = rows["stretch"].to_pylist()
        sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
        counts = sizes - length + 1
        owner = np.repeat(np.arange(len(sizes)), counts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        places = (np.cumsum(sizes) - sizes)[owner] + within
        windows = np.lib.stride_tricks.sliding_window_view(tokens(b"".join(stretches)), length)
        ids = rows["id"].to_numpy()[owner]
        later = [group[ids[group] > ids[group].min()] for group in deep_shallow_groups(windows[places])]
        if not later:
            return None
        later = np.sort(np.concatenate(later))
        runs = {"id": ids[later], "part": rows["part"].to_numpy()[owner[later]]}
        runs["start"] = (rows["start"].to_numpy()[owner] + within)[later].astype(np.int32)
        runs = _joined(runs | {"count": np.ones(len(later), np.int32)})
        return pa.RecordBatch.from_arrays([pa.array(v) for v in runs.values()], list(runs))

    return sort


def _kept(length: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in KEPT.split(", ")]
        for batch in batches:
            results = []
            for doc_id, text, runs in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "runs")), strict=True):
                gone = covered(len(text), runs, length)
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = tokens(text)[~gone].tobytes() if spans else text
                results.append((doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
            types = [*[pa.int64()] * 4, pa.string()]
            if results:
                columns = [pa.array(c, t) for c, t in zip(zip(*results, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return keep

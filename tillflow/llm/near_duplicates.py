"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function turns every text into a set of shingle hashes; the k smallest
are its sketch.  Texts with equal sets are merged first, so copies cost nothing
later.  Then:

1. Inverted lists of retained hashes bring overlapping sets together.  Two similar
   sets share most of their smallest hashes, so each is listed only under as many of
   its rarest ones as it takes to meet the other.  A shingle that many texts
   hold, such as a licence line, then makes no long list.
2. Within a list, the sketch of the union estimates the similarity; pairs well
   below the threshold are dropped.  What remains forms loose families.
3. Within a family, the full sets are rebuilt from the texts and compared
   exactly.  Connected components of the exact links are the result.

Lists and families of any size are compared in blocks: members are dealt into
blocks of bounded size and each pair of blocks is one unit of work, which
returns only links that join parts.  Nothing is capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.graph import components
from tillflow.llm.tables import per_batch, run_starts, stored, text_bytes, whole_groups

SKETCH = 64
LISTED_FROM = 32
MISSED = 1e-6
BLOCK_SETS = 1024
BLOCK_SHINGLES = 1_000_000
EMPTY = np.uint32(0xFFFFFFFF)

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

# A-Z become a-z; words end at space and at the bytes 9 to 13.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data``, and how many words start before each
    document end in ``ends``."""
    data = _LOWER[data]
    inside = _IN_WORD[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    cuts = ends[(ends > 0) & (ends < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    first = np.flatnonzero(inside & ~before)
    last = np.flatnonzero(inside & ~after)
    powers = np.full(len(data), _BASE)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)
    head = np.where(first > 0, sums[first - 1], np.uint64(0))
    scale = np.full(len(data), _BASE_INVERSE)
    scale[0] = 1
    scale = np.cumprod(scale)
    hashes = (sums[last] - head) * scale[first]
    return _mix(hashes + (last - first).astype(np.uint64)), np.searchsorted(first, ends)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text with fewer words
    is one shingle; an empty or NULL text has none."""
    for _, part, ends in text_bytes(texts):
        if not len(part):
            yield from (np.empty(0, np.uint64) for _ in ends)
            continue
        hashes, ends = _word_hashes(part, ends)
        rows = hashes.copy()
        for step in range(1, words):
            rows[:-step] = _mix(rows[:-step] * _BASE + hashes[step:])
        start = 0
        for end in ends.tolist():
            if end - start >= words:
                yield np.unique(rows[start : end - words + 1])
            elif end > start:
                short = hashes[start : start + 1]
                for k in range(start + 1, end):
                    short = _mix(short * _BASE + hashes[k : k + 1])
                yield short
            else:
                yield np.empty(0, np.uint64)
            start = end


def least_shared(share: float, kept: int = LISTED_FROM) -> int:
    """How many of their ``kept`` smallest hashes two sets of similarity ``share``
    have in common at least, but for a chance of one in a million."""
    chance = 0.0
    for n in range(kept + 1):
        chance += math.comb(kept, n) * share**n * (1 - share) ** (kept - n)
        if chance > MISSED:
            return n
    return kept


def _sketches(ids: pa.Array, texts: pa.Array, words: int) -> dict:
    out: dict = {k: [] for k in ("n_shingles", "print_a", "print_b", "keys", "sketch")}
    for hashes in shingle_sets(texts, words):
        out["n_shingles"].append(len(hashes))
        out["print_a"].append(int(_mix(hashes).sum(dtype=np.uint64).view(np.int64)))
        out["print_b"].append(int(np.bitwise_xor.reduce(_mix(hashes * _BASE)).view(np.int64)))
        out["keys"].append(hashes[:LISTED_FROM].view(np.int64))
        out["sketch"].append((hashes[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes())
    return {"id": ids, **out}


def _union_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of sketch rows: among the k smallest values of the union, the
    share that both hold (exact where both sets are smaller than a sketch)."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    real = both != EMPTY
    again = np.zeros_like(real)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
    rank = np.cumsum(real & ~again, axis=1)
    return (again & (rank <= SKETCH)).sum(1) / np.maximum(1, np.minimum(rank[:, -1], SKETCH))


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row number reachable from each of ``n`` rows over the links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _loose_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Per inverted list (or pair of its blocks), links that join all members
    whose estimated similarity is at least ``least``."""
    for table in whole_groups(batches, ["key", "low", "high"]):
        starts = run_starts(table, ["key", "low", "high"])
        n = table.num_rows
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
        sketches = np.full((n, SKETCH), EMPTY)
        for i, s in enumerate(table["sketch"].to_pylist()):
            values = np.frombuffer(s, np.uint32)
            sketches[i, : len(values)] = values

        def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            parts = [
                _union_estimate(sketches[a[i : i + 20_000]], sketches[b[i : i + 20_000]]) >= least
                for i in range(0, len(a), 20_000)
            ]
            return np.concatenate(parts) if parts else np.empty(0, bool)

        # Compare everybody with the first of the list; two rows that both match
        # it are joined already and need no comparison of their own.
        rows, heads = np.arange(n), starts[group]
        joined = similar(heads, rows)
        a, b = [heads[joined]], [rows[joined]]
        for step in range(1, int(np.bincount(group).max())):
            left = np.flatnonzero(group[step:] == group[:-step])
            left = left[~(joined[left] & joined[left + step])]
            hit = similar(left, left + step)
            a.append(left[hit])
            b.append(left[hit] + step)
        root = _forest(n, np.concatenate(a), np.concatenate(b))
        ids = table["id"].to_numpy()
        own = np.flatnonzero(ids != ids[root])
        yield pa.RecordBatch.from_pydict({"a": ids[own], "b": ids[root[own]]})


def _exact_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Per family (or pair of its blocks), links that join all members whose
    full sets are similar enough."""
    rng = np.random.default_rng(7)
    for table in whole_groups(batches, ["key", "low", "high"]):
        starts = run_starts(table, ["key", "low", "high"]).tolist()
        all_ids = table["id"].to_numpy()
        sets = table["hashes"]
        for start, end in zip(starts, [*starts[1:], table.num_rows]):
            ids = all_ids[start:end]
            own = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets.slice(start, end - start)]
            n = len(own)
            if n < 2:
                continue
            sizes = np.array([len(s) for s in own])
            values, member = np.concatenate(own), np.repeat(np.arange(n), sizes)
            order = np.argsort(values, kind="stable")
            values, member = values[order], member[order]
            first = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
            length = np.diff(np.append(first, len(values)))
            # Shingles held by the same members count as one column with a weight.
            tags = rng.integers(1, 1 << 63, n, dtype=np.uint64)
            pattern = np.add.reduceat(tags[member], first)
            pattern, shown, weight = np.unique(pattern[length > 1], return_index=True, return_counts=True)
            first, length = first[length > 1][shown], length[length > 1][shown]
            common = np.zeros((n, n))
            for at in range(0, len(first), 4096):
                f, m = first[at : at + 4096], length[at : at + 4096]
                held = np.zeros((n, len(f)), np.float32)
                column = np.repeat(np.arange(len(f)), m)
                held[member[np.repeat(f - np.cumsum(m) + m, m) + np.arange(m.sum())], column] = 1
                common += (held * weight[at : at + 4096].astype(np.float32)) @ held.T
            union = sizes[:, None] + sizes[None, :] - common
            a, b = np.nonzero(np.triu(100 * common >= percent * union, 1))
            root = _forest(n, a, b)
            linked = np.flatnonzero(ids != ids[root])
            yield pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[root[linked]]})


def _paired_blocks(members: DataFrame) -> DataFrame:
    """One row per member and pair of blocks (``low``, ``high``) it takes part in."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (
        members.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .drop("own", "other", "blocks")
    )


def _rarest_shared(distinct: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``key``: every set under its rarest hashes that other sets hold too.

    With ``c`` hashes in common at least, two sets of ``s`` hashes in one order meet
    among the first ``s - c + 1`` of each.  Hashes of one set alone come first in the
    order and need no list."""
    entries = distinct.select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    kept = F.least("n_shingles", F.lit(LISTED_FROM))
    common = F.least(F.ceil(F.col("n_shingles") * percent / 100), F.lit(least_shared(percent / 100)))
    own = Window.partitionBy("id")
    return (
        entries.join(shared, "key")
        .withColumn("place", F.row_number().over(own.orderBy("n", "key")))
        .withColumn("held", F.count(F.lit(1)).over(own))
        .where(kept - F.col("held") + F.col("place") <= kept - common + 1)
        .select("id", "key")
    )


def _grouped(df: DataFrame) -> DataFrame:
    return df.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "id")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets overlap.

    Words are runs without ASCII white space, with A-Z in lower case.  Two
    documents are linked when ``100 * |common| >= percent * |union|`` over their
    distinct shingles of ``words`` words.  Returns one row per integer id:
    ``id_col``, ``n_shingles``, ``component_id`` (smallest id reachable over
    links, itself included) and ``kept`` (true on that smallest id).

    A text of fewer words is one shingle.  NULL and empty texts have no
    shingles and stay alone.  Rows without an id are left out; rows that repeat
    an id count as one document each and share its component.  Other columns
    are not read.  An empty table gives an empty result.  A pair exactly at the
    threshold is missed by the sketches in about one of 100,000 cases.
    """
    share = percent / 100
    slim = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    schema = "id long, n_shingles long, print_a long, print_b long, keys array<long>, sketch binary"
    sets = stored(slim.mapInArrow(per_batch(_sketches, ["id", "text"], schema, words), schema))
    prints = ["n_shingles", "print_a", "print_b"]
    distinct = stored(
        sets.where("n_shingles > 0")
        .groupBy(*prints)
        .agg(F.min_by(F.struct("keys", "sketch"), "id").alias("of"), F.min("id").alias("id"))
        .select("id", *prints, "of.keys", "of.sketch")
    )

    entries = stored(_rarest_shared(distinct, percent))
    lists = (
        entries.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("key", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks"))
    )
    met = _paired_blocks(entries.join(lists, "key")).join(distinct.select("id", "sketch"), "id")
    least = share - 5 * math.sqrt(share * (1 - share) / SKETCH)
    loose = _grouped(met).mapInArrow(lambda batches: _loose_links(batches, least), "a long, b long")
    families = components(loose)

    members = families.select("root", F.col("node").alias("id")).unionByName(
        families.select("root", F.col("root").alias("id")).distinct()
    )
    members = stored(members.join(distinct.select("id", "n_shingles"), "id"))
    blocks = members.groupBy("root").agg(
        F.ceil(
            F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
        ).alias("blocks")
    )
    placed = _paired_blocks(members.join(blocks, "root").drop("n_shingles")).withColumnRenamed("root", "key")
    full_schema = "key long, low int, high int, id long, hashes binary"

    def full_sets(key, low, high, ids, texts) -> dict:
        return {
            "key": key, "low": low, "high": high, "id": ids,
            "hashes": [s.tobytes() for s in shingle_sets(texts, words)],
        }

    # Texts are always shuffled to their families: a plan that holds at any size.
    full = slim.join(placed.hint("merge"), "id").mapInArrow(
        per_batch(full_sets, ["key", "low", "high", "id", "text"], full_schema), full_schema
    )
    exact = _grouped(full).mapInArrow(lambda batches: _exact_links(batches, percent), "a long, b long")
    roots = components(exact)

    found = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        *prints, F.coalesce("root", "id").alias("component_id")
    )
    own = F.coalesce("component_id", "id")
    return (
        sets.select("id", *prints)
        .join(found, prints, "left")
        .select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), (own == F.col("id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the
    smallest id.  Takes the options of :func:`near_duplicates`, keeps all
    columns, and keeps rows that have no id."""
    found = near_duplicates(docs, id_col, text_col, **options)
    extra = found.where(~F.col("kept")).select(F.col(id_col).alias("_extra")).distinct()
    return docs.join(extra.hint("merge"), docs[id_col] == extra["_extra"], "left_anti")

"""Exact similarity self-join of documents by the Jaccard index of their word shingles.

1. **Shared shingles.**  A document can only have a partner when enough of its
   shingles occur elsewhere.  Slices of the corpus send their shingle hashes, packed,
   to buckets that tell which occur twice; what repeats within a slice is sent once.
2. **Universe partition.**  Documents are banded by set size.  A band's scheme hashes
   all shingles into segments.  Two sets that differ in at most H shingles can't
   differ in H + 1 segments, so they agree on one: each non-empty segment becomes a
   key.  Where that is cheaper, larger segments also give keys for each set with one
   shingle deleted, which catch segments that differ by one and count twice.  The
   allocation of each band is the cheapest whose keys reach H + 1 for all its documents.
   Of a document's keys beyond H + 1, the most common are left out: partners agree on a
   rarer one too.  Phrases that many texts share thus bring few of them together.
3. **Links.**  Documents that share a key are first compared with one of them, which
   connects most.  Where up to ``SMALL_GROUP`` share a key, those not yet connected are
   then compared with each other.  Larger groups have two such centres and form clusters;
   documents still outside their cluster's largest component are the queries of a
   block-wise search through the cluster.

All comparisons are exact, and documents already connected are not expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.arrays import mix, per_row, repeated, rows_of, shingle_sets, text_slices
from cohortlens.llm.graph import components, written
from cohortlens.sources.tables import read_table

BUCKET_BYTES = 32 << 20
SMALL_GROUP = 64
BLOCK = 256


@dataclass(frozen=True)
class Scheme:
    """Segments of about ``shingles`` each at the band's upper end (0: a segment per shingle)."""

    shingles: float
    deletions: bool = False

    def keys(self, hashes: np.ndarray, band: int) -> tuple[np.ndarray, int, int]:
        """A set's keys, the differing shingles they would reveal, and their cost.

        A key of a single shingle is likely to be met by chance and costs four times as much.
        """
        band_salt = mix(np.array([band + 1]))[0]
        if not self.shingles:
            return mix(hashes + band_salt), len(hashes), 4 * len(hashes)
        segment = hashes % np.uint64(max(1, int(np.ceil((2 << band) / self.shingles))))
        order = np.argsort(segment, kind="stable")
        segment, value = segment[order], mix(hashes)[order]
        first = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        n = np.diff(np.concatenate([first, [len(value)]]))
        sums = np.add.reduceat(value, first) + mix(segment[first] + band_salt)
        if not self.deletions:
            return mix(sums), len(n), int(np.where(n == 1, 4, 1).sum())
        less = np.repeat(sums, n) - value
        keys = np.concatenate([sums, less[np.repeat(n, n) > 1]])
        return mix(keys), int(np.minimum(n, 2).sum()), len(keys) + 3 * int((n == 1).sum() + 2 * (n == 2).sum())


SCHEMES = (Scheme(2.5), Scheme(1.25), Scheme(0.6), Scheme(6.0, True), Scheme(3.0, True), Scheme(0.0))


def _band(n: int) -> int:
    return int(n).bit_length() - 1


def _raw(values: np.ndarray, kind: type) -> bytes:
    return values.astype(kind).tobytes()


def document_sets(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """(id, text_hash, digest, n, shared) of each row of ``id``, ``text``, ``text_hash``.

    ``n``: distinct shingles; ``shared``: how many of them other rows have too, at least
    (equal short hashes may add some); ``digest``: equal for equal sets.
    """
    kind = docs.schema["id"].dataType.simpleString()
    info = f"ids array<{kind}>, text_hashes array<bigint>, digests array<binary>, n array<int>, shared array<int>"
    names = ["ids", "text_hashes", "digests", "n", "shared"]
    listed = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                hashes, starts = shingle_sets(texts, size)
                row, twice = rows_of(starts), repeated(hashes)
                value = mix(hashes ^ np.uint64(0x5851F42D4C957F2D))
                digests = [_raw(np.array([hashes[a:b].sum(dtype=np.uint64), value[a:b].sum(dtype=np.uint64)]), np.uint64)
                           for a, b in zip(starts[:-1], starts[1:])]
                ids, text_hashes = (rows.column(rows.schema.get_field_index(c)) for c in ("id", "text_hash"))
                about = [ids, text_hashes, pa.array(digests, pa.binary()), pa.array(np.diff(starts), pa.int32()),
                         pa.array(per_row(twice, starts), pa.int32())]
                head = [pa.array([part % buckets], pa.int32()), pa.array([part]), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary())]
                yield pa.RecordBatch.from_arrays([*head, *map(listed, about)], ["bucket", "slice", "single", "counts", "twice", *names])

                once, known = hashes[~twice], np.unique(hashes[twice])
                at, known_at = ((x >> np.uint64(32)) % np.uint64(buckets) for x in (once, known))
                order, known_order = np.argsort(at, kind="stable"), np.argsort(known_at, kind="stable")
                once, once_row = once[order], row[~twice][order]
                cut = np.searchsorted(at[order], np.arange(buckets + 1))
                known_cut = np.searchsorted(known_at[known_order], np.arange(buckets + 1))
                known = known[known_order]
                out = [(b, _raw(once[cut[b] : cut[b + 1]], np.uint32), _raw(np.bincount(once_row[cut[b] : cut[b + 1]], minlength=len(texts)), np.uint32),
                        _raw(known[known_cut[b] : known_cut[b + 1]], np.uint32)) for b in range(buckets)]
                out = [x for x in out if x[1] or x[3]]
                if out:
                    b, single, counts, both = zip(*out)
                    columns = [pa.array(b, pa.int32()), pa.array([part] * len(out)), *(pa.array(x, pa.binary()) for x in (single, counts, both))]
                    types = batch_types(about)
                    yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(out), t) for t in types)], ["bucket", "slice", "single", "counts", "twice", *names])
                part += 1

    def batch_types(about: list[pa.Array]) -> list[pa.DataType]:
        return [pa.list_(x.type) for x in about]

    def tell(table: pa.Table) -> pa.Table:
        parts = table.filter(pc.is_valid(table["single"]))
        single = [np.frombuffer(x, np.uint32) for x in parts["single"].to_pylist()]
        both = [np.frombuffer(x, np.uint32) for x in parts["twice"].to_pylist()]
        found = repeated(np.concatenate([np.zeros(0, np.uint32), *single, *both, *both]))
        hits, at = [], 0
        for x, counts in zip(single, parts["counts"].to_pylist()):
            starts = np.concatenate([[0], np.cumsum(np.frombuffer(counts, np.uint32), dtype=np.int64)])
            hits.append(_raw(per_row(found[at : at + len(x)], starts), np.int32))
            at += len(x)
        about = table.filter(pc.is_null(table["single"]))
        told = {"slice": pa.concat_arrays([*parts["slice"].chunks, *about["slice"].chunks]),
                "hits": pa.array(hits + [None] * len(about), pa.binary())}
        told |= {c: pa.concat_arrays([pa.nulls(len(hits), table[c].type), *about[c].chunks]) for c in names}
        return pa.table(told)

    def gather(table: pa.Table) -> pa.Table:
        about = table.filter(pc.is_valid(table["ids"]))
        columns = [about[c].combine_chunks().flatten() for c in names]
        shared = columns[4].to_numpy(zero_copy_only=False).copy()
        for x in table["hits"].to_pylist():
            if x is not None:
                shared += np.frombuffer(x, np.int32)
        return pa.table([*columns[:4], pa.array(shared, pa.int32())], ["id", "text_hash", "digest", "n", "shared"])

    sent = docs.select("id", "text_hash", "text").mapInArrow(send, f"bucket int, slice bigint, single binary, counts binary, twice binary, {info}")
    told = sent.groupBy("bucket").applyInArrow(tell, f"slice bigint, hits binary, {info}")
    return told.groupBy("slice").applyInArrow(gather, f"id {kind}, text_hash bigint, digest binary, n int, shared int")


def _allocation(sets: DataFrame, percent: int) -> dict[int, int]:
    """For each size band, the index of the cheapest scheme that finds every possible partner."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost: dict[int, np.ndarray] = {}
        for batch in batches:
            for x in batch.column(0).to_pylist():
                hashes = np.frombuffer(x, np.uint64)
                band, most = _band(len(hashes)), 2 * len(hashes) * (100 - percent) // (100 + percent)
                of = [s.keys(hashes, band)[1:] for s in SCHEMES]
                cost[band] = cost.get(band, 0) + np.array([float(c) if told > most else np.inf for told, c in of])
        rows = [(band, k, float(c)) for band, costs in cost.items() for k, c in enumerate(costs)]
        yield pa.RecordBatch.from_pylist([dict(zip(("band", "scheme", "cost"), r)) for r in rows], pa.schema([("band", pa.int32()), ("scheme", pa.int32()), ("cost", pa.float64())]))

    total = sets.select("hashes").mapInArrow(weigh, "band int, scheme int, cost double").groupBy("band", "scheme").agg(F.sum("cost").alias("cost"))
    best = total.groupBy("band").agg(F.min(F.struct("cost", "scheme")).alias("best"))
    return {r["band"]: r["best"]["scheme"] for r in best.collect()}  # a row per power of two of the set size


def _keys(sets: DataFrame, percent: int) -> DataFrame:
    """(key, s, n, spare): the keys of each set in every band that may hold a partner at least its size.

    Of a set's keys in a band, any partner there has all but some that differ and so
    more than ``spare``.
    """
    allocation = _allocation(sets, percent)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                keys, about = [np.zeros(0, np.uint64)], [np.zeros((0, 3), np.int64)]
                for s, x in zip(batch.column(0).slice(at, 1000).to_pylist(), batch.column(1).slice(at, 1000).to_pylist()):
                    x = np.frombuffer(x, np.uint64)
                    for band in range(_band(len(x)), _band(len(x) * 100 // percent) + 1):
                        if band in allocation:
                            scheme = SCHEMES[allocation[band]]
                            keys.append(scheme.keys(x, band)[0])
                            # a partner has at most 100 / percent times as many shingles
                            spare = 0 if scheme.deletions else max(0, len(keys[-1]) - len(x) * (100 - percent) // percent - 1)
                            about.append(np.tile([s, len(x), spare], (len(keys[-1]), 1)))
                s, n, spare = np.concatenate(about).T
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(s), pa.array(n.astype(np.int32)), pa.array(spare.astype(np.int32))],
                                                 ["key", "s", "n", "spare"])

    return sets.select("s", "hashes").mapInArrow(emit, "key bigint, s bigint, n int, spare int")


def _rarer_keys(keys: DataFrame) -> DataFrame:
    """(key, s, n) without keys of one set, and without each set's ``spare`` most common ones.

    If two sets agree on more keys than either can spare, both keep the rarest of these,
    as all sets order keys alike.
    """
    keys = keys.repartition("key")  # dealt once for both sides of the join
    shared = keys.join(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")
    commonest = Window.partitionBy("s", "spare").orderBy(F.desc("size"), "key")  # a set's own keys: few rows
    return shared.withColumn("rank", F.row_number().over(commonest)).where("rank > spare").select("key", "s", "n")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that match."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):  # one by one: the hashes of a whole batch are large
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum())
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    b = pairs.join(sets.select(F.col("s").alias("b"), F.col("hashes").alias("y")), "b")
    both = b.join(sets.select(F.col("s").alias("a"), F.col("hashes").alias("x")), "a").select("a", "b", "x", "y")
    return both.mapInArrow(compare, "a bigint, b bigint")


def _open_pairs(grouped: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in small groups, near enough in size, that are neither connected nor compared yet."""
    rows = grouped.where((F.col("size") > 2) & (F.col("size") <= SMALL_GROUP) & (F.col("s") != F.col("low")))
    rows = rows.join(found.withColumnRenamed("node", "s"), "s", "left").withColumn("root", F.coalesce("root", "s"))
    apart = rows.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "s", "root"))).alias("members"), F.min("root").alias("one"), F.max("root").alias("other"))
    each = apart.where("one < other").select("members").distinct().select("members", F.posexplode("members").alias("at", "x"))
    larger = F.filter(F.slice("members", F.col("at") + 2, SMALL_GROUP), lambda y: (F.col("x.root") != y["root"]) & (100 * F.col("x.n") >= percent * y["n"]))
    return each.select(F.col("x.s").alias("a"), F.explode(larger["s"]).alias("b")).distinct()


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], step: int = 8192) -> np.ndarray:
    """Sizes of the intersections of all left with all right sets, summed over ranges of common hashes."""
    x, y = np.concatenate(left), np.concatenate(right)
    x_row, y_row = (np.repeat(np.arange(len(s)), [len(v) for v in s]) for s in (left, right))
    common = np.intersect1d(x, y)
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(common), step):
        some, dense = common[at : at + step], []
        for values, row, n in ((x, x_row, len(left)), (y, y_row, len(right))):
            place = np.minimum(np.searchsorted(some, values), len(some) - 1)
            there = some[place] == values
            dense.append(np.zeros((n, len(some)), np.float32))
            dense[-1][row[there], place[there]] = 1
        total += dense[0] @ dense[1].T
    return total


def _leftover_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that the stars missed, for ``members`` (s, cluster, root).

    Most of a cluster is connected by now.  Only sets outside its largest component
    are compared with all others of the cluster, in blocks of about ``BLOCK`` by
    ``BLOCK``; a block tells one link for each set and component that it finds.
    """
    sizes = members.groupBy("cluster", "root").count()
    sizes = sizes.groupBy("cluster").agg(F.sum("count").alias("all"), F.max(F.struct("count", "root")).alias("main"))
    sizes = sizes.withColumn("open", F.col("all") - F.col("main.count")).where("open > 0")
    rows = members.join(sizes, "cluster").join(sets, "s")
    blocks = {side: F.ceil(F.col(side) / BLOCK).cast("int") for side in ("open", "all")}
    own = {side: F.pmod(F.xxhash64("s"), n).cast("int") for side, n in blocks.items()}
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    columns = ["s", "root", "hashes"]
    queries = rows.where(F.col("root") != F.col("main.root")).select("cluster", own["open"].alias("i"), every(blocks["all"]).alias("j"), F.lit(True).alias("query"), *columns)
    others = rows.select("cluster", every(blocks["open"]).alias("i"), own["all"].alias("j"), F.lit(False).alias("query"), *columns)

    def compare(table: pa.Table) -> pa.Table:
        query = table["query"].to_numpy()
        s, root = table["s"].to_numpy(), table["root"].to_numpy()
        hashes = [np.frombuffer(x, np.uint64) for x in table["hashes"].to_pylist()]
        left, right = np.flatnonzero(query), np.flatnonzero(~query)
        a = b = np.zeros(0, np.int64)
        if len(left) and len(right):
            n = np.array([len(x) for x in hashes])
            both = _overlaps([hashes[k] for k in left], [hashes[k] for k in right]).astype(np.int64)
            union = n[left][:, None] + n[right][None, :] - both
            i, j = np.nonzero((100 * both >= percent * union) & (root[left][:, None] != root[right][None, :]))
            _, one = np.unique(np.stack([i, root[right][j]]), axis=1, return_index=True)
            a, b = s[left][i[one]], s[right][j[one]]
        return pa.table({"a": a, "b": b})

    return queries.union(others).groupBy("cluster", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def linked_sets(spark: SparkSession, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) for all of ``sets`` (s, hashes) that have a partner."""
    keys = written(spark, _rarer_keys(_keys(sets, percent)), "rarer-keys")
    about = keys.groupBy("key").agg(F.count("*").alias("size"), F.min("s").alias("low"), F.max("s").alias("high")).where("low < high")
    grouped = written(spark, keys.join(about, "key"), "shared-keys")

    is_large = F.col("size") > SMALL_GROUP
    centred = grouped.select("s", "n", "low", F.when(is_large, F.col("high")).alias("high")).distinct()
    stars = centred.select(F.explode(F.array("low", "high")).alias("a"), F.col("s").alias("b"), "n", F.col("high").isNotNull().alias("large"))
    stars = written(spark, stars.where("a != b").groupBy("a", "b", "n").agg(F.max("large").alias("large")), "star-pairs")
    near = stars.join(sets.select(F.col("s").alias("a"), (F.octet_length("hashes") / 8).alias("m")), "a")
    near = near.where(100 * F.least("n", "m") >= percent * F.greatest("n", "m"))
    links = written(spark, _links(near.select("a", "b"), sets, percent), "set-links")
    found = components(spark, links)

    more = _links(_open_pairs(grouped, found, percent), sets, percent)
    large = stars.where("large").select("a", "b")
    if not large.isEmpty():
        clusters = components(spark, large).select(F.col("node").alias("s"), F.col("root").alias("cluster"))
        members = clusters.join(found.withColumnRenamed("node", "s"), "s", "left").withColumn("root", F.coalesce("root", "s"))
        more = more.union(_leftover_links(members, sets, percent))
    more = written(spark, more, "further-links")
    return found if more.isEmpty() else components(spark, links.union(more))


def near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """(id, text_hash, n_shingles, component_id) of every row.

    Two documents are linked when their sets of ``size``-word shingles have a Jaccard
    index of at least ``percent`` / 100; ``component_id`` is the smallest id reachable
    over links.  Null texts count as empty; those without words are linked with
    nothing, not even each other.  Rows that repeat an id are judged each.  ``docs``
    must give the same rows in the same order when a task is repeated, as a stored
    table does.
    """
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    chars = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // BUCKET_BYTES)
    every = written(spark, document_sets(rows, size, int(buckets)), "document-sets")

    likely = every.where((F.col("n") > 0) & (100 * F.col("shared") >= percent * F.col("n")))
    one = likely.groupBy("digest").agg(F.min(F.struct("id", "text_hash")).alias("one"), F.min("id").alias("least"))
    one = one.select(F.col("one.id").alias("one_id"), F.col("one.text_hash").alias("one_hash"), "digest", "least").hint("shuffle_hash")
    texts = rows.join(one, F.col("id").eqNullSafe(F.col("one_id")) & (F.col("text_hash") == F.col("one_hash"))).dropDuplicates(["id", "text_hash"])

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts_ in text_slices(batch, "text"):
                hashes, at = shingle_sets(texts_, size)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array([hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())], ["digest", "least", "hashes"])

    kind = rows.schema["id"].dataType.simpleString()
    sets = texts.select("digest", "least", "text").mapInArrow(to_sets, f"digest binary, least {kind}, hashes binary")
    sets = written(spark, sets.withColumn("s", F.monotonically_increasing_id()), "likely-sets")

    linked = sets.select("digest", "least", "s").join(linked_sets(spark, sets.select("s", "hashes"), percent).withColumnRenamed("node", "s"), "s", "left")
    linked = linked.withColumn("root", F.coalesce("root", "s"))
    least = linked.groupBy("root").agg(F.min("least").alias("component"))
    named = linked.join(least, "root").select("digest", "component")
    return every.join(named, "digest", "left").select(F.col("id").alias(id_column), "text_hash", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without near duplicates of others: of each group the smallest id stays, with all its columns.

    Of rows that repeat an id, the ones whose text belongs to the kept group stay.
    """
    found = near_duplicates(spark, docs, id_column, text_column)
    gone = found.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("id"), F.col("text_hash").alias("hash")).distinct()
    row = docs.select(F.struct("*").alias("row"))
    row = row.withColumns({"id": F.col("row")[id_column], "hash": F.xxhash64(F.coalesce(F.col("row")[text_column], F.lit("")))})
    return row.join(gone.hint("shuffle_hash"), ["id", "hash"], "left_anti").select("row.*")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates(spark, read_table(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id")

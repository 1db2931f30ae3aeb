"""Near copies: groups of documents linked by the Jaccard similarity of shingles.

Documents with equal shingle sets form a class and one of them stands for it.
The others are indexed by a prefix of their tokens (shingles).  Tokens are in one
order for all documents, rare ones first, so most prefixes hold rare tokens only,
and each of them is a key.  Where a prefix reaches frequent tokens, as in large
groups of copies and in texts made of common passages, it is extended, and pairs
of neighbouring frequent tokens are the keys.  Linked documents share a key.
Prefixes of rare tokens are extended as well, so that linked documents share many
of them; those that share fewer keys with others drop out before anything is compared,
first in general and then among documents of similar size.

All members of a key are compared with its smallest document, the lead, first.
Most near copies are linked then.  For the rest, only the tokens in which a
document differs from the lead matter: two documents can link only if their
distances to the lead are small together, or if they share one of the first
few of those tokens.  Documents that share one and are not all linked yet get
the nearest of them as their next lead.  What still differs after that is
compared by pairs.  So groups of near copies never need all their pairs, and no
link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import run_dir, save_table, ship_package

#: Tables of more rows than this are joined, not broadcast.
BROADCAST_ROWS = 500_000
BUCKETS = 1 << 16
#: At a lower percentage two sets may share frequent tokens without two neighbours.
LEAST_FOR_PAIRS = 80


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingles(text: str, size: int) -> np.ndarray:
    """The distinct hashed shingles of a text, sorted.  A-Z are lower-cased and
    ASCII white space parts words; fewer words than ``size`` are one shingle."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashed = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    n = min(size, len(words))
    if not n:
        return hashed
    own = np.zeros(len(hashed) - n + 1, np.uint64)
    for k in range(n):
        own = mix(own + hashed[k:len(hashed) - n + 1 + k] + np.uint64(n))
    return np.unique(own)


def bucket_counts(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """In how many texts the tokens of each of ``BUCKETS`` hash buckets occur, in all.

    The table is of fixed size.  Most buckets hold rare tokens only and have
    similar counts; a frequent token lifts its bucket above them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            tokens = np.concatenate([shingles(t, shingle_words) for t in batch["text"]])
            total += np.bincount((tokens % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    found = (texts.select("text").mapInPandas(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


class TokenPrefixes:
    """Index keys of sets, so that any two different sets with intersection / union of
    at least ``percent`` / 100 have enough keys in common.

    ``counts`` comes from ``bucket_counts``.  A bucket far above the mean is frequent.
    """

    def __init__(self, percent: int, counts: np.ndarray):
        self.percent = percent
        mean = counts.mean()
        self.frequent = np.where(counts > mean + 8 * (mean ** 0.5 + 1), counts, 0)

    def prefix(self, n: int) -> tuple[int, int]:
        """(length, k): linked sets with such prefixes share the smaller k of the two."""
        least = n + self.percent * -n // 100 + 1  # one shared token
        return least + least // 2, least // 2 + 1

    def level(self, n: int) -> int:
        """A size class: linked sets are in the same one or in neighbouring ones."""
        return int(math.log(max(n, 1)) / (math.log(100 / self.percent) + 1e-6))

    def keys(self, tokens: np.ndarray) -> tuple[np.ndarray, int]:
        """A set's keys, and how many of them a linked set must have as well.

        They are the tokens of the prefix, if all are rare.  If not, they are all rare
        tokens and pairs of neighbours among the frequent ones.  Linked sets differ in
        at most d tokens.  If they share no rare token, their rare tokens are among
        those d.  Of the first d + 2 frequent tokens that they share, two have no
        differing token between them, and both sets list them among their first 2 d + 2
        frequent ones.
        """
        n = len(tokens)
        differ = (100 - self.percent) * n // self.percent
        if not differ:
            return np.zeros(0, np.uint64), 1  # linked sets are equal
        weight = self.frequent[(tokens % np.uint64(BUCKETS)).astype(np.int64)]
        ordered = tokens[np.lexsort((mix(tokens), weight))]
        length, rare = self.prefix(n)[0], int((weight == 0).sum())
        if rare >= length or self.percent < LEAST_FOR_PAIRS:
            smallest = -(self.percent * -n // 100)  # of the sets that it can be linked with
            return ordered[:length], self.prefix(smallest)[1]
        common = ordered[rare:rare + max(2 * (differ - rare) + 2, 0)]
        return np.concatenate([ordered[:rare], mix(common[:-1] + mix(common[1:]))]), 1


def small_side(table: DataFrame, most: int | None = None) -> DataFrame:
    """Mark a written table for broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= (most or BROADCAST_ROWS) else table


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """id and component (the smallest id it is linked with, directly or not).

    ``links`` has columns a and b.  Each round links every id to the smallest
    neighbour of its neighbours (alternating large and small stars) and writes
    the result to the shared folder, until nothing changes.
    """
    spark, path = links.sparkSession, run_dir(links.sparkSession, name)

    def written(table: DataFrame, k: int) -> DataFrame:
        table.write.parquet(f"{path}/{k}")
        return spark.read.parquet(f"{path}/{k}")

    def star(edges: DataFrame, large: bool) -> DataFrame:
        # Large: larger neighbours go to the smallest; small: the others and the id itself.
        ways = edges if not large else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = ways.join(least, "a")
        if large:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            out = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        return out.where("a != b").distinct()

    def stamp(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a != b").distinct(), 0)
    before, k = None, 0
    while (now := stamp(edges)) != before:
        before, k = now, k + 1
        edges = written(star(star(edges, True), False), k)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def compare(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Every pair (a, b) with n (size of b's set), changes (tokens in one set
    only), differ (their number) and linked.

    ``pairs`` is a written table.  Texts travel, not sets of tokens, which take several
    times their room, and only the texts of the pairs do.
    """

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = shingles(x, shingle_words), shingles(y, shingle_words)
                changes = np.setxor1d(x, y, assume_unique=True).view(np.int64)
                n, differ = len(y), len(changes)
                linked = (100 + percent) * differ <= (100 - percent) * (len(x) + n)
                rows.append((n, differ, linked, changes))
            out = pd.DataFrame(rows, columns=["n", "differ", "linked", "changes"])
            out.insert(0, "a", batch["a"].array)
            out.insert(1, "b", batch["b"].array)
            yield out

    pairs = small_side(pairs)
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y")).join(pairs, "b", "left_semi")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y").mapInPandas(
        sizes, "a long, b long, n long, differ long, linked boolean, changes array<long>")


def open_pairs(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """(a, b): leads and members of the keys whose other members are not all in one
    component yet.  ``groups`` has key, lead and doc_id."""
    placed = groups.where("lead != doc_id").join(parts.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    unlinked = (placed.groupBy("key").agg(F.min(component).alias("low"), F.max(component).alias("high"))
                .where("low < high").select("key"))
    return groups.join(unlinked, "key").select(F.col("lead").alias("a"), F.col("doc_id").alias("b")).distinct()


def open_changes(found: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The changes by which pairs that may still link can be found.

    ``found`` comes from ``compare``, ``parts`` from ``connected_components``.
    Changes that only members of one component share lead to no new link.  The
    others follow, rarest first.  Two documents that link have one in common
    before either has more changes of its own than they can differ in, so
    later changes are left out.  ``position`` counts from 0.
    """
    placed = found.join(parts.withColumnsRenamed({"id": "b"}), "b", "left").withColumn(
        "component", F.coalesce("component", "b"))
    low, high = F.min("component").alias("low"), F.max("component").alias("high")
    mixed = placed.groupBy("a").agg(low, high).where("low < high").select("a")
    changes = placed.join(mixed, "a").select("a", "b", "n", "differ", "component",
                                             F.explode("changes").alias("change"))
    shared = changes.groupBy("a", "change").agg(low, high, F.count("*").alias("times")).where("low < high")
    ranked = (changes.join(shared.select("a", "change", "times"), ["a", "change"])
              .groupBy("a", "b", "n", "differ", "component")
              .agg(F.sort_array(F.collect_list(F.struct("times", "change"))).alias("changes")))
    most = F.floor((100 - percent) * (F.col("n") + F.floor(F.col("n") * 100 / percent)) / (100 + percent))
    return (ranked.select("a", "b", "n", "differ", "component", F.size("changes").alias("found"),
                          F.posexplode("changes").alias("place", "c"))
            .select("a", "b", "n", "differ", "component", F.col("c.change").alias("change"),
                    (F.col("differ") - F.col("found") + F.col("place")).alias("position"))
            .where(F.col("position") <= most))


def candidates(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs (l, r) of rows of ``open_changes`` with the same change that are in
    different components and may link, if this is their first common change."""
    left, right = left.alias("l"), right.alias("r")
    near, far = 100 - percent, 100 + percent
    limit = near * (F.col("l.n") + F.col("r.n"))
    longer = far * (F.col("l.differ") - F.col("r.differ"))
    return left.join(right, (F.col("l.a") == F.col("r.a")) & (F.col("l.change") == F.col("r.change"))
                     & (F.col("l.component") != F.col("r.component"))
                     & (2 * far * F.col("l.position") <= limit + longer)
                     & (2 * far * F.col("r.position") <= limit - longer)
                     & (far * F.abs(F.col("l.n") - F.col("r.n")) <= limit))


def group_near_copies(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when their shingle sets have at least ``percent`` / 100
    of their union in common; component_id is the smallest doc_id reachable by
    links.  Documents without words are empty and alone, as are rows with a
    NULL doc_id (component NULL).  Whole texts count, and repeated rows keep a
    row each.
    """
    spark = documents.sparkSession
    ship_package(spark)
    path = run_dir(spark, "near-copies")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = bucket_counts(texts, shingle_words)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prefixes = TokenPrefixes(percent, counts)
        for batch in batches:
            sets = [shingles(text, shingle_words) for text in batch["text"]]
            keys = [prefixes.keys(x) for x in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64").array, "n": [len(x) for x in sets],
                "class": [xxhash.xxh3_128_digest(x.tobytes()) for x in sets],
                "keys": [x.view(np.int64) for x, _ in keys], "need": [x for _, x in keys],
                "level": [prefixes.level(len(x)) for x in sets]})

    docs = written(texts.mapInPandas(index, "doc_id long, n int, class binary, keys array<long>, "
                                          "need int, level int"), "documents")
    classes = written(docs.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("lead")), "classes")
    leads = classes.where("lead IS NOT NULL").select(F.col("lead").alias("doc_id"))

    def enough_shared(keyed: DataFrame, name: str, rarest: bool = False) -> DataFrame:
        """The keys that others have too, of documents with enough of them at a level.

        Linked documents share ``need`` keys at least, so one of these is left if all but
        the last ``need`` - 1 are kept.  With ``rarest``, the keys of the fewest documents are.
        """
        # Counted where they lie, the keys are dealt once.
        shared = keyed.withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1")
        some = (shared.groupBy("doc_id", "need", "level")
                .agg(F.sort_array(F.collect_list(F.struct("size", "key"))).alias("keys"))
                .where(F.size("keys") >= F.col("need")))
        if rarest:
            some = some.withColumn("keys", F.slice("keys", F.lit(1), F.size("keys") - F.col("need") + 1))
        return written(some.select("doc_id", "need", "level", F.explode("keys.key").alias("key")), name)

    keyed = docs.join(small_side(leads), "doc_id", "left_semi").select(
        "doc_id", "need", "level", F.explode("keys").alias("key"))
    sized = enough_shared(keyed, "shared").select(
        "doc_id", "need", "key", F.explode(F.array("level", F.col("level") - 1)).alias("level"))
    close = enough_shared(sized.withColumn("key", F.xxhash64("key", "level")), "close", rarest=True)
    leading = close.groupBy("key").agg(F.min("doc_id").alias("lead"), F.count("*").alias("size"))
    groups = written(close.join(leading.where("size > 1"), "key").select("key", "lead", "doc_id"), "groups")
    members = written(groups.select("lead", "doc_id").distinct(), "members")
    wanted = written(members.select("doc_id").distinct(), "member-ids")
    # Ids alone are small, and a join by shuffle would deal out every text.
    compared = save_table(texts.join(small_side(wanted, 4 * BROADCAST_ROWS), "doc_id")
                          .dropDuplicates(["doc_id"]), "compared-texts")

    near, far = 100 - percent, 100 + percent
    first = written(compare(members.where("doc_id != lead").select(
        F.col("lead").alias("a"), F.col("doc_id").alias("b")), compared, shingle_words, percent), "first")
    # The way over the lead is short enough for a link: the best partner shows it.
    partner = first.groupBy("a").agg(
        F.max(F.struct((near * F.col("n") - far * F.col("differ")).alias("room"), "b")).alias("best"))
    short = (first.where("NOT linked").join(partner, "a").where(F.col("b") != F.col("best.b"))
             .where(far * F.col("differ") - near * F.col("n") <= F.col("best.room"))
             .select(F.col("best.b").alias("a"), "b"))
    links = written(first.where("linked").select("a", "b").union(short), "first-links")
    parts = connected_components(links, "first-components")
    changes = written(open_changes(first.join(open_pairs(groups, parts), ["a", "b"], "left_semi"), parts,
                                   percent), "changes")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        ends = pairs.select(F.least("l.b", "r.b").alias("a"), F.greatest("l.b", "r.b").alias("b"))
        ends = written(ends.distinct(), f"{name}-pairs")
        return written(compare(ends, compared, shingle_words, percent), name).where("linked").select("a", "b")

    # The document nearest to the lead stands for all that share a change with it.
    nearest = changes.groupBy("a", "change").agg(
        F.min(F.struct("differ", "b", "n", "component", "position")).alias("x")).select("a", "change", "x.*")
    links = links.union(linked(candidates(nearest, changes, percent), "second"))
    parts = connected_components(links, "second-components").select(
        F.col("id").alias("b"), F.col("component").alias("now"))
    changes = changes.join(parts, "b", "left").withColumn("component", F.coalesce("now", "b"))
    links = links.union(linked(candidates(changes, changes, percent)
                               .where("l.component < r.component"), "third"))
    final = connected_components(links)
    whole = (classes.join(final.withColumnRenamed("id", "lead"), "lead", "left")
             .select("class", F.coalesce("component", "lead").alias("component_id")))
    return docs.join(whole, "class", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))

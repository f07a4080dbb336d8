"""Exact Jaccard join of documents on word shingles, by an inverted index that skips what set relations decide.

Each document is the set of its distinct shingles (five words in a row). Two
documents are linked if their sets have a Jaccard similarity of 0.8 or more.

* **Equal sets share their answers.** They are one entry of the index.
* **Index.** Every shingle has a place in one global order (by hash). A set lists
  itself under its first quarter of shingles. Linked sets then share more than a
  twentieth of their shingles there. Shingles of a single set are dropped.
* **Answers from similar sets.** Each list names a few of its sets as pivots. Sets
  that share a third of their listed shingles with a pivot form a cluster with it.
  In a cluster, one set is compared with all others; what any two others share
  follows from that answer, corrected by the shingles in which both differ from the
  first. Near copies differ in few shingles, so this costs little per pair, and it
  is exact. Thousands of copies with many edits never become rows of pairs. Large
  clusters are cut into parts, and every two parts meet in a task of their own.
* **Block skipping.** Sets of different clusters meet in the lists. A list whose
  sets all belong to one cluster is skipped; the others are cut into blocks by set
  size. A set meets its own block and the next one only, and within them only sets
  in which the shared shingle has a position that still allows enough overlap.
* **Frequent shingles** (in many clusters) propose no pairs, unless sets consist of
  them almost wholly. Sets with many of them are listed under more of their shingles,
  step by step, until they are sure to meet their partners under a rarer one.

Pairs from the lists are counted over the index first; those that can still be linked
are compared in full on their texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemline.llm.components import connected_components
from stemline.sources.tables import shared_copy, small_side
from stemline.llm.words import Block, mix, word_blocks

WORDS = 5
PIVOTS = 6  # of each list
FREQUENT = 64  # clusters in which a shingle occurs
LISTED = (5, 8, 20)  # twentieths of a set's shingles that are listed: at first, and while too many of them are frequent
PART = 1 << 18  # shingles compared in one task, or in a part of a large cluster; a set counts as SET_COST more
SET_COST = 250
CELLS = 1 << 22  # of a table of sets and shingles held at once

# Overlap o of sets with x and y elements gives a similarity of 0.8 or more exactly if 9 * o >= 4 * (x + y).
ENOUGH = "9 * ({overlap}) >= 4 * ({x} + {y})"

# The most shingles that two sets can share beyond the listed ones.
UNLISTED = "greatest({x} - {x} div 4 - 1, {y} - {y} div 4 - 1)"


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle, in order of both; a text of fewer words is one shingle."""
    sizes = np.diff(block.starts)
    counts = np.where(sizes > 0, np.maximum(sizes - WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(block)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + block.starts[text]
    hashes = block.sequences()(start, np.minimum(start + WORDS, block.starts[text + 1])).view(np.int64)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[:len(text)]
    return text[new], hashes[new]


def _sets(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles as in ``_shingles``, and the size and digest of every text's set."""
    text, hashes = _shingles(block)
    size = np.bincount(text, minlength=len(block))
    digest = np.zeros(len(block), np.uint64)
    if len(text):
        digest[size > 0] = np.add.reduceat(mix(hashes.view(np.uint64)), (np.cumsum(size) - size)[size > 0])
    return text, hashes, size, mix(digest + size.astype(np.uint64)).view(np.int64)


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("id", pa.int64()), ("set", pa.int64()), ("n", pa.int64())])
    for batch in batches:
        for block in word_blocks(batch["text"], lower=True):
            _, _, size, digest = _sets(block)
            ids = batch["id"].slice(block.first, len(block))
            yield pa.RecordBatch.from_arrays([ids, pa.array(digest), pa.array(size, pa.int64())], schema=schema)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first quarter of each set's shingles, with their place in it."""
    schema = pa.schema([("shingle", pa.int64()), ("set", pa.int64()), ("place", pa.int32())])
    for batch in batches:
        for block in word_blocks(batch["text"], lower=True):
            text, hashes, size, digest = _sets(block)
            place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
            first = place <= size[text] // 4
            yield _batch(schema, hashes[first], digest[text[first]], place[first].astype(np.int32))


def _further_shingles(listed: int, wanted: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finds the shingles between two shares (in twentieths) of each set, with its group, its size and their place in it."""
    schema = pa.schema([("shingle", pa.int64()), ("id", pa.int64()), ("group", pa.int64()), ("n", pa.int64()), ("place", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, groups = batch["id"].to_numpy(), batch["group"].to_numpy()
            for block in word_blocks(batch["text"], lower=True):
                text, hashes, size, _ = _sets(block)
                place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                new = (place > listed * size[text] // 20) & (place <= wanted * size[text] // 20)
                text, hashes, place = text[new], hashes[new], place[new].astype(np.int32)
                yield _batch(schema, hashes, ids[block.first + text], groups[block.first + text], size[text], place)

    return find


def _shingles_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle of an array of texts, and the size of every text's set."""
    found, sizes = [(np.array([], np.int64), np.array([], np.int64))], np.zeros(len(texts), np.int64)
    for block in word_blocks(texts, lower=True):
        text, hashes = _shingles(block)
        found.append((text + block.first, hashes))
        sizes[block.first:block.first + len(block)] = np.bincount(text, minlength=len(block))
    text, hashes = (np.concatenate(c) for c in zip(*found))
    return text, hashes, sizes


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose texts are similar enough."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    for batch in batches:
        for at in range(0, len(batch), 200):
            part = batch.slice(at, 200)
            *found, sizes = zip(*(_shingles_of(part[name]) for name in ("text_a", "text_b")))
            row, hashes = map(np.concatenate, found)
            order = np.lexsort((hashes, row))
            row, hashes = row[order], hashes[order]
            twice = (row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1])
            both = np.bincount(row[1:][twice], minlength=len(part))
            near = 100 * both >= 80 * (sizes[0] + sizes[1] - both)
            yield _batch(schema, part["a"].to_numpy()[near], part["b"].to_numpy()[near])


def _shared_counts(row: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many shingles each of some sets shares with each of the others, derived from what set 0 shares with them."""
    _, column = np.unique(hashes, return_inverse=True)
    count = np.bincount(column)
    first = np.zeros(len(count), bool)
    first[column[row == 0]] = True
    kept = np.bincount(row[first[column]], minlength=len(sizes))  # shared with set 0
    shared = (kept[some, None] + kept[None, others] - sizes[0]).astype(float)
    # Only shingles in which two sets or more differ from set 0 correct this.
    telling = np.flatnonzero(np.where(first, len(sizes) - count, count) > 1)
    place = np.full(len(count), -1)
    place[telling] = np.arange(len(telling))
    order = np.argsort(place[column], kind="stable")
    place, row = place[column][order], row[order]
    step = max(1, CELLS // len(sizes))
    for at in range(0, len(telling), step):
        here = slice(*np.searchsorted(place, [at, at + step]))
        differs = np.zeros((len(sizes), min(step, len(telling) - at)), np.float32)
        differs[row[here], place[here] - at] = 1
        lost = first[telling[at:at + step]]
        differs[:, lost] = 1 - differs[:, lost]
        shared += differs[some] @ differs[others].T
    return shared


def _smallest_reached(near: np.ndarray, some: np.ndarray, others: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For every set, the smallest id that links lead to; ``near`` tells which of some are linked with which of the others."""
    reached = ids.copy()
    a, b = np.nonzero(near)
    a, b = some[a], others[b]
    while len(a):
        before = reached.copy()
        np.minimum.at(reached, a, reached[b])
        np.minimum.at(reached, b, reached[a])
        if (reached == before).all():
            break
    return reached


def _compare_clusters(met: pa.Table) -> pa.Table:
    """All sets of some clusters, or two parts of a large one, compared with each other.

    For each set: the number of documents with another set that it is linked with here, and the smallest id it reaches.
    """
    met = met.take(np.unique(met["id"].to_numpy(), return_index=True)[1]).sort_by("cluster")
    cluster, ids, a, b, part, copies = (met[c].to_numpy() for c in ("cluster", "id", "a", "b", "part", "copies"))
    row, hashes, sizes = _shingles_of(met["text"].combine_chunks())
    links, reached = np.zeros(len(met), np.int64), ids.copy()
    bounds = np.append(np.flatnonzero(np.append(True, cluster[1:] != cluster[:-1])), len(met))
    ends = np.searchsorted(row, bounds)
    for first, last, start, end in zip(bounds, bounds[1:], ends, ends[1:]):
        here = slice(first, last)
        some, others = np.flatnonzero(part[here] == a[first]), np.flatnonzero(part[here] == b[first])
        size, own = sizes[here], copies[here]
        shared = _shared_counts(row[start:end] - first, hashes[start:end], size, some, others)
        near = 100 * shared >= 80 * (size[some, None] + size[None, others] - shared)
        if a[first] == b[first]:
            np.fill_diagonal(near, False)
        else:
            links[first + others] = own[some] @ near
        links[first + some] = near @ own[others]
        reached[here] = _smallest_reached(near, some, others, ids[here])
    return pa.table({"id": ids, "links": links, "reached": reached})


def _links_in_clusters(own: DataFrame, clusters: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, links, reached) for the sets of all clusters, as in ``_compare_clusters``; large clusters give several rows."""
    members = own.join(clusters, "id")
    cost = F.sum(F.col("n") + SET_COST)
    totals = small_side(members.groupBy("cluster").agg(F.ceil(cost / PART).cast("int").alias("parts")))
    tasks = members.agg(F.coalesce(F.ceil(cost / PART), F.lit(1))).first()[0]
    cut = small_side(members.join(totals, "cluster").select(
        "id", "cluster", "copies", "parts", F.expr("cast(pmod(xxhash64(id), parts) as int)").alias("part"),
        F.expr(f"if(parts = 1, pmod(xxhash64(cluster), {tasks}), cluster)").alias("task")))
    met = (texts.join(cut, "id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("task", "parts", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"),
                   "cluster", "id", "part", "copies", "text"))
    return shared_copy(met.groupBy("task", "parts", "a", "b").applyInArrow(_compare_clusters, "id long, links long, reached long"))


def _linked(pairs: DataFrame, index: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough: counted over the index first, then compared in full."""
    sets = index.groupBy("id").agg(F.first("n").alias("n"), F.collect_set("shingle").alias("s"))

    def side(name):
        return sets.select(F.col("id").alias(name), F.col("n").alias(f"n_{name}"), F.col("s").alias(f"s_{name}"))

    counted = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("s_a", "s_b")).alias("shared"))
    # Of the set whose listed shingles end first, all shared ones up to there are counted; the rest may all be shared.
    unlisted = UNLISTED.format(x="n_a", y="n_b")
    possible = counted.where(ENOUGH.format(overlap=f"shared + {unlisted}", x="n_a", y="n_b")).select("a", "b")
    possible = shared_copy(possible)
    # Usually few documents are compared; if their ids are small enough to broadcast, no other text is shuffled.
    wanted = small_side(possible.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    texts = texts.join(wanted, "id", "left_semi")
    compared = (possible.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                .select("a", "b", "text_a", "text_b"))
    return shared_copy(compared.mapInArrow(_verify, "a long, b long"))


def _clusters(index: DataFrame, own: DataFrame) -> DataFrame:
    """(id, cluster) of the sets that share a third of their listed shingles with a pivot of the lists, directly or in steps.

    Which sets form a cluster decides only where they are compared, never whether.
    """
    # Each mask orders the ids in another way, and gives the id back when applied again.
    masks = [F.xxhash64(F.lit(k)) for k in range(PIVOTS)]
    pivots = index.groupBy("shingle").agg(F.array_distinct(F.array(*[
        F.min(F.col("id").bitwiseXOR(mask)).bitwiseXOR(mask) for mask in masks])).alias("pivots"))
    met = index.join(shared_copy(pivots), "shingle").select(F.col("id").alias("a"), "n", F.explode("pivots").alias("b"))
    near = met.where("a <> b").groupBy("a", "b").agg(F.count("*").alias("lists"), F.first("n").alias("n")).where("12 * lists >= n")
    near = near.join(own.select(F.col("id").alias("b"), F.col("n").alias("n_b")), "b").where("12 * lists >= n_b")
    return connected_components(shared_copy(near.select("a", "b"))).withColumnRenamed("component", "cluster")


def _open_lists(index: DataFrame, clusters: DataFrame) -> DataFrame:
    """The index lists that hold sets of several clusters, with each set's cluster as its group."""
    grouped = index.join(clusters, "id", "left").withColumn("group", F.coalesce("cluster", "id")).drop("cluster")
    several = (grouped.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("most"))
               .where("least < most").select("shingle"))
    return grouped.join(shared_copy(several), "shingle")


def _pairs_in_lists(lists: DataFrame, condition: str) -> DataFrame:
    """Pairs of different groups that share a list, are of fitting sizes and meet the condition on their places."""
    cut = shared_copy(lists.select("shingle", "id", "group", "n", "place",
                                   F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1.25))).alias("block")))
    own = cut.select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("id", "group", "n", "place")],
                     F.explode(F.array("block", F.col("block") + 1)).alias("block"))
    pairs = own.join(cut, ["shingle", "block"]).where("group_a <> group and (n_a < n or (n_a = n and id_a < id))")
    return pairs.where(condition).select(F.greatest("id_a", "id").alias("a"), F.least("id_a", "id").alias("b"))


def _remaining_pairs(lists: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs of different groups that can be linked by the shingles they share, their sizes and places."""
    def enough(overlap):
        return ENOUGH.format(overlap=overlap, x="n_a", y="n")

    def with_frequency(lists):
        lists = shared_copy(lists)
        spread = lists.select("shingle", "group").distinct().groupBy("shingle").count()
        frequent = spread.where(F.col("count") > FREQUENT).select("shingle", F.lit(True).alias("frequent"))
        return lists.join(shared_copy(frequent), "shingle", "left")

    # What comes before and after the shared shingle in either set bounds the overlap.
    possible = enough("least(place_a, place) + least(n_a - place_a, n - place)")
    marked = with_frequency(lists)
    pairs = _pairs_in_lists(marked.where("frequent is null"), possible)

    # Linked sets differ in a fifth of their shingles at most, and share the other listed ones. If fewer than those are
    # frequent in one of the two, they share a rarer one. Sets with more frequent ones are listed further and meet again.
    for listed, wanted in zip(LISTED, LISTED[1:]):
        frequent = marked.where("frequent").drop("frequent")
        heavy = small_side(frequent.groupBy("id", "group", "n").count().where(f"20 * count > {listed - 4} * n").select("id", "group"))
        further = texts.join(heavy, "id").mapInArrow(
            _further_shingles(listed, wanted), "shingle long, id long, group long, n long, place int")
        again = frequent.join(heavy.select("id"), "id", "left_semi").select(*further.columns)
        marked = with_frequency(again.union(further))
        pairs = pairs.union(_pairs_in_lists(marked.where("frequent is null"), possible))

    # With all shingles listed, sets that share no rare one consist of frequent ones almost wholly.
    common = marked.where("frequent").groupBy("id", "n").count().where("5 * count >= 4 * n").select("id")
    # Here the first shared shingle is enough: nothing before it is in both sets.
    first = f"{enough('n_a - place_a')} and {enough('n - place')}"
    return pairs.union(_pairs_in_lists(marked.where("frequent").join(common, "id"), first)).distinct()


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count_links: bool = True) -> DataFrame:
    """One row (id, n_shingles, component_id, n_links) per document; components are the groups that links connect.

    A to Z count as lower case, words end at ASCII white space, and a text of one to four words is one shingle.
    ``component_id`` is the smallest id of the group. Documents without words are linked with nothing. Ids are
    integers and should be unique; a repeated row gets the same answer again, and a null id a null component.
    ``n_links`` is the number of other documents linked with this one, equal ones included, and null for a null id.
    Without ``count_links`` the column is left out.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = shared_copy(texts.mapInArrow(_describe, "id long, set long, n long"))
    own = shared_copy(sets.where("n > 0 and id is not null").groupBy("set").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.count_distinct("id").alias("copies")))

    listed = texts.where("id is not null").mapInArrow(_index, "shingle long, set long, place int")
    shared = (listed.groupBy("shingle").agg(F.min("set").alias("least"), F.max("set").alias("most"))
              .where("least < most").select("shingle"))
    index = listed.join(shared_copy(shared), "shingle").distinct().join(own, "set").select("shingle", "id", "n", "place")
    index = shared_copy(index)

    clusters = shared_copy(_clusters(index, own))
    within = _links_in_clusters(own, clusters, texts)
    across = _linked(_remaining_pairs(_open_lists(index, clusters), texts), index, texts)
    groups = connected_components(within.select(F.col("id").alias("a"), F.col("reached").alias("b")).union(across))

    named = own.join(groups, "id", "left")
    answers = [F.coalesce("component", "id").alias("group")]
    columns = [F.when(F.expr("n > 0 and id is not null"), F.col("group")).otherwise(F.col("id")).alias("component_id")]
    if count_links:
        copies = own.select(F.col("id").alias("b"), F.col("copies").alias("links"))
        both = across.union(across.select("b", "a")).join(copies, "b").select("a", "links")
        links = within.select("id", "links").union(both).groupBy("id").agg(F.sum("links").alias("links"))
        named = named.join(links, "id", "left")
        answers.append((F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
        columns.append(F.expr("case when id is not null then if(n > 0, links, 0) end").alias("n_links"))
    return sets.join(named.select("set", *answers), "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), *columns)

"""How the wording of each source differs from that of the other sources in its language.

A language keeps the terms that enough of its documents use. Every source, and the
language as a whole, gives each kept term a smoothed share in billionths. Sources are
compared pair by pair over all kept terms, and each source is told apart from its
language by the terms it uses more than usual.

Counting follows the chunks between white space, since most texts repeat the same
ones. Each block of documents counts its chunks per document. A chunk is split into
terms once, however many documents hold it, and its terms go back to the blocks, where
they give exact numbers of occurrences and of distinct documents. All arithmetic is on integers.

Between tasks, chunks and counts travel as compressed Arrow tables of many entries, which
costs far less than a row for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stemline.llm.words import word_blocks
from stemline.sources.tables import shared_copy, small_side

# A term: a longest run of ASCII letters and characters beyond ASCII. Only A to Z are lower-cased.
TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(ord("A"), ord("Z") + 1)}

# Text in a block of documents; a longer document is a block of its own.
BLOCK_BYTES = 32 << 20

# Chunks are dealt to one task for each so much text in the corpus.
SHARD_BYTES = 16 << 20

PAIRS = -1  # stands in for the shard of a block's counts per document
PARTS = "block long, shard int, content binary"
USES = "lang string, term string, n long, sources array<string>, counts array<long>"
NAMES = ["lang", "term", "n", "sources", "counts"]

# Entries of several blocks that are added up together.
ENTRIES_AT_ONCE = 2_000_000


def _packed(columns: dict) -> bytes:
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(content: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(content.as_buffer()).read_all()


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most about BLOCK_BYTES of text."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def _starts(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))


def _stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one stretch after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _chunk_counter(shards: int):
    """Count, per block, how often each document holds which chunk, and deal the block's distinct chunks to shards."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in _slices(batch)):
            split = pc.ascii_split_whitespace(part["text"].cast(pa.large_string()))
            coded = split.flatten().dictionary_encode()
            doc = np.repeat(np.arange(len(part)), pc.list_value_length(split).to_numpy())
            pairs, n = np.unique(coded.indices.to_numpy() * np.int64(len(part)) + doc, return_counts=True)
            chunk = pairs // len(part)
            rows = [(PAIRS, _packed({"doc": (pairs % len(part)).astype(np.int32), "chunk": chunk.astype(np.int32),
                                     "n": n.astype(np.int32)}))]
            rows.append((PAIRS, _packed({"lang": part["lang"], "source": part["source"]})))
            distinct = pa.table({"letters": coded.dictionary, "chunk": pa.array(np.arange(len(coded.dictionary)), pa.int32())})
            rows += _dealt(distinct, "letters", shards)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block] * len(rows), pa.int64()), "shard": pa.array([r[0] for r in rows], pa.int32()),
                "content": pa.array([r[1] for r in rows], pa.binary())})
            block += 1

    return count


def _dealt(table: pa.Table, key: str, shards: int) -> Iterator[tuple[int, bytes]]:
    """The rows of a table by shard, which follows from the key column alone, packed."""
    hashes = np.zeros(len(table), np.uint64)
    for block in word_blocks(table[key].combine_chunks()):
        hashes[block.first + np.flatnonzero(np.diff(block.starts))] = block.words
    shard = ((hashes >> np.uint64(1)) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    for rows in np.split(order, _starts(shard[order])[1:]) if len(order) else []:
        held = table.take(pa.array(rows))
        yield int(shard[rows[0]]), _packed({name: held[name] for name in held.schema.names})


def _split_chunks(parts: pa.Table) -> pa.Table:
    """Split every distinct chunk of a shard into terms, once, and give each block the terms of its chunks."""
    held = [_unpacked(content) for content in parts["content"]]
    coded = pa.concat_tables(held)["letters"].combine_chunks().dictionary_encode()
    terms = pa.array([TERMS.findall(c.translate(LOWER)) for c in coded.dictionary.to_pylist()], pa.list_(pa.string()))
    ends = np.cumsum([len(t) for t in held])
    contents = [_packed({"chunk": t["chunk"], "terms": terms.take(coded.indices[end - len(t):end])}) for t, end in zip(held, ends)]
    return pa.table({"of": parts["block"], "content": pa.array(contents, pa.binary())})


def _block_counts(block: pa.Table, split: pa.Table) -> pa.Table:
    """Occurrences and documents of each term per language and source in one block, from its chunks' terms."""
    contents = {t.schema.names[0]: t.combine_chunks() for t in map(_unpacked, block["content"])}
    docs, pairs = contents["lang"], contents["doc"]
    lang, source = (docs[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
    group_of_doc = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
    _, first_doc, group_of_doc = np.unique(group_of_doc, return_index=True, return_inverse=True)

    dictionary = pa.concat_tables(map(_unpacked, split["content"])) if len(split) else EMPTY
    terms = dictionary["terms"].combine_chunks()
    coded = terms.flatten().dictionary_encode()
    width = np.int64(max(len(coded.dictionary), 1))
    place = dictionary["chunk"].to_numpy()
    sizes, starts = np.zeros((2, len(place)), np.int64)
    sizes[place] = pc.list_value_length(terms).to_numpy()
    starts[place] = np.cumsum(sizes[place]) - sizes[place]

    doc, chunk, n = (pairs[c].to_numpy() for c in ("doc", "chunk", "n"))
    term = coded.indices.to_numpy()[_stretches(starts[chunk], sizes[chunk])]
    doc, n = np.repeat(doc, sizes[chunk]), np.repeat(n, sizes[chunk])
    used, at = np.unique(doc * width + term, return_inverse=True)
    n = np.bincount(at, n, len(used)).astype(np.int64)
    found, at = np.unique(group_of_doc[used // width] * width + used % width, return_inverse=True)
    group = pa.array(first_doc[found // width])
    return pa.table({
        "term": coded.dictionary.take(pa.array(found % width)),
        "lang": docs["lang"].take(group), "source": docs["source"].take(group),
        "n": np.bincount(at, n, len(found)).astype(np.int64), "n_docs": np.bincount(at, minlength=len(found))})


EMPTY = pa.table({"chunk": pa.array([], pa.int32()), "terms": pa.array([], pa.list_(pa.string()))})


def _term_counter(shards: int):
    """Count the terms of a block and deal them to shards."""
    def count(block: pa.Table, split: pa.Table) -> pa.Table:
        rows = list(_dealt(_block_counts(block, split), "term", shards))
        return pa.table({"shard": pa.array([r[0] for r in rows], pa.int32()),
                         "content": pa.array([r[1] for r in rows], pa.binary())})

    return count


def _added(tables: list[pa.Table], keys: list[str], values: list[str]) -> pa.Table:
    """Sums of the values per key over several tables."""
    sums = pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([(v, "sum") for v in values])
    return sums.rename_columns([c.removesuffix("_sum") for c in sums.schema.names])


def _term_adder(min_docs: int):
    """Add up a shard's terms over all blocks; those that enough documents of a language hold are kept."""
    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys = [], ["lang", "term", "source"]
        for content in (content for part in parts for content in part["content"]):
            held.append(_unpacked(content))
            if sum(map(len, held)) > ENTRIES_AT_ONCE + 2 * len(held[0]):
                held = [_added(held, keys, ["n", "n_docs"])]
        uses = _added(held, keys, ["n", "n_docs"])
        terms = _added([uses], keys[:2], ["n", "n_docs"]).filter(pc.field("n_docs") >= min_docs)
        kept = uses.join(terms.select(keys[:2]), keys[:2], join_type="inner", use_threads=False)
        columns = [("n", "sum"), ("source", "list"), ("n", "list")]
        of_term = kept.group_by(keys[:2], use_threads=False).aggregate(columns)
        yield from of_term.rename_columns(NAMES).to_batches()
        n_terms = terms.group_by("lang", use_threads=False).aggregate([("term", "count")])
        sizes = _added([kept], ["lang", "source"], ["n"]).join(n_terms, "lang", join_type="inner", use_threads=False)
        of_lang = sizes.group_by("lang", use_threads=False).aggregate([("term_count", "max"), *columns[1:]])
        yield from of_lang.add_column(1, "term", pa.nulls(len(of_lang), pa.string())).rename_columns(NAMES).to_batches()

    return add


def term_uses(docs: DataFrame, min_docs: int) -> DataFrame:
    """How often each language, and each of its sources, uses the terms that ``min_docs`` of its documents hold.

    One row per language and kept term: ``n`` in all, and ``counts`` in those ``sources`` that use it. Rows without a
    term hold sums over some of the terms: ``n`` is their number, and ``counts`` are all their uses per source.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    parts = shared_copy(docs.select("text", "lang", "source").mapInArrow(_chunk_counter(shards), PARTS))
    split = parts.where(F.col("shard") != PAIRS).groupBy("shard").applyInArrow(_split_chunks, "of long, content binary")
    counted = (parts.where(F.col("shard") == PAIRS).groupBy("block").cogroup(split.groupBy("of"))
               .applyInArrow(_term_counter(shards), "shard int, content binary"))
    return shared_copy(counted.groupBy("shard").applyInArrow(_term_adder(min_docs), USES))


def _shares(n: np.ndarray, all_n: np.ndarray, n_terms: int) -> np.ndarray:
    """Smoothed shares in billionths, rounded down, plus one.

    Divides three digits at a time, so that no step exceeds 64 bits.
    """
    part, whole = np.broadcast_arrays(n + 2, all_n + 2 * n_terms)
    share, part = part // whole, part % whole
    for _ in range(3):
        share, part = 1000 * share + 1000 * part // whole, 1000 * part % whole
    return share + 1


def _comparison(top_terms: int):
    """Compare sources over a batch of terms: sums for every two of them, and the leading terms of each."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                part = batch.filter(pc.equal(batch["lang"], lang))
                names, sizes = part["all_sources"][0].values, part["sizes"][0].values.to_numpy()
                n = np.zeros((len(part), len(names)), np.int64)
                row = np.repeat(np.arange(len(part)), pc.list_value_length(part["sources"]).to_numpy())
                n[row, pc.index_in(part["sources"].flatten(), names).to_numpy()] = part["counts"].flatten().to_numpy()
                n_terms = part["n_terms"][0].as_py()
                share = _shares(n, sizes, n_terms)
                usual = _shares(part["n"].to_numpy(), sizes.sum(), n_terms)
                for k, source in enumerate(names):
                    p = share[:, k]
                    yield _compared(lang, source, "pair", names, ((p[:, None] - share) ** 2 // (p[:, None] + share)).sum(axis=0))
                    telling = np.flatnonzero((n[:, k] > 0) & (p > usual))
                    value = (p - usual)[telling] ** 2 // (p + usual)[telling]
                    if len(value) > top_terms:  # all that tie with the last one stay
                        leading = value >= np.partition(value, -top_terms)[-top_terms]
                        telling, value = telling[leading], value[leading]
                    yield _compared(lang, source, "term", part["term"].take(pa.array(telling)), value)

    return compare


def _compared(lang: pa.Scalar, source: pa.Scalar, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = (pa.array([x] * len(values), pa.string()) for x in (lang.as_py(), source.as_py(), part))
    return pa.RecordBatch.from_arrays([*same, items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Rank, for every language and source, the other sources and the source's own terms by divergence.

    Returns (lang, source, part, item, value, rank). Part ``pair`` lists every other source of the language, part
    ``term`` the ``top_terms`` terms that the source uses more than its language does. Null texts, languages and
    sources count as empty ones. A source without terms takes part with equal shares; a language without terms in
    ``min_docs`` documents has only pairs, of value 0. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    uses = term_uses(docs, min_docs)
    totals = uses.where("term is null")
    sizes = (totals.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s"))
             .groupBy("lang", F.col("s.sources").alias("source")).agg(F.sum("s.counts").alias("size")))
    sources = shared_copy(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").na.fill(0, ["size"]))
    profile = (sources.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "size"))).alias("s"))
               .join(totals.groupBy("lang").agg(F.sum("n").alias("n_terms")), "lang")
               .select("lang", "n_terms", F.col("s.source").alias("all_sources"), F.col("s.size").alias("sizes")))
    values = "lang string, source string, part string, item string, value long"
    compared = uses.where("term is not null").join(small_side(profile), "lang").mapInArrow(_comparison(top_terms), values)
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = sources.join(others, "lang").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    found = compared.unionByName(pairs).where("part = 'term' or source <> item")
    sums = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return sums.withColumn("rank", F.row_number().over(best_first)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


# Reference SQL (DuckDB) for the same result.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents),
t AS (SELECT doc_id, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM d),
k AS (SELECT lang, term, count(*) AS n FROM t GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
s AS (SELECT DISTINCT lang, source FROM d),
c AS (SELECT lang, source, term, count(*) AS n FROM t GROUP BY ALL),
g AS (SELECT s.lang, s.source, k.term, coalesce(c.n, 0)::HUGEINT AS n, k.n::HUGEINT AS lang_n
      FROM s JOIN k ON s.lang = k.lang LEFT JOIN c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term),
p AS (SELECT lang, source, term, n,
      1 + 1000000000 * (n + 2) // (sum(n) OVER w + 2 * count(*) OVER w)::HUGEINT AS p,
      1 + 1000000000 * (lang_n + 2) // (sum(lang_n) OVER w + 2 * count(*) OVER w)::HUGEINT AS q
      FROM g WINDOW w AS (PARTITION BY lang, source)),
f AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS v
      FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(f.v, 0) AS v
      FROM s a JOIN s b ON a.lang = b.lang AND a.source <> b.source
      LEFT JOIN f ON f.lang = a.lang AND f.source = a.source AND f.item = b.source
      UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, v::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY v DESC, item))::INT AS rank
FROM r QUALIFY part = 'pair' OR rank <= 10
"""

"""How far the sources of a language differ in their choice of words.

Every (language, source) group gives each term of its language a smoothed share,
in whole billionths.  The divergence of two groups is a sum over all terms, which
a cube of tasks computes: a cell owns a block of groups, a block of groups to
compare them with, and a block of terms.  Slices of the shares are copied to the
cells that need them, each cell sums its part, and the parts are added up along
the term axis.  No task ever holds all terms of a group or all groups of a term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.session import scratch_path

#: Shares are whole numbers of this part of one.
UNIT = 1_000_000_000
#: Groups and terms that a block holds on average.
GROUP_BLOCK, TERM_BLOCK = 32, 8192
#: Different terms that a task counts before it passes them on.
HELD_TERMS = 150_000

# Letters A-Z become small; small letters and all bytes from 0x80 on stay; the rest parts terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of each term per ``lang`` and ``source``.

    ``docs`` has the columns lang, source and text.  Tasks add up their own
    documents first, so a frequent term travels once per task and source.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang, source, text in zip(langs, sources, batch.column(2).cast(pa.large_binary())):
                uses, docs = found.setdefault((lang, source), (Counter(), Counter()))
                terms = text.as_py().translate(_FOLD).split()
                held -= len(uses)
                uses.update(terms)
                docs.update(set(terms))
                held += len(uses)
                if held > HELD_TERMS:
                    yield from rows(found)
                    found, held = {}, 0
        yield from rows(found)

    def rows(found: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in found.items():
            n = len(uses)
            terms = pa.array(list(uses), pa.binary()).cast(pa.string())
            columns = [pa.repeat(lang, n), pa.repeat(source, n), terms, pa.array(list(uses.values()), pa.int64()), pa.array([docs[t] for t in uses], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term used ``n`` times, one added for each of the ``terms``; at least 1."""
    exact = lambda c: c.cast("decimal(28,0)")
    return F.lit(1) + F.call_function("div", exact(F.lit(UNIT)) * (n + 1), exact(F.greatest(total + terms, F.lit(1))))


def divergence(p: Column, q: Column) -> Column:
    """(p - q)² / q, rounded down."""
    return F.call_function("div", (p - q) * (p - q), q)


_PARTS = pa.schema([(c, pa.string()) for c in ("lang", "source", "item")] + [(c, pa.int64()) for c in ("value", "covered", "p0", "q0")])


def _cell(left: pa.Table, right: pa.Table) -> pa.Table:
    """One cell's part of the divergence of each left group from each right one.

    A row without a term holds a group's share for the terms that it never uses.
    ``covered`` counts the terms that the cell has summed.
    """
    if not len(left) or not len(right):
        return _PARTS.empty_table()
    terms = pa.chunked_array([*left["term"].chunks, *right["term"].chunks], pa.string()).combine_chunks().dictionary_encode()
    codes = terms.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    sides = []
    for table, code in ((left, codes[: len(left)]), (right, codes[len(left) :])):
        names = table["source"].combine_chunks().dictionary_encode()
        group, p = names.indices.to_numpy(), table["p"].to_numpy()
        unused = np.zeros(len(names.dictionary), np.int64)
        unused[group[code < 0]] = p[code < 0]
        shares = np.repeat(unused[:, None], len(terms.dictionary), axis=1)
        shares[group[code >= 0], code[code >= 0]] = p[code >= 0]
        sides.append((names.dictionary, unused, shares))
    (sources, p0, p), (others, q0, q) = sides
    values = [((row - q) ** 2 // q).sum(axis=1) for row in p]
    pairs = len(sources) * len(others)
    at, to = np.divmod(np.arange(pairs), max(1, len(others)))
    names = [pa.repeat(left["lang"][0], pairs), sources.take(pa.array(at)), others.take(pa.array(to))]
    return pa.table([*names, np.concatenate(values), np.full(pairs, len(terms.dictionary)), p0[at], q0[to]], schema=_PARTS)


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of each group from every other group of its language, over all terms."""
    widest = groups.groupBy("lang").agg(F.count("*").alias("groups"), F.max("terms").alias("terms")).agg(F.max("groups"), F.max("terms")).first()
    sides, layers = -(-(widest[0] or 1) // GROUP_BLOCK), max(1, -(-(widest[1] or 0) // TERM_BLOCK))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod(F.xxhash64("source"), F.lit(sides)).cast("int")
    layer = F.pmod(F.xxhash64("term"), F.lit(layers)).cast("int")
    used = shares.select("lang", "source", "term", "p", block.alias("block"), layer.alias("layer"))
    unused = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), "p0", block.alias("block"), all_of(layers).alias("layer"))
    slices = used.union(unused)
    cell = ["lang", "row", "col", "layer"]

    def copied(own: str, other: str) -> DataFrame:
        """The slices of groups on one side of the cells, copied along the other side."""
        columns = [F.col(c).alias(c) for c in ("lang", "source", "term", "p", "layer")]
        return slices.select(*columns, F.col("block").alias(own), all_of(sides).alias(other))

    sides_of_cells = copied("row", "col").groupBy(*cell).cogroup(copied("col", "row").groupBy(*cell))
    parts = sides_of_cells.applyInArrow(_cell, "lang string, source string, item string, value long, covered long, p0 long, q0 long")
    whole = parts.filter("source != item").groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value"), F.sum("covered").alias("covered"), F.max("p0").alias("p0"), F.max("q0").alias("q0")
    )
    # Terms that neither group uses add the same amount each.
    rest = (F.col("terms") - F.col("covered")) * divergence(F.col("p0"), F.col("q0"))
    return whole.join(groups.select("lang", "terms").distinct(), "lang").select("lang", "source", "item", (F.col("value") + rest).alias("value"))


def audit(docs: DataFrame, min_docs: int = 3, top: int = 200) -> DataFrame:
    """Each source's distance to the others of its language, and the terms that set it apart.

    Terms are runs of letters A-Z, lower-cased, and of characters from U+0080 on;
    a language keeps those found in ``min_docs`` of its documents.  ``part`` says
    what a row holds: 'pair' another source (``item``) and the divergence from it,
    'term' one of the ``top`` terms that the source uses more than its language
    does.  ``rank`` counts from 1 within a source and part, the largest ``value``
    first and equal ones by ``item``.

    NULL texts, languages and sources count as empty strings.  Repeated rows
    count as documents of their own, and other columns play no part.  A language
    without terms has divergences of 0.
    """
    spark = docs.sparkSession
    plain = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")])
    term = Window.partitionBy("lang", "term")
    kept = (
        term_counts(plain)
        .withColumn("_docs", F.sum("docs").over(term))
        .withColumn("lang_n", F.sum("n").over(term))
        .withColumn("first", F.col("source") == F.min("source").over(term))
        .filter(F.col("_docs") >= min_docs)
    )
    path = scratch_path(spark, "source-terms")
    kept.select("lang", "source", "term", "n", "lang_n", "first").write.parquet(f"{path}/terms")
    kept = spark.read.parquet(f"{path}/terms")

    by_group = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("firsts"))
    by_lang = by_group.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("firsts").alias("terms"))
    groups = plain.select("lang", "source").distinct().join(by_group, ["lang", "source"], "left").join(by_lang, "lang", "left")
    groups = groups.fillna(0, ["total", "lang_total", "terms"])
    groups.withColumn("p0", share(F.lit(0), F.col("total"), F.col("terms"))).drop("firsts").write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    columns = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    pairs = _pairs(shares, groups).withColumn("rank", place)
    return columns(pairs, "pair").union(columns(typical.withColumn("rank", place).filter(F.col("rank") <= top), "term"))

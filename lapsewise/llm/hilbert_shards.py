"""Shards cut from a Hilbert curve over several metadata dimensions.

Each dimension is quantised into 2**BITS cells of about equal row counts.  Rows
are ordered by their cell's place on the curve and cut into runs, so that every
shard, and every file in it, spans a small box in all dimensions at once and
a reader can skip files by the minimum and maximum of any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.operators.ranking import global_positions

#: Bits for each dimension; the curve has 2 ** (BITS * dimensions) cells, 4096 for three.
BITS = 4


def text_cuts(rows: DataFrame, name: str, cells: int) -> list[str]:
    """The strings at which a text column is cut into ``cells`` parts of about equal row counts.

    Whole strings are compared.  They are counted first, so the running total
    has one row for each different string.
    """
    sizes = rows.filter(F.col(name).isNotNull()).groupBy(name).agg(F.count("*").alias("_n"))
    order = Window.orderBy(name)
    middle = F.sum("_n").over(order) - F.col("_n") / 2
    parts = sizes.select(name, F.floor(middle * cells / F.sum("_n").over(Window.partitionBy())).alias("_part"))
    # The first string of each part but the lowest is a cut, so there are fewer cuts than parts.
    return [r[0] for r in parts.withColumn("_last", F.lag("_part", 1, 0).over(order)).filter("_part > _last").select(name).collect()]


def curve(spark: SparkSession, dims: int, bits: int = BITS) -> DataFrame:
    """The Hilbert curve: every cell's ``_cell`` code and its place ``_place`` on the curve.

    ``_cell`` holds the coordinates as digits of base 2**bits.  Descending bit
    planes are rotated and reflected, then the axes are Gray-coded and their
    bits interleaved.  The table has 2**(bits * dims) rows, whatever the data.
    """
    if bits * dims > 18:
        raise ValueError("at most 18 bits in all, so that the curve's table stays small")
    mask = (1 << bits) - 1
    axes = F.array(*[F.shiftright("id", bits * (dims - 1 - i)).bitwiseAND(mask).cast("int") for i in range(dims)])
    planes = range(bits - 1, 0, -1)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in planes for i in range(dims)])
    turn = """aggregate(_steps, _axes, (a, s) -> if(a[s.i] & s.q != 0,
        transform(a, (v, j) -> if(j = 0, v ^ (s.q - 1), v)),
        transform(a, (v, j) -> if(s.i > 0 and (j = 0 or j = s.i), v ^ ((a[0] ^ a[s.i]) & (s.q - 1)), v))))"""
    gray = "transform(_axes, (v, j) -> aggregate(slice(_axes, 1, j + 1), 0, (x, y) -> x ^ y))"
    flips = " ^ ".join(f"if(_axes[{dims - 1}] & {1 << b} != 0, {(1 << b) - 1}, 0)" for b in planes)
    place = " + ".join(
        f"(cast((_axes[{i}] >> {b}) & 1 as bigint) << {b * dims + dims - 1 - i})" for b in range(bits) for i in range(dims)
    )
    return (
        spark.range(1 << (bits * dims))
        .select(F.col("id").alias("_cell"), axes.alias("_axes"), steps.alias("_steps"))
        .withColumn("_axes", F.expr(turn))
        .withColumn("_axes", F.expr(gray))
        .withColumn("_flip", F.expr(flips or "0"))
        .withColumn("_axes", F.expr("transform(_axes, v -> v ^ _flip)"))
        .select("_cell", F.expr(place).alias("_place"))
    )


def quantise(rows: DataFrame, dims: list[str], bits: int = BITS) -> Column:
    """The cell code of a row: for each numeric or text column its quantile among 2**bits.

    The cut points, at most 2**bits - 1 for each dimension, are the only values
    that reach the driver.  NULL counts as the lowest value.
    """
    share = [i / (1 << bits) for i in range(1, 1 << bits)]
    text = [d for d in dims if dict(rows.dtypes)[d] == "string"]
    cuts = {d: text_cuts(rows, d, 1 << bits) for d in text}
    if len(text) < len(dims):
        cuts |= rows.select(*[F.percentile_approx(d, share).alias(d) for d in dims if d not in text]).first().asDict()
    cell = F.lit(0).cast("long")
    for d in dims:
        above = F.lit(0)
        for cut in sorted(set(cuts[d] or [])):
            above = above + F.when(F.col(d) >= cut, 1).otherwise(0)
        cell = cell * (1 << bits) + above
    return cell


def assign_shards(
    docs: DataFrame, dims: dict[str, Column], shards: int = 16, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Gives each row a shard; row counts of shards differ by one at most.

    ``dims`` names numeric or text expressions over ``docs``.  Rows of one cell follow
    each other by text, so equal texts with equal metadata stay together, then
    by id.  Returns the id, ``size`` (UTF-8 bytes of the text plus one; NULL has
    none), ``text_crc32``, ``curve_place``, ``shard`` and ``slot`` (from 0 in
    each shard).  Repeated rows each get a slot of their own.
    """
    names = [f"_dim{i}" for i in range(len(dims))]
    kinds = docs.select(*[d.alias(n) for d, n in zip(dims.values(), names)]).dtypes
    metadata = [(d if kind == "string" else d.cast("double")).alias(n) for d, (n, kind) in zip(dims.values(), kinds)]
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(
        docs[id_col].alias(id_col),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"),
        *metadata,
    )
    placed = rows.withColumn("_cell", quantise(docs.select(*metadata), names)).join(F.broadcast(curve(docs.sparkSession, len(dims))), "_cell")
    placed = placed.select(id_col, "size", "text_crc32", "_text", F.col("_place").alias("curve_place"))
    order = [F.col("curve_place"), F.col("_text"), F.col(id_col)]
    at = global_positions(placed, order).withColumn("_at", F.col("_position") - 1)
    shard = F.expr(f"(_at * {shards}) div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (
        at.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_at") - first)
        .select(id_col, "size", "text_crc32", "curve_place", "shard", "slot")
    )


def document_dims(docs: DataFrame) -> dict[str, Column]:
    """The dimensions that readers of documents filter by: source, language and length."""
    return {"source": docs["source"], "lang": docs["lang"], "n_chars": docs["n_chars"]}


def write_shards(docs: DataFrame, path: str, dims: dict[str, Column], shards: int = 16, id_col: str = "doc_id") -> None:
    """Writes the documents in one folder for each shard, in curve order; ids must be unique.

    Each file then has narrow minima and maxima in its footer for every
    dimension.
    """
    placed = assign_shards(docs, dims, shards, id_col).select(F.col(id_col).alias("_id"), "shard", "slot")
    joined = docs.join(placed, docs[id_col].eqNullSafe(placed["_id"])).drop("_id")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined.repartitionByRange(max(n, shards), "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

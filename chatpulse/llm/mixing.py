"""Mix sources to target weights by systematic sampling of whole documents.

Every document of a source expects the same number of copies: its source's target size over its
source's size. The expected copies are summed along the source, one random offset per source is
added, and a document is taken once for every whole number that the running sum crosses at it.
Documents lie in order of size, so what is taken stays within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatpulse.llm.ordering import row_hash, running_sum
from chatpulse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Expected copies are whole multiples of 2 ** -24, so that their sums are exact in any order.
FRACTION_BITS = 24

#: Parts into which the documents of one source and like size are split.
PARTS = 16


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``weight`` and ``source_size``.

    The targets share ``share`` times the total size by weight. None exceeds ``most`` times its
    source's size; what a capped source can't take goes to the others by weight. All targets are
    then the smaller of the cap and ``level * weight``; the level is the largest of those found by
    taking the sources with the smallest cap per weight as capped.
    """
    cap = most * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), "weight", "_source")
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    total = share * F.sum("source_size").over(everywhere)
    level = (total - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("_level", level)
        .withColumn("target", F.least(cap, F.max("_level").over(everywhere) * F.col("weight")).cast("double"))
        .drop("_level")
    )


def mix_sources(
    docs: DataFrame, source: str, size: str, weights: list[float], share: float = 1.0, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    Sources in order of their names, null last, weigh ``weights``, repeated as often as needed.
    Returns the rows of ``docs`` with ``source_size``, ``target`` and ``copies``; columns of these
    names are replaced. Null sources form one source, a null size counts as 0, and documents of a
    source without any size are taken 0 times. An empty table gives an empty result.
    """
    kept = docs.drop("source_size", "target", "copies")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("_row"),
        F.struct(F.col(source).alias("name")).alias("_source"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
        row_hash(kept, seed).alias("_tie"),
    )
    totals = rows.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("_source.name").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    targets = capped_targets(totals.withColumn("weight", weight), share, most)
    rate = F.round(F.col("target") / F.greatest("source_size", F.lit(1)) * 2**FRACTION_BITS).cast("long")
    rows = rows.join(targets.withColumn("_rate", rate).drop("weight"), "_source")
    octave = F.floor(F.log2(F.col("_size") + 1) * 8)
    rows = rows.withColumn("_bucket", F.struct(octave.alias("size"), F.pmod("_tie", F.lit(PARTS)).alias("part")))
    order = [F.col("_size"), F.col("_tie")]
    rows = running_sum(rows, F.col("_rate"), ["_source"], "_bucket", order, "_through")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("_source")), F.lit(2**FRACTION_BITS))
    crossed = lambda point: F.shiftright(point + offset, FRACTION_BITS)
    copies = crossed(F.col("_through")) - crossed(F.col("_through") - F.col("_rate"))
    return rows.select("_row.*", "source_size", "target", copies.cast("int").alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Emit each row as many times as its ``copies`` say, without the columns of the mix."""
    rows = mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.drop("_copy", "copies", "source_size", "target")


def documents_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mixed = mix_sources(docs, "source", "size", [3, 1, 2], share=1.5, most=2.0)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")

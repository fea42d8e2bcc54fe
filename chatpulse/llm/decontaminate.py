"""Find passages of benchmark items in documents, exactly.

A window is as many consecutive words of an item as a match needs. A document can hold a window
only if it holds the window's rarest word, so windows are filed under that word alone. A word of a
document fetches the windows filed under it; the word's place in the window fixes where the window
would start, windows that would not fit in the document are dropped, and the rest are compared
word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.url_filter import LOWER, UPPER
from chatpulse.sources.storage import shared_folder
from chatpulse.sources.tables import read_table

#: Everything in lower-cased ASCII but letters and digits separates words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Windows are sent to all executors if their texts take no more bytes than this; else Spark
#: shuffles both sides of the join.
BROADCAST_BYTES = 32 << 20


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; an empty string stands where it begins or ends between words."""
    return F.split(F.translate(text, UPPER, LOWER), BETWEEN_WORDS)


def item_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Each item's windows: ``item``, ``words`` (joined by a space), ``length``, ``keys``.

    An item with fewer words than ``size`` is one window; an item without words has none.
    """
    words = F.array_remove(words_of(F.col(text)), "")
    length = F.least(F.size("_words"), F.lit(size))
    return (
        items.select(F.col(item_id).cast("string").alias("item"), words.alias("_words"))
        .where(F.size("_words") > 0)
        .select("item", "_words", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("_words") - length + 1)).alias("_at"))
        .select("item", "length", F.array_join(F.slice("_words", F.col("_at"), F.col("length")), " ").alias("words"))
        .distinct()
    )


def find_items(
    docs: DataFrame, text: str, items: DataFrame, item_id: str, item_text: str, size: int = 10
) -> DataFrame:
    """All places where a window of an item occurs, as ``item``, ``start`` and ``length`` in words.

    Returns the columns of ``docs`` other than ``text`` with one row per place and item. A-Z count
    as a-z. Null and empty texts hold nothing; a null item id gives a null ``item``.
    """
    shared_folder(docs.sparkSession)
    windows = item_windows(items, item_id, item_text, size).checkpoint()
    n_bytes = windows.agg(F.coalesce(F.sum(F.octet_length("words") + 64), F.lit(0))).first()[0]
    sent = F.broadcast if n_bytes <= BROADCAST_BYTES else lambda table: table

    texts = windows.select("words", "length").distinct()
    placed = texts.select("words", "length", F.posexplode(F.split("words", " ")).alias("offset", "key"))
    seen = docs.select(F.explode(words_of(F.col(text))).alias("key")).join(sent(placed.select("key").distinct()), "key")
    counts = seen.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.struct("n", "key", "offset")
    filed = (
        placed.join(counts, "key")
        .groupBy("words", "length")
        .agg(F.count(F.lit(1)).alias("known"), F.min_by(F.struct("key", "offset"), rarity).alias("_first"))
        .where("known = length")
        .select("words", "length", "_first.key", "_first.offset")
        .checkpoint()
    )

    kept = [F.col(f"`{c}`") for c in docs.columns if c != text]
    start = F.col("_at") - F.col("offset")
    passage = F.array_join(F.slice("_words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " ")
    found = (
        docs.select(F.struct(*kept).alias("_doc"), words_of(F.col(text)).alias("_words"))
        .select("_doc", "_words", F.posexplode("_words").alias("_at", "key"))
        .join(sent(filed), "key")
        .where((start >= 0) & (start + F.col("length") <= F.size("_words")))
        .where(passage == F.col("words"))
        .select("_doc", "words", start.alias("start"), "length")
    )
    return found.join(sent(windows.select("words", "item")), "words").select("_doc.*", "item", "start", "length")


def contamination(
    docs: DataFrame, doc_id: str, text: str, items: DataFrame, item_id: str, item_text: str, size: int = 10
) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside any window found) and ``items``.

    Documents are told apart by id and text, so repeated rows each get their result. ``items`` is
    sorted; for a clean, null or empty text it is empty.
    """
    docs = docs.select(F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")).alias("_doc"), F.col(text).alias("_text"))
    places = find_items(docs, "_text", items, item_id, item_text, size)
    inside = F.transform("_spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))
    hits = (
        places.groupBy("_doc")
        .agg(F.collect_set(F.struct("start", "length")).alias("_spans"), F.collect_set("item").alias("items"))
        .select("_doc", F.size(F.array_distinct(F.flatten(inside))).cast("long").alias("n_hit"), F.sort_array("items").alias("items"))
    )
    none = F.array().cast("array<string>")
    return (
        docs.select("_doc", F.coalesce(F.size(F.array_remove(words_of(F.col("_text")), "")), F.lit(0)).cast("long").alias("n_words"))
        .join(hits, "_doc", "left")
        .select(
            F.col("_doc.id").alias(doc_id),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", none).alias("items"),
        )
    )


def documents_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten words in a row of a benchmark item, and how much of them."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = contamination(docs, "doc_id", "text", items, "item_id", "text")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "items",
    )

"""From raw documents to shuffled training shards.

Five stages, each a function of (session, documents, data folder): leave out texts in no known
language, keep one of each group of near copies, leave out documents with benchmark passages, mix the
sources by weight, and deal the result into shards. ``run`` writes each stage's result to the shared
folder and reads it again, so a lost executor repeats a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.decontaminate import find_items
from chatpulse.llm.language import UNKNOWN, fit_language_model, predict_language
from chatpulse.llm.mixing import mix_sources, repeat_rows, word_count
from chatpulse.llm.near_duplicates import near_duplicates
from chatpulse.llm.ordering import row_hash
from chatpulse.llm.sharding import assign_shards
from chatpulse.operators.cleaning import one_per_key
from chatpulse.sources.storage import run_folder
from chatpulse.sources.tables import read_table

#: A language less likely than this is as good as unknown.
LEAST_SCORE = 0.3

SHARDS = 40


def whole_row(docs: DataFrame) -> Column:
    """All columns in one, ``doc``, so that none clashes with a column that a stage adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def identity() -> Column:
    """Tells documents apart by id and text, as ids can repeat or be null. Null ids come last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text")).alias("key")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus' own labels teach; null and letterless texts go."""
    rest = docs.select(whole_row(docs.drop("text")), "text")
    judged = predict_language(rest, "text", fit_language_model(docs, "text", "lang"))
    own = [F.col("text" if c == "text" else f"doc.`{c}`") for c in docs.columns]
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(own)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id of each group of near copies; repeated rows become one."""
    keyed = docs.select(whole_row(docs), identity(), "text")
    found = run_folder(spark, "near-copies")
    near_duplicates(keyed, "key", "text").where("key != class_id").select("key").write.parquet(found)
    others = spark.read.parquet(found)
    # Documents without copies, which are most, are not shuffled.
    pick = lambda rows: rows.join(others, "key", "left_anti").dropDuplicates(["key"])
    return one_per_key(keyed.drop("text"), ["key"], pick, also=others).select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item."""
    items = read_table(spark, data_dir, "benchmark")
    keyed = docs.select(whole_row(docs), identity(), "text")
    found = find_items(keyed.select("key", "text"), "text", items, "item_id", "text")
    return keyed.join(found.select("key").distinct(), "key", "left_anti").select("doc.*")


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents, some twice and some not at all, half as many words again as came in."""
    sized = docs.select(whole_row(docs), "source", word_count(F.col("text")).alias("words"), row_hash(docs).alias("tie"))
    return repeat_rows(mix_sources(sized, "source", "words", [3, 1, 2], share=1.5)).select("doc.*")


def shuffled_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their shard and their slot in it."""
    return assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("mix", weighted_mix),
    ("shards", shuffled_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

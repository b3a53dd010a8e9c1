"""From raw documents to training tokens: five stages, each written before the next one reads.

Every stage is a function of ``(spark, docs, folder)``. All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm import (
    byte_bpe,
    decontaminate,
    jaccard_join,
    language,
    queries,
    substrings,
)
from storeroom.session import checkpoint_root, work_folder


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any language; fill a missing ``lang`` with the one found.

    NULL texts and texts without a letter have none. If no row names a language, none can be
    learned, and all texts with a letter stay.
    """
    checkpoint_root(spark)
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(docs, model)
    return (found.where("lang_pred <> 'und'").withColumn("lang", F.coalesce("lang", "lang_pred"))
            .select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies, and one row for each id.

    Rows without an id can't be named as copies and stay.
    """
    checkpoint_root(spark)
    first = (jaccard_join.near_copies(docs).where("doc_id = component_id")
             .select("doc_id").distinct())
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut word sequences that stand earlier; a document with nothing left goes.

    Texts without a word, NULL included, stay as they are.
    """
    found = substrings.remove_repeats(docs)
    return (found.where("n_removed < n_words or n_words = 0")
            .withColumn("text", F.when(F.col("n_removed") > 0, F.decode("kept", "UTF-8"))
                        .otherwise(F.col("text")))
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text"))
                        .otherwise(F.col("n_chars")).cast("long"))
            .select(*docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table.

    Documents without an id are told apart by their text; NULL and empty texts stay.
    """
    items = decontaminate.split_answer(queries.table(spark, folder, "benchmark"))
    key = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    leaks = decontaminate.find_leaks(docs.select(key.alias("doc_id"), "text"), items).select(
        F.col("doc_id").alias("_key")).distinct()
    return docs.join(leaks, key == F.col("_key"), "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text.

    NULL and empty texts have no tokens.
    """
    tokens = byte_bpe.encode_and_decode(docs, queries.ranks_path())
    same = F.col("decoded") == F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return tokens.select("doc_id", "lang", "source", "tokens",
                         F.size("tokens").cast("long").alias("n_tokens"), same.alias("exact"))


STAGES = [
    ("languages", keep_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result of the last one.

    Each result is a Parquet table in the session's shared work folder.
    """
    docs = queries.table(spark, folder, "documents")
    out = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

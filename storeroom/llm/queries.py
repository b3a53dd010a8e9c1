"""The corpus operators, each applied to the tables of a folder with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.llm import (
    byte_bpe,
    collocations,
    decontaminate,
    jaccard_join,
    language,
    licenses,
    neighbours,
    quality,
    resampling,
    substrings,
    suffixes,
    toxicity,
    url_filter,
)
from storeroom.session import checkpoint_root

#: Hosts and paths that a crawl keeps or leaves out.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NEIGHBOURS = 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # operators that checkpoint need the shared folder
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def ranks_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in the documents."""
    return licenses.scan_licenses(table(spark, folder, "documents"),
                                  licenses.sentence_table(spark))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted, evidence."""
    docs = table(spark, folder, "documents")
    learned = table(spark, folder, "labels").where(~held_out())
    found = toxicity.score_toxicity(docs, toxicity.learn_examples(docs, learned))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-copy group of every document."""
    return jaccard_join.near_copies(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th vector."""
    vectors = neighbours.usable_vectors(table(spark, folder, "embeddings"))
    return neighbours.search_vectors(neighbours.index_vectors(vectors, NEIGHBOURS),
                                     vectors.where("vec_id % 20 = 0"), NEIGHBOURS)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without word sequences that stand earlier."""
    found = substrings.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2("kept", 256).alias("kept_sha256"), "starts", "lengths")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the evidence."""
    items = decontaminate.split_answer(table(spark, folder, "benchmark"))
    return decontaminate.find_leaks(table(spark, folder, "documents"), items)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages"), rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, languages."""
    docs = table(spark, folder, "documents")
    model = language.learn_languages(docs.where(~held_out()))
    return language.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        "languages")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte sequences of documents with smaller ids."""
    found = suffixes.remove_shared_bytes(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed",
                        F.size("starts").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), "starts", "lengths")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    tokens = byte_bpe.encode_and_decode(docs, ranks_path())
    ids = F.to_json("tokens")
    return tokens.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.substring(ids, F.lit(2), F.length(ids) - 2), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the longer documents, drawn for likeness to the benchmark's texts."""
    return resampling.resample(table(spark, folder, "documents"),
                               table(spark, folder, "benchmark"), percent=25)


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words of each language."""
    return collocations.mine_collocations(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = table(spark, folder, "documents")
    third = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    machine = quality.learn_quality(docs, table(spark, folder, "labels").where(~third),
                                    metadata=("n_chars",))
    return quality.score_quality(docs, machine, metadata=("n_chars",)).select(
        "doc_id", third.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))

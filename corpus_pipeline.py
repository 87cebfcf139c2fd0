"""From raw documents to token files in five stages.

``run(spark, data_dir)`` applies them in order.  Each stage gets what the one before
kept, written as Parquet; all but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idledger.llm import grammar, language, mixing, phrases, queries, simhash
from idledger.llm.common import read, saved
from idledger.session import new_run_dir

LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no language well.

    If no document has a ``lang`` to learn from, all those with letters stay.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(docs, model)
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words in benchmark passages."""
    found = phrases.phrase_matches(docs, read(spark, data_dir, "benchmark"))
    return found.where(~phrases.is_contaminated(phrases.hit_words(), F.col("n_words"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target shares."""
    key = F.xxhash64("text")
    sizes = saved(docs.select("doc_id", key.alias("text_hash"), "source", mixing.word_count().alias("size")), "sizes")
    copies = mixing.take_copies(sizes, saved(mixing.source_targets(sizes), "targets")).where("copies > 0")
    copies = saved(copies.select("doc_id", "text_hash", "copies").dropDuplicates(["doc_id", "text_hash"]), "copies")
    same = docs["doc_id"].eqNullSafe(copies["doc_id"]) & (key == copies["text_hash"])
    repeated = docs.join(copies, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), copies["copies"])))
    return repeated.select(*(docs[c] for c in docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return where each document is in them."""
    path = new_run_dir(spark, "token-ids")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    grammar.write_ids(docs, path, vocabulary, queries.END_ID, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return grammar.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("drop_contaminated", drop_contaminated),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs

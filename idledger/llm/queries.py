"""Corpus jobs over the tables of a folder: each reads whole tables and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idledger.llm import alignment, classes, collocations, grammar, language, minhash, mixing, phrases, pii, runindex, simhash, suffixtree, warc
from idledger.llm.common import read, saved
from idledger.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
ALIGNED = "byte_bpe_50k.json", "piece_bpe_32k.model"
END_ID = 2
LEAST_REVISIT = 1000  # bytes; smaller payloads are stored each time


def _parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the strings of 400 bytes or more that the corpus repeats."""
    return runindex.removed_bytes(read(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place and checksum in grammar-compressed token files, as read back from them."""
    path = new_run_dir(spark, "token-ids")
    grammar.write_ids(read(spark, data_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID, _parts(spark))
    return grammar.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates that it belongs to."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def edit_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How MinHash fingerprints rate a half-edited copy of each document, and the next document."""
    return minhash.edit_likeness(read(spark, data_dir, "documents"), _parts(spark))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = pii.with_spans(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    own = F.filter("pii", lambda s: s["kind"].isin("email", "ip", "card", "phone"))

    def count(kind):
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("email"), count("ip"), count("card"), count("phone"), F.sha2(listed(own), 256).alias("base_sha256"), listed("pii").alias("spans"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives, repeated payloads as revisits, and what the archives say of them."""
    path = new_run_dir(spark, "warc")
    warc.write_archive(warc.page_records(read(spark, data_dir, "pages"), LEAST_REVISIT), path)
    records = warc.read_archive(spark, path)
    is_response = F.col("record_type") == "response"

    def page(column):
        return F.regexp_extract(column, r"(-?\d+)$", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(is_response, F.length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(is_response, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents' words inside 13-word passages of benchmark items."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = phrases.phrase_matches(docs, read(spark, data_dir, "benchmark")).drop("text")
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    rows = found.select("doc_id", "n_words", phrases.hit_words().alias("n_hit"), items.alias("items"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       phrases.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that never saw a third of them."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    model = language.train(docs.where("not held_out"))
    return language.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    docs = saved(docs, "sizes")
    mixed = mixing.take_copies(docs, saved(mixing.source_targets(docs), "targets"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the sequences of 35 words or more that the corpus repeats."""
    return suffixtree.removed_words(read(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its pairs are in the corpus."""
    paths = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED)
    found = alignment.aligned(read(spark, data_dir, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a class-based language model that never saw a fifth of them."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 1, F.lit(False))
    docs = read(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("learn"))
    return classes.scored(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together best."""
    return collocations.collocations(read(spark, data_dir, "documents"))

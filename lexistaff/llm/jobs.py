"""The corpus operators applied to the tables of a folder, each a job of (spark, folder).

They read ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding, label). Tokenizer files lie in the folder that the
environment variable TOKENIZER_DIR names, on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexistaff.llm import curve_neighbours, graph_dedup, language, license_scan, mixing, packing, phrases, pseudonyms, shingle_join, token_counts, url_filter, warc
from lexistaff.llm.components import saved
from lexistaff.workspace import output_dir

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
PSEUDONYM_KEY = "spark.lexistaff.pseudonymKey"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms; set it for real data, else anyone with this library can undo them."""
    return spark.conf.get(PSEUDONYM_KEY, "not a secret")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, pseudonym_key(spark), replaced="n_values")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that fits each page's url, and its verdict."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return graph_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.taken_words(mixing.mix_sources(_table(spark, folder, "documents")))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens in as few sequences of 2,048 as best fit finds; the ids as a checksum."""
    pieces = packing.tokenized_pieces(_table(spark, folder, "documents"), tokenizer_path())
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(saved(checked, "packing-pieces"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by three quarters or more."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def license_scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence, and the licences that lines of others name."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones; the rest are held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_path())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return curve_neighbours.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store every page in web archives, equal ones once, and list what the archives hold.

    Digests of pages stored in full are taken from the payloads read back; revisits state theirs."""
    path = output_dir(spark, "page-archives")
    warc.write_archives(warc.page_records(_table(spark, folder, "pages")), path)
    stored = warc.read_archives(spark, path).where(F.col("record_type") == "response")
    revisits = warc.read_archives(spark, path, payloads=False).where(F.col("record_type") == "revisit")
    full = stored.withColumn("payload_digest", F.sha1("payload")).withColumn("payload_length", F.length("payload").cast("long"))
    return full.union(revisits).select(
        warc.page_of("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type", warc.page_of("refers_to").alias("refers_to"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that are most typical of each language's documents."""
    return phrases.collocations(_table(spark, folder, "documents"))

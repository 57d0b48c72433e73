"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept and returns the columns of
``documents``; the last returns the packed pieces. ``run`` stores the result of every
stage and starts the next from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lexistaff.llm import jobs, language, mixing, packing, pseudonyms, shingle_join
from lexistaff.llm.components import keyed, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those too far from every language of the corpus."""
    # The other columns travel as one, so that none is taken for a column of the verdict.
    others = [f"`{c}`" for c in docs.columns if c != "text"]
    judged = language.identify(docs.select("text", F.struct(*others).alias("others")), language.train(docs), keep=True)
    return judged.where(~F.col("rejected")).select("text", "others.*").select(*(f"`{c}`" for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, null last."""
    row = "_row"
    while row in map(str.lower, docs.columns):
        row += "_"
    rows = keyed(docs, row, "pipeline-rows")
    groups = shingle_join.near_duplicates(rows, row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    return rows.join(kept, row, "left_semi").select(*(f"`{c}`" for c in docs.columns))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms."""
    return _counted(pseudonyms.pseudonymize(docs, jobs.pseudonym_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight asks for, repeating documents of small sources."""
    return _counted(mixing.mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and place them in sequences of 2,048 tokens, ids included."""
    return packing.pack(saved(packing.tokenized_pieces(docs, jobs.tokenizer_path()), "pipeline-pieces"))


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs

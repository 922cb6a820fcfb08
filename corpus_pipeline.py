"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept. They are written to
the cluster's shared folder between stages, so a lost executor or a failed
stage costs no more than that stage's own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statforge.llm.exact_dedup import exact_duplicates
from statforge.llm.packing import pack
from statforge.llm.quality import keep_good
from statforge.llm.queries import PACKED_END_ID, word_tokenizer
from statforge.llm.secrets import redact_secrets
from statforge.llm.simhash import near_duplicates
from statforge.llm.storage import keep_listed, new_folder
from statforge.sources.partitioned import remove_own


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short or mostly repeat themselves."""
    return keep_good(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts keep the one with the largest id."""
    return keep_listed(docs, exact_duplicates(docs).where("kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts with nearly equal SimHash fingerprints keep the one with the smallest id."""
    return keep_listed(docs, near_duplicates(docs).where("doc_id <=> component_id"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blot out credentials; every document stays."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the token ids of all texts into training sequences."""
    return pack(docs, word_tokenizer(), PACKED_END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces.

    What a stage kept is deleted once the next has been written. A table
    without documents gives no pieces.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        folder, found = new_folder(spark, name.replace(" ", "-")), stage(spark, docs, sf_dir)
        found.write.parquet(folder)
        docs = spark.read.schema(found.schema).parquet(folder)
        if before:
            remove_own(spark, before)
        before = folder
    return docs

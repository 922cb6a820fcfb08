"""The operators over the tables of a folder, ready to run by name.

Each function takes the session and the folder, applies one operator with
production parameters to every row of ``documents.parquet`` (vector codes: of
``embeddings.parquet``) and returns its result.
Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.llm.chunked_encoding import encoding_digests
from statforge.llm.exact_dedup import exact_duplicates
from statforge.llm.language_model import scores
from statforge.llm.licenses import license_report
from statforge.llm.mixing import cycled_weights, mix
from statforge.llm.packing import pack
from statforge.llm.quality import quality_report
from statforge.llm.repeats import remove_repeats
from statforge.llm.secrets import secret_report
from statforge.llm.simhash import near_duplicates
from statforge.llm.spelling import count_words, group_variants
from statforge.llm.token_files import read_token_files, write_token_files
from statforge.llm.vector_codes import compress, error_by_label

#: The id that ends a document in the token files, and in packed sequences.
FILE_END_ID = 2
PACKED_END_ID = 1
#: Weights of the sources in the training mixture, repeating.
SOURCE_WEIGHTS = 3, 1, 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    return near_duplicates(_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is worth training on."""
    return quality_report(_documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials."""
    return secret_report(_documents(spark, folder))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return license_report(_documents(spark, folder))


def encoding_check(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encoding_digests(_documents(spark, folder), word_tokenizer())


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as flat token files and return what they hold of every document."""
    return read_token_files(*write_token_files(_documents(spark, folder), byte_tokenizer(), FILE_END_ID))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every text under a model of six sevenths of them, dealt out by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return scores(_documents(spark, folder), held_out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also stands elsewhere in the corpus, what is left of it, and a digest of that.

    A span may begin or end within a character; what is left of it shows as U+FFFD in ``text``.
    """
    return remove_repeats(_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy of its text that stays, and how many there are."""
    return exact_duplicates(_documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    return pack(_documents(spark, folder), word_tokenizer(), PACKED_END_ID, with_ids=False)


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mixture of one and a half times the corpus takes from every document."""
    docs = _documents(spark, folder)
    return mix(docs, cycled_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, how far it is from the vector, and a digest of the codebooks."""
    codes, books = compress(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return error_by_label(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every common enough word of the corpus, the words one letter away, and which of them it is a variant of."""
    return group_variants(count_words(_documents(spark, folder)))

"""Corpus preparation: from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last return
the columns of ``documents``.  ``run`` applies them in order to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursetrack.catalog import read_table
from coursetrack.llm.language_id import UNKNOWN, identify_languages, train_language_model
from coursetrack.llm.line_dedup import remove_repeated_lines
from coursetrack.llm.ngram_join import ngram_groups
from coursetrack.llm.packing import pack, token_pieces
from coursetrack.llm.personal_data import mask_personal_data
from coursetrack.llm.piece_tokens import tokenizer_file
from coursetrack.llm.tables import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without letters.

    The same ones go if no document has a label to learn languages from.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = identify_languages(docs, model, keep=COLUMNS)
    return found.where(F.col("lang_pred") != UNKNOWN).select(*COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing else go."""
    cut = remove_repeated_lines(docs).where("text <> '' OR removed_lines = 0")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 % of its five-word sequences."""
    groups = ngram_groups(docs, n=5, percent=80)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(written(copies, "near-copies").hint("merge"), "doc_id", "left_anti").select(*COLUMNS)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2048 tokens."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_passages),
    ("near copies", keep_one_of_near_copies),
    ("personal data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

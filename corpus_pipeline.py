"""From raw documents to a tokenised training mix.

Each stage reads what the one before it wrote:

1. language: documents whose language cannot be told go; the others carry the language found.
2. near_duplicates: of each group of near copies one document stays.
3. personal_data: personal data is masked in the texts.
4. mix: sources are brought to their target weights, repeating documents where needed.
5. tokens: texts become token ids, with the text that these decode to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinrecon.llm import bpe, language, mixing, near_duplicates, personal_data
from twinrecon.llm.tables import stored
from twinrecon.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language."""
    return language.keep_identified(docs, language.fit_languages(docs), host_col="source")


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of all sources by weight."""
    return mixing.mix_documents(docs)


def tokenised_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document.

    Executors that ran the other stages have less memory to spare, so this one remembers fewer words.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_texts(docs, path, max_words=50_000, chunk_chars=250_000)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", unique_documents),
    ("personal_data", masked_documents),
    ("mix", mixed_documents),
    ("tokens", tokenised_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; every result but the last is written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

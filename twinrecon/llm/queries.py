"""The operators applied to whole tables of a data folder, each returning one compact report.

Where an operator yields texts, token ids or spans, the report carries their
digests, so that runs can be compared without keeping the outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import (
    bpe, fingerprints, infilling, language, licenses, mixing, near_duplicates, neighbours, personal_data, repeated_passages,
    secret_scan, sharding,
)

# Kinds whose spans every scan reports alike; rules added later leave their digest as it is.
BASE_SECRETS = ("assign", "access", "hex")
BASE_PERSONAL_DATA = ("email", "ip", "card", "phone")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _span_list(found: Column) -> Column:
    """Spans as ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and a digest of the spans of ``kinds``, and all spans as text."""
    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    found_kinds = F.col("found.kind")
    counts = [(F.size("found") - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_span_list(base), 256).alias("base_sha256"), _span_list(F.col("found")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from its text and what else its source publishes."""
    docs = _documents(spark, data_dir)
    return language.identify_languages(docs, language.fit_languages(docs), host_col="source")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    model = language.fit_languages(_documents(spark, data_dir))
    pages = read_table(spark, data_dir, "pages")
    return language.identify_languages(pages, model, "page_id", "html", url_col="url")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its class of near duplicates and how many documents it is linked to."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words every document gives to a mix of all sources by weight."""
    return mixing.mix_report(_documents(spark, data_dir))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to.

    The vocabulary is read from ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = bpe.encode_texts(_documents(spark, data_dir), path)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth one, by cosine."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)


def edit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How alike every document's fingerprint is to that of a half-rewritten copy and of the next document."""
    compared = fingerprints.compare_with_next(_documents(spark, data_dir), fingerprints.second_half_from_next)
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    return _span_report(secret_scan.find_secrets(_documents(spark, data_dir)), BASE_SECRETS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a place in it for every document, equal texts together, shards of equal row counts."""
    assigned = sharding.assign_shards(_documents(spark, data_dir), shards=8)
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return _span_report(personal_data.find_personal_data(_documents(spark, data_dir)), BASE_PERSONAL_DATA)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state."""
    return licenses.find_licenses(_documents(spark, data_dir))


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 20 words or more that occur earlier."""
    cleaned = repeated_passages.remove_repeats(_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut at two line ends for fill-in-the-middle training, and the text rebuilt from that."""
    changed = infilling.fill_in_middle(_documents(spark, data_dir))
    return changed.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(infilling.restored(), 256).alias("restored_sha256"),
    )

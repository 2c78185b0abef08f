"""Language identification by adding up evidence.

Four kinds of evidence are independent given the language, so their logarithms
add: the text's byte triplets, the language its markup declares, the suffix of its
address, and what else the same host publishes.  The last is a prior learnt from
the corpus itself by grouped sums: a host with few documents leans on its address
suffix, and a suffix with few documents on the whole corpus.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._compat import quote
from .arrow import prepare_workers
from .tables import stored

UNKNOWN = "und"
BUCKETS = 1 << 15
# Neighbouring triplets overlap, so their joint evidence counts for a third.
OVERLAP = 3.0
# Probability that a declaration in markup, or an address suffix, names the language of the text.
TRUST_MARKUP = 0.9
TRUST_SUFFIX = 0.6
# Documents' worth of trust in the wider group when a host's or a suffix's own counts are few.
SMOOTHING = 20.0
MIN_PROBABILITY = 0.5
DECLARED = re.compile(r"""<(?:html|body|article)\b[^>]{0,1000}?\blang\s*=\s*["']?([A-Za-z]{2,3})""", re.IGNORECASE)
TAG = re.compile(r"<(script|style)\b.*?</\1\s*>|<[^>]*>", re.DOTALL | re.IGNORECASE)
# Languages that most sites under a country's suffix are written in.
SUFFIX_LANGUAGES = {"ar": "es", "at": "de", "de": "de", "es": "es", "fr": "fr", "ie": "en", "mx": "es", "uk": "en", "us": "en"}


@dataclass(frozen=True)
class LanguageModel:
    """Logarithms of triplet probabilities, one row per language; the last row is unknown text."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _triplets(text: str) -> np.ndarray:
    """How often each bucket of hashed byte triplets occurs in the words of a text."""
    words = " ".join(re.findall(r"[^\W\d_]+", text.lower()))
    data = np.frombuffer(f" {words} ".encode(), np.uint8).astype(np.uint32)
    if len(data) < 4:
        return np.zeros(BUCKETS, np.int64)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> 17, minlength=BUCKETS)


def fit_languages(
    labelled: DataFrame, max_documents: int = 20_000, text_col: str = "text", language_col: str = "lang"
) -> LanguageModel:
    """Learn the languages' triplet frequencies from labelled texts.

    Of larger tables about ``max_documents`` documents are used, chosen by hash.  Rows
    without text or label teach nothing; with none left, every text is unknown.
    """
    prepare_workers(labelled.sparkSession)
    rows = labelled.select(F.col(quote(language_col)).alias("lang"), F.col(quote(text_col)).alias("text"))
    share = max_documents / max(1, labelled.count())
    limit = int(min(1.0, share) * (1 << 30))
    sample = rows.where("lang is not null and text is not null").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < limit)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                totals[lang] = totals.get(lang, 0) + _triplets(text)
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": at.astype(np.int32), "n": counts[at]})

    counted = sample.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counted["lang"].unique()))
    counts = np.zeros((len(languages), BUCKETS))
    counts[counted["lang"].map(languages.index).to_numpy(int), counted["bucket"].to_numpy(int)] = counted["n"]
    known = np.log((counts + 0.1) / (counts.sum(1, keepdims=True) + 0.1 * BUCKETS))
    return LanguageModel(languages, np.vstack([known, np.full(BUCKETS, -math.log(BUCKETS))]))


def _evidence(model: LanguageModel, text: str | None, suffix: str | None) -> list[float] | None:
    """Log-likelihood of each language, and of unknown text, for one document; None without letters."""
    if not text:
        return None
    declared = DECLARED.search(text) if "<" in text else None
    counts = _triplets(TAG.sub(" ", text) if declared else text)
    if not counts.any():
        return None
    at = np.flatnonzero(counts)
    scores = model.weights[:, at] @ counts[at] / OVERLAP
    for named, trust in ((declared and declared[1].lower(), TRUST_MARKUP), (SUFFIX_LANGUAGES.get(suffix or ""), TRUST_SUFFIX)):
        if named in model.languages:
            rest = (1 - trust) / len(model.languages)
            scores += [math.log(trust if lang == named else rest) for lang in (*model.languages, UNKNOWN)]
    return scores.tolist()


def _posterior(evidence: Column, prior: Column) -> Column:
    """Probabilities of the languages from log-likelihoods and prior probabilities."""
    joint = F.zip_with(evidence, prior, lambda e, p: e + F.log(p))
    scaled = F.transform(joint, lambda x: F.exp(x - F.array_max(joint)))
    return F.transform(scaled, lambda x: x / F.aggregate(scaled, F.lit(0.0), lambda a, b: a + b))


def _host_priors(evidence: DataFrame, size: int) -> DataFrame:
    """``(host, suffix, prior)``: smoothed shares of each language among a host's documents."""
    even = F.array(*[F.lit(1.0 / size)] * size)
    counted = evidence.where("evidence is not null").withColumn("p", _posterior(F.col("evidence"), even))
    sums = [F.sum(F.col("p")[i]).alias(f"n{i}") for i in range(size)]
    hosts = stored(counted.groupBy("host", "suffix").agg(*sums), "host-languages")
    totals = [F.sum(f"n{i}").alias(f"n{i}") for i in range(size)]

    def smoothed(counts: list[Column], wider: list[Column]) -> list[Column]:
        total = reduce(lambda a, b: a + b, counts)
        return [(c + SMOOTHING * w) / (total + SMOOTHING) for c, w in zip(counts, wider)]

    overall = [float(x or 0) for x in hosts.agg(*totals).first()]
    whole = [F.lit((x + 1) / (sum(overall) + size)) for x in overall]
    suffixes = hosts.groupBy(F.col("suffix").alias("_suffix")).agg(*totals)
    suffixes = suffixes.select("_suffix", F.array(*smoothed([F.col(f"n{i}") for i in range(size)], whole)).alias("wider"))
    joined = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("_suffix")))
    prior = smoothed([F.col(f"n{i}") for i in range(size)], [F.col("wider")[i] for i in range(size)])
    # Once stored, its size is known, and documents meet it where they are if it is small.
    return stored(joined.select(F.col("host").alias("_host"), F.col("_suffix"), F.array(*prior).alias("prior")), "host-priors")


def _scored(
    docs: DataFrame, model: LanguageModel, row: Column, text_col: str, host_col: str | None, url_col: str | None
) -> DataFrame:
    """``(row, host, suffix, evidence)`` for every document; ``row`` is what the caller needs back."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series, suffixes: pd.Series) -> pd.Series:
        return pd.Series([_evidence(shared.value, t, s) for t, s in zip(texts, suffixes)], dtype=object)

    url = F.col(quote(url_col)) if url_col else F.lit(None).cast("string")
    address = F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z]+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    suffix = F.element_at(F.split(address, r"\."), -1)
    return docs.select(
        row.alias("row"), (F.col(quote(host_col)) if host_col else address).alias("host"), suffix.alias("suffix"),
        evidence(F.col(quote(text_col)), suffix).alias("evidence"),
    )


def _decided(scored: DataFrame, priors: DataFrame, model: LanguageModel) -> DataFrame:
    """``(row, language, probability)`` from evidence and the priors of hosts."""
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_suffix"))
    joined = scored.join(priors, same, "left").withColumn("p", _posterior(F.col("evidence"), F.col("prior")))
    best = F.array_max("p")
    names = F.array(*[F.lit(x) for x in (*model.languages, UNKNOWN)])
    found = F.element_at(names, F.array_position("p", best).cast("int"))
    return joined.select(
        "row", F.when(best >= MIN_PROBABILITY, found).otherwise(F.lit(UNKNOWN)).alias("language"), F.coalesce(best, F.lit(0.0)).alias("probability")
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
    host_col: str | None = None, url_col: str | None = None,
) -> DataFrame:
    """``(id, language, probability)``, one row per document.

    ``host_col`` names the publisher, or else it is taken from the address in
    ``url_col``; both may be left out or NULL, and then tell nothing.  The language is
    ``und`` where the text is NULL, empty or without letters (with probability 0), where
    it resembles no known language, and where no language reaches one half.  Ties go to the first language by
    name.  Texts are read whole; repeated rows are answered each.
    """
    scored = stored(_scored(docs, model, F.col(quote(id_col)), text_col, host_col, url_col), "language-evidence")
    priors = _host_priors(scored, len(model.languages) + 1)
    return _decided(scored, priors, model).withColumnRenamed("row", id_col)


def keep_identified(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", language_col: str = "lang",
    host_col: str | None = None, url_col: str | None = None,
) -> DataFrame:
    """The documents whose language is known, with ``language_col`` set to it; other columns stay.

    Rows are not shuffled: texts are scored once for the priors of hosts and once to decide.
    """
    priors = _host_priors(_scored(docs, model, F.lit(0), text_col, host_col, url_col), len(model.languages) + 1)
    decided = _decided(_scored(docs, model, F.struct("*"), text_col, host_col, url_col), priors, model)
    columns = [F.col("language").alias(c) if c == language_col else F.col(f"row.{quote(c)}") for c in docs.columns]
    return decided.where(F.col("language") != UNKNOWN).select(*columns)

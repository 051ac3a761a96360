"""Corpus jobs: each takes ``(spark, data_dir)`` and returns one row per input row.

``data_dir`` holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as
Parquet. The operators return texts, spans and lists; these jobs reduce them to
ids, counts and digests, which are small enough to keep for a whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.collocations import find_collocations
from leadscope.llm.contamination import find_contamination, is_contaminated
from leadscope.llm.frames import in_training_fold
from leadscope.llm.language_id import identify_language, learn_profiles
from leadscope.llm.licences import find_licences
from leadscope.llm.mixing import count_words, mix_sources
from leadscope.llm.page_text import extract_text
from leadscope.llm.quality_classifier import score_quality, train_positive_unlabelled
from leadscope.llm.quality_rules import judge_quality, train_quality_model
from leadscope.llm.secret_parts import find_secrets
from leadscope.llm.shingle_join import near_copy_groups
from leadscope.llm.toxicity import score_toxicity, train_toxicity_model
from leadscope.llm.url_filter import filter_urls


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each document's words that stand in benchmark passages, and the items concerned."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def _held_out(score_at_least: float) -> list:
    """Columns that mark the measuring fold and the verdict of a classifier."""
    return ["doc_id", (~F.coalesce(in_training_fold(F.col("doc_id")), F.lit(True))).alias("held_out"), "score",
            (F.col("score") >= score_at_least).cast("int").alias("predicted")]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from good and unlabelled texts."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_positive_unlabelled(docs, _table(spark, data_dir, "labels"), in_training_fold(F.col("doc_id")))
    return score_quality(docs, model).select(*_held_out(0.3))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, _table(spark, data_dir, "labels"), in_training_fold(F.col("doc_id")))
    return judge_quality(docs, model).drop("text")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences under which each document says it stands, and the sentences that say so."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return find_licences(docs).drop("text")


#: Host, beginning of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["strong"])), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, _table(spark, data_dir, "labels"), in_training_fold(F.col("doc_id")))
    return score_toxicity(docs, model).select(*_held_out(0.5))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies to which each document belongs."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_copy_groups(docs).select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt from three quarters of the ids; the rest is held out for measuring."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_language(docs, learn_profiles(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest-knit phrases of each language."""
    return find_collocations(_table(spark, data_dir, "documents").select("text", "lang"))

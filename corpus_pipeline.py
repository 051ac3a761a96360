"""Clean a document table and mix it for training.

Toxic documents go, one document of each group of near copies stays, documents
with benchmark passages go, credentials are replaced by their kind, and the
sources are mixed to their target weights. Each stage is a function of
``(spark, docs, data_dir)``; ``docs`` has the columns of ``documents``, and so has
the result of all stages but the last, which adds ``copies``.

Rows are told apart by id and text together, so repeated or missing ids are fine.
Exact repeats of a row count as copies of one document. Further columns of any name
are carried along unchanged. Documents with a null or empty text are neither toxic,
copies, contaminated nor secret-bearing: they stay until the mix, which takes no
document without words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.contamination import find_contamination, is_contaminated
from leadscope.llm.frames import in_training_fold
from leadscope.llm.mixing import count_words, mix_sources
from leadscope.llm.secret_parts import find_secrets, redact
from leadscope.llm.shingle_join import near_copy_groups
from leadscope.llm.toxicity import score_toxicity, train_toxicity_model
from leadscope.session import new_output_dir

_ROW, _DOC = "__row", "__doc"


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns beside the whole document, so that results can't overwrite columns of their names."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(_DOC))


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn(_ROW, F.xxhash64("doc_id", "text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_toxicity_model(docs, labels, in_training_fold(F.col("doc_id")))
    return score_toxicity(_packed(docs, "text"), model).where("score < 0.5").select(f"{_DOC}.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies; documents without words all stay."""
    keyed = _with_row_key(docs)
    groups = near_copy_groups(keyed.select(_ROW, "text"), doc_id=_ROW)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(_ROW)).distinct()
    return keyed.join(others, _ROW, "left_anti").dropDuplicates([_ROW]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages are no notable part."""
    found = find_contamination(_packed(docs, "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(~is_contaminated()).select(f"{_DOC}.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced by their kind."""
    found = find_secrets(_packed(docs, "text"))
    safe = redact(F.col("text"), F.col("secrets"))
    length = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col(f"{_DOC}.n_chars"))
    changed = {"text": F.col("text"), "n_chars": length}
    return found.withColumn("text", safe).select(
        *[changed.get(c, F.col(f"{_DOC}.`{c}`")).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with the number of copies of each; a column ``copies`` is replaced."""
    docs = docs.drop("copies")
    keyed = _with_row_key(docs)
    mix = mix_sources(keyed.select(F.col(_ROW).alias("doc_id"), "source", count_words(F.col("text")).alias("size")))
    copies = mix.where("copies > 0").groupBy(F.col("doc_id").alias(_ROW)).agg(F.sum("copies").alias("copies"))
    return keyed.join(copies, _ROW).dropDuplicates([_ROW]).select(*docs.columns, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_output_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

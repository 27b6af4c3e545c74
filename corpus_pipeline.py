"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last return the columns of
``documents``; the last returns the place of every piece of text in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bincatalog.llm.batches import bound_batches, read_table, stored
from bincatalog.llm.decontamination import contaminated_documents
from bincatalog.llm.language import UNDETERMINED, held_out, language_of, train_language_model
from bincatalog.llm.line_chunks import remove_repeated_passages
from bincatalog.llm.near_duplicates import near_duplicate_groups
from bincatalog.llm.packing import pack_documents
from bincatalog.work import scratch_path


#: Share of its characters that a document must keep when repeated passages are cut.
LEAST_LEFT = 0.2


def _rows_with_keys(docs: DataFrame) -> DataFrame:
    """``key, row``: every row as a struct with a number of its own, as ids may repeat or be NULL.

    The rows are stored, so the numbers stay the same however often they are read.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: without letters, or between two languages."""
    bound_batches(spark)
    model = train_language_model(docs.where(~held_out("doc_id")))
    found = language_of("text", model)
    return docs.select(F.struct("*").alias("row"), found.alias("found")).where((F.col("found.lang") != UNDETERMINED) & ~F.col("found.ambiguous")).select("row.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which less than LEAST_LEFT is left.

    Such a rest is what tells a near copy from its original, or a few lines around a shared text: without the
    passages it makes no document, and near-duplicate removal could not see where it comes from. Documents
    without any text go too. An empty table gives an empty one.
    """
    bound_batches(spark)
    whole = "_" * (1 + max(map(len, docs.columns))) + "whole"  # no column has this name
    cleaned = remove_repeated_passages(docs.withColumn(whole, F.length("text")))
    kept = cleaned.where(F.col("text").rlike(r"\S") & (F.length("text") >= LEAST_LEFT * F.col(whole))).drop(whole)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each group of near duplicates: the one with the smallest id.

    Rows that share an id are told apart, so of a document that was loaded twice one row stays. A row
    without an id stays if no row of its group has one.
    """
    bound_batches(spark)
    rows = _rows_with_keys(docs)
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("key"), "component_id")
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"))
    kept = groups.join(ids, "key").groupBy("component_id").agg(first.alias("first")).select("first.key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item; each row is judged by its own text, whatever its id."""
    bound_batches(spark)
    rows = _rows_with_keys(docs)
    leaks = contaminated_documents(rows.select(F.col("key").alias("doc_id"), "row.text"), read_table(spark, sf_dir, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of 4096 tokens."""
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_passages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to shared scratch space and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

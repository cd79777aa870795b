"""The corpus pipeline: raw documents to packed training sequences.

Every stage takes the documents its predecessor kept, with the columns of the
raw table, and the last one returns the pieces of the packed sequences.  `run`
stores each stage's result in the shared folder and reads it back, so a lost
executor never costs more than the stage at hand.

A stage keeps working tables in the shared folder, on which its result is
built.  The next stage deletes them when it starts: store the result first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, near_duplicates, packing, personal_data, quality
from salesmart.llm.jobs import tokenizer_path
from salesmart.sources.storage import RunFolder


_working: list[RunFolder] = []


def working(spark: SparkSession, name: str) -> RunFolder:
    """Folder for the working tables of the stage that runs now."""
    _working.append(RunFolder(spark, name, compression="zstd"))
    return _working[-1]


def start_stage() -> None:
    """Delete the working tables of the stages before."""
    while _working:
        _working.pop().release()


def numbered(docs: DataFrame) -> DataFrame:
    """`id`, a number of each row, and the row as `doc`.

    Rows that share a doc_id or have none so stay apart, and no column of the
    documents can be taken for one that a stage adds.

    The rows are stored with their numbers: these depend on how Spark splits
    the input, so jobs that each made them anew could disagree.
    """
    return working(docs.sparkSession, "pipeline-rows")(
        docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("doc")), "numbered"
    )


def texts(rows: DataFrame) -> DataFrame:
    """What the operators read of numbered rows."""
    return rows.select("id", F.col("doc.text").alias("text"))


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality rules judge sound."""
    start_stage()
    rows = numbered(docs)
    judged = quality.judge_quality(texts(rows), working(spark, "pipeline-quality"))
    return rows.join(judged.where("kept").select("id"), "id", "left_semi").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose word shingles are similar by 0.8 or more."""
    start_stage()
    rows = numbered(docs)
    groups = near_duplicates.similar_classes(texts(rows), working(spark, "pipeline-near-duplicates"), percent=80)
    return rows.join(groups.where("id = component_id").select("id"), "id", "left_semi").select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    start_stage()
    rows = numbered(docs)
    leaks = decontamination.find_leaks(texts(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(leaks.select("id").distinct(), "id", "left_anti").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    start_stage()
    rows = numbered(docs)
    found = personal_data.find_personal_data(texts(rows), working(spark, "pipeline-personal-data"))
    found = found.where(F.size("spans") > 0).select("id", "spans")
    clean = F.col("spans").isNull()
    text = F.when(clean, F.col("doc.text")).otherwise(personal_data.masked(F.col("doc.text"), F.col("spans")))
    masked = rows.join(found, "id", "left").select("doc", clean.alias("clean"), text.alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.when(F.col("clean"), F.col("doc.n_chars")).otherwise(F.char_length("masked"))}
    return masked.select(*(changed[c].alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces of training sequences."""
    start_stage()
    return packing.pack_documents(docs.withColumn("id", F.col("doc_id")), tokenizer_path()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", drop_rejected),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    store = RunFolder(spark, "pipeline")
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        name = name.replace(" ", "-")
        docs = store(stage(spark, docs, sf_dir), name)
        if before:
            store.release(before)
        before = name
    return docs

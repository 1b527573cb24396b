"""From raw documents to token ids: the stages that prepare a training corpus.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/landed")

Each stage takes (spark, docs, folder) and works on every document that the stage
before it kept. ``run`` writes each result as Parquet under the shared checkpoint
folder and reads it back, so a lost executor costs a part of one stage.

All stages but the last return the columns they were given. Rows that share a doc_id, or
have none, are told apart by their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import bpe, decontamination, language_id, queries, secret_scan, simhash, token_counts
from paceline.session import run_dir
from paceline.sources.tables import read_table


def spare(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't use."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def place() -> Column:
    """What tells documents apart, in the order in which they are preferred: those without an id come last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("version"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those about equally near to two languages.

    Without any labelled document no language is known, and all texts with letters stay.
    """
    model = queries.language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = spare(docs, "found")
    return docs.withColumn(found, language_id.language(F.col("text"), model)).where(
        (F.col(found)["language"] != language_id.UNDETERMINED) & ~F.col(found)["ambiguous"]).drop(found)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component."""
    groups = simhash.near_duplicates(docs.select(place().alias("place"), "text"), "place", shingle=3, distance=2)
    name = spare(docs, "place")
    first = queries.checkpointed(groups.where("place = component").groupBy(F.col("place").alias(name)).count())
    chosen = lambda which: docs.withColumn(name, place()).join(first.where(which).select(name), name, "left_semi").drop(name)
    if first.where("count > 1").isEmpty():
        return chosen("true")
    # Rows with the same id and text are the first of their component together.
    return chosen("count = 1").unionByName(chosen("count > 1").dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    name = spare(docs, "place")
    placed = docs.withColumn(name, F.xxhash64("doc_id", "text"))  # short, as it goes with every window of words
    found = decontamination.benchmark_overlap(placed, read_table(spark, folder, "benchmark"), document_id=name)
    return placed.join(found.where("n_hit > 0").select(name).distinct(), name, "left_anti").drop(name)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask; all documents stay."""
    ratios = secret_scan.transition_ratios(secret_scan.labelled_tokens(docs))
    name = spare(docs, "secrets")
    masked = secret_scan.find_secrets(docs, ratios, output=name).withColumn(
        "text", secret_scan.redact(F.col("text"), F.col(name))).drop(name)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (little-endian, 32 bits each), with a digest of the text they decode to."""
    path = token_counts.tokenizer_file(queries.WORD_VOCABULARY)
    done = docs.select("doc_id", bpe.round_trip(F.col("text"), path).alias("done"))
    return done.select(
        "doc_id", F.col("done.ids").alias("token_ids"), (F.octet_length("done.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("done.text", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    written = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The corpus operators applied to the tables of a folder, one function per query.

Each takes (spark, folder) and returns a summary row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm import (
    bpe,
    decontamination,
    fill_in_middle,
    fingerprints,
    language_id,
    lm_scoring,
    packing,
    sampling,
    secret_scan,
    simhash,
    suffix_dedup,
    token_counts,
    toxicity,
    whitening,
)
from paceline.session import work_root
from paceline.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, computed now and kept in the shared checkpoint folder."""
    work_root(rows.sparkSession)  # names that folder where the session has none
    return rows.checkpoint()


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern spans, all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ratios = secret_scan.transition_ratios(secret_scan.labelled_tokens(documents))
    found = secret_scan.find_secrets(documents, ratios)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.span_list(F.col("secrets"), secret_scan.KINDS[:3]), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    path = token_counts.tokenizer_file(WORD_VOCABULARY)
    done = read_table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), path).alias("done"))
    return done.select(
        "doc_id", (F.octet_length("done.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("done.ids", 256).alias("ids_sha256"), F.sha2("done.text", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one context window."""
    path = token_counts.tokenizer_file(WORD_VOCABULARY)
    return (read_table(spark, folder, "documents")
            .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
                    token_counts.token_count(F.col("text"), path).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items concerned."""
    found = decontamination.benchmark_overlap(read_table(spark, folder, "documents"),
                                              read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def edited_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How well fingerprints tell an edited text from another one.

    The last third of every document is replaced by the start of the next
    document (by descending id). Returned are digests of both fingerprints and
    the document's resemblance to its edited text and to the next document.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = fingerprints.in_ranges("doc_id", "text")
    changed = F.floor(F.length("text") / 3).cast("int")
    rows = (fingerprints.with_next(documents, "doc_id", "text")
            .withColumn("next_text", F.lead("text").over(following))
            .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - changed),
                                           F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), changed)))
            .withColumn("sketch", fingerprints.sketch(F.col("text")))
            .withColumn("next_sketch", F.lead("sketch").over(following))
            .where("guest = 0").withColumn("edited_sketch", fingerprints.sketch(F.col("edited"))))
    digest = lambda sketch: F.sha2(F.array_join(F.col(sketch).cast("array<string>"), ","), 256)
    return rows.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        digest("sketch").alias("fingerprint"), digest("edited_sketch").alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        fingerprints.distinct_shingles(F.col("sketch")).alias("n_shingles"))


LANGUAGE_SAMPLE = 2000  # labelled documents per language


def language_model(documents: DataFrame, sample: int = LANGUAGE_SAMPLE) -> language_id.LanguageModel:
    """Model of the labelled documents outside the held-out quarter."""
    labelled = documents.where(sampling.remainder(F.col("doc_id"), 4) != 2)
    return language_id.train(sampling.sample_by(labelled, "lang", ["doc_id"], sample))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    return (documents.withColumn("found", language_id.language(F.col("text"), language_model(documents)))
            .select("doc_id", (sampling.remainder(F.col("doc_id"), 4) == 2).alias("held_out"),
                    F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous"))


TOXIC_FROM = 0.7
TOXICITY_SAMPLE = 8000  # labelled documents per label


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = (read_table(spark, folder, "labels").where((sampling.remainder(F.col("doc_id"), 3) != 1) & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = sampling.sample_by(labels, "toxic", ["doc_id"], TOXICITY_SAMPLE)
    # The chosen ids are distinct and about twice the sample size at any scale, so they
    # are sent to the texts, not the texts to them. Three training steps read the result.
    samples = checkpointed(documents.join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    score = toxicity.toxicity(F.col("text"), toxicity.train(samples))
    return documents.select("doc_id", (sampling.remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
                            score.alias("score")).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


PIECE_VOCABULARY = "piece_bpe_32k.model"


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under models of nine tenths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    training = documents.where(sampling.remainder(F.col("doc_id"), 10) != 0)
    scored = lm_scoring.score_documents(documents, training, token_counts.tokenizer_file(PIECE_VOCABULARY))
    return scored.select("doc_id", (sampling.remainder(F.col("doc_id"), 10) == 0).alias("held_out"),
                         *scored.columns[1:])


REPEATED_BYTES = 100


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes seen earlier are removed."""
    kept = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"), length=REPEATED_BYTES)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


DOCUMENT_END = 1  # the id that ends each packed document


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of one context window."""
    pieces = packing.pack(read_table(spark, folder, "documents"), token_counts.tokenizer_file(WORD_VOCABULARY),
                          length=CONTEXT_TOKENS, end_id=DOCUMENT_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its cuts, digests of the example and of the text rebuilt from it."""
    examples = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


STEPS_PER_UNIT, MIDDLE_STEP = 64, 1_000_000  # embeddings in whole steps, for exact sums


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 32 main components, each scaled to variance one."""
    embeddings = read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + MIDDLE_STEP)
    return whitening.whiten(embeddings.select("vec_id", steps.alias("vector")), "vec_id", "vector", components=32)

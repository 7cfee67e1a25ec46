"""The operators over a folder of tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each job takes ``(spark, data_dir)`` and returns one row for each document or page.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm.alignment import align_tokens, count_links
from sessionlake.llm.archives import read_archives, write_archives
from sessionlake.llm.decontaminate import find_passages
from sessionlake.llm.exact_duplicates import exact_duplicates
from sessionlake.llm.language_model import score_texts
from sessionlake.llm.mixture import mix_sources
from sessionlake.llm.near_duplicates import near_duplicates
from sessionlake.llm.repeated_lines import drop_repeated_lines
from sessionlake.llm.repeated_passages import remove_repeats
from sessionlake.llm.surrogates import replace_entities
from sessionlake.llm.token_counts import count_tokens
from sessionlake.llm.toxicity import score_toxicity
from sessionlake.llm.whitening import whiten
from sessionlake.sources.fs import scratch_path

TOKEN_LIMIT = 4096
TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (3, 1, 2)
SURROGATE_KEY = "spark.sessionlake.surrogateKey"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """A fixed share of the rows, told by a checksum of their id."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def span_sum(spans: str, start: str, end: str) -> Column:
    return F.expr(f"aggregate({spans}, 0L, (sum, s) -> sum + s{end} - s{start})")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur again anywhere."""
    out = remove_repeats(read(spark, data_dir, "documents"), size=400)
    return out.select(
        "doc_id", "n_bytes", span_sum("spans", ".start", ".end").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of each document; a seventh of them is held out of the model."""
    return score_texts(read(spark, data_dir, "documents"), held_out=in_fold("doc_id", 7, 2))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1 and 2 in turn for the sources in the order of their names, null last."""
    place = F.expr("row_number() over (order by source asc nulls last) - 1")
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return docs.select("source").distinct().select("source", F.element_at(weights, (1 + place % len(SOURCE_WEIGHTS)).cast("int")).alias("weight"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from each document."""
    docs = read(spark, data_dir, "documents")
    return mix_sources(docs, source_weights(docs), share=1.5, most=2.0).select("doc_id", "size", "source_size", "target", "taken")


def toxic_rows(docs: DataFrame, labels: DataFrame, row_col: str = "doc_id") -> DataFrame:
    """Scores and verdicts of ``docs``, learned from the labels outside the held-out fifth."""
    scores = score_toxicity(docs, labels.where(~in_fold("doc_id", 5, 0)), row_col=row_col)
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores and verdicts by document, and whether its label was held out."""
    return toxic_rows(docs, labels).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted", "n_plain", "n_misspelled", "n_quoted")


def score_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def replace_personal_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The documents with surrogates for personal data.

    The secret key comes from the argument or the setting ``spark.sessionlake.surrogateKey``.
    Without either, a new random one serves this call alone: surrogates then agree
    within the result, but not with those of other runs.
    """
    key = key or spark.conf.get(SURROGATE_KEY, None) or secrets.token_hex(32)
    return replace_entities(read(spark, data_dir, "documents"), key)


def count_document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4,096."""
    counts = count_tokens(read(spark, data_dir, "documents"), model_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages as read back from WARC bundles that the job writes to the scratch folder."""
    folder = scratch_path(spark, "warc")
    index = write_archives(read(spark, data_dir, "pages"), folder)
    return read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of each document; the largest id of a group stays."""
    return exact_duplicates(read(spark, data_dir, "documents"), keep_largest=True)


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar texts of each document, named by its smallest id."""
    return near_duplicates(read(spark, data_dir, "documents"), threshold=0.75, size=5)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten consecutive words of a benchmark item."""
    found = find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), size=10)
    return found.select(
        "doc_id", "n_words", span_sum("spans", "[0]", "[1]").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def quantised(vector: str, steps: int = 64, shift: int = 1_000_000) -> Column:
    """A vector of numbers as whole steps; null if an entry is missing, infinite or not a number."""
    entries = F.col(vector).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(entries, lambda c: F.floor(steps * c) + shift))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their sixteen strongest axes, each with variance one."""
    vectors = read(spark, data_dir, "embeddings")
    return whiten(vectors.select("vec_id", quantised("embedding").alias("embedding")), components=16)


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without lines of 40 characters that five documents hold."""
    out = drop_repeated_lines(read(spark, data_dir, "documents"), least=40, enough=5)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def align_document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary cover each document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read(spark, data_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return count_links(aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), digest.alias("groups_sha256"), "links"))

"""Corpus processing jobs that return one summary row per document or sample.

The corpus directory contains ``documents.parquet`` (doc_id, text, lang, source) and, for jobs that
need them, ``labels.parquet`` (doc_id, quality, toxic) and ``benchmark.parquet`` (item_id, text).
The underlying operators produce texts, spans and files; these jobs summarize that output as counts
and checksums that are easy to store and compare across runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2

from tillmark.files import escape_glob
from tillmark.llm import quality
from tillmark.llm.corpus import stage
from tillmark.llm.decontamination import benchmark_overlap
from tillmark.llm.jaccard import JaccardJoin
from tillmark.llm.language import train_language_model
from tillmark.llm.license_templates import PLAIN_NAMES
from tillmark.llm.licenses import scan_licenses
from tillmark.llm.mixing import plan_mixture
from tillmark.llm.positional_index import PositionalIndex
from tillmark.llm.repeated_bytes import remove_repeated_bytes
from tillmark.llm.repeated_phrases import remove_copied_phrases
from tillmark.llm.spans import covered_length
from tillmark.llm.token_files import read_token_files, write_token_files
from tillmark.llm.toxicity import score_toxicity
from tillmark.plans.parallel import ensure_parallelism
from tillmark.plans.scratch import output_folder

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold_index)


def read_toxicity_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity training labels, excluding the 20% holdout fold."""
    return read_table(spark, data_dir, "labels").filter(~in_fold(5, 0))


def quality_rules(
    spark: SparkSession, data_dir: str, max_examples: int = 100_000
) -> DataFrame:
    """Compute text statistics and flag documents that pass both heuristic and learned rules.

    Rules are learned from labelled documents that pass the heuristic filters. ``rule`` is the
    first learned rule that rejects the document.
    """
    stats_df = stage(quality.text_statistics(read_documents(spark, data_dir)))
    labels_df = read_table(spark, data_dir, "labels")
    base_failed = quality.fails_heuristic_filters()
    rules = quality.learn_rules(
        stats_df.filter(~base_failed), labels_df, max_examples=max_examples
    )
    matched_rule = quality.first_matching_rule(rules)
    return stats_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & matched_rule.isNull()).alias("kept"),
        matched_rule.alias("rule"),
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    target_entropy: float = 0.999,
    max_epochs: float = 1.25,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus to its original word count, balancing sources within ``max_epochs``."""
    docs = read_documents(spark, data_dir)
    mixture = plan_mixture(
        docs, target_entropy=target_entropy, max_epochs=max_epochs, seed=seed
    )
    return mixture.draws().withColumn("exponent", lit(mixture.exponent))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the licenses named or quoted in each document.

    The base columns cover only the plain names of the MIT, Apache and GPL licenses. ``labels``
    adds all other non-superseded matches, and ``score`` is the highest coverage of any template.
    """

    def join_labels_sql(spans_sql: str) -> str:
        return f"array_join(array_sort(array_distinct({spans_sql}.label)), ',')"

    plain_spans = expr(f"filter(spans, span -> span.template < {len(PLAIN_NAMES)})")
    scanned_df = scan_licenses(read_documents(spark, data_dir)).withColumn(
        "plain", plain_spans
    )
    return scanned_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(plain)) AS n_base",
        "array_min(plain.start) AS first_word",
        "array_max(plain.start) AS last_word",
        f"{join_labels_sql('plain')} AS base_labels",
        f"{join_labels_sql('concat(plain, filter(spans, span -> NOT span.superseded))')} AS labels",
        "coalesce(array_max(spans.coverage), 0D) AS score",
    )


def language_id(
    spark: SparkSession, data_dir: str, max_documents: int = 8_000
) -> DataFrame:
    """Train a language classifier with a 25% holdout and predict every document's language."""
    is_held_out = in_fold(4, 2)
    train_df = read_table(spark, data_dir, "documents").filter(~is_held_out)
    model = train_language_model(train_df, max_documents=max_documents)
    predictions_df = model.predict(read_documents(spark, data_dir))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 100_000
) -> DataFrame:
    """Score each document for toxicity and list its nearest neighbors' IDs as evidence."""
    docs = read_documents(spark, data_dir)
    labels_df = read_toxicity_training_labels(spark, data_dir)
    return score_toxicity(docs, labels_df, max_examples=max_examples).select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        expr("array_join(CAST(neighbors.doc_id AS array<string>), ',') AS evidence"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10, slop: int = 0
) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize matched items."""
    index = PositionalIndex.build(read_documents(spark, data_dir))
    overlap_df = benchmark_overlap(
        index, read_table(spark, data_dir, "benchmark"), window, slop
    )
    return overlap_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_bytes(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Summarize each document after removing long byte strings repeated anywhere in the corpus."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        expr("bigint(length(bytes)) AS n_bytes"),
        covered_length().alias("n_removed"),
        expr("bigint(size(spans)) AS n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def copied_passages(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Summarize each document after removing long passages that appear in an earlier document."""
    n_removed_sql = r"""aggregate(spans, 0L, (total, span) -> total + regexp_count(
        string(substring(bytes, span.start + 1, span.end - span.start)), r'\S+'))"""
    deduplicated_df = remove_copied_phrases(
        read_documents(spark, data_dir), min_words
    ).selectExpr(
        "doc_id",
        f"{n_removed_sql} AS n_removed",
        r"regexp_extract_all(kept, r'\S+', 0) AS words",
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_removed + size(words) AS n_words",
        "n_removed",
        "sha2(array_join(words, ' '), 256) AS kept_sha256",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, n: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Group near-duplicates into connected components, each identified by its lowest ``doc_id``."""
    components_df = JaccardJoin.of(
        read_documents(spark, data_dir), n, threshold
    ).components()
    return components_df.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def export_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Export ``docs`` as in ``token_files``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    export_dir = output_folder(docs.sparkSession, out_dir, "tokens")
    tokenizer_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    write_token_files(
        docs, export_dir, f"{tokenizer_dir}/{TOKENIZER_FILE}", END_ID, by_word=True
    )
    tokens_df = read_token_files(docs.sparkSession, export_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


JOBS = (
    quality_rules,
    source_mixture,
    license_scan,
    language_id,
    toxicity_scores,
    benchmark_contamination,
    repeated_bytes,
    copied_passages,
    near_duplicates,
    token_files,
)

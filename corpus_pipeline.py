"""Five-stage pipeline that turns raw documents into token files for training.

Each stage takes a session, the output of the previous stage, and the corpus directory containing
the labels and benchmark tables. All stages but the last preserve the input columns, regardless of
their names. Texts are never truncated, null text is treated as an empty string, and an empty input
produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.files import escape_glob
from tillmark.llm import jobs
from tillmark.llm.decontamination import drop_contaminated
from tillmark.llm.jaccard import drop_near_duplicates
from tillmark.llm.mixing import plan_mixture
from tillmark.llm.token_files import require_no_existing_corpus
from tillmark.llm.toxicity import drop_toxic
from tillmark.plans.parallel import ensure_parallelism
from tillmark.plans.scratch import scratch_scope, create_working_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a predicted toxicity probability of at least 0.5.

    Predictions depend only on the text, so exact duplicates get the same result. If there are no
    labels, all documents are kept.
    """
    return drop_toxic(
        ensure_parallelism(docs), jobs.read_toxicity_training_labels(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null ids sort last, and ties are broken by hash. Duplicate rows are reduced to one. Texts with
    no words are never treated as duplicates and are all kept.
    """
    return drop_near_duplicates(ensure_parallelism(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item.

    Rows with a null or duplicate id are evaluated independently on their own text. An item with no
    words matches nothing. If the benchmark is empty, all documents are kept.
    """
    return drop_contaminated(
        ensure_parallelism(docs), jobs.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    Null is treated as a separate source. Texts with no words are never sampled, and duplicate rows
    are sampled together.
    """
    return plan_mixture(ensure_parallelism(docs)).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write token files to ``out_dir`` or a new shared directory and return a document manifest.

    Null ids sort first, ties on id are broken by a hash of the text, and duplicate rows are all
    written. An empty text is encoded as just the end-of-document token.
    """
    return jobs.export_tokens(docs, out_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    Each stage's output is checkpointed to Parquet, so a failure never recomputes an earlier stage.
    A stage's scratch tables and input checkpoint are released as soon as its output is written.

    Token files are written to ``out_dir`` if provided. If it already contains a corpus, the run
    fails before any work is done.
    """
    if out_dir:
        require_no_existing_corpus(spark, out_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for _, apply_stage in STAGES:
        stage_dir = create_working_folder(spark)
        options = {"out_dir": out_dir} if apply_stage is write_tokens else {}
        with scratch_scope():
            result = apply_stage(spark, docs, sf_dir, **options)
            result.write.mode("append").parquet(stage_dir.path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.schema(result.schema).parquet(escape_glob(stage_dir.path))
        previous_dir = stage_dir
    return docs

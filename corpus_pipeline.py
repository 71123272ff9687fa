"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. Text is never truncated,
null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.decontamination import drop_contaminated
from staylens.llm.exact_dedup import drop_exact_duplicates
from staylens.llm.jobs import select_labels
from staylens.llm.mixing import mix_sources, compute_tempered_shares
from staylens.llm.simhash import drop_near_duplicates
from staylens.llm.toxicity import drop_toxic, fit_toxicity
from staylens.sources.files import create_scratch_folder, temporary_scratch
from staylens.sources.tables import Tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on ``labels`` and drop documents with toxicity >= 0.7. Empty texts are kept."""
    return drop_toxic(
        docs, fit_toxicity(docs, select_labels("toxic", Tables(spark, sf_dir)))
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text, ignoring whitespace and treating null and empty text as equal."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table. Empty texts are kept."""
    return drop_contaminated(docs, Tables(spark, sf_dir).read("benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the roots of their sizes, until one is exhausted.

    Documents with no source are grouped into one source. Exhausting that source, or any with under
    1% of the documents, does not stop mixing. The output order is recorded in ``mix_position``.
    """
    return mix_sources(docs, compute_tempered_shares(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared storage.

    A stage's intermediate files are deleted as soon as its output has been written.
    """
    docs = Tables(spark, sf_dir).read("documents")
    for _, stage_fn in STAGES:
        output_dir = create_scratch_folder(spark)
        with temporary_scratch():
            stage_fn(spark, docs, sf_dir).write.mode("append").parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs

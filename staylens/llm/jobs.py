"""Jobs that run the corpus operators with default settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    equal_null,
    lit,
    sha2,
    size,
    transform,
)

from staylens.llm.decontamination import find_contamination
from staylens.llm.exact_dedup import find_exact_duplicates
from staylens.llm.language import fit_languages, identify_languages
from staylens.llm.mixing import schedule_mixture, compute_tempered_shares
from staylens.llm.quality import fit_quality, score_quality
from staylens.llm.secret_scan import SHAPES, find_secrets
from staylens.llm.simhash import find_near_duplicates
from staylens.llm.toxicity import fit_toxicity, score_toxicity
from staylens.sources.tables import Tables


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps a benchmark passage."""
    tables = Tables(spark, data_dir)
    return find_contamination(tables.read("documents"), tables.read("benchmark"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and select one to keep."""
    return find_exact_duplicates(Tables(spark, data_dir).read("documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively, linking SimHash fingerprints within Hamming distance 2."""
    return find_near_duplicates(Tables(spark, data_dir).read("documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a mixture that weights each source by the square root of its size."""
    docs = Tables(spark, data_dir).read("documents")
    return schedule_mixture(docs, compute_tempered_shares(docs))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and locate its toxic sentences.

    One third of the documents are excluded from training and flagged ``held_out`` for evaluation.
    """
    tables = Tables(spark, data_dir)
    held_out = _in_fold(1, of=3)
    docs = tables.read("documents")
    model = fit_toxicity(docs, select_labels("toxic", tables).filter(~held_out))
    return _with_held_out_flag(score_toxicity(docs, model), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality; one fifth are ``held_out``."""
    tables = Tables(spark, data_dir)
    held_out = _in_fold(0, of=5)
    docs = tables.read("documents")
    model = fit_quality(docs, select_labels("quality", tables).filter(~held_out))
    return _with_held_out_flag(score_quality(docs, model), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages in each document; one fifth of the documents are ``held_out``."""
    docs = Tables(spark, data_dir).read("documents")
    held_out = _in_fold(0, of=5)
    return _with_held_out_flag(
        identify_languages(docs, fit_languages(docs.filter(~held_out))), held_out
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate and count the secrets in each document without exposing their values.

    ``spans`` lists them as comma-separated kind:start:end entries. ``base_sha256`` hashes only the
    spans detected by format alone, so it is independent of the password strength assumptions.
    """
    secrets_df = find_secrets(Tables(spark, data_dir).read("documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return secrets_df.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in SHAPES
        ],
        sha2(format_spans(filter_by_kind(*SHAPES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        "secrets",
    )


def select_labels(name: str, tables: Tables) -> DataFrame:
    """Select ``doc_id`` and one column of ``labels``, aliased to ``label`` for the classifiers."""
    return tables.read("labels").select("doc_id", col(name).alias("label"))


def _in_fold(fold: int, of: int) -> Column:
    return equal_null(crc32(col("doc_id").cast("string")) % of, lit(fold))


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select(
        "doc_id", held_out.alias("held_out"), *results.drop("doc_id").columns
    )

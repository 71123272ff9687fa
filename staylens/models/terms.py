"""TF-IDF vectors of comments, using a learned vocabulary or feature hashing.

Both variants use the smoothed IDF ``ln((1 + n) / (1 + documents)) + 1`` and L2-normalise each
vector. The transforms run in the JVM and need no shuffle.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    HashingTF,
    Normalizer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    ln,
    row_number,
)

from staylens.functions import text
from staylens.functions.core import typed_literal
from staylens.models.sparse import entries
from staylens.operators.comments import count_items
from staylens.operators.sizing import repartition_for_parallelism
from staylens.sources.store import Store, stage

VOCABULARY_SIZE = 5_000
MIN_DOCUMENTS = 3
HASH_BUCKETS = 2**16


def with_terms(rows: DataFrame) -> DataFrame:
    """Tokenise each comment into a ``terms`` column, unless that column already exists."""
    return rows if "terms" in rows.columns else rows.withColumn("terms", text.terms())


def deduplicate_texts(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Stage the distinct comments with their ``terms`` and occurrence count (``copies``).

    Passing the result to every fit instead of the raw rows means each text is tokenised only once.
    """
    texts_df = rows.groupBy("comments", *extra_keys).agg(count("*").alias("copies"))
    return stage(with_terms(repartition_for_parallelism(texts_df, "comments")), "zstd")


def vocabulary(
    rows: DataFrame,
    vocab_size: int = VOCABULARY_SIZE,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the most frequent terms with their counts and IDF, indexed in code point order.

    Ties at the cutoff are also broken by code point, so the vocabulary is deterministic.
    """
    texts_df = _with_default_copies(with_terms(rows))
    num_documents = texts_df.agg(F.sum("copies")).scalar()
    return (
        count_items(texts_df, col("terms"), copies="copies")
        .toDF("term", "term_count", "document_count")
        .filter(col("document_count") >= min_documents)
        .orderBy(desc("term_count"), "term")
        .limit(vocab_size)
        .select(
            "term",
            (row_number().over(Window.orderBy("term")) - 1).alias("term_index"),
            "term_count",
            "document_count",
            (ln((1 + num_documents) / (1 + col("document_count"))) + 1).alias("idf"),
        )
    )


@dataclass
class VocabularyWeights:
    """TF-IDF over a fixed vocabulary; out-of-vocabulary terms are ignored."""

    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(
        cls, rows: DataFrame, min_documents: int = MIN_DOCUMENTS
    ) -> "VocabularyWeights":
        """Fit the vocabulary on one document per row, or on ``deduplicate_texts`` output."""
        vocab_df = vocabulary(rows, min_documents=min_documents)
        idf = dict(sorted(vocab_df.select("term", "idf").collect()))
        # Vectors cannot be empty, so an empty vocabulary gets one placeholder that never matches.
        return cls(list(idf), list(idf.values())) if idf else cls([""], [1.0])

    def transform(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each comment's TF-IDF vector."""
        tf_df = self._counter.transform(with_terms(rows))
        return _apply_tfidf(tf_df, self.idf, output_col).drop("_counts")

    def staged(self, rows: DataFrame, output_col: str, *keep_cols: str) -> DataFrame:
        """Return ``keep_cols`` and the TF-IDF vector, staged for repeated reads.

        Only term counts are stored: unlike weights, they are low-cardinality and compress well.
        """
        tf_df = stage(
            self._counter.transform(with_terms(rows)).select(*keep_cols, "_counts"),
            "zstd",
        )
        return _apply_tfidf(tf_df, self.idf, output_col).drop("_counts")

    def term_rows(self, rows: DataFrame, *keep_cols: str) -> DataFrame:
        """Explode comments to a row per in-vocabulary term, with ``occurrences`` and ``weight``."""
        tfidf_df = _apply_tfidf(
            self._counter.transform(with_terms(rows)), self.idf, "_weights"
        )
        entries_df = tfidf_df.select(
            *keep_cols, entries("_counts").alias("n"), entries("_weights").alias("w")
        )
        inline_expr = "inline(arrays_zip(n.indices, n.values, w.values)) AS (slot, occurrences, weight)"
        return entries_df.selectExpr(*keep_cols, inline_expr).select(
            *keep_cols,
            get(typed_literal(self.terms, "array<string>"), col("slot")).alias("term"),
            col("occurrences").cast("int"),
            "weight",
        )

    def save(self, store: Store) -> None:
        """Save the vocabulary and IDF weights to the store."""
        store.write_record("vocabulary", {"terms": self.terms, "idf": self.idf})

    @classmethod
    def load(cls, store: Store) -> "VocabularyWeights":
        """Load the vocabulary and IDF weights from the store."""
        return cls(**store.read_record("vocabulary"))

    @cached_property
    def _counter(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(self.terms, "terms", "_counts")


@dataclass
class HashedWeights:
    """TF-IDF with feature hashing, which covers every term without storing a vocabulary."""

    documents: int
    bucket_documents: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame) -> "HashedWeights":
        """Compute the total document count and each bucket's document frequency."""
        # Append a sentinel bucket to every row to get the total count in the same scan.
        buckets = array_append(entries("_counts")["indices"], HASH_BUCKETS)
        buckets_df = _with_default_copies(_hash_terms(rows)).select(
            explode(buckets).alias("bucket"), "copies"
        )
        doc_freqs = (
            buckets_df.groupBy("bucket").agg(F.sum("copies").alias("count")).toArrow()
        )
        counts = np.zeros(HASH_BUCKETS + 1, dtype=np.int64)
        counts[doc_freqs["bucket"].to_numpy()] = doc_freqs["count"].to_numpy()
        return cls(int(counts[-1]), counts[:-1])

    def transform(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each comment's TF-IDF vector."""
        idf = np.log((1 + self.documents) / (1 + self.bucket_documents)) + 1
        return _apply_tfidf(_hash_terms(rows), idf, output_col).drop("_counts")

    def save(self, store: Store) -> None:
        """Save the document counts to the store."""
        store.write_arrays(
            "buckets", documents=self.documents, counts=self.bucket_documents
        )

    @classmethod
    def load(cls, store: Store) -> "HashedWeights":
        """Load the document counts from the store."""
        arrays = store.read_arrays("buckets")
        return cls(int(arrays["documents"]), arrays["counts"])


def _with_default_copies(rows: DataFrame) -> DataFrame:
    return rows if "copies" in rows.columns else rows.withColumn("copies", lit(1))


def _hash_terms(rows: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=HASH_BUCKETS, inputCol="terms", outputCol="_counts"
    )
    return hashing_tf.transform(with_terms(rows))


def _apply_tfidf(
    tf_df: DataFrame, idf: list[float] | np.ndarray, output_col: str
) -> DataFrame:
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf), inputCol="_counts", outputCol="_scaled"
    )
    normaliser = Normalizer(inputCol="_scaled", outputCol=output_col)
    return normaliser.transform(scaler.transform(tf_df)).drop("_scaled")

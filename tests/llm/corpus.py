"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ka", "ri", "to", "na", "mu", "se", "ho", "yu"],
    "bb": ["sch", "ung", "ber", "keit", "au", "en", "lö", "zw"],
    "cc": ["ção", "lha", "de", "in", "os", "vé", "qu", "en"],
}


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a three-partition DataFrame of documents with sequential IDs starting at 0."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    return frame(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int, language: str = "aa") -> str:
    """Generate random sentences in a synthetic language."""
    sentences = (
        " ".join(words(rng, rng.randint(4, 12), language)) for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def assert_gradient(objective, point, indices=range(0)) -> None:
    """Assert that the objective's analytic gradient matches central finite differences."""
    _, gradient = objective(point)
    for index in indices or range(len(point)):
        above, below = point.copy(), point.copy()
        above[index] += 1e-5
        below[index] -= 1e-5
        numerical_gradient = (objective(above)[0] - objective(below)[0]) / 2e-5
        assert abs(numerical_gradient - gradient[index]) < 1e-4 * max(
            1, abs(numerical_gradient)
        )

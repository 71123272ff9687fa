"""Text normalisation and tokenisation."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    expr,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    transform,
    translate,
    trim,
    upper,
    when,
    zip_with,
)

from staylens.functions.core import ColumnOrName, to_column, quoted, evaluate_once

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

PLAIN_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
WORD_PATTERN = r"[\w\p{L}\p{N}]{2,}+"
# Matches an emoji that was decoded with the wrong charset and then lowercased.
EMOJI_MOJIBAKE_PATTERN = r"ðÿ\P{IsWhite_Space}*"
# Matches runs of anything but ASCII alphanumerics. Skips single spaces, which need no replacement.
SEPARATOR_PATTERN = r"\P{Alnum}(?:\P{Alnum}++|(?<! ))"


def trim_text(name: str) -> Column:
    """Trim leading and trailing Unicode whitespace from a column."""
    text = f"string({quoted(name)})"
    last_byte = f"substr(binary({text}), -1)"
    # Fast path: trimming a character set is slow, and most values start and end with visible ASCII.
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return expr(f"if({is_trimmed}, {text}, btrim({text}, '{WHITESPACE}'))")


def normalise_text(name: str) -> Column:
    """Trim and lowercase a column for comparison."""
    return lower(trim_text(name))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def client_key(email_col: str = "client_email") -> Column:
    """Return the normalised email address that identifies a client, or null if blank or missing."""
    return nullif(normalise_text(email_col), lit(""))


def is_plain_decimal(text: ColumnOrName) -> Column:
    """Check whether the text contains only digits with an optional sign and fractional part."""
    return to_column(text).rlike(PLAIN_DECIMAL_PATTERN)


def decimal_text(name: str) -> Column:
    """Return the trimmed text if it is a plain decimal, otherwise null (e.g. '1e3' or 'inf')."""
    return when(is_plain_decimal(trim_text(name)), trim_text(name))


def caption(label: ColumnOrName) -> Column:
    """Format a label for display: replace underscores with spaces and convert to title case."""

    def capitalise(token: Column) -> Column:
        first = substr(token, lit(1), lit(1))
        rest = substr(token, lit(2))
        return when(token.rlike(r"\p{L}"), concat(upper(first), lower(rest))).otherwise(
            token
        )

    tokens = regexp_extract_all(translate(label, "_", " "), lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalise), "")


def comment_text(comment: str = "comments") -> Column:
    """Normalise a comment for counting and quoting, replacing null with an empty string."""
    return null_to_empty(normalise_text(comment))


def clean_comment(comment: ColumnOrName = "comments") -> Column:
    """Reduce a comment to lowercase ASCII alphanumeric tokens separated by single spaces."""
    without_mojibake = regexp_replace(
        lower(null_to_empty(comment)), EMOJI_MOJIBAKE_PATTERN, ""
    )
    return trim(regexp_replace(without_mojibake, SEPARATOR_PATTERN, " "))


def is_quotable(comment: str = "comments") -> Column:
    """Check whether a trimmed comment is long enough to quote: five characters and two spaces."""
    text = null_to_empty(trim_text(comment))
    return (length(text) >= 5) & text.rlike(" [^ ]*+ ")


def words(text: ColumnOrName) -> Column:
    """Extract tokens of two or more letters, digits or underscores, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ngrams(tokens: Column, n: int) -> Column:
    """Build space-joined n-grams from an array of tokens."""
    grams = tokens
    for shift in range(1, n):
        shifted = F.slice(tokens, shift + 1, size(tokens))
        grams = zip_with(
            grams, shifted, lambda gram, token: concat(gram, lit(" "), token)
        )
    return array_compact(grams)


def terms(comment: ColumnOrName = "comments") -> Column:
    """Extract a comment's lowercase unigrams and bigrams as features for the text models."""
    tokens = words(lower(null_to_empty(comment)))
    return evaluate_once(tokens, lambda arr: concat(arr, ngrams(arr, 2)))


def phrases(text: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Extract bigrams and trigrams after removing stop words."""
    tokens = F.filter(words(text), lambda word: ~word.isin(sorted(stop_words)))
    return evaluate_once(tokens, lambda arr: concat(ngrams(arr, 2), ngrams(arr, 3)))

"""Compile the manually maintained rule tables into column expressions.

Spelling rules and tag keywords are configuration, so they do not grow with booking volume.
Compiling them into expressions avoids joins and works the same in batch and streaming queries.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    expr,
    lit,
    nullif,
    when,
)

from staylens.functions.core import (
    ColumnOrName,
    to_column,
    typed_literal,
    quoted,
    translate,
)
from staylens.functions.stays import UNKNOWN
from staylens.functions.text import normalise_text
from staylens.sources.store import Store

MISSING = "missing"
UNKNOWN_CODE = -1
DEFAULT_GROUP = "others"
DEFAULT_TAG = "Other / Acceptable Stay"


class Rule(NamedTuple):
    """Mapping for one normalized spelling of a field. A null label marks a missing value."""

    field_name: str
    spelling: str
    clean_label: str | None
    category_code: int | None
    group_name: str | None


class CategoryRules:
    """Label, code and group mappings for categorical columns. Expressions read the raw column."""

    def __init__(self, rules: Iterable[tuple]):
        self.rules = [Rule(*rule) for rule in rules]

    def of(self, field: str) -> list[Rule]:
        """Return the rules for a field."""
        return [rule for rule in self.rules if rule.field_name == field]

    def label(self, field: str) -> Column:
        """Return the clean label, or the normalized value if no rule matches."""
        spelling = normalise_text(field)
        label_by_spelling = {
            rule.spelling: [rule.clean_label] for rule in self.of(field)
        }
        if not label_by_spelling:
            return spelling
        # Wrap labels in arrays to distinguish a rule that maps to null from no matching rule.
        return coalesce(
            translate(spelling, label_by_spelling, "array<string>"), array(spelling)
        )[0]

    def cancel_flag(self) -> Column:
        """Parse ``is_canceled`` as 1 or 0, returning null for unrecognized values."""
        flag_by_label = {"0": 0, "1": 1}
        flag_by_spelling = {
            rule.spelling: flag_by_label.get(rule.clean_label)
            for rule in self.of("is_canceled")
        }
        return translate(
            normalise_text("is_canceled"), flag_by_label | flag_by_spelling, "int"
        )

    def code(self, field: str) -> Column:
        """Return the fixed category code, or -1 if unmapped. Nulls use the lookup key 'missing'."""
        code_by_spelling = {
            rule.spelling: rule.category_code for rule in self.of(field)
        }
        return coalesce(
            translate(self._coded_spelling(field), code_by_spelling, "int"),
            lit(UNKNOWN_CODE),
        )

    def code_range(self, field: str) -> tuple[int, int] | None:
        """Return the field's minimum and maximum codes, or None if it has no codes."""
        codes = [
            rule.category_code
            for rule in self.of(field)
            if rule.category_code is not None
        ]
        return (min(codes), max(codes)) if codes else None

    def decode(self, field: str, code: ColumnOrName) -> Column:
        """Map a category code to its display label, defaulting to 'Unknown'."""
        label_by_code = {
            str(category_code): label
            for category_code, label in self._code_names(field).items()
        }
        return coalesce(
            translate(to_column(code).cast("string"), label_by_code, "string"),
            lit(UNKNOWN),
        )

    def display(self, field: str) -> Column:
        """Map a raw value to its display label, encoding and decoding in a single lookup."""
        label_by_code = self._code_names(field)
        label_by_spelling = {
            rule.spelling: label_by_code.get(rule.category_code)
            for rule in self.of(field)
        }
        return coalesce(
            translate(self._coded_spelling(field), label_by_spelling, "string"),
            lit(UNKNOWN),
        )

    def group(self, field: str) -> Column:
        """Map a month to its season or a country to its region, defaulting to 'others'."""
        group_by_spelling = {rule.spelling: rule.group_name for rule in self.of(field)}
        return coalesce(
            translate(normalise_text(field), group_by_spelling, "string"),
            lit(DEFAULT_GROUP),
        )

    def display_values(self, field: str) -> list[str]:
        """Return all possible ``display`` values for the field, sorted."""
        return sorted({*self._code_names(field).values(), UNKNOWN})

    def group_values(self, field: str) -> list[str]:
        """Return all possible ``group`` values for the field, sorted."""
        return sorted(
            {rule.group_name for rule in self.of(field)} - {None} | {DEFAULT_GROUP}
        )

    def save(self, store: Store) -> None:
        """Save the rules so that a model uses the same mappings for training and inference."""
        store.write_record("category_rules", {"rules": self.rules})

    @classmethod
    def load(cls, store: Store) -> "CategoryRules":
        """Load the rules written by ``save``."""
        return cls(**store.read_record("category_rules"))

    def _code_names(self, field: str) -> dict[int, str]:
        labels_by_code = defaultdict(list)
        for rule in self.of(field):
            if rule.category_code is not None and rule.clean_label is not None:
                labels_by_code[rule.category_code].append(rule.clean_label)
        return {code: min(labels) for code, labels in labels_by_code.items()}

    @staticmethod
    def _coded_spelling(field: str) -> Column:
        return coalesce(normalise_text(field), lit(MISSING))


class TagRules:
    """Tags feedback with business categories using (keyword, tag_name, tag_order) rows."""

    def __init__(self, keywords: Iterable[tuple[str, str, int]]):
        self.keywords = [tuple(row) for row in keywords]

    def tags(self, clean_comment_col: str) -> Column:
        """Return the tags with a keyword match in the column, in tag order, or the default tag.

        Keywords match as literal substrings, so 'spa' matches 'space'. Keywords containing
        a hyphen or another character removed by cleaning can never match and are skipped.
        """
        conditions_by_tag = defaultdict(list)
        for keyword, tag, order in self.keywords:
            if re.fullmatch("[a-z0-9 ]*", keyword):
                conditions_by_tag[order, tag].append(
                    f"contains({quoted(clean_comment_col)}, '{keyword}')"
                )
        empty_array = typed_literal([], "array<string>")
        tag_arrays = [
            when(expr(" OR ".join(conditions)), array(lit(tag))).otherwise(empty_array)
            for (_, tag), conditions in sorted(conditions_by_tag.items())
        ]
        tags = array_distinct(concat(empty_array, *tag_arrays))
        return coalesce(nullif(tags, empty_array), array(lit(DEFAULT_TAG)))

    def save(self, store: Store) -> None:
        """Save the keywords to the store."""
        store.write_record("tag_keywords", {"keywords": self.keywords})

    @classmethod
    def load(cls, store: Store) -> "TagRules":
        """Load the keywords written by ``save``."""
        return cls(**store.read_record("tag_keywords"))

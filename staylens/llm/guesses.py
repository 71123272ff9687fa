"""Estimate password strength from the minimum-cost segmentation into predictable patterns.

Costs are in bits (log2 of the number of guesses), so they are additive across segments. The
approach follows Wheeler, "zxcvbn: Low-Budget Password Strength Estimation".
"""

import re
from collections.abc import Iterable, Iterator
from math import log2
from string import ascii_lowercase
from typing import NamedTuple

# Words common in passwords and placeholder values, most likely first.
COMMON_WORDS = """
    password 123456 123 qwerty abc admin test secret your key token pass change me my example user
    root here the default welcome login guest api dummy sample placeholder value string none null
    true false redacted hidden required optional empty insert replace enter new old todo foo bar
    demo dev temp master let in love you hello access super server database private public system
    account dragon monkey football baseball soccer sunshine princess shadow superman batman star
    wars trust no one freedom whatever computer internet summer winter spring autumn flower cookie
    coffee cheese orange apple banana purple silver golden tiger hunter ranger pepper ginger angel
    happy lucky magic money family friend forever world house horse battery correct staple company
    office january february march april may june july august september october november december
    monday friday
""".split()
# Rows of each layout used to detect keyboard walks; a space marks a position with no key.
KEYBOARD_LAYOUTS = (
    ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"),
    ("789", "456", "123", " 0"),
    (ascii_lowercase,),
)
UNSHIFT_TABLE = str.maketrans('!@#$%^&*()_+{}:"<>?', "1234567890-=[];',./")
# Maps leetspeak digits and symbols back to letters.
UNLEET_TABLE = str.maketrans("4@31!0$57", "aaeiiosst")

PATTERN_BITS = 2.0
SHORTEST_WALK, LONGEST_WALK = 3, 32
_YEAR = "(?:19|20)[0-9][0-9]"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_AND_MONTH = f"(?:{_DAY}[-/.]?{_MONTH}|{_MONTH}[-/.]?{_DAY})"
# Date formats, each paired with its search space size (dates times format variants).
DATE_PATTERNS = (
    (re.compile(_YEAR), 200),
    (re.compile(f"{_YEAR}[-/.]?{_MONTH}[-/.]?{_DAY}"), 200 * 366 * 4),
    (re.compile(f"{_DAY_AND_MONTH}[-/.]?{_YEAR}"), 200 * 366 * 8),
    (re.compile(f"{_DAY_AND_MONTH}[-/.]?[0-9][0-9]"), 100 * 366 * 8),
)
# Match the shortest (lazy) and longest (greedy) repeating unit at a position.
REPEAT_PATTERNS = (re.compile(r"(.{1,32}?)\1+"), re.compile(r"(.{2,32})\1+"))


class PatternMatch(NamedTuple):
    """A substring that matches a ``pattern``: word, date, repeat, walk or random."""

    start: int
    end: int
    pattern: str
    bits: float


class GuessEstimator:
    """Estimates guessing cost from a ranked word list and the built-in patterns."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        ranked = enumerate(dict.fromkeys(map(str.lower, words)), 1)
        self._ranks = {word: rank for rank, word in ranked}
        self._beginnings = {
            word[: n + 1] for word in self._ranks for n in range(len(word))
        }
        self._keyboards = [_build_key_adjacency(rows) for rows in KEYBOARD_LAYOUTS]

    def cheapest(self, value: str) -> list[PatternMatch]:
        """Return the minimum-cost segmentation, using dynamic programming over end offsets."""
        cost = [0.0] + [float("inf")] * len(value)
        best_by_end: dict[int, PatternMatch] = {}
        for match in self.pieces(value):
            if cost[match.start] + match.bits < cost[match.end]:
                cost[match.end], best_by_end[match.end] = (
                    cost[match.start] + match.bits,
                    match,
                )
        segments, end = [], len(value)
        while end:
            match = best_by_end[end]
            if segments and match.pattern == segments[-1].pattern == "random":
                next_match = segments.pop()
                match = match._replace(
                    end=next_match.end, bits=match.bits + next_match.bits
                )
            segments.append(match)
            end = match.start
        return segments[::-1]

    def pieces(self, value: str) -> Iterator[PatternMatch]:
        """Yield all candidate matches, ordered by start offset."""
        lower = "".join(character.lower()[0] for character in value)
        variants = dict.fromkeys([lower, lower.translate(UNLEET_TABLE)])
        keys = lower.translate(UNSHIFT_TABLE)
        repeats = self._repeats(value)
        for start, character in enumerate(value):
            alphabet_size = (
                10 if character.isdigit() else 26 if character.islower() else 58
            )
            yield PatternMatch(start, start + 1, "random", log2(alphabet_size))
            for variant in variants:
                yield from self._words(value, variant, start)
            for regex, guesses in DATE_PATTERNS:
                if date := regex.match(value, start):
                    yield PatternMatch(
                        start, date.end(), "date", PATTERN_BITS + log2(guesses)
                    )
            for graph in self._keyboards:
                yield from _match_keyboard_walks(value, keys, start, graph)
            yield from repeats.get(start, ())

    def _words(self, value: str, variant: str, start: int) -> Iterator[PatternMatch]:
        for end in range(start + 1, len(value) + 1):
            if (word := variant[start:end]) not in self._beginnings:
                break
            if word in self._ranks:
                bits = log2(self._ranks[word]) + _variation_bits(value[start:end], word)
                yield PatternMatch(start, end, "word", PATTERN_BITS + bits)

    def _repeats(self, value: str) -> dict[int, list[PatternMatch]]:
        by_start = {}
        for run in (run for regex in REPEAT_PATTERNS for run in regex.finditer(value)):
            unit_bits = sum(match.bits for match in self.cheapest(run[1]))
            bits = PATTERN_BITS + unit_bits + log2(len(run[0]) / len(run[1]))
            by_start.setdefault(run.start(), []).append(
                PatternMatch(*run.span(), "repeat", bits)
            )
        return by_start


def _build_key_adjacency(rows: tuple[str, ...]) -> dict[str, tuple[int, int]]:
    """Map each pair of adjacent keys to the (row, column) offset from the first to the second."""
    coords = {
        key: (y, x)
        for y, row in enumerate(rows)
        for x, key in enumerate(row)
        if key != " "
    }
    return {
        key + other: (other_y - y, other_x - x)
        for key, (y, x) in coords.items()
        for other, (other_y, other_x) in coords.items()
        if max(abs(other_y - y), abs(other_x - x)) == 1
    }


def _match_keyboard_walks(
    value: str, keys: str, start: int, graph: dict
) -> Iterator[PatternMatch]:
    """Yield keyboard walks, scored by first move, length, shifted keys and three bits per turn."""
    turns, direction = -1, None
    for end in range(start + 2, min(start + LONGEST_WALK, len(keys)) + 1):
        if (move := graph.get(keys[end - 2 : end])) is None:
            break
        turns = turns + (move != direction)
        direction = move
        if end - start >= SHORTEST_WALK:
            shift_bits = _variation_bits(value[start:end], keys[start:end])
            bits = log2(len(graph) * (end - start)) + 3 * turns + shift_bits
            yield PatternMatch(start, end, "walk", PATTERN_BITS + bits)


def _variation_bits(original: str, normalised: str) -> int:
    """Return one bit per changed character, capped at one for an all-uppercase variant."""
    num_changed = sum(a != b for a, b in zip(original, normalised, strict=True))
    return min(num_changed, 1) if original == normalised.upper() else num_changed

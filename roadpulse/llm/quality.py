"""Quality rules for texts, run as a short-circuit cascade.

Two base rules (too few words, too much repetition) come first. The other
rules form a cascade: their cost and the share they reject are measured on a
sample, and the rule that rejects most per second of work runs first, so most
bad texts meet only one or two rules.
"""

from __future__ import annotations

import re
import time
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.common import BLANKS, free_name

#: Characters that mark-up, tables and decoration leave in a text.
SYMBOLS = "#*$%&|<>"
_LETTERS = re.compile(r"[^\W\d_]+")
#: Thai, Lao, Burmese, Khmer, kana and Han characters: scripts that put no spaces between words.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]+")

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class Text:
    """One text and its measures, each computed when a rule first asks for it."""

    def __init__(self, raw: str | None):
        self.raw = raw or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only

    @cached_property
    def word_chars(self) -> int:
        return len(self.raw) - sum(map(self.raw.count, BLANKS))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.raw.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [x for x in self.raw.split("\n") if x.strip(BLANKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of three words that the text holds more than once."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        found, total, end = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                total += i + 3 - max(i, end)
                end = i + 3
        return total


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[Text], bool]


def _share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def _shouted(text: Text) -> bool:
    words = text.words if text.raw.isascii() else [w.decode("utf-8", "surrogatepass") for w in text.words]
    return _share(sum(w.isupper() and len(w) > 1 for w in words), len(words)) > 0.3


def _few_letters(text: Text) -> bool:
    letters = sum(map(len, _LETTERS.findall(text.raw)))
    if _share(letters, text.word_chars) < 0.6 and not text.raw.isascii():
        letters += sum(unicodedata.category(c).startswith("M") for c in text.raw)  # vowel signs and accents
    return _share(letters, text.word_chars) < 0.6


def _odd_word_length(text: Text) -> bool:
    mean = _share(text.word_chars, len(text.words))
    if mean > 20 and not text.raw.isascii():
        return _share(text.word_chars - sum(map(len, _UNSPACED.findall(text.raw))), len(text.words)) > 20
    return not 2 <= mean <= 20


#: Rules of prose quality; each looks at the whole text.
RULES = (
    Rule("symbols", lambda t: _share(t.n_symbols, t.word_chars) > 0.1),
    Rule("bars", lambda t: _share(t.raw.count("|"), len(t.words)) > 0.1),
    Rule("duplicate_lines", lambda t: t.n_dup_lines >= 3 and _share(t.n_dup_lines, len(t.lines)) > 0.3),
    Rule("shouting", _shouted),
    Rule("few_letters", _few_letters),
    Rule("word_length", _odd_word_length),
    Rule("braces", lambda t: _share(sum(map(t.raw.count, "{};=")), t.word_chars) > 0.05),
)


def base_failed(text: Text) -> bool:
    """Fewer than 50 words, or more than half of the words in repeated windows."""
    n = len(text.words)
    return n < 50 or 100 * text.n_repeat_words > 50 * n


def ordered_rules(texts: DataFrame, column: str, rules: Sequence[Rule] = RULES, sample_rows: int = 2000) -> list[Rule]:
    """``rules``, the one with the most rejections per second first.

    Both figures come from about ``sample_rows`` random texts, measured where
    they lie; the driver receives one row per rule and task.
    """
    rows = texts.count()
    sample = texts.select(F.col(column).alias("text")).sample(min(1.0, sample_rows / max(rows, 1)), seed=7)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spent, rejected = Counter(), Counter()
        for batch in batches:
            for raw in batch["text"]:
                for rule in rules:
                    began = time.perf_counter()
                    rejected[rule.name] += rule.rejects(Text(raw))
                    spent[rule.name] += time.perf_counter() - began
        yield pd.DataFrame([(r.name, spent[r.name], rejected[r.name]) for r in rules], columns=["name", "s", "n"])

    measured = sample.mapInPandas(measure, "name string, s double, n long").groupBy("name").agg(F.sum("s"), F.sum("n"))
    gain = {name: (n or 0) / max(s or 0, 1e-9) for name, s, n in measured.collect()}
    return sorted(rules, key=lambda r: -gain.get(r.name, 0.0))


def verdict(text: Column, rules: Sequence[Rule]) -> Column:
    """Struct of the counts, ``base_failed``, ``kept`` and ``rejected_by`` of each text."""
    rules = tuple(rules)

    @F.pandas_udf(f"{COUNTS}, base_failed boolean, kept boolean, rejected_by string")
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = []
        for raw in texts:
            t = Text(raw)
            failed = base_failed(t)
            by = "base" if failed else next((r.name for r in rules if r.rejects(t)), None)
            out.append((len(t.words), t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, by is None, by))
        names = [c.split()[0] for c in COUNTS.split(", ")] + ["base_failed", "kept", "rejected_by"]
        return pd.DataFrame(out, columns=names)

    return judge(text)


def judged(df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, into: str = "quality") -> tuple[DataFrame, str]:
    """``df`` with a struct column of the quality verdict, and that column's name.

    Every row gets a verdict, repeated rows the same one. A null or empty text
    has no words and fails the base rules. ``kept`` does not depend on the
    order of the rules; ``rejected_by`` names the first one that rejects, which
    may differ between runs when several do. Other columns pass unchanged; if
    one has the name ``into``, the new column's name gets underscores.
    """
    name = free_name(df, into)
    return df.withColumn(name, verdict(F.col(text), ordered_rules(df, text, rules))), name

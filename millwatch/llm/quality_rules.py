"""Heuristic quality rules, run as a short-circuit cascade.

Each rule's cost and rejections are profiled on a sample. Rules then run in order of additional
rejections per unit of cost, and evaluation stops at the first rule that rejects a document. The
order affects runtime but never whether a document is kept.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, udf

from millwatch.llm.batches import make_text_udf
from millwatch.llm.frames import text_or_empty, with_derived

# Characters that are rare in prose but common in leftover markup.
_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = string.whitespace.encode()
_NOT_LETTERS = (string.digits + string.punctuation).encode()


class TextMetrics:
    """Lazily computed metrics for a document's full text."""

    def __init__(self, text: str) -> None:
        self.text, self._encoded = text, text.encode()
        self.words = self._encoded.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points in words, which are delimited by ASCII whitespace."""
        return len(self.text) - self._count(_WHITESPACE)

    @cached_property
    def n_symbols(self) -> int:
        """Number of occurrences of ``# * $ % & | < >``."""
        return self._count(_SYMBOLS)

    @cached_property
    def n_lines(self) -> int:
        """Number of non-blank lines."""
        return len(self._lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a trigram that occurs more than once."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return 3 + sum(
            min(next_start - start, 3) for start, next_start in pairwise(starts)
        )

    @cached_property
    def n_capital_words(self) -> int:
        """Number of all-uppercase words."""
        return sum(map(str.isupper, map(bytes.decode, self.words)))

    @cached_property
    def n_letter_words(self) -> int:
        """Number of words with a character other than ASCII digits and punctuation."""
        return len(self._encoded.translate(None, _NOT_LETTERS).split())

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self._encoded.split(b"\n") if line.strip()]

    def _count(self, characters: bytes) -> int:
        return len(self._encoded) - len(self._encoded.translate(None, characters))


Rules = Mapping[str, Callable[[TextMetrics], bool]]

# Each rule returns True if the text should be rejected.
STANDARD_RULES: Rules = {
    "too_short": lambda text: text.n_words < 50,
    "repeated_phrases": lambda text: 100 * text.n_repeat_words > 50 * text.n_words,
    "repeated_lines": lambda text: 100 * text.n_dup_lines > 50 * text.n_lines,
    "symbols": lambda text: 100 * text.n_symbols > 10 * text.n_words,
    "word_length": lambda text: not 3 * text.n_words
    <= text.word_chars
    <= 10 * text.n_words,
    "shouting": lambda text: 100 * text.n_capital_words > 50 * text.n_words,
    "few_letters": lambda text: 100 * text.n_letter_words < 70 * text.n_words,
}


class RuleProfile(NamedTuple):
    """CPU time per rule and document count per set of failed rules, measured on a sample."""

    nanoseconds: dict[str, int]
    outcomes: dict[frozenset[str], int]

    def cascade_order(self) -> list[str]:
        """Order rules greedily by remaining documents rejected per unit of cost."""
        order, remaining = [], self.outcomes

        def score_rule(name: str) -> tuple[float, int]:
            n_rejected = sum(
                count
                for failed_rules, count in remaining.items()
                if name in failed_rules
            )
            return n_rejected / max(self.nanoseconds[name], 1), -self.nanoseconds[name]

        while len(order) < len(self.nanoseconds):
            order.append(
                max(
                    (name for name in self.nanoseconds if name not in order),
                    key=score_rule,
                )
            )
            remaining = {
                failed_rules: n
                for failed_rules, n in remaining.items()
                if order[-1] not in failed_rules
            }
        return order


def profile_rules(
    docs: DataFrame, rules: Rules, sample_rows: int = 2000
) -> RuleProfile:
    """Profile every rule on a random sample of about ``sample_rows`` documents."""

    @udf("failed ARRAY<STRING>, costs ARRAY<BIGINT>", useArrow=True)
    def time_rules(text: str) -> tuple[list[str], list[int]]:
        failed_rules, costs = [], []
        for name, should_reject in rules.items():
            metrics = TextMetrics(text)
            start = time.thread_time_ns()
            failed_rules += [name] if should_reject(metrics) else []
            costs.append(time.thread_time_ns() - start)
        return failed_rules, costs

    texts = docs.select(text_or_empty().alias("text"))
    sample_df = texts.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=1)
    results = sample_df.select(time_rules("text").alias("trial")).select("trial.*")
    costs = array(*(F.sum(col("costs")[index]) for index in range(len(rules))))
    stats = (
        results.groupBy("failed")
        .agg(F.count("*").alias("rows"), costs.alias("costs"))
        .collect()
    )
    return RuleProfile(
        {
            name: sum(row.costs[index] for row in stats)
            for index, name in enumerate(rules)
        },
        {frozenset(row.failed): row.rows for row in stats},
    )


def apply_rules(
    docs: DataFrame,
    rules: Rules = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the `TextMetrics` named in ``report`` to ``docs``.

    Each row is evaluated on its full text alone, without a shuffle, so duplicate rows and nulls in
    other columns have no effect. Null or empty text has zero words. ``rejected_by`` is the rule
    that stopped the cascade; if several apply, it may differ between runs. Existing columns with
    these names are overwritten, and empty input gives empty output.
    """
    rule_order = profile_rules(docs, rules, sample_rows).cascade_order()

    def evaluate_rules(text: str) -> tuple:
        metrics = TextMetrics(text)
        failed_rule = next((name for name in rule_order if rules[name](metrics)), None)
        return failed_rule, *(getattr(metrics, name) for name in report)

    result_type = pa.struct(
        [("rejected_by", pa.string()), *((name, pa.int64()) for name in report)]
    )
    evaluate_udf = make_text_udf(
        lambda texts: pa.array(map(evaluate_rules, texts.to_pylist()), result_type),
        ", ".join(["rejected_by STRING", *(f"{name} BIGINT" for name in report)]),
    )
    return with_derived(
        docs,
        evaluate_udf(text_or_empty()),
        lambda result: {
            **{name: result[name] for name in (*report, "rejected_by")},
            "kept": result["rejected_by"].isNull(),
        },
    )

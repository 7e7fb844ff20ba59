"""Quality rules kept as a bitmask ledger.

Every rule is evaluated once per document.  The ledger stores the
measurements and one failure bit per rule, so that a policy (which rules
reject, at the thresholds the ledger was made with) is a bit mask applied to
a stored number, and the effect of adding or leaving out a rule is a bitwise
aggregation that reads no text.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.batches import map_texts

REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"

MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " n_lines bigint, n_upper bigint, n_letters bigint"
)

# A rule fails where its condition is true.  Bits are numbered in this order
# and are never reused: a new rule goes to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines",
    "upper_case": "n_letters >= 50 and 10 * n_upper > 6 * n_letters",
    "long_words": "n_words >= 10 and word_chars > 20 * n_words",
}

# Policies by version; a published version is never edited.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "upper_case", "long_words"),
}


def repeated_words(words: list, window: int = REPEAT_WINDOW) -> int:
    """Count words that lie in a ``window``-word sequence occurring twice or more."""
    if len(words) <= window:
        return 0
    numbers: dict = {}
    number = count()
    codes = np.fromiter((numbers[w] if w in numbers else numbers.setdefault(w, next(number)) for w in words), np.int64, len(words))
    width = len(numbers)
    grams, base = codes[: len(codes) - window + 1], width
    for i in range(1, window):
        # Codes are renumbered before their product could leave 63 bits.
        if base * width >= 1 << 62:
            distinct, grams = np.unique(grams, return_inverse=True)
            base = len(distinct)
        grams = grams * width + codes[i : i + len(grams)]
        base *= width
    _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts, append=starts[-1] + window), window).sum())


def _measure(texts: list[bytes]) -> list[list[int]]:
    rows = []
    for text in texts:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        continued = int(counts[128:192].sum())
        rows.append(
            (
                len(words),
                len(text) - continued - int(counts[list(SPACES)].sum()),
                int(counts[list(SYMBOLS)].sum()),
                len(lines) - len(set(lines)),
                repeated_words(words),
                len(lines),
                int(counts[65:91].sum()),
                int(counts[65:91].sum() + counts[97:123].sum()),
            )
        )
    return [list(c) for c in zip(*rows)]


def failures() -> Column:
    """Failure bits of all rules, from the measurement columns."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, condition in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("bigint")


def ledger(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Return id, the measurements and ``failed``, the rules' failure bits.

    Null and empty texts measure zero everywhere and fail ``few_words``.
    Repeated rows are measured each.
    """
    return map_texts(docs, text, [id_col], MEASURES, _measure).withColumn("failed", failures())


def mask_of(policy: str) -> int:
    """Bit mask of the rules that a policy version applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def rejects(policy: str, failed: str = "failed") -> Column:
    """True where a policy rejects a ledger row."""
    return F.col(failed).bitwiseAND(F.lit(mask_of(policy))) != 0


def ablation(rows: DataFrame, policy: str, failed: str = "failed") -> DataFrame:
    """Count, per rule of a policy, what it rejects and what it alone rejects.

    ``rejected`` rows fail the rule; ``only`` rows would be kept without it.
    The ledger is first reduced to one row per combination of bits.
    """
    mask = mask_of(policy)
    combos = rows.groupBy(F.col(failed).bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    names = list(RULES)
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("bigint").alias("bit")) for r in POLICIES[policy]])
    return (
        combos.select("bits", "n", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0)).alias("only"),
        )
    )

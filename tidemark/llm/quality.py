"""Document quality by weak supervision.

Heuristic rules vote for a document (1), against it (-1) or abstain (0). No labels are needed:
expectation-maximisation over the counts of vote patterns estimates how often each rule votes
and how often it is right, and a document is kept by its posterior probability of being good,
not by passing every rule. Everything per document is Spark SQL; the driver sees only the
pattern counts, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored

WHITE = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Words among which different ones are counted, so that variety means the same at every length.
VARIETY_BLOCK = 500


def _replaced(text: Column, characters: str, by: str) -> Column:
    """Like ``translate`` to one character, but as byte searches, which cost a tenth of it."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(_replaced(text, characters, ""))).cast("long")


def _joined(array: str, distance: int):
    return lambda x, i: F.xxhash64(x, F.get(array, i + distance))


def measure(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Surface statistics of every whole text, one row per input row.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words inside
    8-word windows that occur at least twice in the same text. ``n_distinct_words`` adds up the
    different words of each block of ``VARIETY_BLOCK`` words. A null text counts as empty and
    gives zeros. Other columns are not carried.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = documents.select(F.col(f"`{id_column}`").alias("id"), text.alias("text"))
    split = rows.select(
        "id",
        F.array_remove(F.split(_replaced(F.col("text"), WHITE[:-1], " "), " "), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.trim(x, F.lit(WHITE)) != "").alias("lines"),
        F.length(_replaced(F.col("text"), WHITE, "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        _count_of(F.col("text"), "!").alias("n_exclaims"),
    )
    hashed = split.select(
        "id", "word_chars", "n_symbols", "n_exclaims",
        F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
    )
    blocks = F.sequence(F.lit(1), F.greatest(F.size("h"), F.lit(1)), F.lit(VARIETY_BLOCK))
    distinct = F.aggregate(blocks, F.lit(0).cast("long"), lambda n, at: n + F.size(F.array_distinct(F.slice("h", at, VARIETY_BLOCK))))
    hashed = hashed.select("*", distinct.alias("n_distinct_words"))
    counts = [c for c in hashed.columns if c != "h"]
    # Hashes of 2, 4 and then 8 words in a row, each from two of the shorter ones.
    windows = hashed
    for half in (1, 2, 4):
        whole = F.slice("h", F.lit(1), F.greatest(F.size("h") - half, F.lit(0)))
        windows = windows.select(*counts, F.transform(whole, _joined("h", half)).alias("h"))
    windows = windows.select(*counts, F.col("h").alias("w"))
    # Only texts that repeat a window sort their windows; most stop at the set size.
    repeated = windows.select(
        *counts,
        F.when(
            F.size(F.array_distinct("w")) < F.size("w"),
            F.sort_array(F.transform("w", lambda x, i: F.struct(x.alias("x"), i.alias("i")))),
        ).alias("s"),
    )
    starts = repeated.select(
        *counts,
        F.sort_array(
            F.transform(
                F.filter(
                    "s",
                    lambda e, k: F.coalesce(F.get("s", k - 1)["x"] == e["x"], F.lit(False))
                    | F.coalesce(F.get("s", k + 1)["x"] == e["x"], F.lit(False)),
                ),
                lambda e: e["i"],
            )
        ).alias("starts"),
    )
    covered = F.aggregate(
        "starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    return starts.select(*counts, F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Votes over the columns of ``measure``.

    Most rules know one flaw and abstain without it, since the absence of one flaw says little;
    ``plain_prose`` and ``long_enough`` also vote for a text.
    """
    never = F.lit(False)
    words = F.greatest("n_words", F.lit(1))
    symbols, exclaims, repeats = (F.col(c) / words for c in ("n_symbols", "n_exclaims", "n_repeat_words"))
    variety, length = F.col("n_distinct_words") / words, F.col("word_chars") / words
    monotonous = variety < 0.3
    plain = (symbols < 0.05) & (exclaims < 0.05) & ~monotonous
    return {
        "plain_prose": _vote(plain, ~plain),
        "long_enough": _vote(F.col("n_words") >= 50, F.col("n_words") < 5),
        "symbols": _vote(never, symbols > 0.2),
        "exclaims": _vote(never, exclaims > 0.2),
        "repeats": _vote(never, repeats > 0.3),
        "monotony": _vote(never, monotonous),
        "equal_lines": _vote(never, F.col("n_dup_lines") > 0.5 * F.col("n_lines")),
        "word_length": _vote(never, (length < 2) | (length > 15)),
    }


def estimate_accuracies(
    patterns: Iterable[tuple[tuple[int, ...], int]], rules: int, rounds: int = 100, prior: float = 0.8
) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over (votes, count) patterns.

    Returns the log-odds of a good document before any vote, and per rule the log-odds that each
    of its votes adds. Votes are taken as independent given the document's quality; the start
    takes one vote against a document as enough to doubt it, which fixes which class is the good one.
    One pseudo-count per vote keeps rules that never vote neutral.
    """
    table = [(tuple(v), float(n)) for v, n in patterns]
    odds = math.log(prior / (1 - prior))
    weight = [{1: 0.1, 0: 0.0, -1: -4.0} for _ in range(rules)]
    for _ in range(rounds):
        seen = [{v: [1.0, 1.0] for v in (-1, 0, 1)} for _ in range(rules)]
        total = [1.0, 1.0]
        for votes, n in table:
            z = odds + sum(w[v] for w, v in zip(weight, votes))
            good = 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))
            total[0] += n * (1 - good)
            total[1] += n * good
            for s, v in zip(seen, votes):
                s[v][0] += n * (1 - good)
                s[v][1] += n * good
        new = math.log(total[1] / total[0])
        moved = abs(new - odds)
        odds = new
        for r, s in enumerate(seen):
            rest = [sum(x[c] for x in s.values()) for c in (0, 1)]
            for v, (bad, good) in s.items():
                w = math.log(good / rest[1]) - math.log(bad / rest[0])
                moved = max(moved, abs(w - weight[r][v]))
                weight[r][v] = w
        if moved < 1e-6:
            break
    return odds, weight


def supervise(measured: DataFrame, rules: Mapping[str, Column], threshold: float = 0.5) -> DataFrame:
    """Add one vote column per rule, ``quality`` (posterior) and ``good`` to measured documents.

    ``measured`` is read twice, so pass a stored table. An empty table gives an empty result.
    """
    names = [f"vote_{r}" for r in rules]
    voted = measured.select("*", *(c.alias(n) for n, c in zip(names, rules.values())))
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*names).count().collect()]
    odds, weight = estimate_accuracies(patterns, len(names))
    z = F.lit(odds)
    for name, w in zip(names, weight):
        z = z + F.when(F.col(name) == 1, w[1]).when(F.col(name) == -1, w[-1]).otherwise(w[0])
    posterior = 1 / (1 + F.exp(-z))
    return voted.select("*", posterior.alias("quality"), (posterior >= threshold).alias("good"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's surface statistics, rule votes and verdict.

    ``base_failed`` marks texts under 20 words or with over 30% repeated words; they are never
    kept. The others are kept by the posterior of the voting rules.
    """
    measured = stored(measure(read(spark, tables_dir, "documents")), "quality-measures")
    scored = supervise(measured, default_rules())
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return scored.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"),
        "quality", *(c for c in scored.columns if c.startswith("vote_")),
    )

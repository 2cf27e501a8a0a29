"""Rejecting low-quality documents by a short-circuit cascade of rules. Pure Spark SQL.

A document goes as soon as one rule rejects it, and later rules are never evaluated. The order
cannot change what is kept, only what that costs; the cheapest order for independent rules is by
share rejected per unit of cost (Hellerstein and Stonebraker, 1993). Both are measured on a sample.

Words are runs of anything but blanks and the characters from tab to carriage return.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.llm.rows import let, sample_texts, text_or_empty
from radiotrace.session import staging

REPEAT_WINDOW = 5
SAMPLE_SIZE = 1_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Measure = Callable[[Column], Column]


def n_words(text: Column) -> Column:
    """The number of words."""
    return F.size(_words(text))


def word_chars(text: Column) -> Column:
    """The number of code points in words."""
    return F.length(F.regexp_replace(F.replace(text, F.lit(" ")), r"[\x09-\x0D]", ""))


def n_symbols(text: Column) -> Column:
    """The number of characters that are typical of markup and menus."""
    return _count_matching_chars(text, "[#*$%&|<>]")


def n_letters(text: Column) -> Column:
    """The number of letters and marks, in any script."""
    return _count_matching_chars(text, r"[\p{L}\p{M}]+")


def n_capitals(text: Column) -> Column:
    """The number of capital letters."""
    return _count_matching_chars(text, r"\p{Lu}")


def n_lines(text: Column) -> Column:
    """The number of lines that hold a word."""
    return F.size(_non_blank_lines(text))


def n_dup_lines(text: Column) -> Column:
    """The number of lines that hold a word and equal an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def n_repeat_words(text: Column) -> Column:
    """The number of words inside any occurrence of five words that occur twice or more."""

    def windows(words: Column) -> Column:
        openers = F.slice(
            words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
        )
        return F.transform(
            openers,
            lambda _, i: F.concat_ws(
                " ", *(words[i + k] for k in range(REPEAT_WINDOW))
            ),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(this: Column, i: Column) -> Column:
            return this["words"].isin(
                *(F.get(ordered, i + k)["words"] for k in (-1, 1))
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
        return F.aggregate(
            steps, F.lit(0), lambda n, step: n + F.least(step, F.lit(REPEAT_WINDOW))
        )

    def count(found: Column) -> Column:
        placed = F.transform(
            found, lambda w, i: F.struct(w.alias("words"), i.alias("start"))
        )
        exact = let(let(F.sort_array(placed), repeated_starts), covered)
        return F.when(F.size(F.array_distinct(found)) < F.size(found), exact).otherwise(
            0
        )

    return let(let(_words(text), windows), count)


class Rule(NamedTuple):
    """A test that ``rejects`` a text, given its ``measures`` as long columns."""

    name: str
    measures: Sequence[Measure]
    rejects: Callable[..., Column]


class Profile(NamedTuple):
    """The share of a sample that a rule rejects, and the seconds that it takes."""

    rule: Rule
    selectivity: float
    cost: float


BASE_RULES = (
    Rule("too_short", [n_words], lambda words: words < 10),
    Rule(
        "repetitive",
        [n_repeat_words, n_words],
        lambda again, words: 100 * again > 20 * words,
    ),
)
RULES = (
    *BASE_RULES,
    Rule(
        "repeated_lines", [n_dup_lines, n_lines], lambda again, lines: 2 * again > lines
    ),
    Rule(
        "symbols",
        [n_symbols, n_words],
        lambda symbols, words: 10 * symbols > words + 20,
    ),
    Rule(
        "word_length",
        [word_chars, n_words],
        lambda chars, n: ~chars.between(2 * n, 15 * n),
    ),
    Rule(
        "few_letters",
        [n_letters, word_chars],
        lambda letters, chars: 5 * letters < 2 * chars,
    ),
    Rule(
        "shouting",
        [n_capitals, word_chars],
        lambda capitals, chars: 2 * capitals > chars,
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_size: int = SAMPLE_SIZE,
) -> list[Profile]:
    """Run each rule alone on at most ``sample_size`` texts, and list them in cascade order.

    The measures in ``report`` are needed for every row anyway, so they cost a rule nothing.
    """
    with staging(docs.sparkSession) as stage:
        sample = stage(_with_measures(sample_texts(docs, sample_size), report))

        def trial(test: Column) -> tuple[float, float]:
            # The added halves keep a rule that the sample never triggers in order of its cost.
            share = sample.select((F.count_if(test) + 0.5) / (F.count("*") + 1))
            started = time.perf_counter()
            return share.collect()[0][0], time.perf_counter() - started

        reading = min(trial(F.length("text") == 0)[1] for _ in range(2))
        trials = [
            trial(first_rejecting_rule([rule], report).isNotNull()) for rule in rules
        ]
    profiles = [
        Profile(rule, share, max(seconds - reading, reading / 10))
        for rule, (share, seconds) in zip(rules, trials)
    ]
    return sorted(profiles, key=lambda profile: -profile.selectivity / profile.cost)


def first_rejecting_rule(
    rules: Sequence[Rule], columns: Sequence[Measure] = ()
) -> Column:
    """The name of the first rule that rejects ``text``, or null.

    A measure is computed once, when the first rule that needs it is reached, unless it is one of
    the ``columns`` that the table has under the measure's name.
    """

    def cascade(rules: Sequence[Rule], known: dict[Measure, Column]) -> Column:
        if not rules:
            return F.lit(None).cast("string")
        rule = rules[0]
        if needed := next(
            (measure for measure in rule.measures if measure not in known), None
        ):
            return let(
                _compute_measure(needed),
                lambda value: cascade(rules, {**known, needed: value}),
            )
        rejected = rule.rejects(*map(known.get, rule.measures))
        return F.when(rejected, rule.name).otherwise(cascade(rules[1:], known))

    return cascade(rules, {measure: F.col(measure.__name__) for measure in columns})


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[Measure] = (),
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add a column for each measure in ``report``, and ``rejected_by``: a rule's name, or null.

    Each row is judged alone by its whole text, so repeated rows get one verdict. A null text is
    empty, and so too short. If several rules would reject a text, the one named depends on the
    measured order. Every row is kept, input columns of the added names are replaced, and an empty
    table gives no rows.
    """
    order = [
        profile.rule for profile in profile_rules(docs, rules, report, sample_size)
    ]
    return _with_measures(docs, report).withColumn(
        "rejected_by", first_rejecting_rule(order, report)
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """The unchanged rows whose whole text no rule rejects; an empty table gives none.

    A null text is empty, and so too short. Repeated rows all stay or all go.
    """
    order = [
        profile.rule for profile in profile_rules(docs, rules, sample_size=sample_size)
    ]
    return docs.filter(first_rejecting_rule(order).isNull())


def _with_measures(docs: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    return docs.withColumns(
        {measure.__name__: _compute_measure(measure) for measure in measures}
    )


def _compute_measure(measure: Measure) -> Column:
    return measure(text_or_empty()).cast("long")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

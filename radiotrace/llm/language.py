"""Language identification by words first, backing off to character n-grams.

A word that any language knows is scored by its log frequency in each language. Any other word is
scored by the mean over its known 5-grams; if it has none, over its 4-grams, and so on down to
single letters (Jauhiainen, Linden and Jauhiainen, 2016).

The model keeps every word and n-gram that it was trained on, each by a 64-bit hash. If it is
measured to fit, it is broadcast and prediction takes no shuffle. Otherwise only its commonest words
are, and the other words are joined to it, with the same result.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    flatten_lists,
    unflatten_lists,
    offsets_to_parent_indices,
    concat_ranges,
    value_lengths,
    sliced_udf,
    slice_by_weight,
    unflatten_strings,
    configure_arrow_batch_size,
)
from radiotrace.llm.matrices import matrix_of, matrix_to_vectors
from radiotrace.llm.rows import deterministic_rand, text_key, text_or_empty
from radiotrace.llm.words import TokenizedTexts, classify_bytes, extract_words_by_mask
from radiotrace.scaling.joins import join_lookup
from radiotrace.session import Stage, staged, staging

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
MAX_LANGUAGES = 5_000
MAX_BROADCAST_BYTES = 64 << 20

_WHOLE_WORD_ORDER = MAX_NGRAM_LENGTH + 1
_MARK, _LETTER = 1, 2
# The relative frequency that a language is taken to have for a feature that it lacks.
_PROBABILITY_FLOOR = 1e-7
# A text is credited with so many familiar words, so that a few rare ones do not make it foreign.
_COVERAGE_SMOOTHING = 3
_BYTES_PER_ENTRY = 14
_SLICE_BYTES = 2 << 20
_SPARK_HASH_SEED = 42
# A text's evidence is these three numbers, its gain in each language, and its words known to each.
_HAS_LETTER, _N_WORDS, _N_KNOWN, _GAINS = range(4)


class LanguageModel(NamedTuple):
    """The languages, most common first, and their features.

    Attributes:
        coverage: For each language, the share of a new text's words that it can expect to know.
        features: Each one's ``key``, its ``n`` (one more than any n-gram's for a word), and lists
            of the ``languages`` that have it and their ``gains``: the log of its frequency over
            that of a missing feature.
    """

    languages: list[str]
    coverage: np.ndarray
    features: DataFrame


class _FeatureIndex(NamedTuple):
    """An entry per feature and language that has it, in the order of the keys."""

    keys: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    n_languages: int


def train(labelled: DataFrame, docs_per_language: int = 10_000) -> LanguageModel:
    """Learn from the whole ``text`` of rows with a ``lang``; rows that lack either are skipped.

    An empty table gives a model without languages.

    Args:
        docs_per_language: A language with more rows is sampled down to about so many, by a hash of
            ``doc_id`` and ``text``. Copies of a text count once. Nothing of the sample is dropped.

    Raises:
        ValueError: If ``lang`` has more than ``MAX_LANGUAGES`` values.
    """
    configure_arrow_batch_size()
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", "text", deterministic_rand("doc_id", "text").alias("draw")
    )
    with staging(labelled.sparkSession) as stage:
        census = stage(rows.groupBy("lang").count())
        commonest = census.orderBy(F.desc("count"), "lang").take(MAX_LANGUAGES + 1)
        languages = [row.lang for row in commonest]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
        words = (
            join_lookup(rows, census, ["lang"], spread_by="draw", counts=census)
            .filter(f"draw * count < {docs_per_language}")
            .select("lang", "text")
            .distinct()
            .mapInArrow(_count_words, "lang string, word string, count long")
            .groupBy("lang", "word")
            .agg(F.expr("sum(count) AS count"))
        )
        occurrences = _extract_features(words, "lang", "count").groupBy(
            "lang", "n", "key"
        )
        counts = stage(occurrences.agg(F.expr("sum(count) AS count")))
        # By Good and Turing, unseen words are as likely as all those that were seen just once.
        totals = counts.groupBy("lang", "n").agg(
            F.expr("sum(count) AS total"),
            F.expr("1 - count_if(count = 1) / sum(count) AS seen"),
        )
        seen = dict(
            totals.filter(F.col("n") == _WHOLE_WORD_ORDER)
            .select("lang", "seen")
            .collect()
        )
        number = (
            F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
        )
        gain = F.expr(f"float(greatest(ln(count / total / {_PROBABILITY_FLOOR}), 0))")
        entry = F.struct(number.cast("short").alias("i"), gain.alias("gain"))
        features = staged(
            counts.join(totals, ["lang", "n"])
            .groupBy("n", "key")
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
            .selectExpr("key", "n", "entries.i AS languages", "entries.gain AS gains")
        )
    return LanguageModel(
        languages, np.array([seen.get(name, 0.0) for name in languages]), features
    )


def identify(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, judged by the whole text and nothing else.

    The score is the best language's share of the evidence, times the share of the words about
    which the model knows anything. It is lowered further if more words had to back off than is
    usual for that language, which gives away a language that was never learned.

    A null text, one without letters, and any text under a model that learned nothing get ``und``
    and 0. Ties, as for an unknown script, go to the more common language. Every row is kept, input
    columns of the two names are replaced, and an empty table gives no rows.

    Args:
        broadcast_bytes: How much of the model each worker may hold. It does not affect the result.
    """
    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    entries, complete = _collect_features_within_limit(model, broadcast_bytes)
    # Unlike a task, a broadcast value cannot bring a class of this package with it.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(entries))
    width = _GAINS + 2 * len(model.languages)
    limit = _SLICE_BYTES * 8 // max(len(model.languages), 8)
    judge = partial(_predict_from_evidence, model.languages, model.coverage)

    def verdict(
        evidence_of: Callable[[pa.Array], np.ndarray], source: Column
    ) -> Column:
        returns = "lang_pred string, score double"
        return sliced_udf(lambda batch: judge(evidence_of(batch)), returns, limit, 1)(
            source
        )

    def with_entries(routine: Callable) -> Callable:
        return lambda texts: routine(_FeatureIndex(*shared.value), texts)

    if complete:
        found = verdict(with_entries(_compute_full_evidence), text_or_empty())
        # Through a plain column, a later filter on the verdict would compute it a second time.
        return docs.select("*", F.inline(F.array(found)))
    returns = "evidence array<double>, words array<string>, counts array<long>"
    split = sliced_udf(with_entries(_compute_common_word_evidence), returns, limit, 1)
    key = text_key().alias("text_key")
    with staging(docs.sparkSession) as stage:
        texts = docs.select(key, split(text_or_empty()).alias("split"))
        texts = stage(texts.select("text_key", "split.*").dropDuplicates(["text_key"]))
        found = verdict(partial(matrix_of, width=width), F.col("evidence")).alias(
            "verdict"
        )
        verdicts = staged(
            _add_rare_word_evidence(texts, model, stage).select("text_key", found)
        )
    records = docs.select(
        F.struct("*").alias("record"), key, F.xxhash64("doc_id").alias("draw")
    )
    judged = join_lookup(records, verdicts, ["text_key"], spread_by="draw")
    return judged.select("record.*", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """The rows that are confidently in a ``wanted`` language, by default any learned one.

    A null in a column ``lang`` is filled with the prediction; all else stays as it is. Null texts
    and those without letters go. A model that learned nothing has no grounds to reject any other.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    judged = identify(
        docs.select(F.struct("*").alias("record"), "doc_id", "text"), model
    )
    accepted = F.col("lang_pred").isin(model.languages if wanted is None else wanted)
    record = F.col("record")
    if "lang" in docs.columns:
        record = record.withField("lang", F.coalesce(record["lang"], "lang_pred"))
    kept = judged.filter(accepted & (F.col("score") >= min_score))
    return kept.select(record.alias("record")).select("record.*")


def _extract_letter_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Runs of letters and marks, and whether each text has a letter."""
    data, bounds = flatten_strings(texts)
    kinds = {"L": _LETTER, "M": _MARK}
    classes = classify_bytes(
        data, lambda character: kinds.get(unicodedata.category(character)[0], 0)
    )
    highest = np.maximum.reduceat(np.append(classes, np.uint8(0)), bounds[:-1])
    return extract_words_by_mask(data, bounds, classes > 0), (highest == _LETTER) & (
        np.diff(bounds) > 0
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for rows in slice_by_weight(value_lengths(texts), _SLICE_BYTES):
                words, _ = _extract_letter_words(texts[rows])
                lowered = pa.array(words.lowered(), pa.string())
                counts = np.bincount(words.ids)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "word": lowered,
                        "count": counts,
                    }
                )


def _extract_features(words: DataFrame, *kept: str) -> DataFrame:
    """``n`` and ``key`` of each word and its n-grams. Blanks mark its ends, but are no 1-grams."""
    ngrams = "regexp_extract_all(concat(' ', word, ' '), '(?=(.{' || n || '}))')"
    return (
        words.selectExpr("*", f"explode(sequence(1, {_WHOLE_WORD_ORDER})) AS n")
        .selectExpr(
            *kept,
            "n",
            f"explode(if(n = {_WHOLE_WORD_ORDER}, array(word), {ngrams})) AS text",
        )
        .filter("text <> ' '")
        .selectExpr(*kept, "n", "xxhash64(text) ^ n AS key")
    )


def _collect_features_within_limit(
    model: LanguageModel, limit: int
) -> tuple[_FeatureIndex, bool]:
    """All features if they fit in so many bytes, else the commonest words; and which it is."""
    rank = F.expr(f"if(n = {_WHOLE_WORD_ORDER}, floor(array_max(gains)), -1)")
    classes = sorted(
        model.features.groupBy(rank).agg(F.sum(F.size("gains"))).collect()
    )[::-1]
    needed = accumulate(n_entries * _BYTES_PER_ENTRY for _, n_entries in classes)
    fitting = [value for (value, _), size in zip(classes, needed) if size <= limit]
    table = model.features.filter(rank.isin(fitting)).drop("n").toArrow()
    (languages, bounds), (gains, _) = flatten_lists(table["languages"]), flatten_lists(
        table["gains"]
    )
    keys = table["key"].to_numpy()[offsets_to_parent_indices(bounds)]
    order = np.argsort(keys)
    columns = keys[order], languages.to_numpy()[order], gains.to_numpy()[order]
    return _FeatureIndex(*columns, len(model.languages)), len(fitting) == len(classes)


def _predict_from_evidence(
    languages: list[str], coverage: np.ndarray, evidence: np.ndarray
) -> pa.Array:
    gains, familiar = np.hsplit(evidence[:, _GAINS:], 2)
    has_letter = evidence[:, _HAS_LETTER] > 0
    n_words = np.maximum(evidence[:, _N_WORDS], 1)
    best = gains.round(6).argmax(axis=1)
    # Words are far from independent, so the evidence grows only with the root of their number.
    rivals = np.exp(
        (gains - gains.max(axis=1)[:, None]) / np.sqrt(n_words)[:, None]
    ).sum(axis=1)
    found = familiar[np.arange(len(best)), best]
    expected = coverage[best] * n_words
    as_usual = np.minimum(
        (found + _COVERAGE_SMOOTHING) / (expected + _COVERAGE_SMOOTHING), 1
    )
    score = evidence[:, _N_KNOWN] / n_words * as_usual / rivals
    names = pa.array([*languages, UNDETERMINED]).take(
        np.where(has_letter, best, len(languages))
    )
    return pa.StructArray.from_arrays(
        [names, score * has_letter], ["lang_pred", "score"]
    )


def _compute_full_evidence(entries: _FeatureIndex, texts: pa.Array) -> np.ndarray:
    words, has_letter = _extract_letter_words(texts)
    by_word = _compute_word_evidence(
        entries, pa.array(words.lowered(), pa.string()), shortest=1
    )
    return _sum_evidence_by_text(by_word, words, has_letter)


def _compute_common_word_evidence(entries: _FeatureIndex, texts: pa.Array) -> pa.Array:
    """Each text's ``evidence`` from the words at hand, and its other ``words`` with ``counts``."""
    words, has_letter = _extract_letter_words(texts)
    lowered = pa.array(words.lowered(), pa.string())
    by_word = _compute_word_evidence(entries, lowered, shortest=_WHOLE_WORD_ORDER)
    rare = by_word[words.ids, _N_KNOWN] == 0
    pairs, counts = np.unique(
        (offsets_to_parent_indices(words.bounds) << 32 | words.ids)[rare],
        return_counts=True,
    )
    bounds = lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts)))
    others = unflatten_lists(
        lowered.take(pairs.astype(np.int32)), bounds
    ), unflatten_lists(counts, bounds)
    evidence = matrix_to_vectors(_sum_evidence_by_text(by_word, words, has_letter))
    return pa.StructArray.from_arrays(
        [evidence, *others], ["evidence", "words", "counts"]
    )


def _add_rare_word_evidence(
    texts: DataFrame, model: LanguageModel, stage: Stage
) -> DataFrame:
    """Complete the result of ``_common_evidence``. Each distinct word backs off just once."""
    uses = texts.selectExpr(
        "text_key", "inline(arrays_zip(words, counts)) AS (word, n_uses)"
    )
    uses = uses.withColumn("word_key", F.xxhash64("word"))
    tried = _extract_features(uses.select("word", "word_key").distinct(), "word_key")
    found = stage(
        join_lookup(tried, model.features, ["n", "key"], spread_by="word_key")
    )
    longest = (
        found.groupBy("word_key", "n")
        .count()
        .groupBy("word_key")
        .agg(F.expr("max(n) AS n"), F.expr("max_by(count, n) AS n_found"))
    )
    slots = (
        f"stack(2, {_GAINS} + language, double(gain) / n_found,"
        f" {_GAINS + len(model.languages)} + language, double(n = {_WHOLE_WORD_ORDER})) AS (slot, value)"
    )
    by_word = stage(
        found.join(longest, ["word_key", "n"])
        .selectExpr("*", "inline(arrays_zip(languages, gains)) AS (language, gain)")
        .selectExpr("word_key", slots)
        .union(longest.selectExpr("word_key", str(_N_KNOWN), "1D"))
        .groupBy("word_key", "slot")
        .agg(F.expr("sum(value) AS value"))
    )
    return (
        join_lookup(uses.drop("word"), by_word, ["word_key"], spread_by="text_key")
        .selectExpr("text_key", "slot", "n_uses * value AS value")
        .union(texts.select("text_key", F.posexplode("evidence")))
        .groupBy("text_key", "slot")
        .agg(F.expr("sum(value) AS value"))
        .groupBy("text_key")
        .agg(F.expr("sort_array(collect_list(struct(slot, value))).value AS evidence"))
    )


def _sum_evidence_by_text(
    by_word: np.ndarray, words: TokenizedTexts, has_letter: np.ndarray
) -> np.ndarray:
    text = offsets_to_parent_indices(words.bounds)
    sums = [
        np.bincount(text, slot[words.ids], len(has_letter))
        for slot in by_word.T[_N_KNOWN:]
    ]
    return np.column_stack([has_letter, np.diff(words.bounds), *sums]).astype(float)


def _compute_word_evidence(
    entries: _FeatureIndex, words: pa.Array, shortest: int
) -> np.ndarray:
    """Each word's evidence, from the longest kind of feature that knows part of it."""
    evidence = np.zeros((len(words), _GAINS + 2 * entries.n_languages), order="F")
    pending = np.arange(len(words))
    for n in range(_WHOLE_WORD_ORDER, shortest - 1, -1):
        if not len(pending):
            break
        texts, word = (
            (words, pending)
            if n == _WHOLE_WORD_ORDER
            else _extract_char_ngrams(words.take(pending), n)
        )
        first, n_entries = _lookup_features(entries, texts, n)
        n_found = np.bincount(word[n_entries > 0], minlength=len(pending))
        entry = concat_ranges(first, n_entries)
        word = np.repeat(word, n_entries)
        slot = _GAINS + entries.languages[entry].astype(np.int64)
        np.add.at(evidence, (pending[word], slot), entries.gains[entry] / n_found[word])
        evidence[pending[word], slot + entries.n_languages] = n == _WHOLE_WORD_ORDER
        evidence[pending, _N_KNOWN] = n_found > 0
        pending = pending[n_found == 0]
    return evidence


def _lookup_features(
    entries: _FeatureIndex, texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of each feature begin, and how many there are."""
    distinct = texts.cast(pa.large_binary()).dictionary_encode()
    hashes = map(
        xxhash.xxh64_intdigest,
        np.asarray(distinct.dictionary),
        repeat(_SPARK_HASH_SEED),
    )
    keys = np.fromiter(hashes, np.uint64).view(np.int64) ^ n
    # Searching in order keeps the table in the processor's cache.
    keys, place = np.unique(keys, return_inverse=True)
    first, end = (
        np.searchsorted(entries.keys, keys, side) for side in ("left", "right")
    )
    place = place[distinct.indices.to_numpy()]
    return first[place], (end - first)[place]


def _extract_char_ngrams(words: pa.Array, n: int) -> tuple[pa.Array, np.ndarray]:
    """All runs of ``n`` characters of the words between blanks, and the word of each."""
    data, bounds = flatten_strings(pc.binary_join_element_wise(" ", words, " ", ""))
    characters = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    bounds = np.searchsorted(characters, bounds)
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    first = concat_ranges(bounds[:-1], counts)
    n_bytes = characters[first + n] - characters[first]
    ngrams = unflatten_strings(
        data[concat_ranges(characters[first], n_bytes)], lengths_to_offsets(n_bytes)
    )
    return ngrams, offsets_to_parent_indices(lengths_to_offsets(counts))

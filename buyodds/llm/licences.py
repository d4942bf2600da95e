"""Licence detection that compares text windows with templates using the Dice coefficient of their word bigrams.

The scan is a single SQL projection, with no shuffle and no Python code on the executors.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyodds.llm.frames import column, clean_text_column
from buyodds.llm.licence_templates import (
    DISTINGUISHING_WORDS,
    STOP_WORDS,
    REWRITE_TRIGGERS,
    REWRITE_RULES,
    TEMPLATES,
)

# Templates are embedded as literals in the query plan, which is sent to every task.
MAX_TEMPLATE_CHARS = 8 << 20
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+){0,3}"
# A template that starts with this word adds an alternative licence to a match that ended at most this many words earlier.
_ALTERNATIVE, _ALTERNATIVE_REACH = "or", 3
# English function words, which are frequent regardless of their length.
_FUNCTION_WORDS = ("that", "this", "with", "from", "without", "either", "other")
_TEMPLATE_TYPE = "struct<licence: string, length: int, bigrams: array<string>, marks: array<string>, continues: boolean>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect the licences declared in each text and return ``(id_col, licence, dice, licences)``.

    Texts and ``(licence, template_text)`` templates are lowercased and stripped of punctuation and stop words, and
    variants of "licensed under" are normalised. Each template is aligned with the text at every shared bigram, giving
    a window of the template's length. A window matches if the Dice coefficient of the two bigram sets is at least
    ``min_percent`` percent and both agree on the version and on distinguishing words such as "NonCommercial". Negated
    notices never match. Templates and windows whose size rules out a match are skipped. Among overlapping matches,
    the one with the highest product of coefficient and shared bigram count is kept.

    ``licences`` lists the retained matches. ``licence`` and ``dice`` describe the best one, with ties broken by most
    shared bigrams, then by name. A notice without a version yields an unversioned name such as ``GPL``.

    Texts are never truncated. A text with no match, including a null or empty one, gets nulls and an empty list. The
    output has exactly one row per input row, even for null or duplicate ids, and is empty for empty input. Other
    columns are ignored.
    """
    if not 1 <= min_percent <= 100:
        raise ValueError("min_percent must be between 1 and 100")
    index = _TemplateIndex(docs.sparkSession, templates, min_percent)
    matches = _bind_once(
        _words(F.col("text")),
        lambda words: _suppress_overlapping_matches(index.matches(words)),
    )
    return (
        docs.select(
            column(docs, id_col).alias("id"),
            clean_text_column(docs, text_col).alias("text"),
        )
        .select(
            "id",
            F.explode(F.array(F.when(index.may_match(F.col("text")), matches))).alias(
                "matches"
            ),
        )
        .selectExpr(
            "id",
            "array_min(matches).licence",
            "-array_min(matches).dice",
            "coalesce(array_sort(array_distinct(matches.licence)), array())",
        )
        .toDF(id_col, "licence", "dice", "licences")
    )


class _TemplateIndex:
    """The templates and an inverted index from each bigram to its template positions, stored as literals."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        min_percent: int,
    ):
        prepared = _prepare_templates(spark, templates)
        template_records = []
        postings = defaultdict(list)
        prefilter_words = set(REWRITE_TRIGGERS)
        template_counts = Counter(
            bigram for _, _, bigrams in prepared for bigram in set(bigrams)
        )
        for template_id, (licence, words, bigrams) in enumerate(prepared):
            anchors = _select_anchor_bigrams(bigrams, min_percent, template_counts.get)
            if words[0] != _ALTERNATIVE:
                prefilter_words.update(
                    map(
                        _rarer_word,
                        _select_anchor_bigrams(
                            bigrams,
                            min_percent,
                            lambda bigram: -_word_rarity(_rarer_word(bigram)),
                        ),
                    )
                )
            for offset, bigram in enumerate(bigrams):
                postings[bigram].append(
                    {
                        "template": template_id,
                        "offset": offset,
                        "is_anchor": bigram in anchors,
                    }
                )
            versions = [
                version.removesuffix(".0")
                for version in re.findall(r"[0-9]+(?:\.[0-9]+)*", licence)
            ]
            marker_words = sorted(
                {*versions, *DISTINGUISHING_WORDS}.intersection(words)
            )
            fields = {
                "length": len(words),
                "bigrams": sorted(set(bigrams)),
                "continues": words[0] == _ALTERNATIVE,
            }
            template_records.append(
                {"licence": licence, "marks": marker_words} | fields
            )
        self._min_percent = min_percent
        self._bigrams = sorted(postings)
        self._templates = _json_literal(template_records, f"array<{_TEMPLATE_TYPE}>")
        self._places = _json_literal(
            postings,
            "map<string, array<struct<template: int, offset: int, is_anchor: boolean>>>",
        )
        self._gate = _json_literal(sorted(prefilter_words), "array<string>")

    def may_match(self, text: Column) -> Column:
        """Prefilter before normalisation: return false if the text has no rare template word or rewrite trigger."""
        return F.arrays_overlap(
            F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), self._gate
        )

    def matches(self, words: Column) -> Column:
        """Return all matching windows, sorted by position in the text."""

        def match_window(window: Column) -> Column:
            start = F.shiftright(window, 32).cast("int")
            template_id = window.bitwiseAND(2**32 - 1).cast("int")
            return _bind_once(
                self._templates[template_id],
                lambda template: self._match(words, start, template),
            )

        return F.array_sort(
            F.array_compact(F.transform(self._windows(words), match_window))
        )

    def _windows(self, words: Column) -> Column:
        """Return candidate windows for templates that have an anchor bigram in the text and pass the length filter.

        Each window is encoded as ``start * 2 ** 32 + template`` because Spark deduplicates arrays of numbers in linear
        time, but not arrays of structs.
        """

        def is_candidate(posting: Column) -> Column:
            template_size = F.size(self._templates[posting.template].bigrams)
            max_shared = F.least(F.size(words), template_size)
            return posting.is_anchor & self._reaches(
                max_shared, max_shared, template_size
            )

        def find_candidate_templates(hits: Column) -> Column:
            postings = F.transform(
                F.array_distinct(hits.bigram),
                lambda bigram: F.filter(self._places[bigram], is_candidate),
            )
            return F.array_distinct(F.flatten(postings).template)

        def align_templates(hit: Column, candidate_ids: Column) -> Column:
            postings = F.filter(
                self._places[hit.bigram],
                lambda posting: F.array_contains(candidate_ids, posting.template),
            )
            return F.transform(
                postings,
                lambda posting: (hit.place - posting.offset) * 2**32 + posting.template,
            )

        def build_windows(hits: Column) -> Column:
            windows_by_hit = _bind_once(
                find_candidate_templates(hits),
                lambda candidate_ids: F.transform(
                    hits, lambda hit: align_templates(hit, candidate_ids)
                ),
            )
            return F.array_distinct(F.flatten(windows_by_hit))

        indexed_bigrams = F.transform(
            _bigrams(words),
            lambda bigram, position: F.struct(
                bigram.alias("bigram"), position.alias("place")
            ),
        )
        return _bind_once(
            F.filter(indexed_bigrams, lambda hit: hit.bigram.isin(self._bigrams)),
            build_windows,
        )

    def _match(self, words: Column, start: Column, template: Column) -> Column:
        """Return ``(start, end, strength, continues, rank)`` for a matching window, else null. Lower ``rank`` is better."""
        clipped_start = F.greatest(start, F.lit(0))
        end = start + template.length

        def score_match(n_shared: Column, size: Column) -> Column:
            dice = 2 * n_shared / (size + F.size(template.bigrams))
            rank = F.struct(
                (-dice).alias("dice"),
                (-n_shared).alias("shared"),
                template.licence.alias("licence"),
            )
            fields = {
                "start": clipped_start,
                "end": end,
                "strength": n_shared * dice,
                "continues": template.continues,
            }
            match = F.struct(
                *(value.alias(name) for name, value in fields.items()),
                rank.alias("rank"),
            )
            return F.when(
                self._reaches(n_shared, size, F.size(template.bigrams)), match
            )

        def compare_bigrams(bigrams: Column) -> Column:
            sizes = F.size(bigrams), F.size(template.bigrams)
            n_shared = F.size(F.array_intersect(bigrams, template.bigrams))
            return F.when(
                self._reaches(F.least(*sizes), *sizes),
                _bind_once(n_shared, lambda count: score_match(count, sizes[0])),
            )

        def check_window(window: Column) -> Column:
            marker_words = F.filter(
                window,
                lambda word: word.isin(*DISTINGUISHING_WORDS)
                | F.array_contains(template.marks, word),
            )
            markers_match = (
                F.array_sort(F.array_distinct(marker_words)) == template.marks
            )
            return F.when(
                markers_match,
                _bind_once(F.array_distinct(_bigrams(window)), compare_bigrams),
            )

        return _bind_once(
            F.slice(words, clipped_start + 1, end - clipped_start), check_window
        )

    def _reaches(self, n_shared: Column, size: Column, other_size: Column) -> Column:
        return 200 * n_shared.cast("long") >= self._min_percent * (
            size.cast("long") + other_size
        )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Return the distinct ranks of the retained matches. A single pass compares each match with the last one kept."""

    def merge_match(acc: Column, match: Column) -> Column:
        last_match = F.get(acc.last, 0)
        overlaps = F.coalesce(match.start < last_match.end, F.lit(False))
        is_orphan_alternative = match.continues & F.coalesce(
            match.start > last_match.end + _ALTERNATIVE_REACH, F.lit(True)
        )
        retained_ranks = F.when(overlaps, acc.settled).otherwise(
            F.array_union(acc.settled, acc.last.rank)
        )
        updated_acc = F.struct(
            retained_ranks.alias("settled"), F.array(match).alias("last")
        )
        return F.when(
            is_orphan_alternative
            | (overlaps & (match.strength <= last_match.strength)),
            acc,
        ).otherwise(updated_acc)

    def reduce_matches(sorted_matches: Column) -> Column:
        empty_matches = F.slice(sorted_matches, 1, 0)
        initial_acc = F.struct(
            empty_matches.rank.alias("settled"), empty_matches.alias("last")
        )
        return F.aggregate(
            sorted_matches,
            initial_acc,
            merge_match,
            lambda acc: F.array_union(acc.settled, acc.last.rank),
        )

    return _bind_once(matches, reduce_matches)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced repeatedly or inside a lambda."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def _words(text: Column) -> Column:
    normalised = F.lower(text)
    for pattern, replacement in REWRITE_RULES:
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return F.filter(
        F.regexp_extract_all(normalised, F.lit(_WORD_PATTERN), 0),
        lambda word: ~word.isin(*STOP_WORDS),
    )


def _bigrams(words: Column) -> Column:
    leading_words = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(
        leading_words, lambda word, i: F.concat(word, F.lit(" "), words[i + 1])
    )


def _json_literal(value: list | dict, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[tuple[str, tuple, tuple]]:
    """Return distinct ``(licence, words, bigrams)``, tokenised like the texts. Templates under two words are dropped."""
    if sum(len(template_text) for _, template_text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates may hold {MAX_TEMPLATE_CHARS} characters; scan for them in several parts"
        )
    pairs = _json_literal(list(templates), "array<array<string>>")
    pairs_df = spark.range(1, numPartitions=1).select(F.explode(pairs).alias("pair"))
    tokenised_df = pairs_df.select(
        pairs_df["pair"][0].alias("licence"), _words(pairs_df["pair"][1]).alias("words")
    )
    rows = tokenised_df.withColumn("bigrams", _bigrams(tokenised_df["words"])).collect()
    return sorted(
        {
            (licence, tuple(words), tuple(bigrams))
            for licence, words, bigrams in rows
            if bigrams
        }
    )


def _select_anchor_bigrams(
    bigrams: Sequence[str], min_percent: int, frequency_key: Callable[[str], int]
) -> list[str]:
    """Select template bigrams such that every matching window contains at least one (prefix filtering).

    At Dice threshold ``t``, a match shares at least ``t / (2 - t)`` of the template's bigrams, so it must intersect
    any subset larger than the remainder. The rarest bigrams are selected; this choice only affects performance.
    """
    rarest_first = sorted(dict.fromkeys(bigrams), key=frequency_key)
    min_shared = -(-min_percent * len(rarest_first) // (200 - min_percent))
    return rarest_first[: len(rarest_first) - min_shared + 1]


def _word_rarity(word: str) -> int:
    """Estimate rarity from word length. Numbers and "or" rank lowest because raw text may spell them differently."""
    if word == _ALTERNATIVE or not word.isalpha():
        return -1
    return 0 if word in _FUNCTION_WORDS else len(word)


def _rarer_word(bigram: str) -> str:
    return max(bigram.split(" "), key=_word_rarity)

"""Sequential search algorithms over a single document, where each step depends on the previous one.

All phrases of a document go into one Aho-Corasick automaton, so the text is scanned once instead of once per
phrase, and the cost per cue does not grow with the length of the recording.
"""

import math
from collections import defaultdict, deque
from collections.abc import Callable, Iterable
from itertools import chain

import ahocorasick
from pyspark.sql import Column

from packlens.functions.arrow import apply_arrow_udf


def _build_phrase_matcher(
    phrases: Iterable[str],
) -> Callable[[str], Iterable[tuple[int, str]]]:
    """Build a function that yields ``(index of last character, phrase)`` for every match in a text."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    return automaton.iter if len(automaton) else lambda text: ()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length()


def _match_cues(
    probes: list[list[str]] | None, cue_texts: list[str] | None, percent: int
) -> list[tuple]:
    """Match word lists to cues, using bitmasks with one bit per cue to test all cues at once."""
    probes, cue_texts = probes or [], cue_texts or []
    matcher = _build_phrase_matcher(chain.from_iterable(probes))
    cue_mask_by_word = defaultdict(int)
    for index, text in enumerate(cue_texts):
        for word in {word for _, word in matcher(text)}:
            cue_mask_by_word[word] |= 1 << index

    def match_probe(words: list[str]) -> tuple:
        min_matches = math.ceil(len(words) * percent / 100)
        masks_by_min_count = [(1 << len(cue_texts)) - 1] + [0] * min_matches
        for word in words:
            for count in range(min_matches, 0, -1):
                masks_by_min_count[count] |= (
                    masks_by_min_count[count - 1] & cue_mask_by_word[word]
                )
        match_mask = masks_by_min_count[min_matches]
        remaining_mask = match_mask & (match_mask - 1)
        return [
            _lowest_set_bit(mask) for mask in (match_mask, remaining_mask) if mask
        ], match_mask.bit_count()

    return [match_probe(words) for words in probes]


def match_cues(probes: Column, cue_texts: Column, percent: int) -> Column:
    """For each word list, return the first two cues with at least ``percent`` of its words, and the match count.

    Repeated words count once per repetition. Words match as case-sensitive substrings. An empty list matches every cue.
    """
    return_type = "array<struct<cue_nos:array<int>, matches:int>>"
    return apply_arrow_udf(_match_cues, return_type, probes, cue_texts, percent=percent)


def _claim_phrases(text: str | None, phrases: list[str] | None) -> list[tuple]:
    text, phrases = text or "", phrases or []
    candidates = defaultdict(deque)
    for last_index, phrase in _build_phrase_matcher(phrases)(text):
        starts, start = candidates[phrase], last_index + 1 - len(phrase)
        if not starts or start >= starts[-1] + len(phrase):
            starts.append(start)
    first_starts = {phrase: starts[0] for phrase, starts in candidates.items()}
    assigned_mask = bytearray(len(text))

    def assign_span(phrase: str) -> tuple:
        # Assigned spans are never released, so a candidate that overlaps one can be discarded permanently.
        while candidates[phrase]:
            start = candidates[phrase].popleft()
            end = start + len(phrase)
            if assigned_mask.find(1, start, end) < 0:
                assigned_mask[start:end] = b"\1" * len(phrase)
                return start, end
        return None, None

    return [(*assign_span(phrase), first_starts.get(phrase)) for phrase in phrases]


def assign_phrase_spans(text: Column, phrases: Column) -> Column:
    """Greedily assign each phrase its first occurrence that does not overlap an earlier phrase's span.

    ``first_start`` is the first occurrence regardless of overlaps, for players that reuse a highlight.
    """
    return apply_arrow_udf(
        _claim_phrases,
        "array<struct<span_start:int, span_end:int, first_start:int>>",
        text,
        phrases,
    )


def _follow_words(text: str | None, words: list[str | None] | None) -> list[tuple]:
    text, cursor, spans = text or "", 0, []
    unmatchable_words = {None, ""}
    for word in words or ():
        start = -1 if word in unmatchable_words else text.find(word, cursor)
        if start < 0:
            unmatchable_words.add(word)
            spans.append((None, None))
        else:
            cursor = start + len(word)
            spans.append((start, cursor))
    return spans


def find_word_spans(text: Column, words: Column) -> Column:
    """Return the span of each word's first occurrence after the previous match, or nulls if there is none."""
    return apply_arrow_udf(
        _follow_words, "array<struct<span_start:int, span_end:int>>", text, words
    )

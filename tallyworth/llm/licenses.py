"""Detect licence notices in text with fuzzy matching.

A notice that allows `k` edits is split into `k + 1` seeds. By the pigeonhole principle, at least
one seed must match exactly, so a single Aho-Corasick scan finds every candidate position. Fuzzy
matching with a bounded edit distance then runs only on those candidates.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworth.llm.batches import map_texts
from tallyworth.llm.frames import unique_column_name
from tallyworth.llm.shingles import NOT_PUNCTUATION


class Notice(NamedTuple):
    """A phrase that identifies a licence, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# The four most common licence names, followed by other names and standard phrases.
BASE_NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 1),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1),
)
NOTICES = (
    *BASE_NOTICES,
    Notice("agpl", "gnu affero general public license", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1 0"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)

_WORD_RE = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if NOT_PUNCTUATION[byte] else ord(" ") for byte in range(256)
).lower()

_FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "notices": pa.list_(_FINDING_TYPE)}
)


class _Match(NamedTuple):
    """A match span in the normalized text. Matches with fewer edits sort first."""

    edits: int
    start: int
    end: int


class NoticeMatcher:
    """Searches one text at a time for a fixed list of notices."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._patterns: dict[Notice, list[regex.Pattern]] = {}
        seeds = defaultdict(list)
        for raw_notice in notices:
            notice = raw_notice._replace(
                phrase=b" ".join(_tokenize(raw_notice.phrase)).decode()
            )
            phrase, n_seeds = notice.phrase, notice.max_edits + 1
            if not 0 < n_seeds <= len(phrase):
                raise ValueError(
                    f"{raw_notice.phrase!r} cannot take {raw_notice.max_edits} edits."
                )
            self._patterns[notice] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(n_seeds)
            ]
            for start, stop in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seeds[phrase[start:stop]].append((notice, stop - 1))
        if not seeds:
            raise ValueError("There must be at least one notice.")
        self._seeds = ahocorasick.Automaton()
        for seed, notice_offsets in seeds.items():
            self._seeds.add_word(seed, notice_offsets)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and the matched notices, sorted by position."""
        words = _tokenize(text)
        normalized = f" {b' '.join(words).decode()} "
        matches = list(self._matches(normalized))
        if not matches:
            return len(words), []
        starts = accumulate((len(word.decode()) + 1 for word in words), initial=1)
        offset_to_word = {start: index for index, start in enumerate(starts)}
        original_spans = [word.span() for word in _WORD_RE.finditer(text)]
        findings = []
        for (label, phrase, _), (edits, start, end) in matches:
            first_word = offset_to_word[start]
            last_word = offset_to_word[end + 1] - 1
            span = original_spans[first_word][0], original_spans[last_word][1]
            findings.append(
                (first_word, *span, label, phrase, edits, 1 - edits / len(phrase))
            )
        return len(words), sorted(findings)

    def _matches(self, normalized: str) -> Iterator[tuple[Notice, _Match]]:
        candidates = defaultdict(set)
        for seed_end, notice_offsets in self._seeds.iter(normalized):
            for notice, offset in notice_offsets:
                candidates[notice].add(seed_end - offset)
        for notice, starts in candidates.items():
            verified = {
                match
                for start in starts
                for match in self._verify(normalized, notice, start)
            }
            covered: set[int] = set()
            for match in sorted(verified):
                span = range(match.start, match.end)
                if match.edits == 0 or covered.isdisjoint(span):
                    covered.update(span)
                    yield notice, match

    def _verify(self, normalized: str, notice: Notice, start: int) -> Iterator[_Match]:
        """Yield whole-word matches near `start`, each with its minimum edit distance."""

        def find_nearby_spaces(position: int) -> list[int]:
            search_range = range(
                max(position - notice.max_edits, 0), position + notice.max_edits + 1
            )
            return [i for i in search_range if normalized[i : i + 1] == " "]

        for leading_space in find_nearby_spaces(start - 1):
            for end in find_nearby_spaces(start + len(notice.phrase)):
                candidate = normalized[leading_space + 1 : end]
                for edits, pattern in enumerate(self._patterns[notice]):
                    if pattern.fullmatch(candidate):
                        yield _Match(edits, leading_space + 1, end)
                        break


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def scan_licenses(
    documents: DataFrame, text_col: str = "text", notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Add `n_words`, the word count, and `notices`, an array of all notice matches in the text.

    Words are runs of ASCII letters, digits and non-ASCII characters. Matching ignores ASCII case
    and word separators. Each match has the index of its first `word`, its `start` and `end`
    character offsets in the original text (all zero-based), the notice's `label` and `phrase`, the
    number of `edits`, and a `score` that is 1 for an exact match. Overlapping fuzzy matches of the
    same notice are resolved by fewest edits, then earliest position.

    Null texts have no words and no matches. Each row is scanned in full and independently, without
    a shuffle, so duplicates are preserved. Existing `n_words` and `notices` columns are overwritten.
    """
    matcher = NoticeMatcher(notices)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.scan(text) for text in texts.to_pylist()], _SCAN_RESULT_TYPE
        )

    result_col = unique_column_name(documents, "_found")
    scanned_df = documents.withColumn(
        result_col, map_texts(text_col, scan_batch, _SCAN_RESULT_TYPE)
    )
    return scanned_df.withColumns(
        {name: F.col(result_col)[name] for name in _SCAN_RESULT_TYPE.names}
    ).drop(result_col)

"""Match lexicon entries in text that may be obfuscated with homoglyphs or leetspeak."""

import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

import ahocorasick

from passata.llm.words import NOT_ALPHABETIC, NOT_ALPHANUMERIC

# Map Cyrillic, Greek and rare Latin homoglyphs to their ASCII equivalents.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјһԁԛԝαβεηικμνορτυχıɑɡ",
    "abekmhopctyxsijhdqwabenikmvoptuxiag",
)

# Leetspeak digits and symbols that substitute for letters. "1" is ambiguous, so both "i" and "l" are tried.
_LEET_CHARS = b"013457!$@"
_LEET_REPLACEMENTS = (b"oieastisa", b"oleastisa")

_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))
_LEET_TRANSLATIONS = [
    bytes.maketrans(
        NOT_ALPHANUMERIC + _LEET_CHARS, b" " * len(NOT_ALPHANUMERIC) + letters
    )
    for letters in _LEET_REPLACEMENTS
]
_EXCEPTION = -1


class _CharNormalizationTable(dict):
    """Translation table that lazily computes and caches the normalized form of each code point."""

    def __missing__(self, code: int) -> int | None:
        category = unicodedata.category(chr(code))
        if category == "Cf":
            self[code] = None
        elif code < 128 or category[0] in "LMN":
            self[code] = _HOMOGLYPHS.get(code, code)
        else:
            self[code] = ord(" ")
        return self[code]


_NORMALIZATION_TABLE = _CharNormalizationTable()


def normalize_text(text: str | None) -> bytes:
    """Lowercase the text, replace homoglyphs, remove invisible characters and collapse whitespace."""
    text = text or ""
    if not text.isascii():
        text = (
            unicodedata.normalize("NFKC", text)
            .casefold()
            .translate(_NORMALIZATION_TABLE)
        )
    return b" ".join(text.encode().lower().split())


def normalize_leetspeak(text: bytes) -> bytes:
    """Replace symbols with spaces and leetspeak digits with letters in :func:`normalize_text` output.

    Lexicon entries are learned in this form.
    """
    return text.translate(_TO_SPACES).translate(_LEET_TRANSLATIONS[0])


class Matcher:
    """Aho-Corasick matcher for words, phrases and stems (entries ending in ``*``).

    A match must start and end on a word boundary; a stem only has to start on one. Leetspeak symbols count
    as letters inside a match and as word boundaries around it, so ``spam`` matches ``$pam!``.
    """

    def __init__(self, entries: Sequence[str], exceptions: Sequence[str] = ()):
        entries_by_pattern = defaultdict(list)
        for entry_index, entry in [
            *enumerate(entries),
            *((_EXCEPTION, phrase) for phrase in exceptions),
        ]:
            pattern = normalize_text(entry).translate(_LEET_TRANSLATIONS[0]).strip()
            entries_by_pattern[pattern].append((entry_index, entry.endswith("*")))
        self._automaton = ahocorasick.Automaton()
        for pattern, pattern_entries in entries_by_pattern.items():
            self._automaton.add_word(
                pattern.decode("latin-1"), (len(pattern), pattern_entries)
            )
        self._automaton.make_automaton()

    def find(self, text: bytes) -> list[int]:
        """Return the entry index of each match in :func:`normalize_text` output, unless inside an exception phrase."""
        matches = sorted(self._matches(text))
        exception_spans = [
            (start, stop)
            for start, stop, entry_index in matches
            if entry_index == _EXCEPTION
        ]
        starts = [start for start, _ in exception_spans]
        max_stops = [0, *accumulate((stop for _, stop in exception_spans), max)]
        return [
            entry_index
            for start, stop, entry_index in matches
            if stop > max_stops[bisect_right(starts, start)]
        ]

    def _matches(self, text: bytes) -> set[tuple[int, int, int]]:
        matches = set()
        if not len(self._automaton):
            return matches
        text = b" " + text + b" "
        for variant in {text.translate(table) for table in _LEET_TRANSLATIONS}:
            for end_index, (length, pattern_entries) in self._automaton.iter(
                variant.decode("latin-1")
            ):
                start, stop = end_index + 1 - length, end_index + 1
                # Require at least one actual letter so that numbers are not mistaken for leetspeak.
                if text[start - 1] in NOT_ALPHANUMERIC and text[start:stop].strip(
                    NOT_ALPHABETIC
                ):
                    ends_word = text[stop] in NOT_ALPHANUMERIC
                    matches.update(
                        (start, stop, entry_index)
                        for entry_index, is_stem in pattern_entries
                        if is_stem or ends_word
                    )
        return matches

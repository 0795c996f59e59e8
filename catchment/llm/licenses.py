"""Template-based detection of license grants and notices.

Each template is compiled into a word-level automaton. Matching ignores case, punctuation and layout.
Optional and replaceable regions may vary, but every required word must match.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from catchment.errors import SettingError
from catchment.llm.license_templates import BASE_PHRASES, TEMPLATES
from catchment.llm.texts import Texts, Words, map_texts

_WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEPARATORS = bytes(
    value for value in range(256) if not _WORD_PATTERN.match(bytes([value]))
)
_MARKUP_PATTERN = re.compile(
    r'<<(beginOptional|endOptional|var;(?:\w+="[^"]*";)*match="([^"]*)")>>'
)
_WORD_WILDCARD_PATTERN = re.compile(r"\.\{(\d+),(\d+)\}")
_FINDINGS_SCHEMA = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels array<string>, template_labels array<string>"
)

# Special edge symbols: an epsilon transition and a single-word wildcard.
_NOTHING, _ANY_WORD = "nothing", "any word"


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Return `doc_id`, `n_words` and the license findings for each row, without a shuffle.

    `n_base` counts occurrences of `phrases`, `first_word` and `last_word` are their minimum and maximum
    start positions (null if there are none), and `base_labels` holds their labels. `template_labels` holds
    the labels of the matched `templates`, and `labels` is the union of both. All label arrays are sorted.
    `score` is 1 for a template match, 0.5 for a mention only, and 0 otherwise.

    Words are runs of letters, digits and non-ASCII characters; ASCII letters are lowercased. Null text is
    treated as empty. Every row is scanned, even if its id is null or duplicated. Other columns are ignored.
    """
    phrase_automata = [(label, Automaton(phrase)) for phrase, label in phrases.items()]
    template_automata = [(label, Automaton(markup)) for label, markup in templates]
    findings = map_texts(
        lambda texts: _scan_licenses(texts, phrase_automata, template_automata),
        _FINDINGS_SCHEMA,
        "text",
    )
    return (
        docs.select("doc_id", findings.alias("found"))
        .select("doc_id", "found.*")
        .selectExpr(
            "*",
            "array_sort(array_union(base_labels, template_labels)) AS labels",
            "CASE WHEN size(template_labels) > 0 THEN 1D WHEN n_base > 0 THEN 0.5D ELSE 0D END AS score",
        )
    )


class Automaton:
    """NFA compiled from a template. All `edges` (symbol, next state) point forward, and the last state accepts."""

    def __init__(self, markup: str):
        self.edges: list[list[tuple[bytes | str, int]]] = [[]]
        optional_stack, offset = [], 0
        for tag in _MARKUP_PATTERN.finditer(markup):
            self._append(_split_words(markup[offset : tag.start()]))
            offset = tag.end()
            if tag[1] == "beginOptional":
                optional_stack.append(self._last)
            elif tag[1] != "endOptional":
                self._append_replaceable(tag[2])
            elif optional_stack:
                self._join([optional_stack.pop(), self._last])
            else:
                raise SettingError(
                    "a template closes an optional region that it did not open"
                )
        self._append(_split_words(markup[offset:]))
        if optional_stack or "<<" in _MARKUP_PATTERN.sub("", markup):
            raise SettingError(
                "a template has an unclosed optional region or unknown markup"
            )
        self.openings = self._first_words(0)

    @property
    def words(self) -> set[bytes]:
        return {
            symbol
            for edges in self.edges
            for symbol, _ in edges
            if isinstance(symbol, bytes)
        }

    def accepted_starts(self, stream: "_WordStream") -> np.ndarray:
        """Return the start position of each match. Each state processes its (start, position) candidates as a batch."""
        starts = np.concatenate([stream.places[word] for word in self.openings])
        pending = defaultdict(
            list, {0: [np.stack([starts, starts])]} if len(starts) else {}
        )
        while pending and (state := min(pending)) < self._last:
            candidates = pending.pop(state)
            candidates = (
                candidates[0]
                if len(candidates) == 1
                else np.unique(np.hstack(candidates), axis=1)
            )
            for symbol, next_state in self.edges[state]:
                advanced = (
                    candidates
                    if symbol == _NOTHING
                    else candidates[:, stream.has(symbol, candidates[1])] + [[0], [1]]
                )
                if advanced.size:
                    pending[next_state].append(advanced)
        return np.unique(np.hstack(pending[self._last])[0]) if pending else starts[:0]

    @property
    def _last(self) -> int:
        return len(self.edges) - 1

    def _append(
        self, symbols: Iterable[bytes | str], from_state: int | None = None
    ) -> int:
        state = self._last if from_state is None else from_state
        for symbol in symbols:
            self.edges.append([])
            self.edges[state].append((symbol, self._last))
            state = self._last
        return state

    def _join(self, states: list[int]) -> None:
        self.edges.append([])
        for state in states:
            self.edges[state].append((_NOTHING, self._last))

    def _append_replaceable(self, pattern: str) -> None:
        if wildcard := _WORD_WILDCARD_PATTERN.fullmatch(pattern):
            min_words, max_words = map(int, wildcard.groups())
            self._join(
                [
                    self._append([_ANY_WORD] * min_words),
                    *(self._append([_ANY_WORD]) for _ in range(max_words - min_words)),
                ]
            )
        else:
            branch_state = self._last
            self._join(
                [
                    self._append(_split_words(alternative), branch_state)
                    for alternative in pattern.split("|")
                ]
            )

    def _first_words(self, state: int) -> set[bytes]:
        if state == self._last or any(
            symbol == _ANY_WORD for symbol, _ in self.edges[state]
        ):
            raise SettingError("a template must begin with given words")
        return set().union(
            *(
                self._first_words(next_state) if symbol == _NOTHING else {symbol}
                for symbol, next_state in self.edges[state]
            )
        )


class _WordStream:
    """A batch of texts encoded as vocabulary indices. Each text ends with a sentinel that no edge matches."""

    def __init__(self, words: Words, vocabulary: list[bytes]):
        self.codes = {word: code for code, word in enumerate(vocabulary)}
        self.barrier = len(vocabulary) + 1
        word_codes = pc.index_in(
            words.spellings(), pa.array(vocabulary, pa.large_binary())
        ).fill_null(len(vocabulary))
        self.tokens = np.insert(word_codes.to_numpy(), words.bounds[1:], self.barrier)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        known_positions = np.flatnonzero(self.tokens < len(vocabulary))
        known_positions = known_positions[np.argsort(self.tokens[known_positions])]
        split_points = np.searchsorted(
            self.tokens[known_positions], range(1, len(vocabulary))
        )
        self.places = dict(zip(vocabulary, np.split(known_positions, split_points)))

    def has(self, symbol: bytes | str, positions: np.ndarray) -> np.ndarray:
        tokens = self.tokens[positions]
        return (
            tokens != self.barrier
            if symbol == _ANY_WORD
            else tokens == self.codes[symbol]
        )

    def matches(
        self, automata: list[tuple[str, Automaton]]
    ) -> list[list[tuple[int, str]]]:
        """Return the matches in each text as (start word index, label) pairs."""
        matches_by_text = [[] for _ in self.bounds[1:]]
        for label, automaton in automata:
            starts = automaton.accepted_starts(self)
            rows = np.searchsorted(self.bounds, starts, "right") - 1
            for row, start in zip(rows.tolist(), (starts - self.bounds[rows]).tolist()):
                matches_by_text[row].append((start, label))
        return matches_by_text


def _split_words(text: str) -> list[bytes]:
    return _WORD_PATTERN.findall(text.encode().lower())


def _scan_licenses(
    texts: Texts,
    phrase_automata: list[tuple[str, Automaton]],
    template_automata: list[tuple[str, Automaton]],
) -> pa.Array:
    words = Words(
        Texts(np.frombuffer(texts.data.tobytes().lower(), np.uint8), texts.bounds),
        _SEPARATORS,
    )
    stream = _WordStream(
        words,
        sorted(
            set().union(
                *(
                    automaton.words
                    for _, automaton in phrase_automata + template_automata
                )
            )
        ),
    )
    phrase_matches = stream.matches(phrase_automata)
    template_matches = stream.matches(template_automata)
    labels_type = pa.list_(pa.string())
    findings = {
        "n_words": words.lengths,
        "n_base": pa.array(map(len, phrase_matches), pa.int64()),
        "first_word": pa.array(
            [min(matches)[0] if matches else None for matches in phrase_matches],
            pa.int64(),
        ),
        "last_word": pa.array(
            [max(matches)[0] if matches else None for matches in phrase_matches],
            pa.int64(),
        ),
        "base_labels": pa.array(
            [sorted({label for _, label in matches}) for matches in phrase_matches],
            labels_type,
        ),
        "template_labels": pa.array(
            [sorted({label for _, label in matches}) for matches in template_matches],
            labels_type,
        ),
    }
    return pa.record_batch(findings).to_struct_array()

"""License templates in SPDX markup, compiled to word-level automata.

``<<beginOptional>> ... <<endOptional>>`` marks text that may be omitted as a whole; optional regions may be nested.
``<<var;name="...";original="...";match="...">>`` marks a replaceable region. Its ``match`` is ``.+`` or ``.*`` for up
to ``MAX_WILDCARD_WORDS`` arbitrary words, ``.{m,n}`` for m to n words, or phrases separated by ``|``. All other text
is mandatory and must match word for word. Case, punctuation and whitespace are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

from tidegauge.llm.batches import distinct, run_starts
from tidegauge.llm.words import Words, extract_words

MAX_WILDCARD_WORDS = 24
# Labels for wildcard (any word) and epsilon (no input) transitions. Neither can collide with a real word.
ANY, SKIP = "*", ""

_TAG = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>(?!>)", re.DOTALL)
_MATCH = re.compile(r';\s*match="(.*)"', re.DOTALL)
_WILDCARD_WORD_RANGES = {".+": (1, MAX_WILDCARD_WORDS), ".*": (0, MAX_WILDCARD_WORDS)}


@dataclass(frozen=True)
class Template:
    """A license text or notice in SPDX markup. Multiple templates may share a ``label``."""

    name: str
    label: str
    markup: str


class Automaton:
    """An acyclic NFA. Every transition leads to a higher-numbered state, and the last state is the accepting state."""

    def __init__(self, markup: str) -> None:
        """Compile a template. Raises ``ValueError`` if the markup is invalid or has no mandatory text."""
        self.transitions: list[list[tuple[str, int]]] = [[]]
        self.mandatory: set[str] = set()
        optional_starts = []
        parts = iter(_TAG.split(markup))
        for literal in parts:
            if "<<" in literal:
                raise ValueError(f"Unknown or unclosed tag in {literal.strip()[:80]!r}")
            self._chain(extract_words(literal))
            self.mandatory.update([] if optional_starts else extract_words(literal))
            tag = next(parts, None)
            attributes = next(parts, "")
            if tag == "var":
                self._replaceable(
                    match[1] if (match := _MATCH.search(attributes)) else ".+"
                )
            elif tag == "beginOptional":
                optional_starts.append(self._last)
            elif tag == "endOptional":
                if not optional_starts:
                    raise ValueError("An optional region ends that never began")
                self._join([optional_starts.pop(), self._last])
        if optional_starts:
            raise ValueError("An optional region is not closed")
        if self._accepts_anything():
            raise ValueError("A template needs some mandatory wording")

    @property
    def words(self) -> set[str]:
        """The literal words used as transition labels."""
        return {label for edges in self.transitions for label, _ in edges} - {ANY, SKIP}

    def find(self, text: Words, codes: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last position of each match not contained in a longer one, in ascending order.

        ``codes`` maps each of the automaton's words to its code in ``text``, or -1 if absent. Each run packs its start
        position and next read position into one int64; all runs in a state advance in one vectorized step.
        """
        empty = np.empty(0, np.int64)
        if any(codes[word] < 0 for word in self.mandatory):
            return empty, empty
        runs_by_state = defaultdict(list)
        start_states = {0}
        for state, edges in enumerate(self.transitions[:-1]):
            if state not in start_states and state not in runs_by_state:
                continue
            runs = distinct(np.concatenate(runs_by_state.pop(state, [empty])))
            active = runs[runs & 0xFFFFFFFF < len(text.codes)]
            for label, target in edges:
                if label == SKIP:
                    next_runs = runs
                    start_states.update([target] if state in start_states else [])
                else:
                    next_runs = (
                        active
                        if label == ANY
                        else active[text.codes[active & 0xFFFFFFFF] == codes[label]]
                    )
                    if state in start_states:
                        pos = (
                            np.arange(len(text.codes))
                            if label == ANY
                            else np.flatnonzero(text.codes == codes[label])
                        )
                        next_runs = np.append(next_runs, pos << 32 | pos)
                    next_runs = next_runs + 1
                if len(next_runs):
                    runs_by_state[target].append(next_runs)
        return _maximal_matches(
            distinct(np.concatenate(runs_by_state.get(self._last, [empty]))),
            text.offsets,
        )

    @property
    def _last(self) -> int:
        return len(self.transitions) - 1

    def _accepts_anything(self) -> bool:
        reachable = {0}
        for state, edges in enumerate(self.transitions):
            reachable.update(
                [
                    target
                    for label, target in edges
                    if state in reachable and label in (ANY, SKIP)
                ]
            )
        return self._last in reachable

    def _chain(self, labels: list[str], source: int | None = None) -> int:
        source = self._last if source is None else source
        for label in labels:
            self.transitions.append([])
            self.transitions[source].append((label, self._last))
            source = self._last
        return source

    def _join(self, sources: list[int]) -> None:
        self.transitions.append([])
        for source in set(sources):
            self.transitions[source].append((SKIP, self._last))

    def _replaceable(self, pattern: str) -> None:
        start = self._last
        if (
            wildcard := re.fullmatch(r"\.\{(\d+),(\d+)\}", pattern)
            or pattern in _WILDCARD_WORD_RANGES
        ):
            min_words, max_words = _WILDCARD_WORD_RANGES.get(pattern) or map(
                int, wildcard.groups()
            )
            self._join(
                list(range(start + min_words, self._chain([ANY] * max_words) + 1))
            )
        elif re.search(r"[][(){}*+?\\^$]", pattern):
            raise ValueError(f"A replaceable region cannot match {pattern!r}")
        else:
            self._join(
                [
                    self._chain(extract_words(phrase), start)
                    for phrase in pattern.split("|")
                ]
            )


def _maximal_matches(
    runs: np.ndarray, doc_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter sorted accepted runs, dropping those that cross a document boundary or are contained in another match."""
    starts, ends = runs >> 32, runs & 0xFFFFFFFF
    within_doc = ends <= doc_offsets[np.searchsorted(doc_offsets, starts, "right")]
    starts = starts[within_doc]
    ends = ends[within_doc]
    group_offsets = run_starts(starts)
    starts = starts[group_offsets]
    ends = np.maximum.reduceat(ends, group_offsets)
    outermost = run_starts(np.maximum.accumulate(ends))
    return starts[outermost], ends[outermost] - 1

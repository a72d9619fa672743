"""Word-level suffix automaton (Blumer et al., 1985) over reference passages."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

_ROOT = 0
_PASSAGE_SEPARATOR = None


class SuffixAutomaton:
    """Index of all word-level substrings of the passages and the first document containing each.

    Passages are ``(doc_id, words)`` pairs in ascending id order. All substrings that reach a state
    have the same end positions, so storing one first document per state is exact.
    """

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]) -> None:
        self._moves: list[dict] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_documents = [0]
        last_state = _ROOT
        for doc_id, words in passages:
            for word in (*words, _PASSAGE_SEPARATOR):
                last_state = self._extend(last_state, word, doc_id)

    def matching_statistics(
        self, words: Iterable[Hashable], query_doc_id: int
    ) -> list[int]:
        """Return the longest match length ending at each word, among documents with smaller ids."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        first_doc_ids = self._first_documents
        state, length, match_lengths = _ROOT, 0, []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_doc_ids[target] < query_doc_id:
                    state, length = target, length + 1
                    break
                if state == _ROOT:
                    break
                state = suffix_links[state]
                length = lengths[state]
            match_lengths.append(length)
        return match_lengths

    def maximal_spans(
        self, words: Iterable[Hashable], query_doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return half-open spans of matches of ``min_words`` or more, merging any that touch."""
        spans: list[tuple[int, int]] = []
        for end, length in enumerate(self.matching_statistics(words, query_doc_id), 1):
            if length >= min_words:
                should_merge = spans and end - length <= spans[-1][1]
                spans.append((spans.pop()[0] if should_merge else end - length, end))
        return spans

    def _extend(self, last_state: int, word: Hashable, doc_id: int) -> int:
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        new_state = self._new_state({}, _ROOT, lengths[last_state] + 1, doc_id)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return new_state
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            suffix_links[new_state] = target
            return new_state
        clone = self._new_state(
            transitions[target].copy(),
            suffix_links[target],
            lengths[state] + 1,
            self._first_documents[target],
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        suffix_links[target] = suffix_links[new_state] = clone
        return new_state

    def _new_state(
        self, transitions: dict, suffix_link: int, length: int, first_doc_id: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        self._first_documents.append(first_doc_id)
        return len(self._moves) - 1

"""Subword tokenization using an Aho-Corasick automaton and a single Viterbi pass.

At each character, the automaton's output links enumerate every piece ending there, and each match
relaxes the best score for that position. For a unigram model, the scores are log probabilities. A BPE
model only defines a merge order, but its output is the unique path on which every adjacent pair of
pieces, re-encoded in isolation, yields the same pair (Berglund and van der Merwe, 2023). For BPE, the
lattice therefore allows only those transitions. In both cases the ids match the trained model's output.
"""

import re
from array import array
from collections import deque
from functools import lru_cache
from itertools import chain, filterfalse, pairwise
from math import inf

from solarcast.llm.piece_vocabulary import Vocabulary

# An unknown character scores this much below the rarest piece of a unigram model.
UNKNOWN_PENALTY = 10

MAX_CACHED_PAIRS = 200_000
MAX_CACHED_CHARS = 4_000_000

WORD_PATTERN = re.compile(" *[^ \n]+| +|\n")
WHOLE_TEXT_PATTERN = re.compile(".+", re.DOTALL)


class AhoCorasickAutomaton:
    """A trie of `pieces` with failure and output links. State 0 is the root.

    A state's failure link points to its longest proper suffix in the trie, and its output link to the
    longest proper suffix that is a complete piece. `piece` is empty for non-terminal states.
    """

    def __init__(self, pieces: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for character in piece:
                state = self.children[state].setdefault(character, len(self.children))
                if state == len(self.children):
                    self.children.append({})
                    self.piece.append("")
            self.piece[state] = piece

        self.failure, self.output = [0] * len(self.piece), [0] * len(self.piece)
        queue = deque(self.children[0].values())
        while queue:
            state = queue.popleft()
            for character, child in self.children[state].items():
                suffix = self.failure[child] = self.step(self.failure[state], character)
                self.output[child] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                queue.append(child)

    def step(self, state: int, character: str) -> int:
        """Return the next state after consuming `character`."""
        while state and character not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(character, 0)


class ViterbiLattice:
    """Tracks the best path to each position in a word, reusing any prefix shared with the previous word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = AhoCorasickAutomaton(list(vocabulary.ids))
        self._ranks = {
            piece: vocabulary.scores[piece_id]
            for piece, piece_id in vocabulary.ids.items()
        }
        self._scores = (
            dict.fromkeys(self._ranks, 0.0) if vocabulary.merges else self._ranks
        )
        self._unknown_score = min(self._scores.values(), default=0) - UNKNOWN_PENALTY
        self._may_follow = (
            lru_cache(MAX_CACHED_PAIRS)(self._merge_apart)
            if vocabulary.merges
            else lambda *_: True
        )
        # Indexed by position: automaton state, best score, and last piece (empty for an unknown character).
        self._word = ""
        self._states = [0]
        self._best = [0.0]
        self._last = [""]

    def ids(self, word: str) -> bytes:
        """Return the piece ids on the best path through `word`, packed as 32-bit integers."""
        prefix_len = 0
        for old_char, new_char in zip(self._word, word):
            if old_char != new_char:
                break
            prefix_len += 1
        del (
            self._states[prefix_len + 1 :],
            self._best[prefix_len + 1 :],
            self._last[prefix_len + 1 :],
        )
        self._word = word
        self._extend(word[prefix_len:])
        return array("i", self._walk_back()[::-1]).tobytes()

    def _extend(self, characters: str) -> None:
        step = self._automaton.step
        pieces = self._automaton.piece
        output = self._automaton.output
        scores = self._scores
        may_follow = self._may_follow
        states = self._states
        best = self._best
        last = self._last
        for character in characters:
            state = step(states[-1], character)
            best_score, best_piece = -inf, ""
            match = state if pieces[state] else output[state]
            while match:
                piece = pieces[match]
                start = -len(piece)
                score = best[start] + scores[piece]
                if score > best_score and may_follow(last[start], piece):
                    best_score, best_piece = score, piece
                match = output[match]
            if character not in scores and best[-1] + self._unknown_score > best_score:
                best_score = best[-1] + self._unknown_score
                best_piece = ""
            states.append(state)
            best.append(best_score)
            last.append(best_piece)

    def _walk_back(self) -> list[int]:
        """Backtrack along the best path and return its ids in reverse order.

        Unknown characters use byte fallback if available; otherwise each run becomes one unknown id.
        """
        vocabulary, reversed_ids, end = self._vocabulary, [], len(self._word)
        while end:
            if piece := self._last[end]:
                reversed_ids.append(vocabulary.ids[piece])
            elif vocabulary.byte_ids:
                reversed_ids += [
                    vocabulary.byte_ids[byte]
                    for byte in reversed(self._word[end - 1].encode())
                ]
            elif reversed_ids[-1:] != [vocabulary.unknown_id]:
                reversed_ids.append(vocabulary.unknown_id)
            end -= len(piece) or 1
        return reversed_ids

    def _merge_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether applying BPE merges to the characters of two pieces reproduces those pieces."""
        parts = [*prev_piece, *piece]
        get_rank = self._ranks.get
        ranks = [get_rank(left + right, -inf) for left, right in pairwise(parts)]
        while ranks and (best_rank := max(ranks)) > -inf:
            index = ranks.index(best_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], -inf)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], -inf)
        return parts == ([prev_piece, piece] if prev_piece else [piece])


class Segmenter:
    """Encodes texts with a vocabulary. Results are cached per word if no piece crosses a word boundary."""

    def __init__(self, vocabulary: Vocabulary):
        self._lattice = ViterbiLattice(vocabulary)
        self._normalize = vocabulary.normalizer()
        self._unit = (
            WORD_PATTERN
            if all(map(WORD_PATTERN.fullmatch, vocabulary.ids))
            else WHOLE_TEXT_PATTERN
        )
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the piece ids of each text, packed as 32-bit integers."""
        if self._known_chars > MAX_CACHED_CHARS:
            self._known, self._known_chars = {}, 0
        words_per_text = [self._unit.findall(self._normalize(text)) for text in texts]
        uncached_words = sorted(
            set(
                filterfalse(
                    self._known.__contains__, chain.from_iterable(words_per_text)
                )
            )
        )
        self._known.update(zip(uncached_words, map(self._lattice.ids, uncached_words)))
        self._known_chars += sum(map(len, uncached_words))
        return [
            b"".join(map(self._known.__getitem__, words)) for words in words_per_text
        ]

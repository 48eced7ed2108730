"""Compile a BPE vocabulary into a deterministic transducer from characters to token counts.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of that pair's text.
The last token of a text is therefore the unique suffix piece that is compatible with the token preceding it. To
find it, a state tracks every partially matched piece, its preceding token, and the number of tokens counted
since the match began. Each transition emits the change in token count, which is zero or negative when a character
completes a longer piece. The emitted values thus always sum to the exact token count of the text read so far.

The state space is finite but far larger than any corpus reaches, so transitions are compiled lazily
on first use.
"""

import json
from typing import NamedTuple

import numpy as np
import sentencepiece

from subtide.llm.common.words import HASH_MULTIPLIER, code_points

# SentencePiece replaces spaces with this character and prepends one to every text.
SPACE_MARKER = "▁"
START_STATE = 0
CODE_POINT_BITS = 21
TABLE_BITS = 21
# The transition cache is reset above this size, which bounds memory without affecting token counts.
KEPT_TRANSITIONS = 400_000
PROBE_TEXT = "  Tokenizers  split\tTEXT,\n１２ 345 ﬁne café 東京 \U0001f9ec <s> internationalization "


class StateMap(NamedTuple):
    """The effect of a text chunk on any entry state.

    `head` is the text before the first boundary that no piece can span, and is run from the entry state. The rest emits
    `tokens` and ends in the serialized state `exit` for any entry state. With no boundary, `head` is the whole chunk.
    """

    head: str
    tokens: int
    exit: str | None


class Vocabulary:
    """The pieces of a SentencePiece BPE model with byte fallback and no text normalization."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.beginnings = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self.inner_pairs = {
            piece[pos : pos + 2] for piece in scores for pos in range(len(piece) - 1)
        }

    def merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair until no merges remain, choosing the leftmost on ties."""
        parts = list(text)
        while True:
            best_score, best_pos = -np.inf, 0
            for pos in range(1, len(parts)):
                score = self.scores.get(parts[pos - 1] + parts[pos], best_score)
                if score > best_score:
                    best_score, best_pos = score, pos
            if not best_pos:
                return parts
            parts[best_pos - 1 : best_pos + 1] = [parts[best_pos - 1] + parts[best_pos]]

    def first_break(self, text: str, positions: range) -> int | None:
        """Return the first of `positions` that no piece can span. Text after it is encoded independently."""
        return next(
            (
                pos
                for pos in positions
                if text[pos - 1 : pos + 1] not in self.inner_pairs
            ),
            None,
        )


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a `.model` file, raising if it normalizes text or is not a BPE model with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    vocabulary = Vocabulary(
        {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
    )
    escaped = SPACE_MARKER + PROBE_TEXT.replace(" ", SPACE_MARKER)
    if model.normalize(PROBE_TEXT) != escaped or Transducer(vocabulary).run(
        START_STATE, escaped
    )[1] != len(model.encode(PROBE_TEXT)):
        raise ValueError(
            f"{model_file} is not a BPE model with byte fallback that leaves its text unchanged"
        )
    return vocabulary


class Transducer:
    """Finite-state transducer that counts tokens for a vocabulary.

    State IDs are local to this instance. A `StateMap` stores its state serialized, so it is valid in any task.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._clear()

    def _clear(self) -> None:
        # A state is a tuple of (piece prefix, preceding token, tokens counted since the prefix began) entries.
        self._states = [(("", "", 0),)]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._names: dict[int, str] = {}
        self._named: dict[str, int] = {}
        self._fits: dict[tuple[str, str], bool] = {}
        # Maps a packed (state, code point) to the next state, with the signed count delta in the low byte.
        self._transitions: dict[int, int] = {}
        self._table: np.ndarray | None = None

    def trim(self) -> None:
        """Clear all cached states if the cache exceeds its limit. Only call this while no state ID is in use."""
        if len(self._transitions) + len(self._named) > KEPT_TRANSITIONS:
            self._clear()

    def run(self, state: int, text: str) -> tuple[int, int]:
        """Consume `text` from `state` and return the final state and the emitted token count."""
        tokens = 0
        for char in text:
            transition = self._transition(state << CODE_POINT_BITS | ord(char))
            state = transition >> 8
            tokens = tokens + (transition & 255) - 128
        return state, tokens

    def count_all(self, texts: list[str]) -> np.ndarray:
        """Count each text's tokens from the start state, vectorized across texts one character at a time."""
        lengths = np.array([len(text) for text in texts])
        char_codes = code_points("".join(texts))
        longest_first = np.argsort(-lengths)
        offsets = (np.cumsum(lengths) - lengths)[longest_first]
        states = np.full(len(texts), START_STATE)
        sums = np.zeros(len(texts), np.int64)
        for pos, num_active in enumerate(
            np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
        ):
            transitions = self._look_up(
                states[:num_active] << CODE_POINT_BITS
                | char_codes[offsets[:num_active] + pos]
            )
            states = transitions >> 8
            sums[:num_active] += transitions & 255
        return sums[np.argsort(longest_first)] - 128 * lengths

    def state_maps(self, chunks: list[str]) -> list[StateMap]:
        """Compute the state map of each raw text chunk, independently of the preceding text."""
        self.trim()
        heads, bodies, exit_states = [], [], []
        for chunk in chunks:
            text = chunk.replace(" ", SPACE_MARKER)
            first_boundary = self.vocabulary.first_break(text, range(1, len(text)))
            last_boundary = first_boundary and self.vocabulary.first_break(
                text, range(len(text) - 1, 0, -1)
            )
            heads.append(text[:first_boundary])
            bodies.append(text[first_boundary:] if first_boundary else "")
            exit_states.append(
                self._name_of(self.run(START_STATE, text[last_boundary:])[0])
                if first_boundary
                else None
            )
        return list(map(StateMap, heads, self.count_all(bodies).tolist(), exit_states))

    def opening(self) -> StateMap:
        """Return the initial state map, which precedes the first chunk of every text."""
        state, tokens = self.run(START_STATE, SPACE_MARKER)
        return StateMap("", tokens, self._name_of(state))

    def compose(self, earlier: StateMap, later: StateMap) -> StateMap:
        """Compose the state maps of two consecutive text spans. The operation is associative."""
        if earlier.exit is None:
            return later._replace(head=earlier.head + later.head)
        self.trim()
        state, head_tokens = self.run(self._state_named(earlier.exit), later.head)
        return StateMap(
            earlier.head,
            earlier.tokens + head_tokens + later.tokens,
            later.exit or self._name_of(state),
        )

    def _name_of(self, state_id: int) -> str:
        if state_id not in self._names:
            self._names[state_id] = json.dumps(
                self._states[state_id], ensure_ascii=False, separators=(",", ":")
            )
        return self._names[state_id]

    def _state_named(self, state_json: str) -> int:
        if state_json not in self._named:
            self._named[state_json] = self._number_of(
                tuple(map(tuple, json.loads(state_json)))
            )
        return self._named[state_json]

    def _number_of(self, state: tuple) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up a batch of transitions in a direct-mapped cache, where a collision evicts the older entry."""
        if self._table is None:
            self._table = np.full((1 << TABLE_BITS, 2), -1)
        slots = (keys.view(np.uint64) * HASH_MULTIPLIER >> 64 - TABLE_BITS).view(
            np.int64
        )
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        entries[misses, 0] = keys[misses]
        entries[misses, 1] = [self._transition(key) for key in keys[misses].tolist()]
        self._table[slots[misses]] = entries[misses]
        return entries[:, 1]

    def _transition(self, key: int) -> int:
        if key not in self._transitions:
            next_state, delta = self._compile(
                self._states[key >> CODE_POINT_BITS], chr(key % (1 << CODE_POINT_BITS))
            )
            self._transitions[key] = self._number_of(next_state) << 8 | delta + 128
        return self._transitions[key]

    def _compile(self, state: tuple, char: str) -> tuple[tuple, int]:
        pieces = self.vocabulary.scores
        prefixes = self.vocabulary.beginnings
        extended = [
            (prefix + char, prev_token, count) for prefix, prev_token, count in state
        ]
        spanning = [
            entry
            for entry in extended[:-1]
            if entry[0] in pieces or entry[0] in prefixes
        ]
        # If no piece spans the boundary before this character, the preceding token no longer matters.
        single_char = extended[-1] if spanning else (char, "", 0)
        last_token, _, count = next(
            (
                entry
                for entry in spanning
                if entry[0] in pieces and self._follows(*entry[:2])
            ),
            single_char,
        )
        delta = (1 if last_token in pieces else len(last_token.encode())) - count
        candidates = [*spanning, single_char]
        partial_matches = [
            (text, prev_token, count + delta)
            for text, prev_token, count in candidates
            if text in prefixes
        ]
        return (*partial_matches, ("", last_token, 0)), delta

    def _follows(self, piece: str, before: str) -> bool:
        if (before, piece) not in self._fits:
            self._fits[before, piece] = (
                self.vocabulary.merge(before + piece)[-1] == piece
            )
        return self._fits[before, piece]

"""Finite-state machines for byte-level BPE: encoding bytes to token ids and decoding ids to text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Well-formed UTF-8 sequences (RFC 3629): the lead byte range, then the range of each continuation byte.
_CONTINUATION_RANGE = (0x80, 0xBF)
_UTF8_SEQUENCES = (
    ((0x00, 0x7F),),
    ((0xC2, 0xDF), _CONTINUATION_RANGE),
    ((0xE0, 0xE0), (0xA0, 0xBF), _CONTINUATION_RANGE),
    ((0xE1, 0xEC), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xED, 0xED), (0x80, 0x9F), _CONTINUATION_RANGE),
    ((0xEE, 0xEF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF0, 0xF0), (0x90, 0xBF), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF1, 0xF3), _CONTINUATION_RANGE, _CONTINUATION_RANGE, _CONTINUATION_RANGE),
    ((0xF4, 0xF4), (0x80, 0x8F), _CONTINUATION_RANGE, _CONTINUATION_RANGE),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: rest
    for (low, high), *rest in _UTF8_SEQUENCES
    for lead in range(low, high + 1)
}


@dataclass(frozen=True)
class Merges:
    """A BPE vocabulary sorted by rank, with the pair of tokens merged to form each multi-byte token."""

    tokens: list[bytes]
    parts: dict[int, tuple[int, int]]

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Merges":
        """Recover each token's merge pair by encoding its bytes with lower-ranked tokens."""
        tokens = sorted(ranks, key=ranks.get)
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or sum(len(token) == 1 for token in tokens) < 256
        ):
            raise ValueError(
                "The ranks must count from 0 without gaps and cover every single byte"
            )
        parts = {}
        for rank, token in enumerate(tokens):
            pieces = [bytes([byte]) for byte in token]
            while len(pieces) > 1:
                min_rank, i = min(
                    (ranks.get(a + b, len(ranks)), i)
                    for i, (a, b) in enumerate(pairwise(pieces))
                )
                if min_rank > rank:
                    raise ValueError(
                        f"The token {token!r} is not a merge of earlier tokens"
                    )
                parts[rank] = ranks[pieces[i]], ranks[pieces[i + 1]]
                pieces[i : i + 2] = [tokens[min_rank]]
        return cls(tokens, parts)


class Transducer:
    """A deterministic transducer from bytes to BPE ids, with lazily built transitions.

    A token sequence is the BPE encoding of its bytes if and only if no merge would cross the
    boundary between two adjacent tokens. A nondeterministic machine can therefore guess where the
    current token starts and validate it against the previous one. Each state here is the set of
    remaining candidates, which depends only on the bytes not yet emitted. A token is emitted once
    all candidates agree on it, with a lookahead bounded by the vocabulary (Berglund and van der
    Merwe, 2023). The transition cache is reset at ``max_transitions``, which does not affect results.
    """

    def __init__(self, merges: Merges, max_transitions: int = 300_000):
        self._parts = merges.parts
        self._max_transitions = max_transitions
        self._merged = {pair: token for token, pair in merges.parts.items()}
        self._sizes = [len(token) for token in merges.tokens]
        self._prefixes = {
            token[:end]: None for token in merges.tokens for end in range(1, len(token))
        }
        self._prefixes.update({token: rank for rank, token in enumerate(merges.tokens)})
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}
        self._forget()

    def encode(self, piece: bytes, ids: list[int]) -> None:
        """Encode one match of the split pattern and append its token ids to ``ids``."""
        state = 0
        get_cached_transition = self._transitions.get
        for byte in piece:
            state, emitted = get_cached_transition(state + byte) or self.step(
                state, byte
            )
            ids += emitted
        ids += self._states[state >> 8][2]

    def step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Determinise and cache one transition, returning the next state and emitted ids. The start state is 0."""
        pending, last_tokens, _ = self._states[state >> 8]
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._state(pending, last_tokens)
        pending += bytes([byte])
        candidates = {
            start for start in range(len(pending)) if pending[start:] in self._prefixes
        }
        for start in candidates:
            token = self._prefixes[pending[start:]]
            if token is not None and (
                start == 0 or self._stay_apart(last_tokens[start - 1], token)
            ):
                last_tokens += (token,)
                break
        while len(candidates) > 1:
            candidates.remove(end := max(candidates))
            candidates.add(end - self._sizes[last_tokens[end - 1]])
        (emit_end,) = candidates
        transition = self._state(pending[emit_end:], last_tokens[emit_end:]), self._ids(
            last_tokens, emit_end
        )
        self._transitions[state + byte] = transition
        return transition

    def _forget(self) -> None:
        self._transitions.clear()
        self._states, self._numbers = [(b"", (), ())], {b"": 0}

    def _state(self, pending: bytes, last_tokens: tuple[int, ...]) -> int:
        """Get or assign a state id, a multiple of 256. ``last_tokens[i]`` ends the encoding of ``pending[: i + 1]``."""
        if pending not in self._numbers:
            self._numbers[pending] = len(self._states) << 8
            self._states.append(
                (pending, last_tokens, self._ids(last_tokens, len(pending)))
            )
        return self._numbers[pending]

    def _ids(self, last_tokens: tuple[int, ...], end: int) -> tuple[int, ...]:
        ids = ()
        while end:
            ids = (last_tokens[end - 1], *ids)
            end -= self._sizes[ids[0]]
        return ids

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across two adjacent tokens takes priority, undoing their merges in reverse order."""
        parts, rank_limit = self._parts, len(self._sizes)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left in parts and (left > right or right not in parts):
                rank_limit, left = left, parts[left][1]
            elif right in parts:
                # On equal ranks, the leftmost merge is applied first.
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering incomplete UTF-8 sequences.

    The state is the list of valid ranges for the current character's remaining bytes. Malformed
    sequences and out-of-vocabulary ids become U+FFFD. A token made of complete characters leaves
    the decoder in the start state, so runs of such tokens are decoded in one step.
    """

    def __init__(self, tokens: Sequence[bytes]):
        self._tokens = np.array([*tokens, REPLACEMENT_CHAR.encode()], object)
        self._whole = np.array(
            [
                token.decode(errors="ignore").encode() == token != b""
                for token in self._tokens
            ]
        )
        self._held, self._expected = bytearray(), []

    def feed(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` and return the characters they complete."""
        ids = np.clip(np.asarray(ids, np.intp), -1, len(self._tokens) - 1)
        tokens = self._tokens[ids].tolist()
        chunks = []
        start = 0
        for end in [*np.flatnonzero(~self._whole[ids]).tolist(), len(ids)]:
            if end > start:
                chunks += self.finish(), b"".join(tokens[start:end]).decode()
            chunks += map(self._step, b"".join(tokens[end : end + 1]))
            start = end + 1
        return "".join(chunks)

    def finish(self) -> str:
        """Reset the decoder for the next text, returning U+FFFD if the last character was truncated."""
        replacement = REPLACEMENT_CHAR if self._held else ""
        self._held, self._expected = bytearray(), []
        return replacement

    def _step(self, byte: int) -> str:
        if self._expected:
            (low, high), *self._expected = self._expected
            if not low <= byte <= high:
                return self.finish() + self._step(byte)
        elif byte in _CONTINUATIONS_BY_LEAD_BYTE:
            self._expected = _CONTINUATIONS_BY_LEAD_BYTE[byte]
        else:
            return REPLACEMENT_CHAR
        self._held.append(byte)
        if self._expected:
            return ""
        character, self._held = self._held.decode(), bytearray()
        return character

"""Token counts by a compiled finite-state tokenizer.

A sequence of BPE tokens is what the tokenizer returns exactly when each pair of neighbours, put
together and tokenised alone, comes back as that pair. So reading a text from left to right needs
only a bounded memory: the last token so far, and the tokens that may still be growing over it.
These memories are the states of a deterministic transducer. Each transition carries how many
tokens the text gains by the next character, less than zero if earlier ones merge. Transitions are
compiled when first met and kept by the worker.

Texts are cut into chunks where no token can reach over: at the first space before a word and
around line breaks. A chunk's state map then sends every entry state to the same exit and count, so
composing the maps of a batch of texts is one prefix sum over their chunks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK = re.compile(r" *[^ \n]+| +|\n")
# Counts of frequent chunks, and transitions, that a worker remembers.
REMEMBERED = 250_000
# Beginnings with so many tokens at most are settled when they appear, which keeps states few.
SETTLED = 12


class State(dict):
    """Transitions by character: the next state and the tokens gained.

    ``last`` is the last token so far ('' for no constraint). ``open`` holds what may still grow:
    the token before it, its characters so far, and the tokens that would be taken back.
    """

    __slots__ = ("last", "open")

    def __init__(self, last: str = "", open_: frozenset = frozenset()) -> None:
        super().__init__()
        self.last, self.open = last, open_


class TokenTransducer:
    """The transducer for a SentencePiece BPE model with byte fallback."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.score = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError("tokens of this model reach over a word start or a line break")
        self.touching = {p[i:i + 2] for p in self.score for i in range(len(p) - 1)}
        self.valid: dict[tuple[str, str], bool] = {}
        self.longer: dict[str, list[str]] = {}
        for token in self.score:
            for n in range(1, len(token)):
                self.longer.setdefault(token[:n], []).append(token)
        self.start = State()
        self.states: dict[tuple, State] = {}
        self.known: dict[str, int] = {}

    def merged(self, text: str) -> list[str]:
        """A short text's tokens, by merging the best pair until none is left."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(self.score[p], -i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.score]
            if not pairs:
                break
            at = -max(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, last: str, token: str) -> bool:
        """Whether ``token`` can come after ``last``; '' stands for no constraint."""
        if (known := self.valid.get((last, token))) is None:
            known = self.valid[last, token] = self.merged(last + token) == ([last, token] if last else [token])
            if len(self.valid) > 4 * REMEMBERED:
                self.valid.clear()
        return known

    def settled(self, before: str, grown: str) -> str | None:
        """What still constrains the tokens that begin with ``grown``; None if none can follow."""
        longer = self.longer.get(grown, ())
        if not before or len(longer) > SETTLED:
            return before if longer else None
        able = sum(self.follows(before, t) for t in longer)
        return None if not able else "" if able == len(longer) else before

    def compile(self, state: State, char: str) -> tuple[State, int]:
        """Work out one transition and keep it."""
        if char not in self.score:
            move = self.start, len(char.encode("utf-8", "replace"))
        else:
            fresh = (state.last if state.last and state.last[-1] + char in self.touching else "", "", 0)
            ended, kept = None, []
            for before, grown, behind in (*state.open, fresh):
                grown += char
                if ended is None and grown in self.score and self.follows(before, grown) and (not before or self.follows("", grown)):
                    ended = (grown, behind + 1)
                if (bound := self.settled(before, grown)) is not None:
                    kept.append((bound, grown, behind))
            last, gained = ended
            open_ = frozenset((b, g, n - gained) for b, g, n in kept)
            if (found := self.states.get((last, open_))) is None:
                found = self.states[last, open_] = State(last, open_)
            move = found, gained
        state[char] = move
        return move

    def run(self, chunk: str) -> int:
        """Tokens in a chunk that starts where no token reaches over."""
        state, total = self.start, 0
        for char in chunk.replace(" ", SPACE):
            state, gained = state.get(char) or self.compile(state, char)
            total += gained
        if len(self.states) > REMEMBERED:
            self.start, self.states = State(), {}
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens in each text."""
        counts: list[int] = []
        ends = []
        known = self.known
        for text in texts:
            for chunk in CHUNK.findall(f" {text.replace(SPACE, ' ')}") if text else ():
                if (n := known.get(chunk)) is None:
                    n = self.run(chunk)
                    if len(known) < REMEMBERED and len(chunk) < 40:
                        known[chunk] = n
                counts.append(n)
            ends.append(len(counts))
        scan = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return np.diff(scan[ends], prepend=0)


@cache
def transducer(path: str) -> TokenTransducer:
    """One transducer for each process and model file."""
    return TokenTransducer(path)


def token_count(text: str, model: str) -> Column:
    """The number of tokens in a text column; null counts as empty."""
    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = transducer(model)
        for batch in texts:
            values = [own.count([t or "" for t in batch[at:at + 256].to_pylist()]) for at in range(0, len(batch), 256)]
            yield pa.array(np.concatenate(values) if values else [], pa.int64())

    return count(F.col(text))

"""Byte-level BPE encoding with a lazily determinised transducer, and streaming decoding.

A piece of text has exactly one encoding in which every two neighbouring
tokens would stay apart if merged on their own.  The nondeterministic
transducer therefore follows, byte by byte, every token that may be under way
after each admissible previous token.  `Transducer` makes it deterministic on
demand: a state is the set of open hypotheses with the tokens that they do
not yet share, and shared tokens are emitted at once, so the lookahead is
bounded by the longest token.  States are built when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from functools import lru_cache
from itertools import chain

import regex
from pyspark.sql import DataFrame

from commitscope.llm.common import map_texts

# How the vocabulary's texts are cut before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Entries after which a task forgets its states or known pieces and starts anew.
MAX_STATES = 120_000
MAX_PIECES = 600_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines.splitlines() if x)}


def merge_steps(piece: bytes, ranks: dict[bytes, int]) -> tuple[list[bytes], list[tuple[int, bytes, bytes]]]:
    """Merge the neighbours of lowest rank, leftmost first, while any can be merged.

    Returns the tokens, and for every merge its rank with the first and the
    last part that stood before it.
    """
    parts = [piece[i:i + 1] for i in range(len(piece))]
    none = len(ranks)
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    steps = []
    while pairs and (rank := min(pairs)) < none:
        at = pairs.index(rank)
        steps.append((rank, parts[0], parts[-1]))
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
    return parts, steps


class Transducer:
    """Encodes single pieces; states and transitions are made when first needed."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks, self.max_states = ranks, max_states
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.apart: dict[tuple[int, int], bool] = {}
        self.steps_of: dict[int, list[tuple[int, bytes, bytes]]] = {}
        # the trie: the children of each node by byte, and the token that ends there
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            parts, steps = merge_steps(token, ranks)
            if len(parts) > 1:
                continue  # merging never makes it; only a whole piece can be this token
            self.steps_of[rank] = steps + [(len(ranks), token, token)]
            node = 0
            for byte in token:
                below = self.children[node].setdefault(byte, len(self.children))
                if below == len(self.children):
                    self.children.append({})
                    self.token_at.append(None)
                node = below
            self.token_at[node] = rank
        self._reset()

    def _reset(self) -> None:
        self.number = {((None, 0, ()),): 0}
        self.hypotheses = [((None, 0, ()),)]
        self.steps: list[dict[int, tuple[int, tuple]]] = [{}]
        self.last: list[tuple] = [()]

    def _stay_apart(self, left: int | None, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these two tokens.

        Replays the merges inside either token in their common order, and
        looks for a moment when the parts at the border would go first.
        """
        if left is None:
            return True
        found = self.apart.get((left, right))
        if found is None:
            ranks, none = self.ranks, len(self.ranks)
            lefts, rights = self.steps_of[left], self.steps_of[right]
            i = j = 0
            found = True
            while True:
                (rank_l, _, end), (rank_r, start, _) = lefts[i], rights[j]
                across = ranks.get(end + start, none)
                if across < rank_l and across <= rank_r:
                    found = False
                    break
                if rank_l == rank_r == none:
                    break
                if rank_l <= rank_r:
                    i += 1
                else:
                    j += 1
            self.apart[left, right] = found
        return found

    def _step(self, state: int, byte: int) -> tuple[int, tuple]:
        """Follow every hypothesis over `byte` and emit what all of them share."""
        after = []
        ended = None
        for previous, node, pending in self.hypotheses[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            if self.children[node]:
                after.append((previous, node, pending))
            if ended is None:  # only one token can end here
                token = self.token_at[node]
                if token is not None and self._stay_apart(previous, token):
                    ended = (token, 0, (*pending, token))
        after.append(ended)
        shared = 0
        shortest = min([len(h[2]) for h in after])
        while shared < shortest and all([h[2][shared] == ended[2][shared] for h in after]):
            shared += 1
        emitted = ended[2][:shared]
        key = tuple([(previous, node, pending[shared:]) for previous, node, pending in after])
        target = self.number.setdefault(key, len(self.hypotheses))
        if target == len(self.hypotheses):
            self.hypotheses.append(key)
            self.steps.append({})
            self.last.append(ended[2][shared:])
        self.steps[state][byte] = target, emitted
        return target, emitted

    def encode(self, piece: bytes) -> list[int]:
        if len(self.hypotheses) > self.max_states:
            self._reset()
            self.apart.clear()
        ids: list[int] = []
        state = 0
        for byte in piece:
            state, emitted = self.steps[state].get(byte) or self._step(state, byte)
            if emitted:
                ids += emitted
        ids += self.last[state]
        return ids


class _Pieces(dict):
    """Ids of the pieces met so far; others are encoded when looked up."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) > MAX_PIECES:
            self.clear()
        raw = piece.encode()
        whole = self.transducer.ranks.get(raw)
        ids = tuple(self.transducer.encode(raw)) if whole is None else (whole,)
        if len(raw) < 100:
            self[piece] = ids
        return ids


class Codec:
    """Encoder and decoder of whole texts for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.pieces = _Pieces(ranks)
        self.split = regex.compile(split)
        self.token_bytes = self.pieces.transducer.bytes_of

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.split.findall(text))))

    def decode_stream(self, ids: list[int], tokens_at_once: int = 4096):
        """Text of `ids`, some tokens at a time.

        A character whose bytes are spread over tokens is held back until it
        is whole; bytes that are not UTF-8 become replacement characters.
        """
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), tokens_at_once):
            yield utf8.decode(b"".join(map(self.token_bytes.__getitem__, ids[at:at + tokens_at_once])))
        yield utf8.decode(b"", True)

    def decode(self, ids: list[int]) -> str:
        return "".join(self.decode_stream(ids))


@lru_cache(maxsize=2)
def codec(lines: bytes, split: str = SPLIT) -> Codec:
    """The codec of a vocabulary file's content, kept for later tasks of the same worker."""
    return Codec(read_ranks(lines), split)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", split: str = SPLIT) -> DataFrame:
    """`docs` without its text and with `ids`, the token ids of the whole text.

    `vocabulary` is the path of a rank file on the driver; its content, of
    fixed size, is broadcast.  Null and empty texts have no ids.
    """
    lines = _broadcast(docs, vocabulary)

    def make():
        # made anew for each task: a worker that waits for other work then holds no known pieces
        coder = Codec(read_ranks(lines.value), split)
        return lambda texts: [[coder.encode(t or "") for t in texts]]

    return map_texts(docs, text, [c for c in docs.columns if c not in (text, "ids")], "ids array<int>", make)


def digests(docs: DataFrame, vocabulary: str, text: str = "text", split: str = SPLIT) -> DataFrame:
    """`docs` without its text and with n_tokens, ids_sha256 and decoded_sha256.

    The digests are those of the decimal ids joined by spaces, and of the
    UTF-8 bytes of the text decoded from them, so that a corpus can be
    checked for a loss-free round trip without storing its ids.
    """
    lines = _broadcast(docs, vocabulary)
    made = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def make():
        coder = codec(lines.value, split)
        decimal = {i: str(i) for i in coder.token_bytes}

        def work(texts):
            rows = []
            for text in texts:
                ids = coder.encode(text or "")
                back = hashlib.sha256()
                for part in coder.decode_stream(ids):
                    back.update(part.encode())
                rows.append((len(ids), hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(),
                             back.hexdigest()))
            return list(zip(*rows, strict=True))
        return work

    names = {"n_tokens", "ids_sha256", "decoded_sha256", text}
    return map_texts(docs, text, [c for c in docs.columns if c not in names], made, make)


def _broadcast(docs: DataFrame, vocabulary: str):
    with open(vocabulary, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())

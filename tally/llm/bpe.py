"""Byte-level BPE as a streaming transducer: text to token ids and back.

Text goes through in blocks, which are decoded again as they come. Every piece
is tokenised from left to right with bounded lookahead: tokens leave as soon as
nothing that may still follow can change them, so the transducer's memory does
not grow with the piece, even for a megabyte without a space. Short new words go
through it side by side; what it gave for words met lately is looked up.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level BPE splits text before merging.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# No piece reaches over a single space between two words, except to take it.
_GAP = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
_SPACE_FIRST = regex.compile(r"\p{White_Space}|$")

BLOCK_CHARS = 1 << 18
BUFFER_BYTES = 256
MAX_WORDS = 200_000
MAX_PAIRS = 100_000
# New words that are encoded together.
NEW_WORDS = 1 << 14
# Pairs of tokens in the table that many pieces look up at once (a power of two).
TABLE_PAIRS = 1 << 20
# Documents whose ids and decoded texts a task holds at a time.
SLICE_ROWS = 256


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class Merges:
    """The merge list of a tokenizer file, and what merging by it gives."""

    def __init__(self, definition: dict):
        model = definition["model"]
        letters = _byte_of_letter()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.rank, self.merged = {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (as_bytes(t) for t in (pair.split(" ") if isinstance(pair, str) else pair))
            key = self.ids[left], self.ids[right]
            self.rank[key], self.merged[key] = rank, self.ids[left + right]
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        # A token that the end of the known text cuts through began at most
        # this many bytes before it: the lookahead that suffices.
        self.lookahead = max(map(len, self.ids))

    def merge(self, piece: bytes) -> list[int]:
        """Join the adjacent pair that stands first in the merge list, the
        leftmost one of equals, until none is left."""
        ids = [self.byte_ids[b] for b in piece]
        none = len(self.rank)
        rank = self.rank.get
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i:i + 2] = [self.merged[ids[i], ids[i + 1]]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids


class PieceStream:
    """Tokenise pieces from left to right, each fed in parts.

    Merging decides which tokens can stand side by side: those that it leaves as
    they are when their texts are joined. Every text has exactly one row of tokens
    that can all stand so, the one that merging it as a whole gives.

    While more may follow, the buffer keeps for every place the last token of the
    text up to there. A final token boundary lies within the lookahead before the
    end of what is known, whatever follows; where the ways back from all those
    places meet, the tokens before are settled and leave the buffer.
    """

    def __init__(self, merges: Merges):
        self.lookahead = merges.lookahead
        # Tokens that merging can reach, by their text.
        self.ids = {token: i for token, i in merges.ids.items() if merges.merge(token) == [i]}
        self.fits = lru_cache(MAX_PAIRS)(
            lambda left, right: merges.merge(left + right) == [self.ids[left], self.ids[right]])
        self._empty()

    def _empty(self) -> None:
        self.text = b""
        self.last = [0]  # length of the token ending at each place

    def encode(self, piece: bytes) -> Iterator[list[int]]:
        """The ids of a whole piece, as they are settled."""
        at = 0
        while len(piece) - at > BUFFER_BYTES:
            yield self.feed(piece[at:at + BUFFER_BYTES])
            at += BUFFER_BYTES
        yield self.finish(piece[at:])

    def feed(self, more: bytes) -> list[int]:
        """Take more of the piece; return the ids that are now settled."""
        self.text += more
        text, last = self.text, self.last
        for end in range(len(last), len(text) + 1):
            for start in range(max(0, end - self.lookahead), end):
                token = text[start:end]
                if token in self.ids and (not start or self.fits(text[start - last[start]:start], token)):
                    last.append(end - start)
                    break
        open_ends = set(range(max(0, len(text) - self.lookahead), len(text) + 1))
        while len(open_ends) > 1:
            end = max(open_ends)
            open_ends.remove(end)
            open_ends.add(end - last[end])
        settled = at = open_ends.pop()
        out = []
        while at:
            out.append(self.ids[text[at - last[at]:at]])
            at -= last[at]
        self.text, self.last = text[settled:], [0, *last[settled + 1:]]
        return out[::-1]

    def finish(self, more: bytes = b"") -> list[int]:
        """Take the end of the piece; return its remaining ids. Goes on with the
        longest token that can stand beside the one before, and steps back where
        none can."""
        text, ids, fits = self.text + more, self.ids, self.fits
        self._empty()
        out: list[bytes] = []
        at, longest, dead = 0, self.lookahead, set()
        while at < len(text):
            for end in range(min(len(text), at + longest), at, -1):
                token = text[at:end]
                if token in ids and end not in dead and (not out or fits(out[-1], token)):
                    out.append(token)
                    at, longest = end, self.lookahead
                    break
            else:
                dead.add(at)
                longest = len(out[-1]) - 1
                at -= len(out.pop())
        return [ids[token] for token in out]


class Pieces:
    """Tokenise many short pieces side by side, each from left to right.

    Like `PieceStream.finish`, every piece goes on with the longest token that
    can stand beside the one before, and steps back where none can. Each step is
    taken for all pieces at once."""

    def __init__(self, stream: PieceStream):
        self.fits = stream.fits
        nodes: dict[int, int] = {}  # node of a token's beginning and the next byte -> node
        token_at, shorter = [-1], {}
        for token, i in sorted(stream.ids.items()):
            node = before = 0
            held = -1
            for byte in token:
                held = token_at[node] if token_at[node] >= 0 else held
                before, node = node, nodes.setdefault(node << 8 | byte, len(token_at))
                if node == len(token_at):
                    token_at.append(-1)
            token_at[node], shorter[i] = i, held
        self.edges = np.array(sorted(nodes))
        self.node = np.array([nodes[edge] for edge in self.edges.tolist()])
        self.token_at = np.array(token_at)
        size = max(stream.ids.values()) + 1
        self.token = [b""] * size
        for token, i in stream.ids.items():
            self.token[i] = token
        self.length = np.array([len(token) for token in self.token])
        # The longest other token that each token begins with.
        self.shorter = np.array([shorter.get(i, -1) for i in range(size)])
        self.pairs = np.full(TABLE_PAIRS, -1)

    def _longest(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token from every place; none reaches over the piece's end."""
        longest = np.full(len(text), -1)
        place, node = np.arange(len(text)), np.zeros(len(text), dtype=np.int64)
        depth = 0
        while len(place):
            edge = node << 8 | text[place + depth]
            at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            found = self.edges[at] == edge
            place, node = place[found], self.node[at[found]]
            token = self.token_at[node]
            longest[place[token >= 0]] = token[token >= 0]
            depth += 1
            inside = place + depth < ends[place]
            place, node = place[inside], node[inside]
        return longest

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the tokens of each pair can stand side by side."""
        pair = left * len(self.token) + right
        slot = (pair * 0x9E3779B1 >> 8) % TABLE_PAIRS
        held = self.pairs[slot]
        new = np.flatnonzero(held >> 1 != pair)
        if len(new):
            fits, token = self.fits, self.token
            held[new] = pair[new] << 1 | [fits(token[i], token[j]) for i, j in zip(left[new].tolist(), right[new].tolist())]
            self.pairs[slot[new]] = held[new]
        return held & 1 == 1

    def encode(self, units: list[str], pieces: list[str]) -> list[bytes]:
        """The packed ids of every unit. `units` and `pieces` are one text, cut
        in two ways; every unit is made of whole pieces, and none may be empty."""
        text = np.frombuffer("".join(pieces).encode(), dtype=np.uint8)
        characters = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))
        end, unit_end = (characters[np.cumsum([0, *map(len, cut)])[1:]] for cut in (pieces, units))
        begin = np.concatenate(([0], end))[:-1]
        longest = self._longest(text, np.repeat(end, end - begin))
        last = np.full(len(text) + 1, -1)  # the token that ends at each place
        dead = np.zeros(len(text) + 1, dtype=bool)
        at, token, unfinished = begin.copy(), longest[begin], np.arange(len(pieces))
        while len(unfinished):
            here, tried = at[unfinished], token[unfinished]
            to = here + self.length[tried]
            fits = ~dead[to]
            later = np.flatnonzero(fits & (here > begin[unfinished]))
            fits[later] = self._fit(last[here[later]], tried[later])
            on, to = unfinished[fits], to[fits]
            last[to], at[on] = tried[fits], to
            on = on[to < end[on]]
            token[on] = longest[at[on]]
            off = unfinished[~fits]
            token[off] = self.shorter[tried[~fits]]
            back = off[token[off] < 0]
            while len(back):
                dead[at[back]] = True
                left = last[at[back]]
                at[back] -= self.length[left]
                token[back] = self.shorter[left]
                back = back[token[back] < 0]
            unfinished = np.concatenate((on, off))
        used = np.zeros(len(text) + 1, dtype=bool)
        at, first = end, begin
        while len(at):
            used[at] = True
            at = at - self.length[last[at]]
            at, first = at[at > first], first[at > first]
        ids = last[used].astype(np.int32).tobytes()
        cut = [0, *(4 * np.cumsum(used)[unit_end]).tolist()]
        return [ids[i:j] for i, j in zip(cut, cut[1:])]


class _Words(dict):
    """What was encoded lately: text -> packed ids, forgotten when full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        found = self.encode(text)
        if len(text) <= BUFFER_BYTES:
            self.make_room()
            self[text] = found
        return found

    def make_room(self) -> None:
        if len(self) >= MAX_WORDS:
            self.clear()


class _Uneven(Exception):
    """More than one white space in a row: a block cannot be cut at every space."""


class Tokenizer:
    def __init__(self, definition: dict):
        self.merges = Merges(definition)
        self.stream = PieceStream(self.merges)
        self.short = Pieces(self.stream)
        self.pieces = _Words(self._piece)
        self.words = _Words(self._word)
        tokens = {i: t for t, i in self.merges.ids.items()}
        tokens |= {i: t.encode() for t, i in self.merges.special.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table), dtype=np.uint8)
        self.token_length = np.array([len(t) for t in table])
        self.token_start = np.cumsum(self.token_length) - self.token_length
        special = sorted(self.merges.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def _piece(self, piece: str) -> bytes:
        return b"".join(np.array(ids, dtype=np.int32).tobytes() for ids in self.stream.encode(piece.encode()))

    def _word(self, word: str) -> bytes:
        """A word with the space before it."""
        if _SPACE_FIRST.match(word):
            raise _Uneven
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(" " + word)))

    def _block(self, block: str) -> bytes:
        first, *words = block.split(" ")
        try:
            found = b"".join(map(self.words.__getitem__, words))
        except _Uneven:
            return b"".join(map(self.pieces.__getitem__, PIECE.findall(block)))
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(first))) + found

    def learn(self, texts: Iterable[str]) -> None:
        """Encode the words of `texts` that are not known yet together, some
        thousands at a time, so that `encode` finds them."""
        words, pieces = {}, {}
        for text in texts:
            first, *rest = text.split(" ")
            new = [word for word in set(rest) if word not in self.words and len(word) <= BUFFER_BYTES]
            if any(map(_SPACE_FIRST.match, new)):
                first = text
            else:
                words.update(dict.fromkeys(new))
            pieces.update(dict.fromkeys(PIECE.findall(first)))
            if len(words) + len(pieces) >= NEW_WORDS:
                self._learn(list(words), pieces)
                words, pieces = {}, {}
        self._learn(list(words), pieces)

    def _learn(self, words: list[str], pieces: Iterable[str]) -> None:
        self.words.make_room()
        self.pieces.make_room()
        spaced = [" " + word for word in words]
        self.words.update(zip(words, self.short.encode(spaced, PIECE.findall("".join(spaced)))))
        new = [piece for piece in pieces if piece not in self.pieces and len(piece) <= BUFFER_BYTES]
        self.pieces.update(zip(new, self.short.encode(new, new)))

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The ids of `text`, block by block."""
        parts = self.special.split(text) if self.special and self.special.search(text) else [text]
        for part in parts:
            if part in self.merges.special:
                yield np.array([self.merges.special[part]], dtype=np.int32)
                continue
            at = 0
            while at < len(part):
                gap = _GAP.search(part, at + BLOCK_CHARS)
                end = gap.start() if gap else len(part)
                yield np.frombuffer(self._block(part[at:end]), dtype=np.int32)
                at = end

    def decode(self, blocks: Iterator[np.ndarray]) -> Iterator[str]:
        """The text of ids that come in blocks; a character may be spread over
        tokens and blocks. Bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in blocks:
            length = self.token_length[ids]
            end = np.cumsum(length)
            place = np.repeat(self.token_start[ids] - end + length, length) + np.arange(end[-1] if len(end) else 0)
            yield state.decode(self.token_bytes[place].tobytes())
        yield state.decode(b"", final=True)


@cache
def _shipped(name: str) -> Tokenizer:
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return Tokenizer(json.load(file))


def _coded(tokenizer: Tokenizer, texts: pa.Array) -> pa.StructArray:
    """The ids of every text and what they decode to."""
    ids, decoded, ends = [], [], [0]
    tokenizer.learn(value.as_py() for value in texts if value.is_valid and len(value.as_buffer()) <= BLOCK_CHARS)
    for value in texts:
        size = ends[-1]

        def blocks() -> Iterator[np.ndarray]:
            nonlocal size
            for block in tokenizer.encode(value.as_py() or ""):
                ids.append(block)
                size += len(block)
                yield block

        decoded.append("".join(tokenizer.decode(blocks())))
        ends.append(size)
    flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(decoded, pa.string())],
        names=["ids", "text"])


def add_ids(tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
    """The batches, cut into slices, with what the column at `place` is encoded to."""
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            yield pa.RecordBatch.from_arrays([*part.columns, _coded(tokenizer, part.column(place))],
                                             names=[*part.schema.names, "__coded"])


def tokenize(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """`docs` with `token_ids` and `decoded_text`, the text those ids give back.

    `tokenizer_file` is a byte-level BPE definition in JSON on the machine that
    starts the job; Spark hands it to the executors. The ids are those that the
    tokenizer's own library gives without adding special tokens; the names of
    special tokens inside a text become their ids.

    Null and empty texts have no ids and decode to the empty text. Repeated
    rows are encoded each. An empty table gives no rows.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rpartition("/")[2]
    place = [c.lower() for c in docs.columns].index(text.lower())
    coded = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("text", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add_ids(_shipped(name), batches, place)

    return (docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField("__coded", coded)]))
            .withColumns({"token_ids": F.col("__coded.ids"), "decoded_text": F.col("__coded.text")})
            .drop("__coded"))

"""Remove passages that an earlier document already holds, by suffix order.

A suffix array of a whole corpus fits no machine, and most of it would be
wasted: nearly every passage occurs once. So suffixes are first dealt into
parts such that equal ones always meet, and each part sorts its own.

* Each window of `length` bytes is filed under the 16 bytes in it that hash
  lowest, its anchor. Equal windows have equal anchors, and neighbouring
  windows mostly share one, so there is an anchor for about 18 bytes of text.
* Anchors that only one document has are dropped: their windows are unique.
* Of the others, the text that an anchor's windows cover is compared by hash.
  That settles the inside of long copies, where it is equal as a whole.
* Where it differs, as at the ends of a passage, it goes to the anchor's part.
  That sorts the suffixes and builds their longest-previous-factor array from
  the nearest smaller documents before and after each.
* An anchor with very many different texts, as at the ends of a passage that a
  third of all documents have, would fill its part. Its windows are dealt out
  one by one instead, each by a hash of all its bytes.

What one batch or group of documents holds several times is settled there, and
only the smallest document's goes on. So neither the inside of a common passage
nor a window at its ends reaches a part more than once per group, and of an
anchor's different texts a group names a few at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tally.llm import textbytes as tb
from tally.session import Relay

ANCHOR = 16
BLOCK = 1 << 18
# Text that one group or part holds, unless there would be too few of them.
GROUP_BYTES = 1 << 24
MIN_GROUPS = 128
# Groups and parts take their turns in rounds of about so much text, so that the
# disk never holds all texts and all messages shuffled at once.
ROUND_BYTES = 1 << 28
MOST_ROUNDS = 2
# Different texts around one anchor that its part sorts.
MOST_TEXTS = 4096

# Documents and parts exchange packed columns, addressed to a group or a part.
_COLUMNS = ("a", "b", "c", "d", "e")
_MESSAGE = "to long, kind int, " + ", ".join(f"{c} binary" for c in _COLUMNS)
ASK = 0     # to a part: what documents have
SHARED = 1  # to a group: anchors that other documents have too (anchor, doc)
SPAN = 2    # to a group: stretches to remove (doc, begin, end)
TEXT = 3    # to a group: texts to send to a part (anchor, doc, begin, windows)
SPREAD = 4  # to a group: texts to send window by window (doc, begin, windows)
WINDOW = 5  # to a part: single windows (hash, other hash, doc, begin)


def anchors(text: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(hash, row, first window, last window) of every anchor, block by block.
    Windows are named by where they start in `text` and lie within one row."""
    span = length - ANCHOR + 1
    for begin in range(0, len(text) - length + 1, BLOCK):
        part = text[begin:begin + BLOCK + length - 1]
        words = np.empty(len(part) - 7, dtype=np.uint64)
        for shift in range(8):
            words[shift::8] = part[shift:shift + (len(part) - shift) // 8 * 8].view("<u8")
        grams = tb.mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + (words[8:] ^ (words[8:] >> np.uint64(29)))
                       * np.uint64(0xC2B2AE3D27D4EB4F))
        low = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < span:
            step = min(width, span - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        window = np.arange(begin, begin + len(at))
        top, bottom = np.searchsorted(offsets, window[[0, -1]], side="right") - 1
        edges = np.clip(offsets[top:bottom + 2], begin, begin + len(at))
        row = np.repeat(np.arange(top, bottom + 1), np.diff(edges))
        inside = np.flatnonzero(window + length <= offsets[row + 1])
        if not len(inside):
            continue
        at, row, window = at[inside], row[inside], window[inside]
        first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (row[1:] != row[:-1]))))
        last = np.append(first[1:], len(at)) - 1
        yield grams[at[first]], row[first], window[first], window[last]


def _place(keys: np.ndarray, groups: int) -> np.ndarray:
    return (tb.mix(keys.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)


def _messages(kind: int, to: np.ndarray, *columns: np.ndarray) -> pa.Table:
    """One row for each value of `to`, with that value's rows of every column packed."""
    order = np.argsort(to, kind="stable")
    to = to[order]
    first = np.flatnonzero(_runs(to))
    ends = np.append(first[1:], len(to))
    packed = [pa.array([c[i:j].tobytes() for i, j in zip(first, ends)], pa.binary()) for c in (c[order] for c in columns)]
    packed += [pa.nulls(len(first), pa.binary())] * (len(_COLUMNS) - len(columns))
    return pa.table([pa.array(to[first], pa.int64()), pa.array(np.full(len(first), kind, np.int32)), *packed],
                    names=["to", "kind", *_COLUMNS])


def _read(table: pa.Table, kind: int, *types: str) -> list[np.ndarray]:
    """The columns of all messages of a kind, each put together again."""
    rows = table.filter(pa.compute.equal(table["kind"], kind))
    return [np.frombuffer(b"".join(rows[c].to_pylist()), dtype=t) for c, t in zip(_COLUMNS, types)]


def _merged(docs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of each document, with those that touch made one."""
    order = np.lexsort((begin, docs))
    docs, begin, end = docs[order], begin[order], end[order]
    if not len(docs):
        return docs, begin, end
    lift = (np.cumsum(_runs(docs)) - 1) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + lift)
    new = _runs(docs)
    new[1:] |= begin[1:] + lift[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return docs[first], begin[first], (reach - lift)[np.append(first[1:], len(docs)) - 1]


def _spans(groups: int, docs: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Table:
    docs, begin, end = _merged(docs, begin, end)
    return _messages(SPAN, _place(docs, groups), docs, begin, end)


def _first_of_run(new: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For sorted rows, the value that the row's run begins with."""
    return values[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(new) else values


def _short(hashes: np.ndarray) -> np.ndarray:
    """Anchors in 5 bytes. Two that look alike for it cost a comparison, no more."""
    return np.ascontiguousarray(hashes).view("u1").reshape(-1, 8)[:, :5]


def _long(short: np.ndarray) -> np.ndarray:
    out = np.zeros((len(short) // 5, 8), dtype=np.uint8)
    out[:, :5] = short.reshape(-1, 5)
    return out.view("u8").ravel()


def _runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins, for columns sorted together."""
    new = np.zeros(len(sorted_columns[0]), dtype=bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _in_several(new: np.ndarray) -> np.ndarray:
    """Rows whose run has more than one."""
    return ~new | ~np.append(new[1:], True) if len(new) else new


def _held_earlier(docs: np.ndarray, *hashes: np.ndarray) -> np.ndarray:
    """Rows whose hashes a smaller document has too."""
    order = np.lexsort((docs, *hashes))
    held = np.zeros(len(docs), dtype=bool)
    held[order] = docs[order] != _first_of_run(_runs(*(h[order] for h in hashes)), docs[order])
    return held


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in `known`, which is sorted."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _run_sizes(new: np.ndarray) -> np.ndarray:
    """For every row, how many its run has."""
    run = np.cumsum(new) - 1
    return np.bincount(run)[run]


def _ask(length: int, groups: int):
    """Send every anchor to its part; anchors that several documents of the
    batch have go back to those documents at once."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = [(h, ids[first + row]) for first, _, text, offsets in tb.text_slices(batch.column(1))
                     for h, row, _, _ in anchors(text, offsets, length)]
            if not found:
                continue
            hashes, docs = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((docs, hashes))
            hashes, docs = hashes[order], docs[order]
            keep = _runs(hashes, docs)
            hashes, docs = hashes[keep], docs[keep]
            new = _runs(hashes)
            shared = _in_several(new)
            # Documents in order pack better; the hashes are random either way.
            first = np.flatnonzero(new)[np.argsort(docs[new], kind="stable")]
            yield from _messages(ASK, _place(hashes[first], groups), _short(hashes[first]), docs[first]).to_batches()
            yield from _messages(SHARED, _place(docs[shared], groups), _short(hashes[shared]), docs[shared]).to_batches()
    return ask


def _answer_anchors(groups: int):
    """Tell the documents which of their anchors other documents have too."""
    def answer(table: pa.Table) -> pa.Table:
        hashes, docs = _read(table, ASK, "u1", "i8")
        hashes = _long(hashes)
        order = np.lexsort((docs, hashes))
        hashes, docs = hashes[order], docs[order]
        shared = np.flatnonzero(_in_several(_runs(hashes)))
        shared = shared[np.argsort(docs[shared], kind="stable")]
        return pa.concat_tables([
            table.filter(pa.compute.not_equal(table["kind"], ASK)),
            _messages(SHARED, _place(docs[shared], groups), _short(hashes[shared]), docs[shared])])
    return answer


def _compare(length: int, groups: int):
    """Send a hash of the text that each shared anchor's windows cover. Where
    several documents of the group have the same, all but the smallest lose it.

    Of an anchor with more different texts than the group's share of
    `MOST_TEXTS`, the part only hears that it is one, by a row without windows."""
    few = max(2, MOST_TEXTS // groups)

    def compare(texts: pa.Table, told: pa.Table) -> pa.Table:
        pair = lambda hashes, docs: tb.mix(hashes ^ tb.mix(docs.astype(np.uint64)))
        hashes, docs = _read(told, SHARED, "u1", "i8")
        shared = np.unique(pair(_long(hashes), docs))
        ids = texts["doc_id"].to_numpy()
        found = [tuple(np.zeros(0, t) for t in ("u8", "u8", "i8", "i8", "i8"))]
        for first, _, text, offsets in tb.text_slices(texts["text"].combine_chunks()):
            for hashes, row, begin, last in anchors(text, offsets, length):
                docs = ids[first + row]
                use = _among(pair(_long(_short(hashes).ravel()), docs), shared)
                begin, windows = begin[use], (last - begin)[use] + 1
                cover = np.zeros(len(begin), dtype=np.uint64)
                for k in range(2 * length - ANCHOR):
                    inside = k < windows + length - 1
                    byte = text[np.minimum(begin + k, len(text) - 1)].astype(np.uint64) + np.uint64(1)
                    cover = np.where(inside, (cover ^ byte) * np.uint64(0x9E3779B97F4A7C15), cover)
                    cover ^= cover >> np.uint64(32)
                found.append((hashes[use], cover, docs[use], begin - offsets[row[use]], windows))
        hashes, cover, docs, begin, windows = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((begin, docs, cover, hashes))
        hashes, cover, docs, begin, windows = (c[order] for c in (hashes, cover, docs, begin, windows))
        new = _runs(hashes, cover)
        lost = docs != _first_of_run(new, docs)
        stays = np.flatnonzero(~lost)
        new = _runs(hashes[stays])
        many = _run_sizes(new) > few
        spread, named = stays[many], stays[many & new]
        stays = np.concatenate((stays[~many], named))
        told_windows = windows.copy()
        told_windows[named] = 0
        stays = stays[np.lexsort((begin[stays], docs[stays]))]
        return pa.concat_tables([
            _messages(ASK, _place(hashes[stays], groups), *(c[stays] for c in (hashes, cover, docs, begin, told_windows))),
            _messages(SPREAD, _place(docs[spread], groups), *(c[spread] for c in (docs, begin, windows))),
            _spans(groups, docs[lost], begin[lost], begin[lost] + windows[lost] + length - 1)])
    return compare


def _answer_compared(length: int, groups: int):
    """Remove what a smaller document has as a whole. Where an anchor has
    unequal texts around it, ask the smallest document of each for the text, or
    for its single windows if they are too many for one part."""
    def answer(table: pa.Table) -> pa.Table:
        columns = _read(table, ASK, "u8", "u8", "i8", "i8", "i8")
        order = np.lexsort((columns[3], columns[2], columns[1], columns[0]))
        hashes, cover, docs, begin, windows = (c[order] for c in columns)
        crowded = np.unique(hashes[windows == 0])
        hashes, cover, docs, begin, windows = (c[windows > 0] for c in (hashes, cover, docs, begin, windows))
        lost = docs != _first_of_run(_runs(hashes, cover), docs)
        mixed = ~lost & np.isin(hashes, hashes[cover != _first_of_run(_runs(hashes), cover)])
        spread = ~lost & (np.isin(hashes, crowded) | (mixed & (_run_sizes(_runs(hashes)) > MOST_TEXTS)))
        mixed &= ~spread
        return pa.concat_tables([
            table.filter(pa.compute.not_equal(table["kind"], ASK)),
            _spans(groups, docs[lost], begin[lost], begin[lost] + windows[lost] + length - 1),
            _messages(TEXT, _place(docs[mixed], groups), *(c[mixed] for c in (hashes, docs, begin, windows))),
            _messages(SPREAD, _place(docs[spread], groups), *(c[spread] for c in (docs, begin, windows)))])
    return answer


def window_hashes(text: np.ndarray, begin: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the `length` bytes from every place in `begin`."""
    words = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))
    one, other = np.zeros(len(begin), dtype=np.uint64), np.ones(len(begin), dtype=np.uint64)
    for k in [*range(0, length - 8, 8), length - 8]:
        word = words[begin + k]
        one = tb.mix((one ^ word) + np.uint64(0x9E3779B97F4A7C15))
        other = tb.mix((other ^ word) * np.uint64(0xC2B2AE3D27D4EB4F))
    return one, other


def _single_windows(texts: pa.Table, docs: np.ndarray, begin: np.ndarray, windows: np.ndarray,
                    length: int) -> list[np.ndarray]:
    """(hash, other hash, doc, begin) of every window of the texts asked for."""
    order = np.argsort(docs, kind="stable")
    docs, begin, windows = docs[order], begin[order], windows[order]
    found = [tuple(np.zeros(0, t) for t in ("u8", "u8", "i8", "i8"))]
    for row in np.flatnonzero(np.isin(texts["doc_id"].to_numpy(), docs)):
        doc = texts["doc_id"][row].as_py()
        mine = slice(np.searchsorted(docs, doc), np.searchsorted(docs, doc, side="right"))
        at = np.concatenate([np.arange(b, b + n) for b, n in zip(begin[mine], windows[mine])])
        text = np.frombuffer(texts["text"][row].as_buffer() or b"", dtype=np.uint8)
        at = at[at + length <= len(text)]
        if len(at):
            found.append((*window_hashes(text, at, length), np.full(len(at), doc), at))
    return [np.concatenate(c) for c in zip(*found)]


def _send_texts(length: int, groups: int):
    """Send the texts asked for to the parts of their anchors, and single
    windows to parts of their own. Where several documents of the group have the
    same window, all but the smallest lose it."""
    widest = 2 * length - ANCHOR

    def send(texts: pa.Table, told: pa.Table) -> pa.Table:
        hashes, docs, begin, windows = _read(told, TEXT, "u8", "i8", "i8", "i8")
        order = np.argsort(docs, kind="stable")
        hashes, docs, begin, windows = (c[order] for c in (hashes, docs, begin, windows))
        pieces = np.zeros((len(docs), widest + 1), dtype=np.uint8)
        pieces[:, -1] = windows
        for doc, value in zip(texts["doc_id"].to_pylist(), texts["text"]):
            for i in range(np.searchsorted(docs, doc), np.searchsorted(docs, doc, side="right")):
                size = int(windows[i]) + length - 1
                held = np.frombuffer(value.as_buffer() or b"", dtype=np.uint8)[begin[i]:begin[i] + size]
                pieces[i, :len(held)] = held
        one, other, of, at = _single_windows(texts, *_read(told, SPREAD, "i8", "i8", "i8"), length)
        lost = _held_earlier(of, one, other)
        spans = zip(_read(told, SPAN, "i8", "i8", "i8"), (of[lost], at[lost], at[lost] + length))
        return pa.concat_tables([
            _spans(groups, *map(np.concatenate, spans)),
            _messages(ASK, _place(hashes, groups), pieces, docs, begin),
            _messages(WINDOW, _place(one[~lost], groups), *(c[~lost] for c in (one, other, of, at)))])
    return send


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For every place, the nearest one before it with a smaller value, or -1.

    Minima of blocks of 1, 2, 4, ... values are laid over each other. A place
    climbs until a block left of it holds something smaller, then descends to it."""
    levels = [values]
    while len(levels[-1]) > 1:
        low = levels[-1]
        levels.append(np.minimum(low[0::2], np.append(low[1::2], low[-1:]) if len(low) % 2 else low[1::2]))
    block, height = np.full(len(values), -1), np.zeros(len(values), dtype=np.int8)
    climbing = np.arange(len(values))
    for k, low in enumerate(levels):
        left = (climbing >> k) - 1
        found = (left % 2 == 0) & (low[left] < values[climbing])
        block[climbing[found]], height[climbing[found]] = left[found], k
        climbing = climbing[~found]
    for k in range(len(levels) - 1, 0, -1):
        falling = np.flatnonzero((height >= k) & (block >= 0))
        right = 2 * block[falling] + 1
        block[falling] = np.where(levels[k - 1][right] < values[falling], right, right - 1)
    return block


def previous_factors(suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The longest-previous-factor array of suffixes, given as rows of bytes:
    with how many bytes each begins that a suffix of a smaller document begins
    with too, at most the width of a row.

    In suffix order the longest such match is with the nearest smaller document
    before or after."""
    width = suffixes.shape[1]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, docs = suffixes[order], docs[order]
    longest = np.zeros(len(docs), dtype=np.int64)
    after = previous_smaller(docs[::-1])[::-1]
    for near in (previous_smaller(docs), np.where(after < 0, -1, len(docs) - 1 - after)):
        has = np.flatnonzero(near >= 0)
        unequal = suffixes[has] != suffixes[near[has]]
        match = np.where(unequal.any(axis=1), unequal.argmax(axis=1), width)
        longest[has] = np.maximum(longest[has], match)
    factors = np.empty_like(longest)
    factors[order] = longest
    return factors


def earlier_windows(pieces: np.ndarray, docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the suffixes starting in every piece: (piece, whether its longest
    previous factor reaches `length`)."""
    count = pieces[:, -1].astype(np.int64)
    piece = np.repeat(np.arange(len(pieces)), count)
    start = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    suffixes = np.lib.stride_tricks.sliding_window_view(pieces, length, axis=1)[piece, start]
    return piece, previous_factors(suffixes, docs[piece]) >= length


def _answer_texts(length: int, groups: int):
    """Tell the documents which windows of their texts smaller documents have too."""
    def answer(table: pa.Table) -> pa.Table:
        pieces, docs, begin = _read(table, ASK, "u1", "i8", "i8")
        pieces = pieces.reshape(-1, 2 * length - ANCHOR + 1)
        piece, earlier = earlier_windows(pieces, docs, length)
        count = pieces[:, -1].astype(np.int64)
        window = (np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + begin[piece])[earlier]
        one, other, of, at = _read(table, WINDOW, "u8", "u8", "i8", "i8")
        lost = _held_earlier(of, one, other)
        docs, window = np.concatenate((docs[piece[earlier]], of[lost])), np.concatenate((window, at[lost]))
        return pa.concat_tables([
            table.filter(pa.compute.equal(table["kind"], SPAN)),
            _spans(groups, docs, window, window + length)])
    return answer


def _cut(texts: pa.Table, told: pa.Table) -> pa.Table:
    """Take the stretches out of the texts."""
    docs, begin, end = _merged(*_read(told, SPAN, "i8", "i8", "i8"))
    out = []
    for doc, value in zip(texts["doc_id"].to_pylist(), texts["text"]):
        text = value.as_py() or b""
        mine = slice(np.searchsorted(docs, doc), np.searchsorted(docs, doc, side="right"))
        kept, at = [], 0
        for i, j in zip(begin[mine].tolist(), end[mine].tolist()):
            kept.append(text[at:i])
            at = j
        kept = b"".join([*kept, text[at:]])
        out.append((doc, len(text), len(text) - len(kept), mine.stop - mine.start, kept))
    columns = list(zip(*out)) or [()] * 5
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 50, text: str = "text") -> DataFrame:
    """Every document without the bytes that a smaller document already has.

    A byte goes if it lies in a string of `length` UTF-8 bytes (at most 135)
    that also starts in a document with a smaller doc_id. Strings never reach
    over two documents and are judged on the texts as given, not on what is
    left of them.

    Returns doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept,
    the remaining bytes. These may be no valid text where a character was cut.
    Null and empty texts have no bytes. Rows repeating an id are one document,
    of which nothing is removed for the other's sake. A null id takes nothing
    from others and loses nothing. An empty table gives no rows.
    """
    if not ANCHOR < length <= 135:
        raise ValueError(f"length must be from {ANCHOR + 1} to 135")
    raw = docs.select("doc_id", F.col(text).cast("binary").alias("text"))
    known = raw.filter("doc_id is not null")
    size = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = max(MIN_GROUPS, size // GROUP_BYTES)

    @F.arrow_udf("long")
    def place(ids: pa.Array) -> pa.Array:
        return pa.array(_place(ids.to_numpy(zero_copy_only=False), groups))

    texts = known.withColumn("to", place("doc_id"))
    rounds = min(MOST_ROUNDS, 1 + size // ROUND_BYTES)
    relay = Relay(docs.sparkSession)

    def each_round(*tables: DataFrame) -> Iterator[list[GroupedData]]:
        for number in range(rounds):
            yield [table.filter(F.col("to") % rounds == number).groupBy("to") for table in tables]

    def ask_parts(sent: DataFrame, answer) -> DataFrame:
        return relay.step(part.applyInArrow(answer(length, groups), _MESSAGE) for part, in each_round(sent))

    def ask_documents(told: DataFrame, act) -> DataFrame:
        return relay.step(own.cogroup(heard).applyInArrow(act(length, groups), _MESSAGE)
                          for own, heard in each_round(texts, told))

    told = relay.step([known.mapInArrow(_ask(length, groups), _MESSAGE).groupBy("to")
                       .applyInArrow(_answer_anchors(groups), _MESSAGE)])
    told = ask_parts(ask_documents(told, _compare), _answer_compared)
    told = ask_parts(ask_documents(told, _send_texts), _answer_texts)
    cut = texts.groupBy("to").cogroup(told.groupBy("to")).applyInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    whole = F.coalesce("text", F.lit(b""))
    return cut.unionByName(raw.filter("doc_id is null").select(
        "doc_id", F.octet_length(whole).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), whole.alias("kept")))

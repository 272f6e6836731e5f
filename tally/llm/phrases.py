"""Find where phrases of a test set occur in a corpus, with a positional inverted index.

`build_index` deals the corpus into segments, each an inverted index of some
documents: for every word the sorted positions at which it stands. Segments are
written once; any number of searches then read them instead of the texts.

A search looks every phrase up in every segment. It starts from the positions of
the phrase's rarest word there, moved back to where the phrase would begin, and
keeps those that the next rarer words' positions, moved likewise, confirm. All
phrases of a search are narrowed down together, word by word.

The test set reaches the tasks in blocks of bounded size, one search each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tally.llm.words import word_table, words_of
from tally.session import cut_lineage

_WORDS = word_table(digits=True)

# Words of one segment; a single longer document makes a longer one.
SEGMENT_WORDS = 1 << 20

# Segments that a task holds at a time when it writes or reads them.
SEGMENTS_PER_FILE = 4

# Bytes of test texts that one search sends to the tasks.
BLOCK_BYTES = 16 << 20

# Starting positions narrowed down at a time.
_CANDIDATES = 1 << 21

# A segment is one row. Word w of `words` stands at the positions
# places[first_place[w]:first_place[w + 1]]; document d covers the positions from
# first_word[d] up to first_word[d + 1].
SEGMENT = ("segment string, first_word array<long>, words array<binary>, first_place array<long>, "
           "places array<int>")


def invert(texts: list[list[bytes]]) -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """(first_word, words, first_place, places) of some documents' words."""
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    word_at = np.fromiter((known[w] for words in texts for w in words), dtype=np.int32,
                          count=sum(map(len, texts)))
    first_word = np.concatenate(([0], np.cumsum([len(words) for words in texts], dtype=np.int64)))
    first_place = np.concatenate(([0], np.cumsum(np.bincount(word_at, minlength=len(known)))))
    return first_word, list(known), first_place, np.argsort(word_at, kind="stable").astype(np.int32)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments with the doc_ids of their documents, in order."""
    part, number = TaskContext.get().partitionId(), count()
    ids, texts, size = [], [], 0

    def segment() -> pa.RecordBatch:
        first_word, words, first_place, places = invert(texts)
        columns = [pa.array([f"{part}-{next(number)}"]), pa.array([first_word]), pa.array([words], pa.list_(pa.binary())),
                   pa.array([first_place]), pa.array([places]), pa.array([ids], pa.list_(id_type))]
        return pa.RecordBatch.from_arrays(columns, names=["segment", "first_word", "words", "first_place", "places",
                                                          "doc_ids"])

    for batch in batches:
        id_type = batch.column(0).type
        for doc_id, words in zip(batch.column(0).to_pylist(), words_of(batch.column(1), _WORDS)):
            if texts and size + len(words) > SEGMENT_WORDS:
                yield segment()
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(words)
            size += len(words)
    if texts:
        yield segment()


def build_index(docs: DataFrame, text: str = "text") -> DataFrame:
    """The segments of `docs`, written below the session's shared folder."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return cut_lineage(docs.select("doc_id", text).mapInArrow(_segments, f"{SEGMENT}, doc_ids array<{id_type}>"),
                       rows_per_file=SEGMENTS_PER_FILE)


class Phrases:
    """The distinct windows of `length` words of some test items, and which
    items have which. A shorter item is one window of its own length."""

    def __init__(self, items: list[tuple[object, list[bytes]]], length: int):
        numbers: dict[tuple[bytes, ...], int] = {}
        self.items: list[tuple[object, np.ndarray]] = []
        for item, words in items:
            windows = {tuple(words[i:i + length]) for i in range(max(len(words) - length, 0) + 1)} if words else set()
            mine = [numbers.setdefault(window, len(numbers)) for window in windows]
            self.items.append((item, np.array(sorted(mine), dtype=np.int64)))
        self.lengths = np.array([len(window) for window in numbers], dtype=np.int64)
        self.vocabulary = sorted({word for window in numbers for word in window})
        at = {word: i for i, word in enumerate(self.vocabulary)}
        # Word numbers by window and offset; -1 beyond a short window's end.
        self.words = np.full((len(numbers), length), -1, dtype=np.int64)
        for window, number in numbers.items():
            self.words[number, :len(window)] = [at[word] for word in window]


def find_phrases(phrases: Phrases, first_word: np.ndarray, words: list[bytes], first_place: np.ndarray,
                 places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window, position) of every occurrence in one segment."""
    none = np.zeros(0, dtype=np.int64)
    if not len(phrases.words) or not len(places):
        return none, none
    number = {word: i for i, word in enumerate(words)}
    local = np.array([number.get(word, -1) for word in phrases.vocabulary] + [-1], dtype=np.int64)
    listed = np.append(np.diff(first_place), 0)  # a word that is not here stands nowhere
    word = local[phrases.words]
    inside = phrases.words >= 0
    frequency = np.where(inside, listed[word], np.iinfo(np.int64).max)
    rarest_first = np.argsort(frequency, axis=1, kind="stable")
    window = np.flatnonzero(frequency.min(axis=1) > 0)
    # Every posting as one number, ascending because words and their positions are.
    span = len(places)
    postings = np.repeat(np.arange(len(words), dtype=np.int64), np.diff(first_place)) * span + places
    starts = frequency[window, rarest_first[window, 0]]
    found = []
    part_of = np.cumsum(starts) // _CANDIDATES
    for part in np.unique(part_of):
        chosen = window[part_of == part]
        offset = rarest_first[chosen, 0]
        lists = frequency[chosen, offset]
        which = np.repeat(chosen, lists)
        within = np.arange(len(which)) - np.repeat(np.cumsum(lists) - lists, lists)
        start = places[np.repeat(first_place[word[chosen, offset]], lists) + within] - np.repeat(offset, lists)
        for rank in range(1, phrases.words.shape[1]):
            offset = rarest_first[which, rank]
            wanted = start + offset
            key = word[which, offset] * span + wanted
            at = np.minimum(np.searchsorted(postings, key), len(postings) - 1)
            # A short window has no words left to confirm.
            good = ~inside[which, offset] | ((postings[at] == key) & (wanted >= 0) & (wanted < span))
            which, start = which[good], start[good]
        document_end = first_word[np.searchsorted(first_word, start, side="right")] if len(start) else start
        whole = (start >= 0) & (start + phrases.lengths[which] <= document_end)
        found.append((which[whole], start[whole]))
    return (np.concatenate([w for w, _ in found]), np.concatenate([s for _, s in found])) if found else (none, none)


def _search(phrases: Phrases, id_type: pa.DataType, item_type: pa.DataType
            ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for every document: where words are hit (starts and ends of runs,
    counted from the document's first word) and the items found in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners = defaultdict(list)
        for i, (_, windows) in enumerate(phrases.items):
            for window in windows.tolist():
                owners[window].append(i)
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row].values for name in batch.schema.names if name != "segment"}
                first_word = cell["first_word"].to_numpy(zero_copy_only=False)
                n_docs = len(first_word) - 1
                window, start = find_phrases(phrases, first_word, cell["words"].to_pylist(),
                                             cell["first_place"].to_numpy(zero_copy_only=False),
                                             cell["places"].to_numpy(zero_copy_only=False).astype(np.int64))
                # Occurrences never leave a document, so its runs do not either,
                # once each document begins a run of its own.
                order = np.argsort(start, kind="stable")
                start, end = start[order], (start + phrases.lengths[window])[order]
                doc = np.searchsorted(first_word, start, side="right") - 1
                reach = np.maximum.accumulate(end) if len(end) else end
                fresh = np.ones(len(start), dtype=bool)
                fresh[1:] = (start[1:] > reach[:-1]) | (doc[1:] != doc[:-1])
                heads = np.flatnonzero(fresh)
                run_doc = doc[heads]
                run_end = reach[np.append(heads[1:], len(start)) - 1] if len(heads) else end
                starts, ends = [[] for _ in range(n_docs)], [[] for _ in range(n_docs)]
                for d, a, b in zip(run_doc.tolist(), (start[heads] - first_word[run_doc]).tolist(),
                                   (run_end - first_word[run_doc]).tolist()):
                    starts[d].append(a)
                    ends[d].append(b)
                items = [set() for _ in range(n_docs)]
                for d, w in set(zip(doc.tolist(), window[order].tolist())):
                    items[d].update(owners[w])
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("segment")[row], n_docs), pa.array(np.arange(n_docs)),
                     cell["doc_ids"].cast(id_type), pa.array(np.diff(first_word)),
                     pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64())),
                     pa.array([[phrases.items[i][0] for i in sorted(found)] for found in items], pa.list_(item_type))],
                    names=["segment", "place", "doc_id", "n_words", "starts", "ends", "items"])
    return run


def _blocks(items: DataFrame, text: str, block_bytes: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The test items with their words, in blocks of about `block_bytes` bytes."""
    size = items.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", text), F.lit(blocks)) == block).select("item_id", text).collect()
        words = words_of(pa.array([row[1] for row in rows], pa.string()), _WORDS)
        yield list(zip([row[0] for row in rows], words))


def find_test_items(docs: DataFrame, items: DataFrame, length: int = 10, text: str = "text",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, n_words, n_hit, and `items`, the sorted distinct ids of the test
    items of which the document holds a window of `length` consecutive words (all
    words of a shorter item). `n_hit` counts the document's words inside such
    windows; `starts` and `ends` say where they are.

    Words are compared with A-Z lower-cased and without anything between them.
    Null and empty texts have no words, and items without words are nowhere. A
    null item_id marks words but is not listed. Repeated documents are searched
    each; repeated items count once. An empty table gives no rows.
    """
    index = build_index(docs, text)
    id_type, item_type = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType
    schema = (f"segment string, place long, doc_id {id_type.simpleString()}, n_words long, starts array<long>, "
              f"ends array<long>, items array<{item_type.simpleString()}>")
    found = [index.mapInArrow(_search(Phrases(block, length), to_arrow_type(id_type), to_arrow_type(item_type)), schema)
             for block in _blocks(items, text, block_bytes)]
    if len(found) == 1:
        hits = found[0]
    else:
        # Blocks of the test set may hit the same words: join their runs.
        every = found[0]
        for more in found[1:]:
            every = every.unionByName(more)
        pairs = F.flatten(F.collect_list(F.arrays_zip("starts", "ends")))
        grouped = (every.groupBy("segment", "place").agg(
            F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
            F.array_sort(pairs).alias("runs"), F.flatten(F.collect_list("items")).alias("items")))
        empty = F.array().cast("array<struct<starts:bigint,ends:bigint>>")
        joined = F.aggregate("runs", empty, lambda done, run: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["ends"] >= run["starts"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["starts"].alias("starts"),
                F.greatest(F.element_at(done, -1)["ends"], run["ends"]).alias("ends")))))
            .otherwise(F.concat(done, F.array(run))))
        hits = grouped.withColumn("runs", joined).select(
            "doc_id", "n_words", F.col("runs.starts").alias("starts"), F.col("runs.ends").alias("ends"), "items")
    n_hit = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), "starts", "ends",
                       F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"))

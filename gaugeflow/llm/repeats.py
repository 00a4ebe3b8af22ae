"""Find and remove passages that occur more than once in a corpus.

A passage is a window of ``length`` consecutive units (words or bytes).  The
search has two steps.  First, every window is represented by the smallest hash
among the short grams in it, its anchor.  Equal windows have equal anchors, so only windows
whose anchor occurs twice can repeat.  Then the stretches around those anchors
meet by anchor, and an index of each part of them tells exactly which windows
repeat.  Text that is unique in its corpus is never sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.blocks import cut_by_range, gathered, key_ranges, one_by_one, packed, replies, spread_out, squeeze, to_blocks, unpacked
from gaugeflow.llm.fmindex import FMIndex
from gaugeflow.llm.storage import saved, table
from gaugeflow.llm.words import BYTE_CODES, STEP, mixed, powers, ragged, split_words, text_bytes

CHUNK = 1 << 20  # units that are hashed at once, which bounds the memory of intermediate arrays
NOTED_BYTES = 2_500_000  # text in a block whose stretches are stored with it
NO_ID = np.iinfo(np.int64).max  # documents without an id come after all others


@dataclass
class Units:
    """Units of several texts: a symbol and a hash each; text ``d`` holds units ``first[d]`` to ``first[d + 1]``."""

    symbols: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray  # of each unit in ``data``
    end: np.ndarray
    data: np.ndarray


def word_units(texts: pa.Array) -> Units:
    words = split_words(texts)
    hashes = words.hashes
    return Units(hashes, hashes, words.first, words.start, words.end, words.data)


def byte_units(texts: pa.Array) -> Units:
    data, offsets = text_bytes(texts)
    place = np.arange(len(data))
    return Units(data, BYTE_CODES[data], offsets, place, place + 1, data)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of ``size`` consecutive units from each place; the last places have shorter grams."""
    whole, reach, part, width = None, 0, hashes, 1
    while size:
        if size & 1:
            whole = part.copy() if whole is None else whole * powers(width + 1)[width] + np.append(part[reach:], np.zeros(min(reach, len(part)), np.uint64))
            reach += width
        part = part * powers(width + 1)[width] + np.append(part[width:], np.zeros(min(width, len(part)), np.uint64))
        size, width = size >> 1, width * 2
    return mixed(whole)


def byte_gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """:func:`gram_hashes` of bytes, worked out chunk by chunk."""
    out = np.empty(len(symbols), np.uint64)
    for a in range(0, len(symbols), CHUNK):
        out[a:a + CHUNK] = gram_hashes(BYTE_CODES[symbols[a:a + CHUNK + size]], size)[:CHUNK]
    return out


def least_place(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of ``width`` values from each place on, the first of equal ones."""
    low = np.uint64((1 << len(values).bit_length()) - 1)
    rows = np.full(-(-len(values) // width) * width + width, ~np.uint64(0))
    rows[:len(values)] = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    rows = rows.reshape(-1, width)
    up = np.minimum.accumulate(rows, axis=1).ravel()
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(down[:len(values)], up[width - 1:len(values) + width - 1]) & low).astype(np.int64)


@dataclass
class Stretches:
    """Runs of neighbouring windows that share an anchor: its hash, the first window and the number of windows."""

    key: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def stretches(units: Units, length: int, gram: int) -> Stretches:
    n = len(units.symbols)
    if not n:
        return Stretches(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    hashes = gram_hashes(units.hashes, gram)
    anchor = least_place(hashes, length - gram + 1)
    anchor[np.arange(n) + length > np.repeat(units.first[1:], np.diff(units.first))] = -1  # no whole window from here
    edge = np.flatnonzero(np.append(True, np.diff(anchor) != 0))
    size = np.diff(np.append(edge, n))
    real = anchor[edge] >= 0
    # An anchor is the least hash of its window, so anchors crowd at the low end; mixed again, they are spread evenly.
    return Stretches(mixed(hashes[anchor[edge[real]]]), edge[real], size[real])


def bits(payload: bytes, n: int) -> np.ndarray:
    return np.unpackbits(spread_out(payload), count=n).astype(bool)


def doubtful(found: Stretches, answers: dict) -> np.ndarray:
    """Which stretches have an anchor that occurs elsewhere too."""
    keys, which = np.unique(found.key, return_inverse=True)
    cuts = np.concatenate([[0], cut_by_range(keys, answers["ranges"]), [len(keys)]])
    flags = [bits(answers[i], b - a) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return np.concatenate([*flags, np.zeros(0, bool)])[which]


@dataclass
class Sent:
    """The different stretches of a block in the order in which they are sent; ``which`` gives the one of each doubtful stretch."""

    chosen: np.ndarray
    which: np.ndarray
    row: np.ndarray
    doc: np.ndarray
    times: np.ndarray


def distinct(units: Units, found: Stretches, keep: np.ndarray, ids: np.ndarray, length: int) -> Sent:
    """Stretches of equal content count once, for the smallest document id, with their number."""
    chosen = np.flatnonzero(keep)
    start, size = found.start[chosen], found.windows[chosen] + length - 1
    doc = ids[np.searchsorted(units.first, start, "right") - 1]
    content = same_content(units.hashes, start, size)
    order = np.lexsort((doc, content, found.key[chosen]))
    new = np.append(True, np.diff(content[order]) != 0) if len(order) else np.zeros(0, bool)
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return Sent(chosen, which, chosen[order[new]], doc[order[new]], np.diff(np.append(np.flatnonzero(new), len(order))))


def same_content(units: np.ndarray, start: np.ndarray, size: np.ndarray, code: Callable = lambda x: x) -> np.ndarray:
    """One hash for each run of units; runs may overlap.  ``code`` turns units into 64-bit hashes."""
    if not len(start):
        return np.zeros(0, np.uint64)
    scale = powers(int(size.max()))
    total = np.cumsum(size)
    cuts = np.unique(np.append(np.searchsorted(total, np.arange(0, total[-1], CHUNK)), len(size)))
    out = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        some = size[a:b]
        begins = np.cumsum(some) - some
        coded = code(units[ragged(start[a:b], some)]) * scale[ragged(np.zeros_like(some), some)]
        out.append(np.add.reduceat(coded, begins) + some.astype(np.uint64))
    return mixed(np.concatenate(out))


def repeated(docs: DataFrame, units_of: Callable, length: int, gram: int, match: Callable, later: bool, apart: bytes,
             remember: bool, load: float = 6.0) -> DataFrame:
    """Per document: (doc_id, n_units, n_removed, n_spans, kept), with repeated windows removed.

    ``match(symbols, start, size, doc, times)`` gets different stretches that may share windows
    and returns for every place whether the window from there repeats.
    With ``later``, the copy in the document with the smallest id stays.
    ``apart`` is put between kept units.  With ``remember``, stretches are
    stored with the texts instead of being worked out in each step.  ``load``
    sets how finely stretches are dealt out: more for a ``match`` that needs more memory.
    """
    def note(text: pa.Array) -> bytes:
        found = stretches(units_of(text), length, gram)
        return packed(pa.record_batch({"key": found.key, "start": found.start, "windows": found.windows}))

    blocks = to_blocks(docs, note, NOTED_BYTES) if remember else to_blocks(docs)
    ranges = key_ranges(blocks, 16 / length + 0.05)
    parts = key_ranges(blocks, load)

    def noted(row) -> Stretches:
        return Stretches(*(x.to_numpy() for x in unpacked(row.note).columns))

    def read(row) -> tuple[pa.RecordBatch, Units, Stretches]:
        batch = unpacked(row.payload)
        units = units_of(batch["text"])
        return batch, units, noted(row) if remember else stretches(units, length, gram)

    def ids_of(batch: pa.RecordBatch) -> np.ndarray:
        return batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)

    def send_anchors(row) -> Iterator[tuple[int, bytes]]:
        keys, times = np.unique((noted(row) if remember else read(row)[2]).key, return_counts=True)
        cuts = cut_by_range(keys, ranges)
        for i, (k, t) in enumerate(zip(np.split(keys, cuts), np.split(times, cuts))):
            if len(k):
                yield i, squeeze((k & ~np.uint64(1)) | (t > 1))

    def count_anchors(part: int, payloads: list[bytes]) -> Iterator[bytes]:
        sent = [spread_out(x) for x in payloads]
        keys = np.concatenate(sent)
        _, which, times = np.unique(keys >> np.uint64(1), return_inverse=True, return_counts=True)
        twice = np.bincount(which, keys & np.uint64(1)) + times > 1
        for flags in np.split(twice[which], np.cumsum([len(x) for x in sent])[:-1]):
            yield squeeze(np.packbits(flags))

    def chosen(row) -> tuple[pa.RecordBatch, Units, Stretches, Sent]:
        batch, units, found = read(row)
        keep = doubtful(found, dict(row.anchors or {}) | {"ranges": ranges})
        return batch, units, found, distinct(units, found, keep, ids_of(batch), length)

    def send_stretches(row) -> Iterator[tuple[int, bytes]]:
        _, units, found, sent = chosen(row)
        size = found.windows[sent.row] + length - 1
        cuts = np.concatenate([[0], cut_by_range(found.key[sent.row], parts), [len(size)]])
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a:
                offsets = np.append(0, np.cumsum(size[a:b])).astype(np.int32)
                symbols = pa.ListArray.from_arrays(offsets, units.symbols[ragged(found.start[sent.row[a:b]], size[a:b])])
                yield i, packed(pa.record_batch({"symbols": symbols, "doc": sent.doc[a:b], "times": sent.times[a:b]}))

    def find_windows(part: int, payloads: list[bytes]) -> Iterator[bytes]:
        sent = [unpacked(x) for x in payloads]
        symbols = np.concatenate([x["symbols"].flatten().to_numpy() for x in sent])
        size = np.concatenate([x["symbols"].value_lengths().to_numpy() for x in sent]).astype(np.int64)
        doc, times = (np.concatenate([x[c].to_numpy() for x in sent]) for c in ("doc", "times"))
        start = np.cumsum(size) - size
        content = same_content(symbols, start, size, lambda x: mixed(x.astype(np.uint64) * STEP))
        order = np.lexsort((doc, content))
        new = np.flatnonzero(np.append(True, np.diff(content[order]) != 0))
        which = np.empty(len(order), np.int64)
        which[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
        one = order[new]  # of each different stretch, the one with the smallest document id
        first = np.cumsum(size[one]) - size[one]
        answer = match(symbols[ragged(start[one], size[one])], first, size[one], doc[one], np.add.reduceat(times[order], new))
        ends = np.cumsum([len(x) for x in sent])
        for a, b in zip(ends - [len(x) for x in sent], ends):
            windows = size[a:b] - length + 1
            flags = answer[ragged(first[which[a:b]], windows)]
            yield squeeze(np.packbits(flags < np.repeat(doc[a:b], windows) if later else flags))

    def strip(row) -> pd.DataFrame:
        batch, units, found, sent = chosen(row)
        windows = found.windows[sent.row]
        bounds = np.append(0, np.cumsum(windows))
        cuts = np.concatenate([[0], cut_by_range(found.key[sent.row], parts), [len(windows)]])
        answers = dict(row.windows or {})
        flags = np.concatenate([bits(answers[i], bounds[b] - bounds[a]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a] + [np.zeros(0, bool)])
        size = found.windows[sent.chosen]
        mark = flags[ragged(bounds[:-1][sent.which], size)]
        if later:
            doc = ids_of(batch)[np.searchsorted(units.first, found.start[sent.chosen], "right") - 1]
            mark |= np.repeat(doc > sent.doc[sent.which], size)
        begins = np.zeros(len(units.symbols) + length, np.int64)
        begins[ragged(found.start[sent.chosen], size)[mark] + length] = 1
        begins = np.cumsum(begins)
        gone = np.append(begins[length:], begins[-1])[:len(units.symbols)] > begins[:len(units.symbols)]
        return kept_texts(batch, units, gone, apart)

    # Anchors are found in the notes alone, so that step doesn't read the texts.
    asking = blocks.select("block", "note") if remember else blocks
    blocks = blocks.join(saved(gathered(replies(asking, send_anchors, count_anchors)), "anchors").withColumnRenamed("answers", "anchors").hint("merge"), "block", "left")
    windows = saved(gathered(replies(blocks, send_stretches, find_windows, joined=True)), "windows").withColumnRenamed("answers", "windows")
    return one_by_one(blocks.join(windows.hint("merge"), "block", "left"), strip, "doc_id long, n_units long, n_removed long, n_spans long, kept binary")


def kept_texts(batch: pa.RecordBatch, units: Units, gone: np.ndarray, apart: bytes) -> pd.DataFrame:
    """What is left of each document without the units marked ``gone``."""
    def per_text(x: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(x))[units.first])

    opens = gone & ~np.append(False, gone[:-1])
    opens[units.first[:-1][np.diff(units.first) > 0]] = gone[units.first[:-1][np.diff(units.first) > 0]]
    stay = np.where(gone, 0, units.end - units.start + len(apart))
    data = np.append(units.data, np.zeros(len(apart), np.uint8))[ragged(units.start[~gone], stay[~gone])]
    if apart:
        data[np.cumsum(stay[~gone]) - 1] = apart[0]
    ends = np.append(0, np.cumsum(stay))[units.first]
    data = data.tobytes()
    kept = [data[a:max(a, b - len(apart))] for a, b in zip(ends[:-1], ends[1:])]
    return pd.DataFrame({"doc_id": batch["doc_id"].to_pandas(integer_object_nulls=True), "n_units": np.diff(units.first),
                         "n_removed": per_text(gone), "n_spans": per_text(opens), "kept": kept})


def without_copied_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove words in windows of ``length`` words that also start in a document with a smaller ``doc_id``.

    Words are separated by ASCII white space.  Windows are judged on the
    input.  Each part of the stretches gets an FM-index, and the stretches are
    streamed through its backward search.  Null texts are empty; documents
    without an id count as later than all others; documents with equal ids do
    not remove each other's words.  ``kept`` joins the kept words with spaces.
    """
    def first_owner(symbols, start, size, doc, times):
        """The smallest document id that holds the window from each place."""
        names, numbers = np.unique(symbols, return_inverse=True)
        ends = np.cumsum(size + 1)
        text = np.zeros(ends[-1], np.int64)
        begin = ends - size - 1
        place = ragged(begin, size)
        text[place] = numbers + 1
        index = FMIndex(text, len(names) + 1, length)
        least = np.minimum.reduceat(np.repeat(doc, size + 1)[index.order], index.first[:-1])
        found = index.search(text, begin, size)[place]
        return np.where(found < 0, NO_ID, least[found])

    return repeated(docs, word_units, length, 5, first_owner, later=True, apart=b" ", remember=False)


def without_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that starts at two places or more, all copies included.

    Suffixes are sorted by leading digits of an eighth of ``length``, only as
    deep as ``length``; suffixes that end up in one group are exactly the
    repeated strings.  After every pass, suffixes that stand alone are dropped.
    Texts are UTF-8 bytes, null texts empty; strings never cross documents.
    """
    digits = -(-length // 8)

    def sort_by_digits(symbols, start, size, doc, times):
        """Whether the string from each place occurs again."""
        many = np.repeat(times > 1, size)
        digit = byte_gram_hashes(symbols, digits)
        again = np.zeros(len(symbols), bool)
        # Equal strings have equal first digits, so each bucket of first digits is sorted alone.
        buckets = min(255, 1 + len(symbols) // CHUNK)
        bucket = ((digit >> np.uint64(48)) % np.uint64(buckets)).astype(np.uint8)
        for end, width in zip(np.cumsum(size), size):
            bucket[end - min(width, length - 1):end] = 255  # no whole string from here
        for i in range(buckets):
            place = np.flatnonzero(bucket == i)
            group = np.zeros(len(place), np.int64)
            for depth in [*range(0, length - digits, digits), length - digits]:
                if not len(place):
                    break
                value = digit[place + depth]
                order = np.lexsort((value, group))
                new = np.append(True, (np.diff(group[order]) != 0) | (np.diff(value[order]) != 0))
                shared = ~(new & np.append(new[1:], True))
                group, place = (np.cumsum(new) - 1)[shared], place[order[shared]]
            again[place] = True
        return again | many

    return repeated(docs, byte_units, length, 32, sort_by_digits, later=False, apart=b"", remember=True, load=12.0)


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in passages of earlier documents, and a digest of the others."""
    return without_copied_passages(table(spark, root, "documents")).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def strings_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many lie in repeated strings, in how many runs, and a digest of the others."""
    return without_repeated_strings(table(spark, root, "documents")).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Encode texts with a trained SentencePiece vocabulary, and decode them again."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from gaugeflow.llm.storage import table
from gaugeflow.llm.words import STEP, mixed, powers, ragged, slices, text_bytes

SPACE = 0x2581  # stands for a space in pieces
NEVER = np.int64(1) << 40
START, NONE = -1, -2
KNOWN = 1_000_000  # distinct words that a task remembers


@dataclass
class PieceModel:
    """A vocabulary whose pieces arise by merging neighbours in order of score.

    ``keys`` holds the sorted hashes of all pieces, ``piece`` their ids.  A piece
    of several characters was last merged from ``left`` and ``right`` as number
    ``rank``.  ``pairs`` lists the pairs of pieces that can merge, as left * size
    + right, and ``pair_rank`` when they do.  ``together`` has a bit for every
    two characters that stand side by side in any piece.
    """

    index: np.ndarray  # code point -> character number, 0 where no piece has it
    codes: np.ndarray  # character number -> random code
    keys: np.ndarray
    piece: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray
    pair_rank: np.ndarray
    together: np.ndarray
    longest: int
    data: np.ndarray  # bytes of all pieces
    offsets: np.ndarray
    byte_piece: np.ndarray

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the pieces ``a`` and ``b`` stay apart when their characters are merged in order.

        Takes merges back, latest first, and looks for an earlier one across the border.
        """
        good, live, limit = np.ones(len(a), bool), np.arange(len(a)), np.full(len(a), NEVER)
        while len(live):
            pair = a * len(self.rank) + b
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            crossed = (self.pairs[at] == pair) & (self.pair_rank[at] < limit)
            good[live[crossed]] = False
            ra, rb = self.rank[a], self.rank[b]
            go = ~crossed & ((ra >= 0) | (rb >= 0))
            live, a, b, ra, rb = live[go], a[go], b[go], ra[go], rb[go]
            first = ra > rb
            limit = np.where(first, ra, rb + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return good

    def viterbi(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of words of equal length, given as rows of character numbers: (flat ids, pieces per word)."""
        n, length = chars.shape
        most = min(self.longest, length)
        prefix = np.zeros((n, length + 1), np.uint64)
        for i in range(length):
            prefix[:, i + 1] = prefix[:, i] * STEP + self.codes[chars[:, i]]
        found = np.full((length + 1, n, most + 1), NONE, np.int64)  # the piece that ends here and has this many characters
        scale = powers(most + 1)
        for size in range(1, most + 1):
            key = prefix[:, size:] - prefix[:, :-size] * scale[size]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found[size:, :, size] = np.where(self.keys[at] == key, self.piece[at], NONE).T
        last, step = np.full((n, length + 1), NONE, np.int64), np.zeros((n, length + 1), np.int64)
        last[:, 0] = START
        for i in range(1, length + 1):
            word, size = np.nonzero(found[i, :, :i + 1] >= 0)
            before, piece = last[word, i - size], found[i, word, size]
            ok = before != NONE
            inner = np.flatnonzero(before >= 0)
            ok[inner] = self.fits(before[inner], piece[inner])
            np.maximum.at(step[:, i], word[ok], size[ok])
            reached = np.flatnonzero(step[:, i])
            last[reached, i] = found[i, reached, step[reached, i]]
        columns, place = [], np.full(n, length)
        while place.any():
            back = step[np.arange(n), place]
            if (back[place > 0] == 0).any():
                raise ValueError("The vocabulary lacks single characters that its pieces hold.")
            columns.append(np.where(place > 0, last[np.arange(n), place], NONE))
            place = place - back
        pieces = np.stack(columns[::-1], axis=1)
        return pieces[pieces != NONE], (pieces != NONE).sum(axis=1)

    def encode_words(self, text: np.ndarray, chars: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of words in ``text``: (flat ids, where each word's ids begin, how many they are)."""
        flat, begin, count, total = [], np.zeros(len(start), np.int64), np.zeros(len(start), np.int64), 0
        unknown = chars[start] == 0  # alone in its word; spelt in bytes
        for i in np.flatnonzero(unknown):
            flat.append(self.byte_piece[list(chr(text[start[i]]).encode())])
            begin[i], count[i], total = total, len(flat[-1]), total + len(flat[-1])
        for length in np.unique(size[~unknown]):
            every = np.flatnonzero((size == length) & ~unknown)
            for part in np.array_split(every, -(-len(every) * int(length) // 200_000)):
                ids, number = self.viterbi(chars[start[part][:, None] + np.arange(length)])
                flat.append(ids)
                count[part], begin[part], total = number, total + np.cumsum(number) - number, total + len(ids)
        return np.concatenate(flat) if flat else np.zeros(0, np.int64), begin, count

    def encoder(self):
        """A function from a text column to lists of piece ids; it remembers words between calls."""
        known, ids, begin, count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        width = len(self.codes)

        def encode(column: pa.Array) -> pa.Array:
            nonlocal known, ids, begin, count
            data, offsets = text_bytes(column)
            if not len(data):
                return pa.array([[]] * (len(offsets) - 1), pa.list_(pa.int32()))
            text = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
            first = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]  # of each text, in code points
            filled = first[:-1][np.diff(first) > 0]
            text = np.insert(np.where(text == 32, SPACE, text), filled, SPACE)
            first = first + np.append(0, np.cumsum(np.diff(first) > 0))
            chars = self.index[text]
            near = chars[:-1].astype(np.int64) * width + chars[1:]
            cut = np.append(True, (self.together[near >> 3] >> (near & 7).astype(np.uint8)) & 1 == 0)
            cut[first[:-1][np.diff(first) > 0]] = True
            start = np.flatnonzero(cut)
            size = np.diff(np.append(start, len(text)))
            code = np.where(chars > 0, self.codes[chars], text.astype(np.uint64) * STEP) * powers(int(size.max()))[np.arange(len(text)) - np.repeat(start, size)]
            words, where, which = np.unique(mixed(np.add.reduceat(code, start) + size.astype(np.uint64)), return_index=True, return_inverse=True)
            if len(known) > KNOWN:
                known, ids, begin, count = known[:0], ids[:0], begin[:0], count[:0]
            new = ~np.isin(words, known, assume_unique=True)
            more, new_begin, new_count = self.encode_words(text, chars, start[where[new]], size[where[new]])
            known = np.append(known, words[new])
            order = np.argsort(known, kind="stable")
            known, begin, count = known[order], np.append(begin, new_begin + len(ids))[order], np.append(count, new_count)[order]
            ids = np.append(ids, more)
            at = np.searchsorted(known, words)[which]
            ends = np.append(0, np.cumsum(count[at]))
            bounds = ends[np.searchsorted(start, first)]
            return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids[ragged(begin[at], count[at])].astype(np.int32)))

        return encode

    def decode(self, pieces: pa.Array) -> pa.Array:
        """Texts of lists of piece ids; a null list gives null."""
        flat = pieces.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        count = pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False)
        size = np.diff(self.offsets)[flat]
        bounds = np.append(0, np.cumsum(size))[np.append(0, np.cumsum(count))]
        text = self.data[ragged(self.offsets[flat], size)].tobytes()
        out = [text[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(out, pa.large_string(), mask=pieces.is_null().to_numpy(zero_copy_only=False))


def load(path: str) -> PieceModel:
    """Read a merge-based (BPE) vocabulary with byte fallback from a ``.model`` file on the driver."""
    from sentencepiece import SentencePieceProcessor

    source = SentencePieceProcessor(model_file=path)
    every = range(source.get_piece_size())
    text = {i: source.id_to_piece(i) for i in every if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))}
    chars = sorted({c for piece in text.values() for c in piece})
    index = np.zeros(0x110000, np.uint16)
    index[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
    codes = np.random.default_rng(7).integers(1, 2**63, len(chars) + 1, dtype=np.uint64)

    order = {score: i for i, score in enumerate(sorted({source.get_score(i) for i in text}, reverse=True))}
    ids = {piece: i for i, piece in text.items()}
    when = {piece: order[source.get_score(i)] for piece, i in ids.items()}
    rank, left, right = (np.full(len(every), -1, np.int64) for _ in range(3))
    pairs, together, keys = {}, np.zeros((len(chars) + 1) ** 2 // 8 + 1, np.uint8), {}
    for piece, i in ids.items():
        key = 0
        for c in piece:
            key = (key * int(STEP) + int(codes[index[ord(c)]])) % 2**64
        for a, b in zip(piece, piece[1:]):
            bit = int(index[ord(a)]) * len(codes) + int(index[ord(b)])
            together[bit >> 3] |= 1 << (bit & 7)
        parts = list(piece)
        while len(parts) > 2:
            at = min(range(len(parts) - 1), key=lambda j: when.get(parts[j] + parts[j + 1], NEVER))
            if parts[at] + parts[at + 1] not in when:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) <= 2:  # other pieces never arise by merging
            keys[key] = i
            if len(parts) == 2:
                rank[i], left[i], right[i] = when[piece], ids[parts[0]], ids[parts[1]]
        for j in range(1, len(piece)):
            if piece[:j] in ids and piece[j:] in ids:
                pairs[ids[piece[:j]] * len(every) + ids[piece[j:]]] = when[piece]
    spelt = [text[i].replace(chr(SPACE), " ").encode() if i in text else bytes([int(source.id_to_piece(i)[3:-1], 16)]) if source.is_byte(i) else b"" for i in every]
    return PieceModel(
        index, codes, np.array(sorted(keys), np.uint64), np.array([keys[k] for k in sorted(keys)], np.int64), rank, left, right,
        np.array(sorted(pairs), np.int64), np.array([pairs[k] for k in sorted(pairs)], np.int64), together, max(map(len, ids)),
        np.frombuffer(b"".join(spelt), np.uint8), np.append(0, np.cumsum([len(x) for x in spelt])),
        np.array([source.piece_to_id(f"<0x{i:02X}>") for i in range(256)]))


def encoded(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Rows (doc, pieces, exact): the piece ids of each ``text``, and whether they decode to it again.

    ``doc`` holds all columns of ``docs``.  Whole texts of any length are
    encoded.  A null text gives a null list, an empty one an empty list.
    ``exact`` is false for texts that hold the space symbol of the vocabulary
    itself, which decodes to a space, and null for null texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # the size of the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(**shared.value)
        encode = model.encoder()
        for batch in batches:
            for part in slices(batch.append_column("text", pc.struct_field(batch["doc"], "text").cast(pa.large_string())), "text"):
                missing = part["text"].is_null()
                pieces = pc.if_else(missing, None, encode(part["text"]))
                yield pa.RecordBatch.from_arrays([part["doc"], pieces, pc.equal(model.decode(pieces), part["text"])], ["doc", "pieces", "exact"])

    rows = docs.select(F.struct("*").alias("doc"))
    return rows.mapInArrow(encode, StructType([*rows.schema.fields]).add("pieces", ArrayType(IntegerType())).add("exact", BooleanType()))


def document_pieces(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The piece ids of every document, with their number and whether they decode to the text again."""
    model = load(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = table(spark, root, "documents").select("doc_id", "text")
    return encoded(docs, model).select(F.col("doc.doc_id").alias("doc_id"), F.size("pieces").alias("n_pieces"), "pieces", "exact")

"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut where no vocabulary piece can reach across, which leaves mostly words. Each distinct segment
is encoded once per task: all adjacent symbol pairs that form a piece wait in an agenda ordered by score
(then by position); the best pair merges and its new neighbours join the agenda, until none is left. New
segments of an Arrow batch are checked together against the sentencepiece library, and a difference fails
the job. Decoding uses the library itself.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.memory import lean
from scorecraft.llm.words import slices

SPACE = "▁"                       # stands for a space inside pieces
_SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*").findall
MOST_SEGMENTS = 300_000                # segments a task remembers (about 60 MB); it starts afresh beyond that
RUN = 1 << 20                          # bytes of text that are encoded together
LONG = 32                              # symbols beyond which a segment is merged by itself


class Vocabulary:
    """The model file's pieces, and the segments encoded so far as little-endian 32-bit ids."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        size = lib.get_piece_size()
        plain = [i for i in range(size) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.scores = {lib.id_to_piece(i): lib.get_score(i) for i in plain}
        self.packed = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.letters = np.full(0x110000, -1, dtype=np.int32)            # piece of each single character
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        pairs = sorted((self.ids[a] << 32 | self.ids[b], self.scores[piece], i) for piece, i in self.ids.items()
                       for k in range(1, len(piece)) if (a := piece[:k]) in self.ids and (b := piece[k:]) in self.ids)
        self.pair_keys, self.pair_scores, self.pair_pieces = (
            np.array(x, dtype=t) for x, t in zip(zip(*pairs), (np.int64, np.float64, np.int32)))
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if lib.encode("a  b", out_type=str)[0][0] != SPACE or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("the vocabulary's pieces must start, not end or go on, with the space mark")
        if lib.is_unknown(self.bytes[0]):
            raise ValueError("the vocabulary must have a piece for each byte")
        if any("\n" in p for p in self.ids):
            raise ValueError("the vocabulary must not have pieces with line breaks")
        for b in range(128):                                            # these are spelled with one byte piece
            if self.letters[b] < 0:
                self.letters[b] = self.bytes[b]
        self.known: dict[str, bytes] = {}                               # by segment without its first space mark

    def _spell(self, symbol: str) -> bytes:
        """Ids of the bytes of a character that no piece covers."""
        return b"".join(self.bytes[b].to_bytes(4, "little") for b in symbol.encode())

    def merge(self, segment: str) -> list[str]:
        """Merge the symbols of one segment by score; of equal scores the leftmost pair goes first."""
        symbols: list[str | None] = list(segment)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        scores = self.scores
        agenda = [(-scores[pair], i, i + 1, pair) for i in range(n - 1) if (pair := segment[i:i + 2]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, i, j, pair = heapq.heappop(agenda)
            left, right = symbols[i], symbols[j] if j < n else None
            if left is None or right is None or after[i] != j or len(left) + len(right) != len(pair):
                continue               # one side has merged with something else meanwhile
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := pair + symbols[k]) in scores:
                    heapq.heappush(agenda, (-scores[new], i, k, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in scores:
                heapq.heappush(agenda, (-scores[new], h, i, new))
        return [s for s in symbols if s is not None]

    def _merge_all(self, segments: list[str]) -> list[bytes]:
        """Ids of many segments: their agendas advance side by side, one merge for each segment at a time."""
        sizes = np.array(list(map(len, segments)))
        letters = self.letters[np.frombuffer("".join(segments).encode("utf-32-le"), "<u4")]
        ends = np.cumsum(sizes)
        out: list[bytes] = [b""] * len(segments)
        hard = np.zeros(len(segments), dtype=bool)
        hard[np.repeat(np.arange(len(segments)), sizes)[letters < 0]] = True
        hard |= sizes > LONG
        for i in np.flatnonzero(hard):                                  # long, or with characters that no piece covers
            out[i] = b"".join(self.packed.get(piece) or self._spell(piece) for piece in self.merge(segments[i]))
        for low, high in ((0, 6), (6, 10), (10, 16), (16, LONG)):
            rows = np.flatnonzero(~hard & (sizes > low) & (sizes <= high))
            for at in range(0, len(rows), 8192):
                some = rows[at:at + 8192]
                width = np.arange(high)
                index = (ends - sizes)[some, None] + width
                symbols = np.where(width < sizes[some, None], letters[np.minimum(index, len(letters) - 1)], -1)
                left = self._merge_rows(symbols)
                counts = np.count_nonzero(left >= 0, axis=1)
                packed = left[left >= 0].astype("<u4").tobytes()
                stops = (4 * np.cumsum(counts)).tolist()
                start = 0
                for i, stop in zip(some.tolist(), stops):
                    out[i] = packed[start:stop]
                    start = stop
        return out

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and piece that adjacent symbols give; minus infinity if they give none."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        fits = self.pair_keys[at] == keys
        return np.where(fits, self.pair_scores[at], -np.inf), self.pair_pieces[at]

    def _merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row's best pair, the leftmost of equals, until no row has one. -1 fills up rows."""
        done, rows = symbols.copy(), np.arange(len(symbols))
        scores, pieces = self._pairs(symbols[:, :-1], symbols[:, 1:])
        columns = np.arange(symbols.shape[1])
        while True:
            best = scores.argmax(axis=1)
            more = scores[np.arange(len(best)), best] > -np.inf
            if not more.all():
                done[rows[~more], :symbols.shape[1]] = symbols[~more]
                rows, symbols, scores, pieces, best = (x[more] for x in (rows, symbols, scores, pieces, best))
            if not len(rows):
                return done
            each = np.arange(len(rows))
            merged = pieces[each, best]
            # Take out the right-hand symbol and the merged pair's place in the agenda.
            keep = columns[:-1] + (columns[:-1] > best[:, None])
            last = np.full((len(rows), 1), -1, dtype=symbols.dtype)
            symbols = np.hstack([np.take_along_axis(symbols, keep, 1), last])
            symbols[each, best] = merged
            keep = columns[:-2] + (columns[:-2] >= best[:, None])
            scores = np.hstack([np.take_along_axis(scores, keep, 1), np.full((len(rows), 1), -np.inf)])
            pieces = np.hstack([np.take_along_axis(pieces, keep, 1), last])
            scores[each, best], pieces[each, best] = self._pairs(merged, symbols[each, best + 1])
            some = np.flatnonzero(best)
            at = best[some] - 1
            scores[some, at], pieces[some, at] = self._pairs(symbols[some, at], merged[some])

    def learn(self, segments: set[str]) -> None:
        """Encode new segments and compare them with the library, all in one text."""
        order = [SPACE + s for s in segments]
        ids = self._merge_all(order)
        gap = self._spell("\n")        # line breaks keep the segments apart
        found = self.library.encode("\n" + "\n".join(order).replace(SPACE, " "))
        if np.array(found, dtype="<u4").tobytes()[4:] != gap + gap.join(ids):
            raise ValueError("the library encodes these segments differently")
        self.known.update(zip(segments, ids))

    @staticmethod
    def cut(text: str) -> list[str]:
        """Segments of a text, each without the space mark that begins it."""
        if not text:
            return []
        if "  " not in text and SPACE not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        return [s[1:] for s in _SEGMENT(SPACE + text.replace(" ", SPACE))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with begin and end ids, as little-endian unsigned 32-bit integers."""
        cut = [self.cut(t) for t in texts]
        new = set().union(*cut).difference(self.known)
        if new:
            if len(self.known) + len(new) > MOST_SEGMENTS:
                self.known.clear()
                new = set().union(*cut)
            self.learn(new)
        start, end = (np.array([i], dtype="<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        get = self.known.__getitem__
        return [start + b"".join(map(get, segments)) + end for segments in cut]

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, dtype="<u4").tolist())


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary per worker process, shared by its tasks."""
    return Vocabulary(model)


@lean
def _encode(batches: Iterator[pa.RecordBatch], model: bytes, decode: bool) -> Iterator[pa.RecordBatch]:
    words = vocabulary(model)
    for batch in batches:
        for at, some in slices(batch.column(1), RUN):                   # never a whole batch as Python texts
            texts = [text or "" for text in some.to_pylist()]
            ids = words.encode(texts)
            back = [words.decode(x) for x in ids] if decode else [None] * len(ids)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(ids)), pa.array(ids, pa.binary()),
                                              pa.array(back, pa.string())], ["id", "ids", "decoded"])
    words.known.clear()                # idle workers wait with what they hold, and tasks take turns on all of them


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """Encode every text with begin and end ids, exactly as the sentencepiece library does.

    ``model`` holds the bytes of a model file, so executors need no copy of it. Returns ``id_col``,
    ``n_tokens`` (all ids), ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (what the
    library decodes from the ids if ``decode``, else null). Null text counts as empty. One row per input
    row, repeated and null ids included; other columns are ignored. No rows move between tasks.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
    out = rows.mapInArrow(partial(_encode, model=model, decode=decode), "id bigint, ids binary, decoded string")
    return out.select(F.col("id").alias(id_col), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids",
                      "decoded")

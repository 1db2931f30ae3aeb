"""SentencePiece ids by a streaming Viterbi search.

The best segmentation maximises the sum of piece scores.  The search keeps
only a window as wide as the longest piece: once every path that can still
win runs through one boundary, the ids before it are final and are given out.
So a text of any length takes little memory.  Where no piece can cross a
boundary (a space after a letter, or two characters that no piece holds side by
side), all paths must meet, so the parts between such boundaries are searched
alone, and short ones are remembered.  Those of many texts are searched in sorted
order, and each search goes on from the beginning it shares with the one before.
"""

from __future__ import annotations

import functools
import math
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pitchside.llm.word_encoding import text_chunks
from pitchside.session import ship_package

SPACE = "▁"


class Remembered(dict):
    """Results of ``compute`` by text.  Texts of more than ``longest``
    characters are computed each time; ``most`` results are held at once."""

    def __init__(self, compute: Callable[[str], bytes], longest: int, most: int):
        super().__init__()
        self.compute, self.longest, self.most = compute, longest, most

    def __missing__(self, text: str) -> bytes:
        result = self.compute(text)
        if len(text) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[text] = result
        return result


class PieceEncoder:
    """Encodes texts as little-endian unsigned 32-bit piece ids.

    Unigram models give log probabilities as scores.  A merge-based model only
    ranks its pieces by whole numbers; there, the piece in place r (from 0, best
    first) scores -log(r + 10), the log probability of a Zipf law up to a constant.  Among
    equal segmentations the one with the longest last piece wins.  A
    character without a piece becomes the pieces of its UTF-8 bytes, at a
    score below any piece's.
    """

    def __init__(self, path: str, cached: int = 300_000):
        model = SentencePieceProcessor(model_file=path)
        ids = [i for i in range(len(model)) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
        if all(s.is_integer() for s in scores.values()):
            best_first = sorted(scores, key=scores.__getitem__, reverse=True)
            scores = {piece: -math.log(10 + r) for r, piece in enumerate(best_first)}
        self.pieces = {model.id_to_piece(i): (scores[model.id_to_piece(i)], i) for i in ids}
        self.names = {i: piece.replace(SPACE, " ").encode() for piece, (_, i) in self.pieces.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.names |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.lengths = {i: len(piece) for piece, (_, i) in self.pieces.items()}
        self.longest = max(self.lengths.values())
        #: Every ending of a piece; those that are no piece themselves score nothing.
        self.endings = {piece[i:]: (-math.inf, -1) for piece in self.pieces
                        for i in range(len(piece))} | self.pieces
        self.unknown = min(scores.values()) - 10.0
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces)
        self.stretch = re.compile(".+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.S)
        self.joined = {piece[i:i + 2] for piece in self.pieces for i in range(len(piece) - 1)}
        self.known = Remembered(self.stretch_ids, 64, cached)

    def stream(self, text: str) -> Iterator[int]:
        """The ids of a text whose spaces are already ``SPACE``, as soon as
        they are certain."""
        ending, longest, unknown = self.endings.get, self.longest, self.unknown
        # best[k] and back[k] belong to boundary base + k; back is (boundary, id).
        best, back, base, n = [0.0], [(0, -1)], 0, len(text)
        for end in range(1, n + 1):
            score, step = best[end - 1 - base] + unknown, (end - 1, -1)
            for start in range(end - 1, max(base, end - longest) - 1, -1):
                found = ending(text[start:end])
                if found is None:
                    break
                total = best[start - base] + found[0]
                if total >= score:
                    score, step = total, (start, found[1])
            best.append(score)
            back.append(step)
            if end == n or end - base >= 4 * longest:
                # A later piece can start at any of the last boundaries.
                alive = {end} if end == n else set(range(end - longest + 1, end + 1))
                while len(alive) > 1:
                    last = max(alive)
                    alive.remove(last)
                    alive.add(max(base, back[last - base][0]))
                at = meeting = alive.pop()
                path = []
                while at > base:
                    path.append((at, *back[at - base]))
                    at = back[at - base][0]
                for stop, start, i in reversed(path):
                    if i >= 0:
                        yield i
                    else:
                        yield from (self.bytes[b] for b in
                                    text[start:stop].encode("utf-8", "surrogatepass"))
                best, back, base = best[meeting - base:], back[meeting - base:], meeting

    def stretch_ids(self, stretch: str) -> bytes:
        """The ids of a stretch, part by part: paths also meet where no piece
        holds the two characters around a boundary."""
        ids, start = bytearray(), 0
        for cut in range(1, len(stretch)):
            if stretch[cut - 1:cut + 1] not in self.joined:
                ids += self.known[stretch[start:cut]]
                start = cut
        if start:
            return bytes(ids + self.known[stretch[start:]])
        return np.fromiter(self.stream(stretch), "<u4").tobytes()

    def sorted_ids(self, stretches: list[str]) -> Iterator[bytes]:
        """The ids of each of the sorted ``stretches``, the same as ``stretch_ids`` gives.

        What was found for the characters that a stretch shares with the one before is kept.
        """
        ending, unknown, joined = self.endings.get, self.unknown, self.joined
        # For every boundary: the best score up to it, the same but 0 where no piece
        # crosses it, and the last piece (-1: a character without one).
        totals, best, last, before = [0.0], [0.0], [-1], ""
        for text in stretches:
            same = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                same += 1
            del totals[same + 1:], best[same:], last[same + 1:]
            best.append(totals[same])
            for end in range(same + 1, len(text) + 1):
                if text[end - 2:end] not in joined:
                    best[end - 1] = 0.0
                score, piece = best[end - 1] + unknown, -1
                for start in range(end - 1, -1, -1):
                    found = ending(text[start:end])
                    if found is None:
                        break
                    total = best[start] + found[0]
                    if total >= score:
                        score, piece = total, found[1]
                totals.append(score)
                best.append(score)
                last.append(piece)
            before, at, ids = text, len(text), []
            while at:
                piece = last[at]
                if piece >= 0:
                    ids.append(piece)
                    at -= self.lengths[piece]
                else:
                    at -= 1
                    ids += [self.bytes[b] for b in reversed(text[at].encode("utf-8", "surrogatepass"))]
            yield struct.pack(f"<{len(ids)}I", *reversed(ids))

    def learn(self, stretches: set[str]) -> None:
        """Remember the ids of all short ``stretches``, as far as there is room."""
        known = self.known
        short = [s for s in stretches if len(s) <= known.longest]
        new = [s for s in short if s not in known]
        if len(known) + len(new) > known.most:
            known.clear()
            new = short
        new = sorted(new)[:known.most]
        known.update(zip(new, self.sorted_ids(new)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; a text starts with a space of its own, an
        empty text has none."""
        parts = [self.stretch.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        self.learn(set().union(*parts))
        for own in parts:
            yield b"".join(map(self.known.__getitem__, own))

    def decode(self, ids: list[int]) -> str:
        """The text that ``encode`` was given, if it has no ``SPACE`` itself."""
        return b"".join(map(self.names.__getitem__, ids))[1:].decode("utf-8", "surrogatepass")


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    """This process's encoder for a file, kept from task to task."""
    return PieceEncoder(path)


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids, n_ids and round_trip of every document.

    A NULL text is empty and has no ids.  ``round_trip`` tells whether the ids
    decode to the same text; it is false only for texts that hold the space
    sign U+2581 themselves.  The model file must be readable on the executors.
    """
    ship_package(documents.sparkSession)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model_path)
        for batch in batches:
            at = 0
            for texts in text_chunks(batch["text"].tolist()):
                ids = [np.frombuffer(x, "<u4") for x in encoder.encode(texts)]
                same = [encoder.decode(x.tolist()) == t for x, t in zip(ids, texts)]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[at:at + len(texts)].array,
                                    "ids": [x.astype(np.int32) for x in ids],
                                    "n_ids": [len(x) for x in ids], "round_trip": same})
                at += len(texts)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        encode, "doc_id long, ids array<int>, n_ids long, round_trip boolean")

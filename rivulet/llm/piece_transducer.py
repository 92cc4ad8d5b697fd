"""A piece vocabulary as a weighted transducer from text to piece ids.

Three steps are compiled into it: the normaliser (a leading space is added, and
every space becomes the mark that pieces use for it), one arc for each piece,
and byte fallback arcs for characters that no piece has. An input is encoded by
the path with the smallest total weight, found from left to right.

In unigram vocabularies an arc weighs its piece's negative log probability. In
BPE vocabularies two neighbouring pieces are possible only if merging would
leave their joint text cut in that way; other neighbours weigh infinity. A
sequence whose neighbours are all possible is exactly what merging gives.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

SPACE = "▁"
CACHED_LENGTH, CACHED_PARTS, CACHED_PAIRS = 48, 600_000, 500_000


class PieceTransducer:
    """Encoder and decoder for the vocabulary in ``model``, the bytes of a SentencePiece model file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trainer = spec.normalizer_spec, spec.trainer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or trainer.treat_whitespace_as_suffix:
            raise ValueError("only vocabularies that leave characters and spaces as they are can be decoded exactly")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.merging = trainer.model_type == trainer.BPE
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.ids, self.scores, self.byte_ids, self.unknown = {}, {}, [0] * 256, 0
        self.output = []
        for number, piece in enumerate(spec.pieces):
            if piece.type == kinds.BYTE:
                self.byte_ids[int(piece.piece[3:5], 16)] = number
                self.output.append(bytes([int(piece.piece[3:5], 16)]))
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                self.ids[piece.piece] = number
                self.scores[piece.piece] = piece.score
                self.output.append(piece.piece.replace(SPACE, " ").encode())
            else:
                self.unknown = number if piece.type == kinds.UNKNOWN else self.unknown
                self.output.append(b"")
        self.bytes_known = any(self.byte_ids)
        self.longest = max(map(len, self.ids), default=1)
        lengths: dict[str, set[int]] = {}
        for piece in self.ids:
            lengths.setdefault(piece[:2], {1}).add(len(piece))
        # Lengths of the pieces that start with two given characters, longest first.
        self.lengths = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}
        self.fallback_weight = 10 - min(self.scores.values(), default=0)
        # No piece spans these places, so the text between them is encoded on its own.
        starts = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        stop = "" if any("\n" in p for p in self.ids) else "\n"
        self.parts = re.compile(f"{stop or '(?!)'}|{SPACE}+[^{SPACE}{stop}]*|[^{SPACE}{stop}]+" if starts else r"(?s).+")
        self.known: dict[str, bytes] = {}
        self.possible: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Merge neighbours while some pair is a piece, best score first, then leftmost."""
        symbols = list(text)
        while True:
            pairs = [(-self.scores[s], k) for k, s in enumerate(map(str.__add__, symbols, symbols[1:])) if s in self.scores]
            if not pairs:
                return symbols
            k = min(pairs)[1]
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]

    def neighbours(self, left: str, right: str) -> bool:
        """Whether merging leaves ``left`` and ``right`` as neighbours; ``left`` is empty at a start."""
        key = (left, right)
        found = self.possible.get(key)
        if found is None:
            if len(self.possible) >= CACHED_PAIRS:
                self.possible.clear()
            found = self.possible[key] = self.merge(left + right) == [p for p in key if p]
        return found

    def lightest_path(self, text: str) -> list[str]:
        """Pieces of the path with the smallest sum of weights; a character without a piece stands for its bytes."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            paths = [(best[start][0] - self.scores[text[start:end]], start)
                     for start in range(max(0, end - self.longest), end) if text[start:end] in self.ids]
            best.append(min(paths, default=None) or (best[end - 1][0] + self.fallback_weight, end - 1))
        path, end = [], len(text)
        while end:
            path.append(text[best[end][1]:end])
            end = best[end][1]
        return path[::-1]

    def finite_path(self, text: str) -> list[str]:
        """The path whose neighbours are all possible: any other weighs infinity.

        Pieces are tried from long to short. The start of a text has one such
        path only, so a place from which the search came back is never tried again.
        """
        path, at, dead, limit, before, pieces = [], 0, set(), len(text), "", self.ids
        while at < len(text):
            for size in self.lengths.get(text[at:at + 2], (1,)):
                if size <= limit:
                    piece = text[at:at + size]
                    if piece in pieces and at + size not in dead and self.neighbours(before, piece):
                        before = piece
                        break
            else:
                piece, before = text[at], ""
                if piece in pieces:
                    dead.add(at)
                    limit = len(path.pop())
                    at, limit = at - limit, limit - 1
                    before = path[-1] if path and path[-1] in pieces else ""
                    continue
            path.append(piece)
            at, limit = at + len(piece), len(text)
        return path

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the lightest path for normalised text."""
        ids = []
        for piece in self.finite_path(text) if self.merging else self.lightest_path(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes_known:
                ids.extend(self.byte_ids[b] for b in piece.encode("utf-8", "surrogatepass"))
            else:
                ids.append(self.unknown)
        return ids

    def part(self, text: str) -> bytes:
        """Ids of one part as 32-bit numbers."""
        ids = self.known.get(text)
        if ids is None:
            ids = np.array(self.shortest_path(text), np.int32).tobytes()
            if len(text) <= CACHED_LENGTH:
                if len(self.known) >= CACHED_PARTS:
                    self.known.clear()
                self.known[text] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        return np.frombuffer(b"".join(map(self.part, self.parts.findall(self.prefix + text.replace(" ", SPACE)))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """The transducer for ``model``, kept with what it has learnt for the next task of the same worker."""
    return PieceTransducer(model)

"""Vocabulary of a SentencePiece model file."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: One unit of score is this part of a natural logarithm. Whole numbers add up
#: to the same sum in any order.
UNIT = 1_000_000


@dataclass
class Vocabulary:
    """``pieces`` maps a piece to (id, score); ``byte_ids`` has the id of each byte."""

    pieces: dict[str, tuple[int, int]]
    byte_ids: list[int]
    longest: int
    unknown_score: int

    def texts(self) -> dict[int, bytes]:
        """The UTF-8 bytes that each id stands for."""
        back = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in self.pieces.items()}
        return back | {i: bytes([b]) for b, i in enumerate(self.byte_ids)}


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a model with byte fallback.

    The file orders its pieces by how soon they were merged but gives them no
    probabilities. Their logarithms follow from the rank by Zipf's law.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    ordinary = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces = {model.id_to_piece(i): (i, -round(UNIT * math.log(rank + 3))) for rank, i in enumerate(ordinary)}
    return Vocabulary(
        pieces, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], max(map(len, pieces)),
        -round(UNIT * (math.log(len(ordinary) + 3) + 10)))

"""Loaders for public tokenizer files. Only the driver needs the files; their contents are sent to executors."""

from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

from sentencepiece import SentencePieceProcessor

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"


class SentencePieceVocabulary(NamedTuple):
    """A SentencePiece vocabulary: ids of the text pieces, ids of the 256 bytes, and a score per id."""

    text_ids: dict[str, int]
    byte_ids: list[int]
    scores: list[float]


def resolve_tokenizer_path(
    filename: str, directory: str | os.PathLike | None = None
) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return Path(directory) / filename


def read_sentencepiece_vocabulary(path: str | os.PathLike) -> SentencePieceVocabulary:
    """Read the vocabulary of a SentencePiece model with byte fallback, replacing ``SPACE_MARK`` with spaces."""
    model = SentencePieceProcessor(model_file=os.fspath(path))
    piece_ids = range(model.get_piece_size())
    byte_ids = [piece_id for piece_id in piece_ids if model.is_byte(piece_id)]
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte fallback, so it cannot spell every text.")
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in piece_ids
        if not any(check(piece_id) for check in special_checks)
    ]
    text_ids = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in regular_ids
    }
    return SentencePieceVocabulary(
        text_ids, byte_ids, [model.get_score(piece_id) for piece_id in piece_ids]
    )

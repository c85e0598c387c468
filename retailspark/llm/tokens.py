"""Token ids of many texts from a byte-level BPE tokenizer, encoding each distinct word once."""

from __future__ import annotations

import codecs
import json
import os
import re
import string
import struct
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from tokenizers import Tokenizer

from retailspark.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    splitmix64_finalize,
    lengths_to_offsets,
    concat_ranges,
    span_keys,
    encode_utf8,
)

# Every white-space character in UTF-8; the highest of them is U+3000.
_UNICODE_WHITESPACE = tuple(
    chr(code).encode() for code in range(0x3001) if chr(code).isspace()
)
_MAY_START_SPACE, _MAY_END_SPACE = (
    np.isin(np.arange(256), [space[end] for space in _UNICODE_WHITESPACE])
    for end in (0, -1)
)
_IS_MARK, _IS_LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (".,;:!?", string.ascii_letters)
)
_PRE_TOKENIZER_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
# The splitter leaves a run of letters whole; these are the common Latin, Greek and Cyrillic ones.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ϵЀ-ҁ]+")
# The vocabulary writes a printable byte as itself, and the others as the characters from U+0100.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)
# Short words are remembered in arrays, where a whole batch is looked up at once, and longer ones in a dictionary.
_SLOT_BITS = 21
_MAX_REMEMBERED_IDS = 1 << 23
_MAX_SHORT_LENGTH = 15
_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 512
_TOKEN_ID_DTYPE = np.dtype("<u4")


class WordCachingTokenizer:
    """Gives exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE tokenizer starts a new token at every space or line break that follows anything but white
    space, after a lone line break, and at the punctuation mark that ends a word. Texts are cut there, and the
    tokenizer is asked only about words that the worker has not met yet.
    """

    def __init__(self, context: SparkContext, path: str | os.PathLike):
        definition = Path(path).read_text(encoding="utf-8")
        settings = json.loads(definition)
        splits_words = (
            _PRE_TOKENIZER_CONFIG.items() <= (settings["pre_tokenizer"] or {}).items()
        )
        spans_words = any(
            {" ", "\n"} & set(one["content"]) or one["lstrip"] or one["rstrip"]
            for one in settings["added_tokens"]
        )
        if (
            not splits_words
            or spans_words
            or any(settings[step] for step in ("normalizer", "truncation", "padding"))
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        # Without special tokens, a post-processor only adjusts offsets, which are not used.
        tokenizer = Tokenizer.from_str(json.dumps(settings | {"post_processor": None}))
        # The vocabulary spells each byte as one character; added tokens are plain text.
        token_bytes = np.array(
            [
                len(tokenizer.id_to_token(token) or "")
                for token in range(tokenizer.get_vocab_size())
            ]
        )
        for added in settings["added_tokens"]:
            token_bytes[added["id"]] = len(added["content"].encode())
        self._has_added_words = any(
            added["content"].isalpha() for added in settings["added_tokens"]
        )
        # A Python worker keeps its copy of a broadcast, and so its remembered words, from task to task.
        self._shared = context.broadcast((tokenizer, token_bytes, {}, {}))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of every text as little-endian unsigned 32-bit numbers. Null counts as empty."""
        data, offsets = encode_utf8(texts)
        words = RaggedArray(data, _find_word_offsets(data, offsets))
        pool, starts, counts = self._look_up(words)
        return RaggedArray(
            pool[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(words.offsets, offsets)],
        )

    def _look_up(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and the start and count of every word's ids in it.

        A slot holds the key, start and count of the last short word that fell into it. A full pool starts anew.
        """
        memory = self._shared.value[-1]
        lengths = words.lengths
        if not memory or len(memory["pool"]) > _MAX_REMEMBERED_IDS:
            memory.update(
                slots=np.zeros((1 << _SLOT_BITS, 3), np.uint64),
                pool=np.empty(0, _TOKEN_ID_DTYPE),
            )
        heads, tails = span_keys(words.values, words.offsets[:-1], lengths)
        slots = (
            splitmix64_finalize(heads + tails * GOLDEN_GAMMA) >> (64 - _SLOT_BITS)
        ).view(np.int64)
        held_heads, held_tails, spans = memory["slots"].take(slots, axis=0).T
        missed = np.flatnonzero((held_heads != heads) | (held_tails != tails))

        unknown = words.to_binary().take(missed).dictionary_encode()
        of_words = self._ids_of(
            unknown.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        counts = np.fromiter(map(len, of_words), np.int64) // _TOKEN_ID_DTYPE.itemsize
        spans[missed] = (
            (len(memory["pool"]) + lengths_to_offsets(counts)[:-1]) << 32 | counts
        )[unknown.indices.to_numpy()]
        memory["pool"] = np.concatenate(
            [memory["pool"], np.frombuffer(b"".join(of_words), _TOKEN_ID_DTYPE)]
        )
        short = missed[lengths[missed] <= _MAX_SHORT_LENGTH]
        short = short[np.unique(slots[short], return_index=True)[1]]
        memory["slots"][slots[short]] = np.column_stack(
            [heads[short], tails[short], spans[short]]
        )
        return (
            memory["pool"],
            (spans >> 32).view(np.int64),
            (spans & 0xFFFFFFFF).view(np.int64),
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        tokenizer, _, known, _ = self._shared.value
        found = list(map(known.get, words))
        merge = tokenizer.model.tokenize
        places = [place for place, ids in enumerate(found) if ids is None]
        for place in () if self._has_added_words else places:
            if _PLAIN_WORD_PATTERN.fullmatch(words[place].decode()):
                ids = [
                    token.id
                    for token in merge(
                        codecs.charmap_decode(words[place], None, _BYTE_TO_UNICODE)[0]
                    )
                ]
                found[place] = struct.pack(f"<{len(ids)}I", *ids)
        for place, ids in self._split_and_merge(
            words, [place for place in places if found[place] is None]
        ):
            found[place] = ids
        if len(known) < _MAX_CACHED_WORDS:
            longer = (
                place
                for place in places
                if _MAX_SHORT_LENGTH < len(words[place]) <= _MAX_CACHED_WORD_LENGTH
            )
            known.update((words[place], found[place]) for place in longer)
        return found

    def _split_and_merge(
        self, words: list[bytes], wanted: list[int]
    ) -> Iterator[tuple[int, bytes]]:
        tokenizer, token_bytes, *_ = self._shared.value
        for places in _batch_words(words, wanted):
            run = [words[place] for place in places]
            parted = run[:1] + [
                word if word[:1] == b" " else b"\n" + word for word in run[1:]
            ]
            (encoded,) = tokenizer.encode_batch_fast(
                [b"".join(parted).decode()], add_special_tokens=False
            )
            ids = np.array(encoded.ids, _TOKEN_ID_DTYPE)
            ends = np.cumsum(list(map(len, parted)))
            bounds = _TOKEN_ID_DTYPE.itemsize * np.searchsorted(
                lengths_to_offsets(token_bytes[ids]), [ends - list(map(len, run)), ends]
            )
            packed = ids.tobytes()
            yield from (
                (place, packed[start:stop])
                for place, start, stop in zip(places, *bounds.tolist())
            )


def _find_word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each word begins, followed by the number of bytes."""
    gaps = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    gaps = gaps[~_follows_space(data, gaps)]
    marks = gaps[_IS_MARK[data[gaps - 1]] & (gaps > 1)] - 1
    line_starts = gaps[data[gaps] == ord("\n")] + 1
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[gaps] = is_cut[offsets] = True
    is_cut[marks[_IS_LETTER[data[marks - 1]]]] = True
    is_cut[line_starts[~_MAY_START_SPACE[data.take(line_starts, mode="clip")]]] = True
    return np.flatnonzero(is_cut)


def _follows_space(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether white space comes just before each place. Its last byte does not tell: 'é' ends as U+2029 does."""
    follows = _MAY_END_SPACE[data[places - 1]]
    doubtful = places[follows]
    tails = sum(
        data.take(doubtful - 1 - back, mode="wrap").astype(np.int64) << 8 * back
        for back in range(3)
    )
    endings = tails[:, None] & [0xFF, 0xFFFF, 0xFFFFFF]
    follows[follows.copy()] = np.isin(
        endings, list(map(int.from_bytes, _UNICODE_WHITESPACE))
    ).any(axis=1)
    return follows


def _batch_words(words: list[bytes], places: list[int]) -> Iterator[Sequence[int]]:
    """Words that their own space or an added line break keeps apart share a call; any other gets its own."""
    joinable = []
    may_end_space = _MAY_END_SPACE.tolist()
    for place in places:
        word = words[place]
        if (may_end_space[word[-1]] and word.endswith(_UNICODE_WHITESPACE)) or (
            word[:1] != b" " and word.startswith(_UNICODE_WHITESPACE)
        ):
            yield [place]
        else:
            joinable.append(place)
    yield from batched(joinable, _WORDS_PER_CALL)

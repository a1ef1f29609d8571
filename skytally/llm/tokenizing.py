"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from skytally.llm.arrays import run_offsets, concat_ranges, string_bytes, text_slices

# The pre-tokenization pattern that byte-level BPE applies before merging bytes.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Rank-based merging is fast for words, but not designed for runs of thousands of characters.
_SHORT_WORD_LIMIT = 256

# Lookup table of UTF-8 leading bytes that never start a whitespace character.
_IS_WORD_START_BYTE = np.arange(256) > 0x20
_IS_WORD_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encode full texts with a ``tokenizers`` definition file, without adding special tokens.

    Special-token strings inside a text are encoded as ordinary text. The file is read when the
    encoder is constructed, so executors do not need access to it.

    In plain byte-level BPE no token spans two words, and ids follow the merge order. For such
    tokenizers, merging each distinct word by rank gives the same ids about eight times faster.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        self._ranks = _merge_ranks(definition)
        vocabulary = definition["model"]["vocab"] if self._ranks else {}
        self._token_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._tokenizer = self._merger = None

    def encode(self, chunks: Sequence[pa.Array]) -> list[np.ndarray]:
        """Return one array of token ids for each text in ``chunks``."""
        if not self._ranks:
            texts = (text for chunk in chunks for text in chunk.to_pylist())
            return [np.array(self._text_ids(text), "<u4") for text in texts]

        words, text_offsets = zip(*map(_split_words, chunks))
        dict_array = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids, id_counts = self._word_ids(dict_array.dictionary)
        id_offsets = run_offsets(id_counts)
        codes_by_chunk = np.split(
            dict_array.indices.to_numpy(), np.cumsum(list(map(len, words)))
        )

        encoded = []
        for codes, offsets in zip(codes_by_chunk, text_offsets):
            counts = id_counts[codes]
            token_ids = ids[concat_ranges(id_offsets[codes], counts)]
            encoded += np.split(token_ids, run_offsets(counts)[offsets[1:-1]])
        return encoded

    def _text_ids(self, text: str) -> list[int]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        if self._merger is None:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        bpe_encode = self._merger.encode_ordinary
        ids = [np.empty(0, "<u4")]
        counts = [np.empty(0, np.int64)]
        for chunk in text_slices(words):
            _, offsets = string_bytes(words[chunk])
            encoded = (
                bpe_encode(run) if is_short else self._text_ids(run)
                for run, is_short in _word_runs(words[chunk])
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            counts.append(
                np.diff(
                    np.searchsorted(run_offsets(self._token_bytes[ids[-1]]), offsets)
                )
            )
        return np.concatenate(ids), np.concatenate(counts)


def _merge_ranks(definition: dict) -> dict[bytes, int]:
    """Map token bytes to ids for plain byte-level BPE; otherwise return an empty dict."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if not (
        definition["normalizer"] is None
        and model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in definition["added_tokens"])
    ):
        return {}
    # The vocabulary maps printable bytes to themselves and the rest to code points from U+0100.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = dict(enumerate(non_printable, 256))
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token, -1) for token in merged]
    tokens = [*map(chr, [*printable, *byte_decoder]), *merged]
    if ids != sorted(set(ids)) or not model["vocab"].keys() >= set(tokens):
        return {}
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _word_runs(words: pa.Array) -> Iterator[tuple[str, bool]]:
    """Concatenate short words into runs so that one call can encode many.

    Words are joined only where :func:`_split_words` would split them again, and a long word
    forms its own run. Yield ``(run, is_short)`` pairs.
    """
    data, offsets = string_bytes(words)
    starts = offsets[:-1]
    is_short = pc.utf8_length(words).to_numpy() <= _SHORT_WORD_LIMIT
    second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
    can_join = (data[starts] == ord(" ")) & _IS_WORD_START_BYTE[second_bytes] & is_short
    first_words = np.flatnonzero(~(can_join & np.append(False, is_short[:-1])))
    for first_word, stop in zip(
        first_words, np.append(starts[first_words[1:]], len(data))
    ):
        yield data[starts[first_word] : stop].tobytes().decode(), is_short[first_word]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that precedes a word; return the words and per-text word offsets."""
    data, text_offsets = string_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = _IS_WORD_START_BYTE[data[spaces + 1]]
    # Do not split at a text's trailing space: the following byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, text_offsets)

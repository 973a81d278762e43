"""Encode whole texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import functools
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shoplens.llm.batches import lengths_to_offsets
from shoplens.llm.word_cache import WordwiseEncoder

TOKEN_ID_DTYPE = "<u4"
MAX_TOKENIZER_BYTES = 64 << 20

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, which must be small enough to broadcast."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return Path(path).read_bytes()


@functools.cache
def load_encoder(definition: bytes) -> Encoder:
    """Return a function that encodes texts as concatenated token ids and offsets, without adding special tokens."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_wordwise_encoding(tokenizer):
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        return WordwiseEncoder(
            functools.partial(_encode_words, tokenizer),
            TOKEN_ID_DTYPE,
            inseparable=added_token_chars,
        )
    return functools.partial(_encode_texts, tokenizer)


def _supports_wordwise_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding each word with its leading whitespace gives the same ids as encoding the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or token.single_word
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    encoding = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
    packed = ids.tobytes()
    offsets = ids.itemsize * np.searchsorted(
        encoding.word_ids, np.arange(len(words) + 1)
    )
    return [packed[start:end] for start, end in pairwise(offsets.tolist())]


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )
        for text in texts.to_pylist()
    ]
    return np.concatenate(ids), lengths_to_offsets(
        [len(token_ids) for token_ids in ids]
    )

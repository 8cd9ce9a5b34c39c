"""Text tokenisation that encodes each distinct word only once.

Byte-level BPE never merges across matches of its pre-tokenizer regex. Texts are therefore split into chunks at
guaranteed match boundaries, and the chunks of each large slab are deduplicated before they reach the tokenizer.

Token ids are *packed* into a single binary value of little-endian unsigned 32-bit integers, which trainers can
memory-map and Spark can slice, concatenate and hash without unpacking.
"""

import json
import os
import string
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from holdshort.llm.slabs import (
    SLAB_BYTES,
    split_at_offsets,
    decode_strings,
    flatten_binary,
    concat_by_offsets,
    map_slabs,
    iter_array_slab_slices,
    encode_utf8,
)

ID_BYTES = 4
ENCODING_SLAB_BYTES = 32 << 20

_CHUNKS_PER_TEXT = 64
_TEXTS_PER_CALL = 16
_SPACES = [char.encode() for char in map(chr, range(0x3001)) if char.isspace()]
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(space[-2:]) for space in _SPACES if len(space) > 1
]
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def unpacked(ids: pa.Array) -> pa.ListArray:
    """Unpack binary token ids into lists of integers."""
    data, offsets = flatten_binary(ids)
    return pa.ListArray.from_arrays(
        pa.array(offsets // ID_BYTES, pa.int32()), data.view("<i4")
    )


def find_chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets where a pre-tokenizer match must end: at the start of whitespace, or at a symbol after a letter."""
    candidates = np.flatnonzero(data[2:] < ord("A")) + 2
    prev_bytes = data[candidates - 1]
    follows_non_space = prev_bytes > ord(" ")
    multibyte_indices = np.flatnonzero(prev_bytes >= 0x80)
    suffixes = (
        data[candidates[multibyte_indices] - 2].astype(np.int32) << 8
        | prev_bytes[multibyte_indices]
    )
    follows_non_space[multibyte_indices] = ~np.isin(suffixes, _WIDE_SPACE_ENDINGS)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _IS_LETTER[prev_bytes] | follows_non_space & _IS_SPACE[data[candidates]]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def encode_by_chunks(
    encode: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> Iterator[pa.Array]:
    """Return the packed token ids of ``texts`` in batches, calling ``encode`` once on their distinct chunks.

    Texts are chunked one small slab at a time to save memory. Chunks are encoded in sorted order, which is a third
    faster because adjacent chunks then use the same BPE merges.
    """
    slabs, text_starts = [], []
    for row_slice in iter_array_slab_slices(texts):
        data, text_offsets = flatten_binary(texts[row_slice])
        offsets = find_chunk_bounds(data, text_offsets)
        slabs.append(split_at_offsets(data, offsets).dictionary_encode())
        text_starts.append(offsets.searchsorted(text_offsets))
    slabs = pa.chunked_array(slabs).unify_dictionaries().chunks
    sort_order = pc.sort_indices(slabs[0].dictionary)
    ids = encode(slabs[0].dictionary.take(sort_order)).take(np.argsort(sort_order))
    return (
        concat_by_offsets(ids.take(slab.indices), offsets)
        for slab, offsets in zip(slabs, text_starts, strict=True)
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, whose tokens exactly reproduce the pre-tokenizer matches."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


class _Encoder:
    """A single-threaded, per-task tokenizer that never truncates or pads and treats special tokens as plain text."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )

    def whole(self, texts: pa.Array) -> pa.Array:
        """Encode each full text as packed token ids."""
        ids, offsets = array("I"), [0]
        for batch in batched(decode_strings(texts), _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return split_at_offsets(np.array(ids, "<u4"), np.array(offsets))

    def chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as packed token ids. Chunks that BPE cannot merge are concatenated to reduce calls."""
        data, offsets = flatten_binary(chunks)
        is_text_boundary = ~np.isin(offsets, find_chunk_bounds(data, offsets[:0]))
        is_text_boundary[::_CHUNKS_PER_TEXT] = True
        ids = flatten_binary(
            self.whole(split_at_offsets(data, offsets[is_text_boundary]))
        )[0].view("<u4")
        return split_at_offsets(
            ids, np.cumsum(self._token_bytes[ids]).searchsorted(offsets, "right")
        )


def token_ids(
    text: Column | str,
    tokenizer_path: str | Path,
    eos_id: int,
    *,
    as_array: bool = False
) -> Column:
    """Tokenise text using a ``tokenizers`` file and append ``eos_id``. Ids are packed unless ``as_array`` is set.

    A null or empty text produces just the EOS token. Special token strings in the input are treated as plain text. The
    file is read on the driver and serialised with the tasks. Only plain byte-level BPE tokenizers use chunking.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_chunking = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")

    def encode_slab(encoder: _Encoder, texts: pa.Array) -> Iterator[pa.Array]:
        batches = (
            encode_by_chunks(encoder.chunks, texts)
            if use_chunking
            else [encoder.whole(texts)]
        )
        batches_with_eos = (
            pc.binary_join_element_wise(ids, eos_bytes, b"") for ids in batches
        )
        return map(unpacked, batches_with_eos) if as_array else batches_with_eos

    return map_slabs(
        encode_utf8(text),
        lambda: partial(encode_slab, _Encoder(tokenizer_json)),
        "array<int>" if as_array else "binary",
        ENCODING_SLAB_BYTES if use_chunking else SLAB_BYTES,
    )

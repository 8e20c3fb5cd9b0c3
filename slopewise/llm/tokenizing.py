"""Batch tokenization with the tokenizers library."""

import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from slopewise.llm.batches import lengths_to_offsets, pack_binary, unpack_binary

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_PIECES_PER_STRING = 128
_STRINGS_PER_CALL = 256
_TEXTS_PER_GATHER = 512


class BatchTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level BPE tokenizer never merges across certain byte pairs. Texts are split at those boundaries, each
    distinct piece in a batch is tokenized once, and the ids are reassembled, which is several times faster. With any
    other tokenizer, texts are encoded without splitting.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._cuttable = _is_plain_byte_level(self._tokenizer)
        if not self._cuttable:
            return

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )
        reserved_bytes = "".join(
            token.content for token in added_tokens.values()
        ).encode()
        added_lead_bytes = bytes(
            token.content.encode()[0] for token in added_tokens.values()
        )
        self._visible = _byte_mask(bytes(range(0x21, 0x100))) & ~_byte_mask(
            _MULTIBYTE_SPACE_LEAD_BYTES + added_lead_bytes
        )
        self._letter = _byte_mask(string.ascii_letters.encode())
        self._stops = [byte for byte in b",." if byte not in reserved_bytes]

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the token count per text."""
        if self._cuttable:
            data, text_offsets = unpack_binary(texts, np.uint8)
            split_offsets = self._cuts(data, text_offsets)
            dict_encoded = pack_binary(data, split_offsets).dictionary_encode()
            id_lists = self._encode_pieces(dict_encoded.dictionary)
            piece_idx = dict_encoded.indices
            piece_offsets = np.searchsorted(split_offsets, text_offsets)
        else:
            id_lists = self._encode_whole(texts)
            piece_idx = pa.array(np.arange(len(texts)))
            piece_offsets = np.arange(len(texts) + 1)

        ids, counts = [], []
        for start in range(0, len(texts), _TEXTS_PER_GATHER):
            bounds = piece_offsets[start : start + _TEXTS_PER_GATHER + 1]
            gathered = id_lists.take(piece_idx[bounds[0] : bounds[-1]])
            offsets = gathered.offsets.to_numpy()[bounds - bounds[0]]
            ids.append(np.insert(gathered.values.to_numpy(), offsets[1:], end_id))
            counts.append(np.diff(offsets).astype(np.int64) + 1)
        return np.concatenate(ids), np.concatenate(counts)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, before a run's last whitespace, and between a letter and "," or "."."""
        is_boundary = np.zeros(len(data) + 1, bool)
        for whitespace in b" \n":
            positions = np.flatnonzero(data[:-1] == whitespace)
            is_boundary[positions[self._visible[data[1:][positions]]]] = True
        # The lookahead is invalid at the last byte of a text, since the following byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        for punctuation in self._stops:
            positions = np.flatnonzero(data[1:] == punctuation)
            is_boundary[positions[self._letter[data[positions]]] + 1] = True
        return np.flatnonzero(is_boundary)

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode many pieces per tokenizer call; a piece with one leading space can safely be appended to any other."""
        data, offsets = unpack_binary(pieces, np.uint8)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        can_append = np.isin(data[starts], list(b" \n")) & self._visible[second_bytes]
        can_append[::_PIECES_PER_STRING] = False
        ids = self._encode_whole(
            pack_binary(data, np.append(starts[~can_append], len(data))).cast(
                pa.string()
            )
        ).values
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_whole(self, texts: pa.StringArray) -> pa.ListArray:
        ids, counts = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            batch = texts[start : start + _STRINGS_PER_CALL].to_pylist()
            id_lists = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts += map(len, id_lists)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.array(counts, np.int64)).astype(np.int32),
            np.concatenate(ids),
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether every input byte maps to exactly one token after standard byte-level pre-tokenization."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or any(map(str.isspace, token.content))
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))

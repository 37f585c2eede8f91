"""Byte-level BPE over Arrow batches: encode texts to token ids and offsets, and decode ids to bytes and text.

The ``tokenizers`` library merges characters, so each byte is mapped to one printable character. Decoding converts
the vocabulary back to bytes with the inverse mapping. A token may end inside a multi-byte character, so token bytes
are concatenated before being decoded as UTF-8.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from tallyhouse.llm.batches import (
    sizes_to_offsets,
    byte_sizes,
    flatten_to_bytes,
    iter_chunk_slices,
    release_memory,
    limit_arrow_batch_size,
)
from tallyhouse.llm.expressions import coalesce_empty

# Printable Latin-1 bytes map to themselves. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHARACTER = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(256 + n) for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# Lookup table for the leading bytes of all UTF-8 whitespace characters.
_MAY_START_SPACE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_CHUNK_BYTES = 1 << 20
_WORDS_PER_CALL = 256
# Direct-mapped word cache, 24 MB per worker. Each slot holds the latest word within these byte and id limits.
_CACHE_SLOTS = 3 << 17
_CACHED_BYTES = 30
_CACHED_IDS = 16


@dataclass(frozen=True)
class Encoder:
    """A byte-level BPE tokenizer with the standard split pattern. Special tokens in the input are encoded as text.

    Texts are pre-tokenized into words only where that pattern is guaranteed to split, so the library encodes each
    distinct word once rather than at every occurrence.
    """

    tokenizer: Tokenizer
    token_bytes: pa.Array
    token_sizes: np.ndarray
    known_words: np.ndarray = field(repr=False)

    @classmethod
    def from_tokenizer(cls, tokenizer: Tokenizer) -> "Encoder":
        pre_tokenizer = tokenizer.pre_tokenizer
        is_standard = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_standard
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                "expected a byte-level tokenizer that splits by the standard pattern and alters no text"
            )
        if not all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        ):
            raise ValueError("added tokens must be special tokens")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_bytes = _token_bytes(tokenizer)
        return cls(
            tokenizer,
            token_bytes,
            byte_sizes(token_bytes),
            _create_cache(len(token_bytes)),
        )

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        """Load a ``tokenizers`` JSON file, or a ``.tiktoken`` file of Base64 tokens and their ranks."""
        if Path(path).suffix != ".tiktoken":
            return cls.from_tokenizer(Tokenizer.from_file(str(path)))
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ranks = {
            base64.b64decode(token)
            .decode("latin-1")
            .translate(BYTE_TO_CHARACTER): int(n)
            for token, n in entries
        }
        # Derive merges from ranks: any two tokens that concatenate to a third form a merge, prioritized by its rank.
        splits = (
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
        )
        merges = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls.from_tokenizer(tokenizer)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        data, text_offsets = flatten_to_bytes(texts)
        splits = _find_word_boundaries(data, text_offsets)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, pa.py_buffer(splits), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        packed, word_offsets = flatten_to_bytes(
            self._packed_ids(words.dictionary).take(words.indices)
        )
        return (
            packed.view(np.int32),
            word_offsets[np.searchsorted(splits, text_offsets)] // 4,
        )

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, id_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and stop in its text, in code points. Tokens that split a character overlap."""
        data, text_offsets = flatten_to_bytes(texts)
        char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
        token_offsets = sizes_to_offsets(self.token_sizes[ids])
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(id_offsets))
        return (
            char_offsets[token_offsets[:-1] + 1] - 1 - text_starts,
            char_offsets[token_offsets[1:]] - text_starts,
        )

    def _packed_ids(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as 32-bit integers packed into one binary value."""
        words = distinct_words.to_numpy(zero_copy_only=False)
        sizes = byte_sizes(distinct_words)
        slots = np.fromiter(map(crc32, words), np.int64, len(words)) % len(
            self.known_words
        )
        entries = self.known_words[slots]
        keys = words.astype(f"S{_CACHED_BYTES}")
        is_cached = (entries["word"] == keys) & (entries["size"] == sizes)

        counts = entries["count"].astype(np.int64)
        new_ids, counts[~is_cached] = self._encode_words(
            words[~is_cached], sizes[~is_cached]
        )
        ids = np.empty(counts.sum(), np.int32)
        id_mask = np.arange(_CACHED_IDS) < counts[:, None]
        ids[np.repeat(is_cached, counts)] = entries["ids"][id_mask & is_cached[:, None]]
        ids[np.repeat(~is_cached, counts)] = new_ids

        to_cache = ~is_cached & (sizes <= _CACHED_BYTES) & (counts <= _CACHED_IDS)
        updates = entries[to_cache]
        updates["word"], updates["size"], updates["count"] = (
            keys[to_cache],
            sizes[to_cache],
            counts[to_cache],
        )
        updates["ids"][id_mask[to_cache]] = ids[np.repeat(to_cache, counts)]
        self.known_words[slots[to_cache]] = updates
        buffers = [None, pa.py_buffer(4 * sizes_to_offsets(counts)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)

    def _encode_words(
        self, words: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with the underlying tokenizer. Return the concatenated ids and the token count per word."""
        self.tokenizer.encode_special_tokens = True
        id_chunks = [np.empty(0, np.int32)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            texts = list(map(bytes.decode, words[start : start + _WORDS_PER_CALL]))
            (encoding,) = self.tokenizer.encode_batch_fast(
                [texts], is_pretokenized=True, add_special_tokens=False
            )
            id_chunks.append(np.array(encoding.ids, np.int32))
        ids = np.concatenate(id_chunks)
        return ids, np.diff(
            np.searchsorted(
                sizes_to_offsets(self.token_sizes[ids]), sizes_to_offsets(sizes)
            )
        )


def _create_cache(vocabulary_size: int) -> np.ndarray:
    ids_field = ("ids", np.min_scalar_type(vocabulary_size), _CACHED_IDS)
    return np.zeros(
        _CACHE_SLOTS,
        [
            ("word", f"S{_CACHED_BYTES}"),
            ("size", np.uint8),
            ("count", np.uint8),
            ids_field,
        ],
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no match or lookahead of the split pattern can cross, regardless of context."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - ord("a") < 26
    is_not_space = ~_MAY_START_SPACE.take(data)
    # Split before a word's leading space, after a word's last letter, and after a single newline.
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_not_space[1:]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[2:-1] |= (
        (data[:-2] - 0x21 < 0x5E) & (data[1:-1] == ord("\n")) & is_not_space[2:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return the bytes of each token, indexed by id. Unused ids are null."""
    special = {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    bytes_by_id = {
        token_id: special.get(token_id)
        or bytes(CHARACTER_TO_BYTE[character] for character in token)
        for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(
        [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 1)],
        pa.large_binary(),
    )


def map_encoded(
    docs_df: DataFrame,
    encoder: Encoder,
    build_columns: Callable[
        [Encoder, pa.RecordBatch, np.ndarray, np.ndarray], list[pa.Array]
    ],
    columns_ddl: str,
) -> DataFrame:
    """Encode documents in chunks of about 1 MB and apply ``build_columns`` to each chunk.

    The callback receives the encoder, the chunk's ``doc_id`` and ``text``, its token ids and their per-document
    offsets. It returns arrays for ``doc_id`` and the columns in ``columns_ddl``. The encoder is broadcast; its size
    scales with the vocabulary.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select(
        "doc_id", F.make_valid_utf8(coalesce_empty("text")).alias("text")
    )
    schema = StructType([texts_df.schema["doc_id"], *StructType.fromDDL(columns_ddl)])
    bc_encoder = docs_df.sparkSession.sparkContext.broadcast(
        vars(encoder) | {"known_words": None}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if bc_encoder.value["known_words"] is None:
            bc_encoder.value["known_words"] = _create_cache(
                len(bc_encoder.value["token_bytes"])
            )
        local_encoder = Encoder(**bc_encoder.value)
        for batch in batches:
            release_memory()
            for chunk in iter_chunk_slices(byte_sizes(batch["text"]), _CHUNK_BYTES):
                ids, id_offsets = local_encoder.ids(batch["text"][chunk])
                yield pa.record_batch(
                    build_columns(local_encoder, batch[chunk], ids, id_offsets),
                    names=schema.names,
                )

    return texts_df.mapInArrow(encode_batches, schema)


def encode(docs_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize each full ``text``, returning ``doc_id``, token ``ids``, and ``starts`` and ``stops`` in code points.

    A null or empty text has no tokens. Rows are encoded independently, so null and duplicate ``doc_id`` values are
    preserved and empty input gives empty output. Other columns are ignored.
    """

    def build_columns(
        encoder: Encoder, batch: pa.RecordBatch, ids: np.ndarray, id_offsets: np.ndarray
    ) -> list[pa.Array]:
        arrays = [ids, *encoder.offsets(batch["text"], ids, id_offsets)]
        return [
            batch["doc_id"],
            *[
                pa.ListArray.from_arrays(id_offsets, values.astype(np.int32))
                for values in arrays
            ],
        ]

    return map_encoded(
        docs_df,
        encoder,
        build_columns,
        "ids array<int>, starts array<int>, stops array<int>",
    )


def decode(encoded_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded_bytes`` and ``decoded_text``, replacing those columns if they exist.

    If the ids start or end inside a character, the bytes are preserved and the text contains U+FFFD. A null or empty
    array decodes to an empty value, null ids are skipped, and an id outside the vocabulary raises an error.
    """
    df = encoded_df.drop("decoded_bytes", "decoded_text")
    bc_token_bytes = df.sparkSession.sparkContext.broadcast(encoder.token_bytes)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for chunk in iter_chunk_slices(counts, _CHUNK_BYTES // 4):
                data, token_offsets = flatten_to_bytes(
                    bc_token_bytes.value.take(batch["ids"][chunk].flatten())
                )
                buffers = [
                    None,
                    pa.py_buffer(token_offsets[sizes_to_offsets(counts[chunk])]),
                    pa.py_buffer(data),
                ]
                decoded = pa.Array.from_buffers(
                    pa.large_binary(), len(counts[chunk]), buffers
                )
                yield batch[chunk].append_column(
                    "decoded_bytes", decoded.cast(pa.binary())
                )

    decoded_df = df.mapInArrow(
        decode_batches, StructType(list(df.schema)).add("decoded_bytes", "binary")
    )
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )

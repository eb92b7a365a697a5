"""Encode batches of text as token ids using a ``tokenizers`` tokenizer file.

Most words in a corpus are repeats, so encodings are cached per word. Texts are split where the tokenizer would split
them anyway, only cache misses are tokenized, and the ids are reassembled with vectorized operations. The result is
the same as encoding each text whole.
"""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shopmood.llm.ragged import Ragged, compute_prefix_sums

# Token ids in binary columns are little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Word cache limits per Python worker: maximum number of entries and maximum word length in bytes.
REMEMBERED_WORDS, REMEMBERED_BYTES = 320_000, 48

_TEXTS_PER_CALL, _WORDS_PER_TEXT = 64, 128

# Words that can be concatenated without affecting each other's tokens, and whose length is unchanged by normalization.
_PLAIN_WORD_PATTERN = "^[ \n][!-~À-ÿ]+$"

# Synthetic text for detecting whether a tokenizer merges or alters anything across the word boundaries used here.
_PROBE_TEXT = "It's one of the\ttests,  isn't it?\n\nYes... 12 34.5 a\xa0 b　\nÉ é ΟΔΟΣ. 漢字 (x), y;\r\n end "


def _byte_class(members: bytes | range) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_SPACE = _byte_class(b" \n")
_PUNCTUATION = _byte_class(b".,;:!?")
_LETTER = _byte_class(range(65, 91)) | _byte_class(range(97, 123))
_PRINTABLE = _byte_class(range(33, 127))
# Lead bytes of two-byte UTF-8 characters from U+00C0 onward, none of which is whitespace.
_UTF8_LEAD_BYTE = _byte_class(range(0xC3, 0xE0))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file, since executors may not have it locally. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=1)
def encoder(definition: bytes) -> "Encoder":
    """Return the per-process encoder for a serialized tokenizer. Its word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Tokenizer wrapper with a word cache.

    Special tokens are not added automatically. As in ``tokenizers``, one that appears in the text gets its special id.
    """

    def __init__(self, definition: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.largest_id = max(vocabulary.values())
        # A byte-level vocabulary uses one character per byte, with U+0120 for a space and U+010A for a newline.
        self._visible_bytes = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._visible_bytes[token_id] = len(
                token.removesuffix(word_suffix or "").lstrip("ĠĊ")
            )
        # An added token may contain a word boundary or consume adjacent whitespace.
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            _PROBE_TEXT,
            _PROBE_TEXT[::-1],
            *(f"a  {token}  b{token}{token}. c\n{token} d" for token in added_tokens),
        ]
        self.by_word = np.array_equal(
            self._encode_by_word(pa.array(probes)).values,
            self._encode_whole(probes).values,
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token ids of each text, with ``end_id`` appended."""
        ids = (
            self._encode_by_word(texts)
            if self.by_word
            else self._encode_whole(texts.to_pylist())
        )
        return Ragged.from_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode_whole(self, texts: list[str]) -> Ragged:
        ids, lengths = [], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return Ragged.from_lengths(
            np.array(ids, TOKEN_ID_DTYPE), np.array(lengths, np.int64)
        )

    def _encode_plain(self, words: pa.Array) -> Ragged:
        """Encode words as concatenated text, which is several times faster, then split the ids by byte count."""
        data = Ragged.from_strings(words)
        concatenated = Ragged(
            data.values, np.append(data.offsets[:-1:_WORDS_PER_TEXT], data.offsets[-1])
        )
        ids = self._encode_whole(
            concatenated.to_binary().cast(pa.string()).to_pylist()
        ).values
        token_byte_offsets = compute_prefix_sums(self._visible_bytes[ids])
        word_byte_offsets = compute_prefix_sums(data.lengths - 1)
        offsets = np.searchsorted(token_byte_offsets, word_byte_offsets)
        if offsets[-1] == len(ids) and np.array_equal(
            token_byte_offsets[offsets], word_byte_offsets
        ):
            return Ragged(ids, offsets)
        return self._encode_whole(words.to_pylist())

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        data = Ragged.from_strings(texts)
        word_indices, distinct_words = data.chunks(_find_word_boundaries(data.values))
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(map(self._known.get, words), object, len(words))
        miss_indices = np.flatnonzero(np.equal(packed_ids, None))
        uncached_words = distinct_words.take(miss_indices).cast(pa.string())
        is_plain = pc.match_substring_regex(
            uncached_words, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        packed_ids[miss_indices[is_plain]] = _as_bytes(
            self._encode_plain(uncached_words.filter(is_plain))
        )
        packed_ids[miss_indices[~is_plain]] = _as_bytes(
            self._encode_whole(uncached_words.filter(~is_plain).to_pylist())
        )
        cacheable_indices = miss_indices[
            pc.binary_length(uncached_words).to_numpy() <= REMEMBERED_BYTES
        ]
        self._remember(words[cacheable_indices], packed_ids[cacheable_indices])
        lookup = Ragged.from_strings(pa.array(packed_ids, pa.large_binary()))
        return word_indices.expand(
            Ragged(
                lookup.values.view(TOKEN_ID_DTYPE),
                lookup.offsets // TOKEN_ID_DTYPE.itemsize,
            )
        )

    def _remember(self, words: np.ndarray, packed_ids: np.ndarray) -> None:
        self._known.update(zip(words, packed_ids, strict=True))
        if len(self._known) > REMEMBERED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._known) - REMEMBERED_WORDS * 7 // 8):
                self._known.popitem()


def _as_bytes(ids: Ragged) -> np.ndarray:
    return ids.to_binary().to_numpy(zero_copy_only=False)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag adjacent byte pairs where whitespace follows a visible character or punctuation follows a letter."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = _PRINTABLE[prev_bytes]
    is_visible[1:] |= _UTF8_LEAD_BYTE[data[:-2]]
    return (is_visible & _SPACE[next_bytes]) | (
        _LETTER[prev_bytes] & _PUNCTUATION[next_bytes]
    )

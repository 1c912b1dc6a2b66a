"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs on the order of a hundred bytes of working memory per token, so long texts are
encoded in overlapping chunks that are merged where both encodings are provably correct.

Tokenizers first split text into words without lookbehind, and no token crosses a word boundary.
Once a chunk shares a boundary with the full text, their encodings therefore match from that point
until shortly before the chunk ends, regardless of where it started. The first chunk starts at such
a boundary, and each merge establishes one for the next chunk.
"""

import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain, compress, count, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ridetally.llm.batches import map_text, encode_utf8

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128
MAX_CACHED_CHARS = 3_000_000
# Whitespace that is sparser than this, as in Chinese, provides too few merge boundaries.
_CHARS_PER_SPACE = 16
# A word with its leading whitespace. Unlike Unicode, Python treats U+001C to U+001F as whitespace.
_WORD_WITH_SPACE_REGEX = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
# The characters that represent a space in byte-level and SentencePiece vocabularies.
_SPACE_BYTE = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"
_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


class Chunk(NamedTuple):
    """The token ids of ``text[start:end]``. ``boundaries`` maps word offsets to token indices."""

    start: int
    end: int
    ids: list[int]
    boundaries: dict[int, int]

    def between(self, start_boundary: int, end_boundary: int) -> list[int]:
        return self.ids[self.boundaries[start_boundary] : self.boundaries[end_boundary]]


class JsonEncoder:
    """Encoder for a Hugging Face tokenizers ``.json`` file."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.longest_special = max(
            (len(token.content) for token in added_tokens), default=0
        )
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._words_stand_alone = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                t.lstrip or t.rstrip or re.search(r"\s", t.content)
                for t in added_tokens
            )
        )
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        self._openers = {
            token_id for token, token_id in vocab.items() if token[:1] == _SPACE_BYTE
        }
        self._remembered: dict[str, tuple[int, ...]] = {}
        self._remembered_chars = 0

    def whole(self, text: str) -> list[int]:
        """Encode the full text. A plain byte-level tokenizer always splits where whitespace begins,
        so it is only called for words missing from the task's cache.
        """
        if not self._words_stand_alone:
            return list(self._encode([text])[0])
        return list(
            chain.from_iterable(self._runs(_WORD_WITH_SPACE_REGEX.findall(text)))
        )

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        chunk_text = text[start:end]
        words = (
            _WORD_WITH_SPACE_REGEX.findall(chunk_text)
            if self._words_stand_alone
            else []
        )
        if len(chunk_text) > _CHARS_PER_SPACE * len(words):
            return self._chunk_by_offsets(chunk_text, start)
        encoded = self._runs(words)
        offsets = accumulate(map(len, words[:-1]), initial=start)
        boundaries = dict(zip(offsets, accumulate(map(len, encoded), initial=0)))
        return Chunk(
            start,
            start + len(chunk_text),
            list(chain.from_iterable(encoded)),
            boundaries,
        )

    def _chunk_by_offsets(self, chunk_text: str, start: int) -> Chunk:
        encoding = self._tokenizer.encode(chunk_text, add_special_tokens=False)
        offsets = encoding.offsets
        boundaries = {
            start + offsets[token_index][0]: token_index
            for token_index, (prev_word_id, word_id) in enumerate(
                pairwise(encoding.word_ids), 1
            )
            if word_id != prev_word_id
        }
        return Chunk(start, start + len(chunk_text), encoding.ids, boundaries)

    def _runs(self, words: list[str]) -> list[tuple[int, ...]]:
        if self._remembered_chars > MAX_CACHED_CHARS:
            self._remembered, self._remembered_chars = {}, 0
        if cache_misses := set(words).difference(self._remembered):
            self._remember(cache_misses)
        return list(map(self._remembered.__getitem__, words))

    def _remember(self, words: set[str]) -> None:
        """Encode and cache words. To amortise call overhead, words with a single leading space are
        encoded as one text, and the result is split before each token that starts with a space.
        """
        batch = [word for word in words if word[0] == " " and word[1:2].strip()]
        other_words = list(words.difference(batch))
        batch_ids, *other_ids = self._encode(["".join(batch), *other_words])
        word_starts = compress(count(), map(self._openers.__contains__, batch_ids))
        ids = [
            batch_ids[start:end]
            for start, end in pairwise([*word_starts, len(batch_ids)])
        ]
        self._remembered.update(
            zip(batch, ids if len(ids) == len(batch) else self._encode(batch))
        )
        self._remembered.update(zip(other_words, other_ids))
        self._remembered_chars += sum(map(len, words))

    def _encode(self, texts: list[str]) -> list[tuple[int, ...]]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [tuple(encoding.ids) for encoding in encodings]


class SentencePieceEncoder:
    """Encoder for a SentencePiece ``.model`` file. Words include their leading spaces."""

    longest_special = 0

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        pieces = map(self._model.id_to_piece, range(len(self._model)))
        self._has_words = not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )

    def whole(self, text: str) -> list[int]:
        return self._model.encode(text)

    def chunk(self, text: str, start: int, end: int) -> Chunk:
        encoding = self._model.encode(text[start:end], return_type="offset_mapping")
        boundaries = {
            start + encoding["offsets"][token_index][0]: token_index
            for token_index, (prev_piece, piece) in enumerate(
                pairwise(encoding["pieces"]), 1
            )
            if self._has_words
            and piece[0] == _SPACE_MARKER
            and prev_piece[-1] != _SPACE_MARKER
        }
        return Chunk(start, min(end, len(text)), encoding["ids"], boundaries)


Encoder = JsonEncoder | SentencePieceEncoder


def load_encoder(file_name: str, folder: str | None = None) -> Encoder:
    """Load a tokenizer from ``folder`` or ``$TOKENIZER_DIR``. Only the driver needs the file."""
    if not os.path.isabs(file_name):
        file_name = os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)
    if file_name.endswith(".json"):
        return JsonEncoder(file_name)
    if file_name.endswith(".model"):
        return SentencePieceEncoder(file_name)
    raise ValueError(f"A tokenizer is a .json or a .model file, not {file_name}")


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    *,
    with_ids: bool = False,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and optionally ``token_ids`` for each document's full text.

    No special tokens are added, and those within a text get the tokenizer's default handling. Null
    text is treated as empty. Rows are processed independently without a shuffle, so null ids,
    duplicate rows and empty inputs pass through. Existing columns with these names are replaced.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half a chunk.")

    def encode(texts: list[str]) -> tuple[list, ...]:
        encodings = (
            encode_in_chunks(encoder, text, chunk_chars, overlap_chars)
            for text in texts
        )
        if not with_ids:
            return ([sum(map(len, chunks)) for chunks in encodings],)
        ids = [list(chain.from_iterable(chunks)) for chunks in encodings]
        return list(map(len, ids)), ids

    fields = (
        {"n_tokens": "long", "token_ids": "array<int>"}
        if with_ids
        else {"n_tokens": "long"}
    )
    encoded = map_text(encode, ", ".join(map(" ".join, fields.items())), "text")
    n_bytes = length(encode_utf8("text")).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes} | {name: encoded[name] for name in fields}
    )


def encode_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield lists of token ids whose concatenation equals ``encoder.whole(text)``.

    If two chunks have no merge boundary, e.g. inside a very long word, their overlap is doubled.
    """
    if len(text) <= chunk_chars:
        yield encoder.whole(text)
        return
    left = encoder.chunk(text, 0, chunk_chars)
    first_token = 0
    overlap = overlap_chars
    while left.end < len(text):
        right = encoder.chunk(
            text, left.end - overlap, left.end + chunk_chars - overlap_chars
        )
        if boundary := _find_merge_boundary(left, right, encoder.longest_special):
            yield left.ids[first_token : left.boundaries[boundary]]
            left = right
            first_token = right.boundaries[boundary]
            overlap = overlap_chars
        else:
            left = encoder.chunk(text, left.start, left.end + overlap)
            overlap = 2 * overlap
    yield left.ids[first_token:]


def _find_merge_boundary(left: Chunk, right: Chunk, max_special_len: int) -> int | None:
    """Return a stable shared boundary where both chunks encode the next word identically, or None.

    The end of the left chunk may truncate a special token or a word, changing how the preceding
    whitespace is split. The two boundaries closest to that region are therefore skipped.
    """
    stable = [
        pos
        for pos in left.boundaries
        if right.start < pos <= left.end - max_special_len
    ][:-2]
    for pos, next_pos in pairwise(stable):
        if pos in right.boundaries and next_pos in right.boundaries:
            if left.between(pos, next_pos) == right.between(pos, next_pos):
                return pos
    return None

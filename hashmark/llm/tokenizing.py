"""Batch-encode texts to token ids using a ``tokenizers`` file."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hashmark.llm.batches import chunk_slices, release_memory
from hashmark.llm.words import offsets, split_words

# Per-worker word cache limit, about 40 MB. Further words are encoded without being cached.
MAX_CACHED_WORDS = 1_000_000

# Mixed whitespace, case and punctuation, used to detect whether words are tokenized independently.
_PROBE_TEXT = " It's 12 o'clock,\n\tÉtienne  said (twice) ... \r\nGo\x0bon\x0c! "
# Words never contain a newline, so as a special token it can delimit the words in a batch.
_WORD_END = "\n"
_WORDS_PER_CALL = 50
_TEXT_BYTES_PER_CALL = 256 << 10


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(path: str) -> tuple[Tokenizer, dict | None]:
    """Return a tokenizer for ``encode``, without truncation or padding, and an empty word cache.

    The cache is None unless the tokenizer discards whitespace and encodes each word independently.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probes = [_PROBE_TEXT, *_PROBE_TEXT.split()]
    full_ids, *ids_by_word = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in probes
    )
    if full_ids != [token_id for ids in ids_by_word for token_id in ids]:
        return tokenizer, None
    tokenizer.add_special_tokens([_WORD_END])
    empty_vocab = pa.array([], pa.large_string())
    return tokenizer, {
        "words": empty_vocab,
        "ids": _encode_words(tokenizer, empty_vocab),
    }


def encode(
    tokenizer: Tokenizer, cache: dict | None, texts: pa.Array | pa.ChunkedArray
) -> list[np.ndarray]:
    """Return the token ids of each non-null text, without adding special tokens.

    With a cache, each distinct word is encoded once, which gives the same ids several times faster.
    """
    # A task has one core, but by default the library starts a thread and a heap per host core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if cache is None:
        batches = (
            texts[span].to_pylist()
            for span in chunk_slices(texts, _TEXT_BYTES_PER_CALL)
        )
        return [ids for batch in batches for ids in _encode_batch(tokenizer, batch)]

    chunks = [split_words(texts[span]) for span in chunk_slices(texts)]
    release_memory()
    merged_vocab = pa.concat_arrays(
        [chunk.vocabulary for chunk in chunks]
    ).dictionary_encode()
    ids_by_word = _encode_words_cached(tokenizer, cache, merged_vocab.dictionary)
    release_memory()
    encoded = []
    for chunk, vocab_offset in zip(
        chunks, offsets([len(chunk.vocabulary) for chunk in chunks])
    ):
        word_tokens = ids_by_word.take(
            merged_vocab.indices.to_numpy()[vocab_offset + chunk.ids]
        )
        ids, bounds = (
            word_tokens.values.to_numpy(),
            word_tokens.offsets.to_numpy()[chunk.bounds],
        )
        encoded += [ids[start:end] for start, end in pairwise(bounds)]
    return encoded


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, np.uint32) for encoding in encodings]


def _encode_words_cached(
    tokenizer: Tokenizer, cache: dict, words: pa.Array
) -> pa.LargeListArray:
    """Return token ids for distinct words, encoding cache misses and caching them if they fit."""
    # index_in builds its hash table from the second argument, so that must not be the whole cache.
    word_indices = pc.index_in(cache["words"], words).fill_null(-1).to_numpy()
    cache_indices = np.full(len(words), -1)
    cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
    new_words = words.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(cache["words"]) + np.arange(len(new_words))
    ids = pa.concat_arrays([cache["ids"], _encode_words(tokenizer, new_words)])
    if len(ids) <= MAX_CACHED_WORDS:
        cache.update(words=pa.concat_arrays([cache["words"], new_words]), ids=ids)
    return ids.take(cache_indices)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    starts = range(0, len(words), _WORDS_PER_CALL)
    batches = (
        words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
        for start in starts
    )
    encoded = (
        _encode_batch(tokenizer, [_WORD_END.join([*batch, ""])])[0] for batch in batches
    )
    ids = np.concatenate([np.empty(0, np.uint32), *encoded])
    is_delimiter = ids == tokenizer.token_to_id(_WORD_END)
    ends = np.flatnonzero(is_delimiter) - np.arange(len(words))
    return pa.LargeListArray.from_arrays(np.append(0, ends), ids[~is_delimiter])

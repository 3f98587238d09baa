"""Token ids of whole texts from a byte-level BPE file of the ``tokenizers`` library.

The library encodes each distinct piece of text once. Such a tokenizer always begins a new token at a space
that stands before a visible character, so a text may be cut there, and the pieces' ids joined, without
changing the result. Texts holding a special token's string go to the library whole.
"""

from __future__ import annotations

import os
import re
from array import array
from contextlib import contextmanager
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rivulet.llm.bytewords import text_slices

_CUT = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" (?:\s|$)")
#: Pieces remembered per Python worker, at most some 80 MB; forgetting some costs time only.
REMEMBERED = 300_000
#: New pieces are encoded so many at a time as one text.
_JOINED = 256
#: An unused encoder is kept so long; tasks of one stage follow each other faster.
IDLE_SECONDS = 3


def default_tokenizer(name: str) -> str:
    """The tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes lists of texts; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        #: The call that met each remembered piece last.
        self._met = np.zeros(0, np.int64)
        self._calls = 0
        vocabulary = self._tokenizer.get_vocab()
        self._spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self._spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece with the space before it.

        Pieces without inner spaces are joined; each begins at a token that begins with a space, and no other does.
        """
        plain = [p for p in pieces if " " not in p]
        joined = [" " + " ".join(plain[k : k + _JOINED]) for k in range(0, len(plain), _JOINED)]
        found = self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.uint32)
        cuts = (4 * np.append(np.flatnonzero(self._spaced[ids]), len(ids))).tolist()
        if len(cuts) != len(plain) + 1:
            return self._encode([" " + p for p in pieces])
        data = ids.tobytes()
        encoded = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        others = iter(self._encode([" " + p for p in pieces if " " in p]))
        return [next(others if " " in p else encoded) for p in pieces]

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Ids of distinct pieces; when too many are remembered, those not met for longest go."""
        place = pc.index_in(pieces, self._pieces)
        new = pieces.filter(pc.is_null(place))
        encoded = self._encode_pieces(new.to_numpy(zero_copy_only=False).tolist())
        place = place.fill_null(-1).to_numpy().astype(np.int64)
        place[place < 0] = np.arange(len(self._pieces), len(self._pieces) + len(new))
        known = pa.concat_arrays([self._pieces, new])
        ids = pa.concat_arrays([self._ids, pa.array(encoded, pa.large_binary())])
        found = ids.take(pa.array(place))
        self._calls += 1
        met = np.append(self._met, np.zeros(len(new), np.int64))
        met[place] = self._calls
        if len(known) > REMEMBERED:
            kept = np.argsort(-met, kind="stable")[: REMEMBERED // 2]
            known, ids, met = known.take(pa.array(kept)), ids.take(pa.array(kept)), met[kept]
        self._pieces, self._ids, self._met = known, ids, met
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [any(s in t for s in self._special) for t in texts]
        spaced = [w or _SPACE_RUN.search(t) is not None for t, w in zip(texts, whole)]
        even = pc.split_pattern(pa.array([t for t, s in zip(texts, spaced) if not s], pa.large_string()), " ")
        others = [[t] if w else _CUT.split(t) for t, w, s in zip(texts, whole, spaced) if s]
        pieces = pa.concat_arrays([even, pa.array(others, even.type)])
        heads = self._encode(pc.list_element(pieces, 0).to_pylist())
        coded = pc.list_slice(pieces, 1).flatten().dictionary_encode()
        _, offsets, data = self._piece_ids(coded.dictionary).take(coded.indices).buffers()
        ends = np.cumsum(pc.list_value_length(pieces).to_numpy() - 1)
        cuts = np.frombuffer(offsets, np.int64)[np.append(0, ends)].tolist()
        data = memoryview(data or b"")
        encoded = [b"".join((h, data[a:b])) for h, a, b in zip(heads, cuts, cuts[1:])]
        places = np.argsort(np.argsort(spaced, kind="stable"), kind="stable").tolist()
        return [encoded[k] for k in places]


_encoders: dict[str, TextEncoder] = {}
_resting: list[Timer] = []


def _forget() -> None:
    _encoders.clear()


@contextmanager
def text_encoder(tokenizer_json: str):
    """One encoder, with its memory, for each tokenizer in a Python worker.

    Spark keeps idle workers for later stages, so all encoders go when no task has used one for ``IDLE_SECONDS``.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    while _resting:
        _resting.pop().cancel()
    encoder = _encoders.get(tokenizer_json) or TextEncoder(tokenizer_json)
    _encoders[tokenizer_json] = encoder
    try:
        yield encoder
    finally:
        # Arrow keeps freed memory for each thread, so only the thread that used it can give it back.
        pa.default_memory_pool().release_unused()
        timer = Timer(IDLE_SECONDS, _forget)
        timer.daemon = True
        timer.start()
        _resting.append(timer)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file; tasks get this text, so workers need not reach the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded_rows(batches, tokenizer_json: str, id_column: int = 0, text_column: int = 1):
    """Yield lists of ``(doc_id, ids)`` for Arrow batches, about two megabytes of text at a time."""
    with text_encoder(tokenizer_json) as encoder:
        for batch in batches:
            ids, texts = batch.column(id_column), batch.column(text_column)
            for first, _, offsets in text_slices(texts):
                count = len(offsets) - 1
                part = [t or "" for t in texts.slice(first, count).to_pylist()]
                yield list(zip(ids.slice(first, count).to_pylist(), encoder.encode(part)))

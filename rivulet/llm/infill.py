"""Fill-in-the-middle examples cut from texts kept as seekable compressed frames.

A text is stored as independent zstandard frames together with the number of units and characters before each, a
unit being a run of letters or any other single character. To move a stretch of text only the frames that hold a cut
are decompressed; all others go into the example as they are. An example is again a list of frames, so it can be
read, checked or hashed one frame at a time. The same store serves any number of epochs with other cuts.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from rivulet.llm.bytewords import text_slices

#: Strings that open the prefix, the suffix and the middle of an example.
PREFIX, SUFFIX, MIDDLE = MARKERS = (b"<P>", b"<S>", b"<M>")
FRAME_BYTES = 16 << 10
FRAMES_SCHEMA = "doc_id long, units array<long>, chars array<long>, marked boolean, frames array<binary>"
EXAMPLES_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"


def _starts(data: np.ndarray, borders: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each UTF-8 byte, whether a unit begins there and whether a character does; one begins at each border."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    char = (data & 0xC0) != 0x80
    unit = char.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    if borders is not None:
        unit[borders[borders < len(data)]] = True
    return unit, char


def frame_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Store each text of ``docs`` as frames; returns ``FRAMES_SCHEMA``.

    ``units`` and ``chars`` hold the counts before each frame and, last, those of the whole text. ``marked`` says that
    the text itself holds one of the markers. Frames begin where a unit does, so one endless word is one frame. A
    null or empty text has no frames.
    """

    def frame(batches):
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                unit, char = _starts(data, offsets)
                rows = []
                for doc_id, begin, end in zip(batch.column(0).slice(first).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                    cuts = [begin]
                    while end - cuts[-1] > frame_bytes:
                        after = cuts[-1] + frame_bytes
                        step = int(unit[after:end].argmax())
                        if not unit[after + step]:
                            break
                        cuts.append(after + step)
                    whole = data[begin:end].tobytes()
                    cuts = np.array([*cuts, end] if end > begin else [begin])
                    counts = [np.concatenate([[0], np.add.reduceat(k[begin:end], cuts[:-1] - begin, dtype=np.int64).cumsum()])
                              if end > begin else np.zeros(1, np.int64) for k in (unit, char)]
                    frames = [packer.compress(whole[a - begin : b - begin]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                    rows.append((doc_id, *counts, any(m in whole for m in MARKERS), frames))
                yield _batch(rows, FRAMES_SCHEMA)

    return docs.select(key, text).mapInArrow(frame, FRAMES_SCHEMA)


_TYPES = {
    "long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(),
    "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary()),
}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(field.split() for field in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(c, _TYPES[t]) for c, t in zip(zip(*rows), types)], names=list(names))


@dataclass
class FramedText:
    """Random access to one stored text by its units."""

    units: list[int]
    chars: list[int]
    frames: list[bytes]

    def cut(self, at: int) -> tuple[int, bytes, bytes, int]:
        """The frame that holds the start of unit ``at``, its text before and after it, and the characters before it."""
        number = bisect_right(self.units, at) - 1
        if number == len(self.frames):
            return number, b"", b"", self.chars[-1]
        if self.units[number] == at:
            return number, b"", b"", self.chars[number]
        data = zstandard.decompress(self.frames[number])
        unit, char = _starts(np.frombuffer(data, np.uint8))
        place = int(np.flatnonzero(unit)[at - self.units[number]])
        return number, data[:place], data[place:], self.chars[number] + int(char[:place].sum())

    def split(self, first: int, second: int, pack) -> tuple[list[bytes], list[bytes], list[bytes], int, int]:
        """The frames of the three parts that cuts before units ``first`` <= ``second`` give, and the characters before each cut."""
        a, a_before, a_after, a_chars = self.cut(first)
        b, b_before, b_after, b_chars = self.cut(second)
        packed = lambda part: [pack(part)] if part else []
        if a == b and a_before:
            middle = packed(b_before[len(a_before) :])
        else:
            middle = packed(a_after) + self.frames[a + bool(a_before) : b] + packed(b_before)
        return self.frames[:a] + packed(a_before), middle, packed(b_after) + self.frames[b + bool(b_before) :], a_chars, b_chars


def fill_in_middle(framed: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Turn texts stored by ``frame_texts`` into examples; returns ``EXAMPLES_SCHEMA``.

    ``n`` counts the text's units. The cuts and the form follow from ``seed`` and the doc_id alone. Form ``psm`` is
    ``<P>prefix<S>suffix<M>middle`` and ``spm`` is ``<S>suffix<P>prefix<M>middle``; a ``plain`` text stays as it is:
    an empty one, one that holds a marker, and ``plain_percent`` % of the others. A null doc_id draws like an empty one.
    """

    def transform(batches):
        packer = zstandard.ZstdCompressor(level=1)
        opened = {m: packer.compress(m) for m in MARKERS}
        for batch in batches:
            rows = []
            for doc_id, units, chars, marked, frames in zip(*(c.to_pylist() for c in batch.columns)):
                drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
                n = units[-1]
                if not n or marked or h3 % 100 >= 100 - plain_percent:
                    rows.append((doc_id, n, "plain", None, None, frames))
                    continue
                first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
                prefix, middle, suffix, a, b = FramedText(units, chars, frames).split(first, second, packer.compress)
                parts = {PREFIX: prefix, SUFFIX: suffix, MIDDLE: middle}
                form, order = ("spm", (SUFFIX, PREFIX, MIDDLE)) if h4 % 100 < suffix_first_percent else ("psm", MARKERS)
                rows.append((doc_id, n, form, a, b - a, [f for m in order for f in (opened[m], *parts[m])]))
            if rows:
                yield _batch(rows, EXAMPLES_SCHEMA)

    return framed.mapInArrow(transform, EXAMPLES_SCHEMA)


def read_frames(frames: Iterable[bytes]) -> Iterator[bytes]:
    """The text of frames in their order, one frame at a time."""
    unpacker = zstandard.ZstdDecompressor()
    return (unpacker.decompress(f) for f in frames)


def restored(output: bytes, form: str) -> bytes:
    """The original text of an example, found by the markers in it."""
    if form == "plain":
        return output
    head, _, middle = output.partition(MIDDLE)
    prefix, suffix = head.split(SUFFIX) if form == "psm" else reversed(head.split(PREFIX))
    return prefix.removeprefix(PREFIX) + middle + suffix.removeprefix(SUFFIX)


def with_digests(examples: DataFrame) -> DataFrame:
    """Replace the frames of examples by ``output_sha256`` and ``restored_sha256``, the latter of the text rebuilt."""
    schema = EXAMPLES_SCHEMA.replace("frames array<binary>", "output_sha256 string, restored_sha256 string")

    def digest(batches):
        for batch in batches:
            found = []
            for form, frames in zip(batch.column(2).to_pylist(), batch.column(5).to_pylist()):
                whole, parts = hashlib.sha256(), []
                for part in read_frames(frames):
                    whole.update(part)
                    parts.append(part)
                found.append((whole.hexdigest(), hashlib.sha256(restored(b"".join(parts), form)).hexdigest()))
            digests = [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *digests], names=[f.split()[0] for f in schema.split(", ")])

    return examples.mapInArrow(digest, schema)

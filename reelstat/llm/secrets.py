"""Secrets in texts, also where they are wrapped in encodings.

Three kinds are found: values assigned to names like ``password`` or ``api_key``, access key
ids, and long hexadecimal strings. A worklist then unwraps what may hide more of them:
percent and Unicode escapes are undone over a whole layer; base64 runs are decoded, and gzip or
zlib data in them inflated, all members of it and as often as it was compressed. What is inflated is
read piece by piece, cut where nothing looked for can go on, so short texts that inflate to very long
ones need little memory. Each new layer is scanned and unwrapped in turn until nothing is left; a layer seen before at the same place is not entered again, while copies of
it elsewhere are. Secrets are plain ASCII, so a decoded byte is taken for one character whatever
the encoding, and odd or broken characters next to a secret do not hide it. Every character of a
layer remembers where it comes from, so all finds are spans of the text as given.
"""

from __future__ import annotations

import binascii
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGN, ACCESS, HEX = KINDS = ("assign", "access", "hex")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24
MIN_BASE64 = 16

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(rf"[0-9a-f]{{{MIN_HEX},}}")
_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
_LONG = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_BASE64}}}")
_BREAK = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*")
_BASE64 = re.compile(rf"([A-Za-z0-9+/_-]++(?:{_BREAK.pattern}[A-Za-z0-9+/_-]++)*+)={{0,2}}")
_MARK = re.compile(r"[/_-]")
_TEXT = re.compile(  # UTF-8 without control characters, maybe cut at both ends
    rb"[\x80-\xbf]{0,3}(?:[\t\n\r\x1b\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3})*(?:[\xc2-\xf4][\x80-\xbf]{0,2})?"
)
_EDGE_BYTES = 12
_PACKED = re.compile(rb"\x00*(\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda])")
_MAGIC_BYTES = 3
_PIECE_BYTES = 1 << 12
_INFLATED_BYTES = 1 << 16
_WINDOW_BYTES = 1 << 18
# All that secrets, escapes and base64 over several lines are made of; they end at any other byte.
_JOINED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-%\\:\"' \t\r\n"
_NAME_STARTS = ("passw", "secret", "token", "api")
_HEX_FLAGS = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))
_HEX_RUN = b"\x01" * MIN_HEX

Span = tuple[int, int, str]


def scan(text: str) -> list[Span]:
    """``(start, end, kind)`` of each secret that ``text`` shows as it is, per kind from the left.

    Cheap tests for what each pattern needs spare most texts the patterns themselves.
    """
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAME_STARTS):
        found += [(*m.span(), ASSIGN) for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(*m.span(), ACCESS) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    if _HEX_RUN in text.encode("utf-8", "surrogatepass").translate(_HEX_FLAGS):
        found += [(*m.span(), HEX) for m in _HEX.finditer(text)]
    return found


class _Unpacker:
    """Undoes the compression of data that comes in pieces, and of what is compressed in it.

    Gzip or zlib members may follow each other, with zeros between them. What they say together is
    handed on in windows; a member that is cut short or broken counts as far as it can be read.
    """

    def __init__(self):
        self.member = None
        self.head = b""  # what came since the last member
        self.ended = False
        self.text = bytearray()
        self.enough = _WINDOW_BYTES
        self.inner: list[_Unpacker] = []

    def feed(self, data: bytes) -> Iterator[bytes]:
        while not self.ended:
            if self.member is None:
                self.head = (self.head + data).lstrip(b"\0")
                if len(self.head) < _MAGIC_BYTES:
                    return
                if not _PACKED.match(self.head):
                    self.ended = True
                    return
                self.member, data, self.head = zlib.decompressobj(wbits=47), self.head, b""
                # An inner unpacker between two members takes the new one for its next.
                if all(u.member or u.head for u in self.inner):
                    self.inner.append(_Unpacker())
            try:
                out = self.member.decompress(data, _INFLATED_BYTES)
            except zlib.error:
                self.ended = True
                return
            data = self.member.unconsumed_tail
            yield from self._say(out)
            if self.member.eof:
                data, self.member = self.member.unused_data, None
            if not data and len(out) < _INFLATED_BYTES:
                return

    def _say(self, out: bytes) -> Iterator[bytes]:
        self.text += out
        if len(self.text) >= self.enough:
            cut = len(self.text.rstrip(_JOINED))
            if cut:
                yield bytes(self.text[:cut])
                del self.text[:cut]
            self.enough = max(_WINDOW_BYTES, 2 * len(self.text))
        for unpacker in self.inner:
            yield from unpacker.feed(out)
            if unpacker.ended:
                yield from unpacker.close()
        self.inner = [u for u in self.inner if not u.ended]

    def close(self) -> Iterator[bytes]:
        """What is left once all data has been fed."""
        if self.text:
            yield bytes(self.text)
        for unpacker in self.inner:
            yield from unpacker.close()


def _contents(data: bytes, at: int) -> Iterator[bytes]:
    """What the members from ``at`` on say, and everything compressed in it, however many times over."""
    unpacker = _Unpacker()
    for i in range(at, len(data), _PIECE_BYTES):
        yield from unpacker.feed(data[i : i + _PIECE_BYTES])
        if unpacker.ended:
            break
    yield from unpacker.close()


def _packed_end(data: bytes, at: int) -> int:
    """Where the members that follow each other from ``at`` on end; all of ``data`` if one is broken."""
    while m := _PACKED.match(data, at):
        member, at = zlib.decompressobj(wbits=47), m.start(1)
        while not member.eof:
            piece = data[at : at + _PIECE_BYTES]
            at += len(piece)
            out = piece
            while out and not member.eof:
                try:
                    out = member.decompress(piece, _INFLATED_BYTES)
                except zlib.error:
                    return len(data)
                piece = member.unconsumed_tail
            if at >= len(data) and not member.eof:
                return len(data)
        at -= len(member.unused_data)
    return at


class _Layer:
    """Text with, for each character, the start and end of what it came from in the first text."""

    def __init__(self, text: str, starts: list[int] | range, ends: list[int] | range):
        self.text, self.starts, self.ends = text, starts, ends

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return min(self.starts[start], self.starts[end - 1]), max(self.ends[start], self.ends[end - 1])

    def key(self) -> tuple[bytes, int, int]:
        """A digest of what the layer says, and where; equal keys need no second look."""
        digest = hashlib.blake2b(self.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        return digest, *self.origin(0, len(self.text))


def _unescaped(layer: _Layer) -> _Layer | None:
    """The layer with percent and Unicode escapes undone, if it has any."""
    if "%" not in layer.text and "\\u" not in layer.text:
        return None
    texts, starts, ends, at = [], [], [], 0
    for m in _ESCAPE.finditer(layer.text):
        mark, width = ("%", 3) if m[0][0] == "%" else ("\\u", 6)
        texts += [layer.text[at : m.start()], "".join(chr(int(code, 16)) for code in m[0].split(mark)[1:])]
        starts += [*layer.starts[at : m.start()], *layer.starts[m.start() : m.end() : width]]
        ends += [*layer.ends[at : m.start()], *layer.ends[m.start() + width - 1 : m.end() : width]]
        at = m.end()
    if not texts:
        return None
    return _Layer("".join([*texts, layer.text[at:]]), [*starts, *layer.starts[at:]], [*ends, *layer.ends[at:]])


def _decoded(layer: _Layer) -> Iterator[_Layer]:
    """Layers for each base64 run, which may go on over several lines, inflated where needed.

    Words and paths next to the encoded data look like a part of it. So a run is decoded from each
    of its first four characters, one of which is in step, and finds get the span from the first
    to the last slash, dash, underscore or line break between which the run stands for text.
    """
    if not _LONG.search(layer.text):
        return
    for m in _BASE64.finditer(layer.text):
        if not _LONG.search(layer.text, *m.span()):
            continue
        places, starts, at = [], [0], m.start()
        for gap in _BREAK.finditer(layer.text, *m.span(1)):
            places += range(at, gap.start())
            starts.append(len(places))
            at = gap.end()
        places += range(at, m.end(1))
        run = "".join([layer.text[i] for i in places])
        marks = [i.start() for i in _MARK.finditer(run)]
        ends = sorted({*starts, *marks, len(run)}, reverse=True)
        starts = sorted({*starts, *(i + 1 for i in marks)})
        run = run.replace("-", "+").replace("_", "/")

        def origin(start: int, end: int) -> tuple[int, int]:
            return layer.origin(places[start], m.end() if end >= len(run) else places[end - 1] + 1)

        for step in range(4):
            code = run[step : len(run) - ((len(run) - step) % 4 == 1)]
            data = binascii.a2b_base64(code + "=" * (-len(code) % 4))
            own = [(i, (i - step) * 3 // 4) for i in starts if i % 4 == step and i < len(run)]
            first, a = next(((i, a) for i, a in own if _TEXT.fullmatch(data, a, a + _EDGE_BYTES)), (step, 0))
            cuts = ((i, (i - step) * 3 // 4) for i in ends if i > first)
            last, b = next(((i, b) for i, b in cuts if _TEXT.fullmatch(data, max(a, b - _EDGE_BYTES), b)), (len(run), len(data)))
            (outer_start, outer_end), (start, end) = origin(step, len(run)), origin(first, last)
            yield _Layer(data.decode("latin-1"), [outer_start] * a + [start] * (len(data) - a), [end] * b + [outer_end] * (len(data) - b))
            for i, a in own:
                if not _PACKED.match(data, a):
                    continue
                start, end = origin(i, i - (a - _packed_end(data, a)) * 4 // 3)
                for content in _contents(data, a):
                    yield _Layer(content.decode("latin-1"), [start] * len(content), [end] * len(content))


def _place(span: Span) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """Spans shown by the text itself, and all spans with those found in deeper layers.

    Both are sorted by start, then kind, then end; null text has none.
    """
    if not text:
        return [], []
    base = scan(text)
    layer = _Layer(text, range(len(text)), range(1, len(text) + 1))
    every, seen = set(base), {layer.key()}
    # Each layer with those still to be decoded from it, one of which is held at a time.
    work = [(layer, _decoded(layer))]
    while work:
        layer, deeper = work[-1]
        inner = next(deeper, None)
        if inner is None:
            work.pop()
            inner = _unescaped(layer)
        if inner is None or (key := inner.key()) in seen:
            continue
        seen.add(key)
        every.update((*inner.origin(a, b), kind) for a, b, kind in scan(inner.text))
        work.append((inner, _decoded(inner)))
    return sorted(base, key=_place), sorted(every, key=_place)


def redacted(text: str | None, mark: str = "[{}]") -> str | None:
    """``text`` with every secret, wrapped ones too, replaced by its kind; null stays null."""
    if not text:
        return text
    parts, at = [], 0
    for start, end, kind in find_secrets(text)[1]:
        if start >= at:
            parts += [text[at:start], mark.format(kind)]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_documents(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, the number of plain finds of each kind, ``base`` (those finds) and
    ``spans`` (all finds), listed as ``kind:start:end`` in code points, end exclusive.

    Null and empty texts have no finds; repeated rows are scanned each for itself; other columns
    are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t) for t in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[2] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
            lists = [pa.array([_listed(f[i]) for f in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, *lists], ["doc_id", "n_assign", "n_access", "n_hex", "base", "spans"])

    types = dict(documents.dtypes)
    schema = f"doc_id {types['doc_id']}, n_assign bigint, n_access bigint, n_hex bigint, base string, spans string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with all secrets in ``text`` replaced; every row and column stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([redacted(t) for t in batch.column(at).to_pylist()], pa.string()))

    return documents.mapInArrow(run, documents.schema)

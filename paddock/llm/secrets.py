"""Secrets in texts, also where they are wrapped in layers of encoding.

The text itself is the first layer.  Every layer is searched for secrets, then
unwrapped: URL and Unicode escapes are replaced throughout the layer, and what Base64
runs and compressed streams hold becomes layers of its own, until none is left.  A layer
with the same content from the same place is not searched again, so cycles end.  Each layer knows where its characters come from,
and what is found in it is reported as a span of the original text.

Layers are bytes, so that content need not be text throughout.  All that is searched for
is ASCII; in the original text every other character stands as one question mark, which
keeps positions in code points.  Large content is kept in nameless temporary files, so a
small archive may unpack to any size.
"""

from __future__ import annotations

import binascii
import hashlib
import mmap
import re
import tempfile
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.wordhash import slices

# Each kind of secret: its pattern, the group whose length counts, and the least length.
KINDS = {
    "assign": (re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(b"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(b"[0-9a-f]{16,}"), 0, 16),
}
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
# An escape may itself be escaped any number of times, as in %2541; that is undone in one go.
_ESCAPES = {
    b"%": re.compile(rb"(?:%(?:25)*[0-9A-Fa-f]{2})+"),
    b"\\": re.compile(rb"(?:\\(?:u005[cC])*u[0-9A-Fa-f]{4})+|(?:\\(?:x5[cC])*x[0-9A-Fa-f]{2})+|(?:\\u\{[0-9A-Fa-f]{1,6}\})+"),
    b"&#": re.compile(rb"(?:&#(?:38;#)*[0-9]{1,7};)+|(?:&#(?:[xX]26;#)*[xX][0-9A-Fa-f]{1,6};)+"),
}
_AGAIN = re.compile(rb"(?<=\\)(?:u005[cC](?=u)|x5[cC](?=x))+|(?<=&#)(?:(?:38|[xX]26);#)+")
_BASE64 = re.compile(rb"[A-Za-z0-9+/_-]{22,}={0,2}")     # 22 letters hold the shortest secret
# The same over several lines.  A line that goes on after the letters is prose, unless padding ends them.
_WRAPPED = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++"
                      rb"(?:[\x20\t]*+\r?\n[\x20\t]*+(?=[A-Za-z0-9+/_-]++(?:=|(?![\x20\t]++\S)))[A-Za-z0-9+/_-]++)++={0,2}")
_LINE = re.compile(rb"\S+")
_STANDARD = bytes.maketrans(b"-_", b"+/")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")      # how gzip and zlib streams begin
# Content without either of these holds no secret, however it is encoded.
_PROMISING = re.compile(rb"[\x20-\x7e]{16}|" + _PACKED.pattern)
IN_MEMORY = 16 << 20    # larger content goes to a file
PIECE_BYTES = 1 << 16   # read at a time when unpacking
SPANS = "array<struct<start:int,order:int,end:int,kind:string,base:boolean>>"


class Store:
    """Content under way, in memory or, once it is large, in a file that ends with its last use."""

    def __init__(self):
        self.parts, self.size, self.file = [], 0, None

    def add(self, piece: bytes | memoryview) -> None:
        self.size += len(piece)
        if self.file:
            self.file.write(piece)
            return
        self.parts.append(piece)
        if self.size > IN_MEMORY:
            self.file = tempfile.TemporaryFile()
            self.file.writelines(self.parts)
            self.parts = []

    def content(self) -> bytes | mmap.mmap:
        if not self.file:
            return b"".join(self.parts)
        with self.file:
            self.file.flush()
            return mmap.mmap(self.file.fileno(), 0, access=mmap.ACCESS_READ)


@dataclass
class Layer:
    """Decoded content; ``begins`` and ``origins`` map its stretches to the original.

    A stretch is copied character by character, or stands for one span as a whole.
    """
    text: bytes | mmap.mmap
    begins: list[int]
    origins: list[tuple[int, int, bool]]

    def span(self, start: int, end: int) -> tuple[int, int]:
        a, b = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        low, _, copied = self.origins[a]
        first = low + start - self.begins[a] if copied else low
        low, high, copied = self.origins[b]
        return first, low + end - self.begins[b] if copied else high


def find_secrets(text: bytes | mmap.mmap) -> Iterator[tuple[str, int, int]]:
    """The secrets that stand in a text as they are, kind by kind."""
    lowered = text.lower() if isinstance(text, bytes) else None
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "assign" and lowered is not None and not any(name in lowered for name in _NAMES):
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                yield kind, m.start(), m.end()


def _unescape(sign: bytes, run: bytes) -> bytes:
    if sign == b"%":
        return binascii.unhexlify(b"".join([part[-2:] for part in run.split(b"%")]))
    run = _AGAIN.sub(b"", run)
    base = 10 if sign == b"&#" and run[2] not in b"xX" else 16
    codes = [int(c, base) for c in re.findall(rb"[0-9A-Fa-f]+", re.sub(rb"\\u|\\x|&#[xX]?", b" ", run))]
    return bytes(c if c < 256 else 63 for c in codes)


def _replaced(layer: Layer, sign: bytes, pattern: re.Pattern) -> Layer | None:
    """The layer with one sort of escape decoded, or None where there is none."""
    store, begins, origins, at = Store(), [], [], 0

    def add(piece: bytes | memoryview, origin: tuple[int, int, bool]):
        if piece:
            if not origins or origin[2] or origin != origins[-1]:
                begins.append(store.size)
                origins.append(origin)
            store.add(piece)

    def copy(start: int, end: int):
        while start < end:
            k = bisect_right(layer.begins, start) - 1
            stop = min(end, layer.begins[k + 1] if k + 1 < len(layer.begins) else end)
            low, high, copied = layer.origins[k]
            shift = low + start - layer.begins[k]
            add(memoryview(layer.text)[start:stop], (shift, shift + stop - start, True) if copied else (low, high, False))
            start = stop

    for m in pattern.finditer(layer.text):
        copy(at, m.start())
        add(_unescape(sign, m[0]), (*layer.span(m.start(), m.end()), False))
        at = m.end()
    if not at:
        return None
    copy(at, len(layer.text))
    return Layer(store.content(), begins, origins)


def _base64(text: bytes | mmap.mmap, start: int, end: int, before: int) -> bytes | mmap.mmap:
    """The bytes that Base64 letters stand for, as if ``before`` others preceded them."""
    store, letters = Store(), b"A" * before
    for at in range(start, end, PIECE_BYTES):
        letters += text[at:min(at + PIECE_BYTES, end)].translate(_STANDARD, b"\r\n\t =")
        whole = len(letters) // 4 * 4
        store.add(binascii.a2b_base64(letters[:whole]))
        letters = letters[whole:]
    if len(letters) > 1:
        store.add(binascii.a2b_base64(letters + b"=" * (4 - len(letters))))
    return store.content()


def _decoded(layer: Layer, run: re.Match) -> Iterator[Layer]:
    """What a Base64 run holds, at each of the four alignments.

    Other letters, as of a path, may stand before the encoded content.  Each line of
    the run is a stretch of its own.
    """
    for before in range(4):
        data = _base64(layer.text, run.start(), run.end(), before)
        if not _PROMISING.search(data):
            continue
        begins, origins = [], []
        for line in _LINE.finditer(layer.text, run.start(), run.end()):
            origin = (*layer.span(line.start(), line.end()), False)
            if not origins or origin != origins[-1]:
                begins.append(-(-3 * before // 4) if begins else 0)
                origins.append(origin)
            before += line.end() - line.start()
        yield Layer(data, begins, origins)


def _inflated(data: bytes | mmap.mmap, at: int) -> tuple[bytes | mmap.mmap, int | None]:
    """All that a compressed stream holds, with the gzip members that follow it, and where it ends.

    Of a damaged stream, what comes before the damage; its end is None.
    """
    store, stream = Store(), zlib.decompressobj(47)
    while True:
        if stream.eof:
            at -= len(stream.unused_data)
            if data[at:at + 3] != b"\x1f\x8b\x08":
                return store.content(), at
            stream = zlib.decompressobj(47)
        piece = stream.unconsumed_tail
        if not piece:
            piece = data[at:at + PIECE_BYTES]
            at += len(piece)
        try:
            content = stream.decompress(piece, IN_MEMORY)
        except zlib.error:
            return store.content(), None
        store.add(content)
        if not piece and not content and not stream.eof:
            return store.content(), None


def _unpacked(layer: Layer) -> Iterator[Layer]:
    """What the compressed streams in a layer hold."""
    start = _PACKED.search(layer.text)
    while start:
        content, end = _inflated(layer.text, start.start())
        if _PROMISING.search(content):
            yield Layer(content, [0], [(*layer.span(start.start(), end or len(layer.text)), False)])
        start = _PACKED.search(layer.text, end or start.start() + 1)


def _opened(layer: Layer, packed: bool) -> Iterator[Layer]:
    """The layers right under one, each made when it is asked for."""
    for sign, pattern in _ESCAPES.items():
        new = layer.text.find(sign) >= 0 and _replaced(layer, sign, pattern)
        if new and new.text:
            yield new
    for pattern in (_BASE64, _WRAPPED):
        for run in pattern.finditer(layer.text):
            yield from _decoded(layer, run)
    if packed:
        yield from _unpacked(layer)


def scan(text: str) -> list[tuple[int, int, int, str, bool]]:
    """All spans of secrets: start, order of the kind, end, kind, and whether it stands there plainly."""
    if not text:
        return []
    first = Layer(text.encode("ascii", "replace"), [0], [(0, len(text), True)])
    plain = set(find_secrets(first.text))
    found = set(plain)
    seen = set()
    work = [_opened(first, packed=False)]
    while work:
        layer = next(work[-1], None)
        if not layer:
            work.pop()
            continue
        key = (hashlib.blake2b(layer.text).digest(), *layer.begins, *layer.origins)
        if key not in seen:
            seen.add(key)
            found.update((kind, *layer.span(start, end)) for kind, start, end in find_secrets(layer.text))
            work.append(_opened(layer, packed=True))
    order = list(KINDS)
    return sorted((start, order.index(kind), end, kind, (kind, start, end) in plain) for kind, start, end in found)


def redact(text: str | None, spans: list[tuple], mask: str = "[secret]") -> str | None:
    """The text with every span replaced; spans that overlap are replaced as one."""
    parts, at = [], 0
    for start, _, end, *_ in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:] if spans else text


def scan_secrets(docs: DataFrame, *keep_columns: str) -> DataFrame:
    """Find secrets in every whole text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, the columns named in
    ``keep_columns``, ``spans`` (code points, end exclusive, in order) and
    ``redacted``, the text without its secrets.  A null or empty text has no spans and
    stays as it is.
    """
    columns = list(dict.fromkeys(["doc_id", *keep_columns]))
    frame = docs.select(*columns, *([] if "text" in columns else ["text"]))

    def run(batches):
        kind = pa.list_(pa.struct([("start", pa.int32()), ("order", pa.int32()), ("end", pa.int32()),
                                   ("kind", pa.string()), ("base", pa.bool_())]))
        names = ("start", "order", "end", "kind", "base")
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = batch.column("text").to_pylist()
                spans = [scan(t or "") for t in texts]
                yield pa.record_batch([*(batch.column(c) for c in columns),
                                       pa.array([[dict(zip(names, s)) for s in found] for found in spans], kind),
                                       pa.array([redact(t, s) for t, s in zip(texts, spans)], pa.string())],
                                      [*columns, "spans", "redacted"])

    schema = ", ".join(f"`{c}` {frame.schema[c].dataType.simpleString()}" for c in columns)
    return frame.mapInArrow(run, f"{schema}, spans {SPANS}, redacted string")


def span_text(spans):
    """Spans as one string, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

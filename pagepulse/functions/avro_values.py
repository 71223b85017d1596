"""Avro values of any schema, one at a time: for types that the decoder of whole batches doesn't know.

Records and maps become :class:`Entries`, which keep order and repeated keys.
"""

from __future__ import annotations

import base64
import json
import struct
from collections.abc import Callable
from typing import Any

from pagepulse.functions.avro import HEADER_BYTES, AvroError


class Entries(tuple):
    """Key and value pairs of a record or map, as written."""


def as_json(value: Any) -> str:
    """A decoded value as JSON text without white space; bytes become base64."""
    if isinstance(value, Entries):
        return "{" + ",".join(f"{json.dumps(key, ensure_ascii=False)}:{as_json(item)}" for key, item in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(as_json, value)) + "]"
    if isinstance(value, bytes):
        value = base64.b64encode(value).decode()
    return json.dumps(value, ensure_ascii=False)


class _Bytes:
    def __init__(self, data: bytes, at: int):
        self.data, self.at = data, at

    def take(self, size: int) -> bytes:
        if not 0 <= size <= len(self.data) - self.at:
            raise AvroError("too few bytes")
        self.at += size
        return self.data[self.at - size:self.at]

    def number(self, bits: int = 64) -> int:
        found = 0
        for shift in range(0, bits, 7):
            byte = self.take(1)[0]
            found |= (byte & 0x7F) << shift
            if byte < 0x80:
                break
        if byte >= 0x80 or found >> bits:
            raise AvroError("a number beyond its type")
        return (found >> 1) ^ -(found & 1)

    def text(self) -> str:
        try:
            return self.take(self.number()).decode("utf-8")
        except UnicodeDecodeError as error:
            raise AvroError("not UTF-8") from error

    def truth(self) -> bool:
        byte = self.take(1)[0]
        if byte > 1:
            raise AvroError("neither true nor false")
        return byte == 1


Reader = Callable[[_Bytes], Any]
_SIMPLE: dict[str, Reader] = {
    "null": lambda data: None, "boolean": _Bytes.truth, "int": lambda data: data.number(32), "long": _Bytes.number,
    "float": lambda data: struct.unpack("<f", data.take(4))[0], "double": lambda data: struct.unpack("<d", data.take(8))[0],
    "bytes": lambda data: data.take(data.number()), "string": _Bytes.text,
}


def _chosen(data: _Bytes, options: list) -> Any:
    number = data.number()
    if not 0 <= number < len(options):
        raise AvroError("no such branch or symbol")
    return options[number]


def _items(read: Reader) -> Reader:
    """A list in blocks; a negative count is followed by the block's size in bytes."""
    def items(data: _Bytes) -> list:
        found: list = []
        while count := data.number():
            if count < 0:
                data.number()
            found += (read(data) for _ in range(abs(count)))
        return found
    return items


def reader(schema: Any, named: dict[str, Reader] | None = None, namespace: str = "") -> Reader:
    """The function that reads a value of a parsed schema."""
    named = {} if named is None else named
    if isinstance(schema, list):
        branches = [reader(branch, named, namespace) for branch in schema]
        return lambda data: _chosen(data, branches)(data)
    if isinstance(schema, str):
        if schema in _SIMPLE:
            return _SIMPLE[schema]
        # Types may refer to themselves, so they are looked up when they are read.
        return lambda data: (named.get(f"{namespace}.{schema}") or named[schema])(data)
    kind = schema["type"]
    if kind == "array":
        return _items(reader(schema["items"], named, namespace))
    if kind == "map":
        value = reader(schema["values"], named, namespace)
        entries = _items(lambda data: (data.text(), value(data)))
        return lambda data: Entries(entries(data))
    if kind not in ("record", "enum", "fixed"):
        return reader(kind, named, namespace)
    namespace = schema["name"].rpartition(".")[0] or schema.get("namespace", namespace)
    if kind == "enum":
        read: Reader = lambda data: _chosen(data, schema["symbols"])
    elif kind == "fixed":
        read = lambda data: data.take(schema["size"])
    else:
        fields = [(field["name"], reader(field["type"], named, namespace)) for field in schema["fields"]]
        read = lambda data: Entries((name, field(data)) for name, field in fields)
    name = schema["name"].rpartition(".")[2]
    named[f"{namespace}.{name}"] = named[name] = read
    return read


def read_framed(value: bytes, read: Reader) -> Any:
    """The value behind a registry header; raises AvroError unless the bytes are exactly one."""
    data = _Bytes(value, HEADER_BYTES)
    found = read(data)
    if data.at != len(value):
        raise AvroError("bytes left over")
    return found

"""Avro binary encoding for flat records, as framed by a schema registry.

A framed value is a zero byte, the writer schema's id as four big-endian
bytes, then the record in Avro's binary encoding: ints and longs as zig-zag
varints, strings and bytes as a length then the bytes, unions as the branch
index then the value, fields in schema order.

Encoding is a Spark column expression (hex arithmetic on the JVM side), so
publishing results never leaves the JVM. Decoding takes an Arrow batch of
values at once: it keeps each value's position in one vector and advances all
of them field by field.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, DataType, DoubleType, FloatType,
                               IntegerType, LongType, StringType)

MAGIC_BYTE = 0
HEADER_BYTES = 5

_PRIMITIVES: dict[str, DataType] = {
    "boolean": BooleanType(), "int": IntegerType(), "long": LongType(),
    "float": FloatType(), "double": DoubleType(), "bytes": BinaryType(), "string": StringType(),
}


class AvroError(ValueError):
    """The bytes are not one record of the schema."""


# The type of fields that hold nested values, or one of several types: they are decoded to JSON text.
AS_JSON = "json"


def record_fields(schema_json: str) -> list[tuple[str, object]]:
    """(name, type) of each field of a record schema, in order.

    A type is a primitive name, a list of null and a primitive name (a union),
    or AS_JSON for all others.
    """
    schema = json.loads(schema_json)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    return [(field["name"], _field_type(field["type"])) for field in schema["fields"]]


def _field_type(ftype) -> object:
    if isinstance(ftype, list):
        branches = [_field_type(branch) for branch in ftype if branch != "null"]
        if len(branches) != 1 or branches[0] == AS_JSON:
            return AS_JSON
        return ["null" if branch == "null" else branches[0] for branch in ftype]
    if isinstance(ftype, dict):
        ftype = ftype["type"]
    return ftype if isinstance(ftype, str) and ftype in _PRIMITIVES else AS_JSON


def spark_type(ftype) -> DataType:
    """The Spark type of a field: a union with null takes its other branch's type."""
    if isinstance(ftype, list):
        ftype = next(b for b in ftype if b != "null")
    return StringType() if ftype == AS_JSON else _PRIMITIVES[ftype]


# ---- decoding (Arrow batches, on executors) ----

class _Values:
    """Framed values side by side, each read up to its position.

    Reading a field yields its Arrow array; a value that turns out malformed
    leaves ``good`` and is null from then on.
    """

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)
        self.position, self.end = bounds[:-1] + HEADER_BYTES, bounds[1:]
        self.good = self.position <= self.end

    def _drop(self, rows: np.ndarray) -> None:
        self.good[rows] = False

    def _fitting(self, rows: np.ndarray, sizes) -> np.ndarray:
        """The rows with at least ``sizes`` bytes left; others are malformed."""
        fits = (sizes >= 0) & (sizes <= self.end[rows] - self.position[rows])
        self._drop(rows[~fits])
        return rows[fits]

    def varints(self, rows: np.ndarray, bits: int = 64) -> np.ndarray:
        """Numbers of at most ``bits`` bits at the rows' positions, for all values (0 elsewhere)."""
        found = np.zeros(len(self.good), np.uint64)
        for shift in range(0, bits, 7):
            rows = self._fitting(rows, np.int64(1))
            byte = self.data[self.position[rows]]
            self.position[rows] += 1
            found[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            if bits - shift < 7:
                self._drop(rows[byte >= 1 << (bits - shift)])
            rows = rows[byte >= 0x80]
        return (found >> np.uint64(1)).view(np.int64) ^ -(found & np.uint64(1)).view(np.int64)

    def read(self, ftype, rows: np.ndarray) -> pa.Array:
        """The field of type ``ftype`` of the given rows, null for others."""
        rows = rows[self.good[rows]]
        if isinstance(ftype, list):
            branch = self.varints(rows)
            self._drop(rows[(branch[rows] < 0) | (branch[rows] >= len(ftype))])
            value_type = next((b for b in ftype if b != "null"), "null")
            return self.read(value_type, rows[branch[rows] == ftype.index(value_type)])
        if ftype == "null":
            return pa.nulls(len(self.good))
        if ftype in ("int", "long"):
            out = self.varints(rows, 32 if ftype == "int" else 64)
            out = out.astype(np.int32) if ftype == "int" else out
        elif ftype in ("string", "bytes"):
            return self._strings(rows, ftype == "string")
        else:
            dtype = np.dtype({"boolean": np.uint8, "float": "<f4", "double": "<f8"}[ftype])
            rows = self._fitting(rows, np.int64(dtype.itemsize))
            out = np.zeros(len(self.good), dtype)
            raw = self.data[self.position[rows][:, None] + np.arange(dtype.itemsize)]
            out[rows] = raw.reshape(-1).view(dtype)
            self.position[rows] += dtype.itemsize
            if ftype == "boolean":
                self._drop(rows[out[rows] > 1])
                out = out == 1
        absent = np.ones(len(self.good), bool)
        absent[rows] = ~self.good[rows]
        return pa.array(out, mask=absent)

    def _strings(self, rows: np.ndarray, is_text: bool) -> pa.Array:
        lengths = self.varints(rows)
        rows = rows[self.good[rows]]
        rows = self._fitting(rows, lengths[rows])
        sizes = np.zeros(len(self.good), np.int64)
        sizes[rows] = lengths[rows]
        offsets = np.concatenate((np.zeros(1, np.int64), np.cumsum(sizes)))
        raw = self.data[np.arange(offsets[-1]) + np.repeat(self.position - offsets[:-1], sizes)]
        self.position = self.position + sizes
        present = np.zeros(len(self.good), bool)
        present[rows] = True
        out = pa.Array.from_buffers(pa.large_binary(), len(present), [
            pa.py_buffer(np.packbits(present, bitorder="little")), pa.py_buffer(offsets), pa.py_buffer(raw)])
        if not is_text:
            return out.cast(pa.binary())
        bad = _not_utf8(out)
        if bad:
            self._drop(np.array(bad))
            present[bad] = False
            out = pc.if_else(pa.array(present), out, pa.scalar(None, out.type))
        return out.cast(pa.string())


def _not_utf8(values: pa.Array, first: int = 0) -> list[int]:
    """Places of values that are not UTF-8, found by halving."""
    try:
        values.cast(pa.large_string())
        return []
    except pa.ArrowInvalid:
        if len(values) == 1:
            return [first]
        half = len(values) // 2
        return _not_utf8(values[:half], first) + _not_utf8(values[half:], first + half)


def decode_values(values: pa.Array, fields: Sequence[tuple[str, object]]) -> tuple[pa.Array, dict[str, pa.Array]]:
    """Decode framed values of one schema: which are exactly one record, and their fields.

    Fields of malformed values are null. ``values`` holds no nulls.
    """
    state = _Values(values)
    everything = np.arange(len(values))
    columns = {name: state.read(ftype, everything) for name, ftype in fields}
    good = pa.array(state.good & (state.position == state.end))
    return good, {name: pc.if_else(good, column, pa.scalar(None, column.type)) for name, column in columns.items()}


def decode_body(value: bytes, fields: Sequence[tuple[str, object]]) -> dict:
    """Decode one framed value; raise AvroError unless it is exactly one record."""
    good, columns = decode_values(pa.array([value], pa.binary()), fields)
    if not good[0].as_py():
        raise AvroError("not one record of the schema")
    return {name: column[0].as_py() for name, column in columns.items()}


# ---- encoding (Spark column expressions) ----

def _zigzag(n: Column) -> Column:
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _varint_length(zigzagged: Column) -> Column:
    """Bytes in the varint of a zig-zagged long: one per started group of 7 bits."""
    length = F.lit(1)
    for k in range(1, 10):
        length = length + F.when(F.shiftrightunsigned(zigzagged, 7 * k) != 0, 1).otherwise(0)
    return length


def _varint_hex(z: Column, length: Column) -> Column:
    """Hex of the varint of zig-zagged ``z`` whose byte count is ``length``.

    Byte ``k`` holds bits ``7k`` to ``7k + 6``, with the high bit set on all
    but the last byte. A ``transform`` over the byte numbers keeps the
    expression small whatever the width, so planning and code generation
    stay cheap.
    """
    def one(k: Column) -> Column:
        low = F.call_function("shiftrightunsigned", z, k * 7).bitwiseAND(F.lit(0x7F))
        high = F.when(k < length - 1, F.lit(0x80)).otherwise(F.lit(0))
        return F.lpad(F.hex(low.bitwiseOR(high)), 2, "0")

    return F.array_join(F.transform(F.sequence(F.lit(0), length - 1), one), "")


def _varint_of(value: Column) -> Column:
    z = _zigzag(value)
    return _varint_hex(z, _varint_length(z))


def _value_hex(col: Column, ftype) -> Column:
    if isinstance(ftype, list):
        others = [b for b in ftype if b != "null"]
        if "null" not in ftype or len(others) != 1:
            raise ValueError(f"unsupported union {ftype!r}")
        null_index, value_index = ftype.index("null"), ftype.index(others[0])
        return F.when(col.isNull(), F.lit(f"{2 * null_index:02X}")).otherwise(
            F.concat(F.lit(f"{2 * value_index:02X}"), _value_hex(col, others[0])))
    if ftype in ("int", "long"):
        return _varint_of(col)
    if ftype == "boolean":
        return F.when(col, F.lit("01")).otherwise(F.lit("00"))
    if ftype == "string":
        raw = F.encode(col, "UTF-8")
    elif ftype == "bytes":
        raw = col
    else:
        raise ValueError(f"encoding {ftype!r} is not supported")
    return F.concat(_varint_of(F.octet_length(raw)), F.hex(raw))


def with_framed_value(df: DataFrame, out: str, schema_id: int,
                      fields: Sequence[tuple[str, object]], columns: dict[str, Column]) -> DataFrame:
    """Add ``out``, the framed value, computing it in stages.

    Each numeric field's zig-zag value and varint length become columns of
    their own first, so the final expression refers to them instead of
    repeating their arithmetic.
    """
    staged = df
    body = []
    for i, (name, ftype) in enumerate(fields):
        col = columns[name]
        if ftype in ("int", "long"):
            staged = staged.withColumn(f"_z{i}", _zigzag(col))
            staged = staged.withColumn(f"_n{i}", _varint_length(F.col(f"_z{i}")))
            body.append(_varint_hex(F.col(f"_z{i}"), F.col(f"_n{i}")))
        elif ftype in ("string", "bytes"):
            raw = F.encode(col, "UTF-8") if ftype == "string" else col
            staged = staged.withColumn(f"_r{i}", raw)
            staged = staged.withColumn(f"_z{i}", _zigzag(F.octet_length(f"_r{i}")))
            staged = staged.withColumn(f"_n{i}", _varint_length(F.col(f"_z{i}")))
            body.append(F.concat(_varint_hex(F.col(f"_z{i}"), F.col(f"_n{i}")),
                                 F.hex(F.col(f"_r{i}"))))
        else:
            body.append(_value_hex(col, ftype))
    header = F.lit(f"{MAGIC_BYTE:02X}{schema_id:08X}")
    helpers = [c for c in staged.columns if c not in df.columns]
    return staged.withColumn(out, F.unhex(F.concat(header, *body))).drop(*helpers)


def framed_value(schema_id: int, fields: Sequence[tuple[str, object]],
                 columns: dict[str, Column]) -> Column:
    """The framed Avro value of a record whose fields come from ``columns``."""
    header = F.lit(f"{MAGIC_BYTE:02X}{schema_id:08X}")
    body = [_value_hex(columns[name], ftype) for name, ftype in fields]
    return F.unhex(F.concat(header, *body))

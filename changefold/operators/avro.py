"""Schema-framed Avro values: ``0x00``, a 4-byte big-endian schema id, a body.

Encoding is built from Spark expressions: a string column holds the Avro bytes of
each part, so that strings go in as they are, and becomes binary at the end.
Decoding a varint-delimited body needs a position cursor that SQL
expressions cannot carry, so it runs as an Arrow-batched ``mapInArrow`` over
Spark partitions, with a small reader for the Avro types the topics use
(records, long/int, string, boolean, null unions, maps and arrays).

Writer schemas come from the registry table as ``{schema_id: schema_json}``;
the registry is a handful of rows, read once per job.
"""

from __future__ import annotations

import json
import struct as _struct

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAGIC = 0
# Values decoded at once: their Python objects take some 20 times as much memory.
DECODED_BYTES = 1 << 20


# ---------------------------------------------------------------- registry


def load_registry(registry: DataFrame) -> dict[int, dict]:
    """``{schema_id: parsed schema}`` from a registry table (a fixed, tiny table)."""
    return {int(r.schema_id): json.loads(r.schema) for r in registry.select("schema_id", "schema").collect()}


def _norm(t):
    return {"type": t} if isinstance(t, str) else t


def _is_nullable_union(t) -> bool:
    return isinstance(t, list) and "null" in t


def _non_null(t):
    return [b for b in t if b != "null"][0]


def spark_type(t) -> T.DataType:
    """The Spark type of an Avro type (nullable unions map to their branch)."""
    if isinstance(t, list):
        return spark_type(_non_null(t))
    t = _norm(t)
    kind = t["type"]
    if isinstance(kind, (dict, list)):
        return spark_type(kind)
    return {
        "long": T.LongType(),
        "int": T.IntegerType(),
        "string": T.StringType(),
        "boolean": T.BooleanType(),
        "bytes": T.BinaryType(),
        "double": T.DoubleType(),
        "float": T.FloatType(),
    }.get(kind) or {
        "map": lambda: T.MapType(T.StringType(), spark_type(t["values"])),
        "array": lambda: T.ArrayType(spark_type(t["items"])),
        "record": lambda: T.StructType([T.StructField(f["name"], spark_type(f["type"])) for f in t["fields"]]),
    }[kind]()


# ---------------------------------------------------------------- encoding


def _bytes_text(hex_digits: Column) -> Column:
    """The bytes given in hex as a string column; Spark keeps them as they are."""
    return F.unhex(hex_digits).cast("string")


def _length_text(n: Column) -> Column:
    """The varint of a length or count: one byte (2n) below 64, which
    nearly every string and map here is, else the general form."""
    return F.coalesce(F.get(F.array(*[F.lit(chr(2 * i)) for i in range(64)]), n), _bytes_text(_varint_hex(n, 5)))


def _varint_hex(n: Column, max_bytes: int = 10) -> Column:
    """Hex of the zig-zag varint of a long column (``max_bytes`` 5 suffices for
    lengths and counts, which are non-negative ints)."""
    n = n.cast("long")
    z = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    parts = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(z, 7 * i)
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0
        byte = (rest.bitwiseAND(F.lit(0x7F))).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        cell = F.lpad(F.hex(byte), 2, "0")
        parts.append(cell if i == 0 else F.when(rest != 0, cell).otherwise(F.lit("")))
    return F.concat(*parts)


def _string_text(s: Column) -> Column:
    return F.concat(_length_text(F.octet_length(s)), s)


def _value_text(c: Column, t) -> Column:
    if isinstance(t, list):
        if len(t) != 2 or "null" not in t:
            raise ValueError(f"unsupported union {t}")
        null_ix = t.index("null")
        branch = _non_null(t)
        return F.when(c.isNull(), F.lit(chr(2 * null_ix))).otherwise(
            F.concat(F.lit(chr(2 * (1 - null_ix))), _value_text(c, branch))
        )
    t = _norm(t)
    kind = t["type"]
    if isinstance(kind, (dict, list)):
        return _value_text(c, kind)
    if kind in ("long", "int"):
        return _bytes_text(_varint_hex(c))
    if kind == "string":
        return _string_text(c)
    if kind == "bytes":
        return F.concat(_length_text(F.octet_length(c)), c.cast("string"))
    if kind == "boolean":
        return F.when(c, F.lit("\x01")).otherwise(F.lit("\x00"))
    if kind == "record":
        return F.concat(*[_value_text(c[f["name"]], f["type"]) for f in t["fields"]])
    if kind == "map":
        body = F.array_join(
            F.transform(
                F.map_entries(c), lambda e: F.concat(_string_text(e["key"]), _value_text(e["value"], t["values"]))
            ),
            "",
        )
        return F.when(F.size(c) == 0, F.lit("\x00")).otherwise(F.concat(_length_text(F.size(c)), body, F.lit("\x00")))
    if kind == "array":
        body = F.array_join(F.transform(c, lambda e: _value_text(e, t["items"])), "")
        return F.when(F.size(c) == 0, F.lit("\x00")).otherwise(F.concat(_length_text(F.size(c)), body, F.lit("\x00")))
    raise ValueError(f"unsupported Avro type {kind}")


def missing_required(record: Column, schema: dict) -> Column:
    """Sorted names of top-level fields that are null but not nullable in ``schema``."""
    required = sorted(f["name"] for f in schema["fields"] if not _is_nullable_union(f["type"]))
    return F.array_compact(F.array(*[F.when(record[n].isNull(), F.lit(n)) for n in required]))


def encode_framed(record: Column, schema_id: int, schema: dict) -> Column:
    """Framed Avro bytes of struct ``record``; null stays null (a delete).

    The caller must make sure required fields are set (see ``missing_required``).
    """
    header = f"{MAGIC:02X}{schema_id:08X}"
    return F.when(record.isNull(), F.lit(None).cast("binary")).otherwise(
        F.concat(_bytes_text(F.lit(header)), _value_text(record, schema)).cast("binary")
    )


def encode_checked(record: Column, schema_id: int, schema: dict, permissive: bool) -> tuple[Column, Column]:
    """``(value, error)`` for ``record``: a record missing required fields cannot
    be written; it fails the job, or in permissive mode gets a null value and an
    error naming the fields."""
    missing = missing_required(record, schema)
    bad = record.isNotNull() & (F.size(missing) > 0)
    error = F.when(bad, F.concat(F.lit("null in required field: "), F.array_join(missing, ",")))
    if not permissive:
        value = F.when(bad, F.raise_error(error).cast("binary")).otherwise(encode_framed(record, schema_id, schema))
        return value, F.lit(None).cast("string")
    return F.when(bad, F.lit(None).cast("binary")).otherwise(encode_framed(record, schema_id, schema)), error


def frame_schema_id(value: Column) -> Column:
    """Bytes 2-5 of a framed value as an int, null when shorter than 5 bytes."""
    return F.when(
        F.octet_length(value) >= 5, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long").cast("int")
    )


# ---------------------------------------------------------------- decoding


class _Truncated(Exception):
    pass


class _Reader:
    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes, pos: int):
        self.buf, self.pos = buf, pos

    def long(self) -> int:
        shift = result = 0
        while True:
            if self.pos >= len(self.buf):
                raise _Truncated()
            b = self.buf[self.pos]
            self.pos += 1
            result |= (b & 0x7F) << shift
            if not b & 0x80:
                return (result >> 1) ^ -(result & 1)
            shift += 7
            if shift > 63:
                raise ValueError("varint too long")

    def raw(self, n: int) -> bytes:
        if n < 0:
            raise ValueError("negative length")
        if self.pos + n > len(self.buf):
            raise _Truncated()
        out = self.buf[self.pos : self.pos + n]
        self.pos += n
        return out

    def text(self) -> str:
        buf, start = self.buf, self.pos + 1
        if start > len(buf) or buf[start - 1] & 0x81:  # not a length in one byte
            return self.raw(self.long()).decode("utf-8")
        self.pos = start + (buf[start - 1] >> 1)
        if self.pos > len(buf):
            raise _Truncated()
        return buf[start : self.pos].decode("utf-8")

    def read(self, t):
        if isinstance(t, list):
            ix = self.long()
            if not 0 <= ix < len(t):
                raise ValueError("bad union index")
            return self.read(t[ix])
        t = _norm(t)
        kind = t["type"]
        if isinstance(kind, (dict, list)):
            return self.read(kind)
        if kind == "null":
            return None
        if kind in ("long", "int"):
            return self.long()
        if kind == "string":
            return self.text()
        if kind == "bytes":
            return self.raw(self.long())
        if kind == "boolean":
            return self.raw(1) != b"\x00"
        if kind == "double":
            return _struct.unpack("<d", self.raw(8))[0]
        if kind == "float":
            return _struct.unpack("<f", self.raw(4))[0]
        if kind == "record":
            return {f["name"]: self.read(f["type"]) for f in t["fields"]}
        if kind in ("map", "array"):
            out = [] if kind == "array" else {}
            texts = t.get("values") == "string"
            while True:
                n = self.long()
                if n == 0:
                    return out
                if n < 0:
                    n = -n
                    self.long()  # block size in bytes
                for _ in range(n):
                    if kind == "array":
                        out.append(self.read(t["items"]))
                    else:
                        k = self.text()
                        out[k] = self.text() if texts else self.read(t["values"])
        raise ValueError(f"unsupported Avro type {kind}")


def decode_value(value: bytes | None, registry: dict[int, dict]):
    """``(schema_id, record or None, error or None)`` for one framed value."""
    if value is None:
        return None, None, None
    if len(value) < 5:
        return None, None, "too short for a frame"
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if value[0] != MAGIC:
        return sid, None, "bad magic byte"
    schema = registry.get(sid)
    if schema is None:
        return sid, None, "unknown schema id"
    r = _Reader(value, 5)
    try:
        rec = r.read(schema)
    except _Truncated:
        return sid, None, "truncated body"
    except (ValueError, UnicodeDecodeError) as e:
        return sid, None, f"malformed body: {e}"
    if r.pos != len(value):
        return sid, None, "trailing bytes after record"
    return sid, rec, None


def _arrow_value(v, t: T.DataType):
    if v is None:
        return None
    if isinstance(t, T.MapType):
        return list(v.items())
    return v


def parts_by_size(batch, column: str, size: int = DECODED_BYTES):
    """Consecutive parts of an Arrow batch whose binary ``column`` holds up to ``size`` bytes, or one row that is larger."""
    import numpy as np
    import pyarrow.compute as pc

    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = done = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def decode_framed(
    df: DataFrame,
    registry: dict[int, dict],
    fields: list[tuple[str, T.DataType]],
    value_col: str = "value",
    reader: dict | None = None,
) -> DataFrame:
    """Adds ``schema_id``, ``deleted``, the requested ``fields`` and ``error``.

    Without ``reader``, fields are read by name from the writer's own record
    (null where the writer lacks one).  With a ``reader`` schema, the record is
    resolved to it: missing reader fields take their default, extra writer
    fields are dropped, and a reader field with no default that the writer
    lacks is an error.  Deleted (null) values get ``deleted`` true.
    """
    import pyarrow as pa

    keep = [c for c in df.columns]
    out_schema = T.StructType(
        [f for f in df.schema.fields]
        + [T.StructField("schema_id", T.IntegerType()), T.StructField("deleted", T.BooleanType())]
        + [T.StructField(n, t) for n, t in fields]
        + [T.StructField("error", T.StringType())]
    )
    defaults = {}
    if reader is not None:
        defaults = {f["name"]: f for f in reader["fields"]}

    def resolve(rec: dict):
        if reader is None:
            return [rec.get(n) for n, _ in fields], None
        vals = []
        for n, _ in fields:
            if n in rec:
                vals.append(rec[n])
            elif n in defaults and "default" in defaults[n]:
                vals.append(defaults[n]["default"])
            else:
                return None, f"reader field {n} has no default"
        return vals, None

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        for batch in (part for whole in batches for part in parts_by_size(whole, value_col)):
            values = batch.column(value_col).to_pylist()
            sids, deleted, errs = [], [], []
            cols = [[] for _ in fields]
            for v in values:
                sid, rec, err = decode_value(v, registry)
                vals = None
                if rec is not None:
                    vals, err = resolve(rec)
                sids.append(sid)
                deleted.append(v is None)
                errs.append(err)
                for i, (_, t) in enumerate(fields):
                    cols[i].append(_arrow_value(vals[i], t) if vals else None)
            arrays = [batch.column(c) for c in keep]
            arrays.append(pa.array(sids, pa.int32()))
            arrays.append(pa.array(deleted, pa.bool_()))
            for i, f in enumerate(fields):
                arrays.append(pa.array(cols[i], arrow_schema.field(f[0]).type))
            arrays.append(pa.array(errs, pa.string()))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)

"""Encode and decode the topic's wire format: one envelope as a headerless Avro datum of ``AVRO_SCHEMA``.

Spark's own Avro functions need a jar that is not part of the distribution, so the encoder and decoder are
vectorized Arrow UDFs specific to this schema.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeworks import schemas
from tapeworks.functions.payload_reader import decode_batch as _decode_batch
from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The binary encoding depends on field order and union branch order. Null is branch 1 of `c`, but branch 0 of a code.
AVRO_SCHEMA = """{"type": "record", "name": "Envelope", "fields": [
  {"name": "data", "type": {"type": "array", "items": {"type": "record", "name": "Trade", "fields": [
    {"name": "c", "type": [{"type": "array", "items": ["null", "string"]}, "null"]},
    {"name": "s", "type": "string"},
    {"name": "p", "type": "float"},
    {"name": "t", "type": "long"},
    {"name": "v", "type": "float"}]}}},
  {"name": "type", "type": "string"}]}"""

_UNION_BRANCH_0 = _END_OF_LIST = b"\x00"
_UNION_BRANCH_1 = b"\x02"


def encode_payload(data: Column, msg_type: Column) -> Column:
    """Encode an envelope whose trades have all required fields. Returns null if ``data`` or ``msg_type`` is null.

    Lists are written as a single block and NaN is canonicalized, so equal envelopes produce identical bytes.
    """
    return F.arrow_udf(_encode_batch, "binary")(
        data.cast(schemas.WIRE_TRADES), msg_type
    )


def decode_payload(value: Column) -> Column:
    """Decode the envelope at the start of a value. Returns null if it is null, truncated or corrupt."""
    # Marked nondeterministic so that a filter on the result does not make the optimiser evaluate the UDF twice.
    return F.arrow_udf(_decode_batch, schemas.ENVELOPE).asNondeterministic()(value)


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _write_longs(values: pa.Array) -> pa.Array:
    """Encode zigzag varints: seven bits per byte, lowest first, with the continuation bit on all bytes but the last."""
    signed = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bytes = max(1, -(-int(zigzag.max(initial=0)).bit_length() // 7))
    shifted = zigzag[:, None] >> (7 * np.arange(max_bytes, dtype=np.uint64))
    groups = (shifted.astype(np.uint8) & 0x7F) | ((shifted > 0x7F).view(np.uint8) << 7)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    offsets = np.append(0, byte_mask.sum(axis=1).cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(groups[byte_mask])]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def _write_floats(values: pa.Array) -> pa.Array:
    floats = values.to_numpy(zero_copy_only=False)
    canonical = np.where(np.isnan(floats), np.float32("nan"), floats)
    return pa.array(canonical, pa.float32()).view(pa.binary(4)).cast(pa.binary())


def _write_strings(values: pa.Array) -> pa.Array:
    return _concat(_write_longs(pc.binary_length(values)), values.cast(pa.binary()))


def _write_lists(lists: pa.Array, encoded_items: pa.Array) -> pa.Array:
    counts = pc.list_value_length(lists)
    offsets = np.append(0, counts.fill_null(0).to_numpy().cumsum()).astype(np.int32)
    block = pc.binary_join(pa.ListArray.from_arrays(offsets, encoded_items), b"")
    return pc.if_else(
        pc.equal(counts, 0),
        _END_OF_LIST,
        _concat(_write_longs(counts), block, _END_OF_LIST),
    )


def _encode_batch(data: pa.Array, msg_type: pa.Array) -> pa.Array:
    c, s, p, t, v = data.flatten().flatten()
    codes = _concat(_UNION_BRANCH_1, _write_strings(c.flatten())).fill_null(
        _UNION_BRANCH_0
    )
    conditions = _concat(_UNION_BRANCH_0, _write_lists(c, codes)).fill_null(
        _UNION_BRANCH_1
    )
    trades = _concat(
        conditions,
        _write_strings(s),
        _write_floats(p),
        _write_longs(t),
        _write_floats(v),
    )
    return _concat(_write_lists(data, trades), _write_strings(msg_type))

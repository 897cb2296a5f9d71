"""Pure-Python reference implementation of frame validation and the payload format, one message at a time."""

import io
import json
import struct

from tests.support.rows import float32


def is_utf8_encodable(value) -> bool:
    """Return whether the value is a string that can be encoded as UTF-8, i.e. has no unpaired surrogates."""
    return type(value) is str and value.encode(errors="ignore").decode() == value


def downcast_trade(c, s, p, t, v) -> tuple:
    """Downcast price and volume to float32, raising ``ValueError`` or ``OverflowError`` on a schema violation."""
    codes_valid = c is None or (
        type(c) is list and all(code is None or is_utf8_encodable(code) for code in c)
    )
    numbers_valid = (
        type(p) in (int, float)
        and type(v) in (int, float)
        and type(t) is int
        and -(2**63) <= t < 2**63
    )
    if not (codes_valid and numbers_valid and is_utf8_encodable(s)):
        raise ValueError("bad trade")
    return c, s, float32(float(p)), t, float32(float(v))


def validate_envelope(data, msg_type) -> tuple[str | None, list | None]:
    """Return ``(None, trades)`` for a valid envelope, or ``(rejection_reason, None)`` for an invalid one."""
    if type(data) is not list:
        return "missing_data", None
    if not is_utf8_encodable(msg_type):
        return "missing_type", None
    try:
        return None, [downcast_trade(*map(trade.get, "csptv")) for trade in data]
    except (AttributeError, OverflowError, ValueError):
        return "bad_trade", None


def parse_json_object(frame: str | None) -> dict | None:
    """Parse a frame into a dict. Return an empty dict for non-object JSON and ``None`` for malformed JSON."""
    try:
        value = json.loads(frame)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else {}


def parse_frame(frame: str | None) -> tuple[str | None, str | None, list | None]:
    """Return a frame's rejection reason, message type and trades."""
    fields = parse_json_object(frame)
    if fields is None:
        return "malformed_json", None, None
    msg_type = fields.get("type") if is_utf8_encodable(fields.get("type")) else None
    reason, trades = validate_envelope(fields.get("data"), msg_type)
    return reason, msg_type, trades


def encode_varint(value: int) -> bytes:
    zigzag = value * 2 if value >= 0 else -value * 2 - 1
    encoded = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def encode(
    msg_type: str,
    trades: list[tuple],
    items_per_block: int | None = None,
    include_byte_size: bool = False,
) -> bytes:
    """Encode an Avro payload. Arrays use blocks of ``items_per_block``, size-prefixed if ``include_byte_size``."""

    def encode_string(value):
        return encode_varint(len(value.encode())) + value.encode()

    def encode_array(items):
        step = items_per_block or len(items) or 1
        encoded = b""
        for block_items in (
            items[start : start + step] for start in range(0, len(items), step)
        ):
            body = b"".join(block_items)
            encoded += (
                encode_varint(-len(block_items)) + encode_varint(len(body))
                if include_byte_size
                else encode_varint(len(block_items))
            ) + body
        return encoded + encode_varint(0)

    def encode_trade(c, s, p, t, v):
        codes = [
            encode_varint(0) if code is None else encode_varint(1) + encode_string(code)
            for code in c or []
        ]
        conditions = (
            encode_varint(1) if c is None else encode_varint(0) + encode_array(codes)
        )
        return (
            conditions
            + encode_string(s)
            + struct.pack("<f", p)
            + encode_varint(t)
            + struct.pack("<f", v)
        )

    return encode_array([encode_trade(*fields) for fields in trades]) + encode_string(
        msg_type
    )


def decode(payload: bytes | None) -> tuple[str, list[tuple]] | None:
    """Return an Avro payload's message type and trades, or ``None`` if it cannot be decoded."""
    stream = io.BytesIO(payload or b"")

    def read_bytes(size):
        if not 0 <= size <= len(stream.getbuffer()) - stream.tell():
            raise ValueError("cut off")
        return stream.read(size)

    def read_varint():
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(read_bytes(1)[0])
        zigzag = sum(byte % 128 * 128**index for index, byte in enumerate(varint_bytes))
        if len(varint_bytes) > 10 or zigzag >= 2**64:
            raise ValueError("too wide")
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    def read_string():
        return read_bytes(read_varint()).decode()

    def read_float():
        return struct.unpack("<f", read_bytes(4))[0]

    def read_union(*branch_readers):
        return dict(enumerate(branch_readers))[read_varint()]()

    def read_array(read_item):
        items = []
        while count := read_varint():
            if count < 0:
                read_varint()
            items.extend(read_item() for _ in range(abs(count)))
        return items

    def read_trade():
        codes = read_union(
            lambda: read_array(lambda: read_union(lambda: None, read_string)),
            lambda: None,
        )
        return codes, read_string(), read_float(), read_varint(), read_float()

    try:
        trades = read_array(read_trade)
        return read_string(), trades
    except (KeyError, ValueError):
        return None

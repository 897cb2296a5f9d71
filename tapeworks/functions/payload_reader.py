"""Decodes a batch of payloads inside a task.

The payloads are read in step: each NumPy operation advances the cursors of all of them by one field. Code lists and
texts are cut out as bytes, and each distinct one is parsed once. Only payloads with doubtful codes, and the last
few long ones, for which a step would not pay, are read one by one.
"""

import contextlib
import itertools
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tapeworks.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_CODES = pa.list_(pa.string())
_TRADE = pa.struct(
    {
        "c": _CODES,
        "s": pa.string(),
        "p": pa.float32(),
        "t": pa.int64(),
        "v": pa.float32(),
    }
)
_ENVELOPE = pa.struct({"msg_type": pa.string(), "msg_data": pa.list_(_TRADE)})
# A step costs about as much as reading this many trades one by one.
_MIN_VECTORIZED_PAYLOADS = 8
# A cursor beyond every payload, from which no read comes back.
_INVALID_OFFSET = 2**40
# A varint has up to ten bytes of seven bits. It ends at a byte without the top bit, and the tenth holds one bit.
_VARINT_BYTE_OFFSETS = np.arange(10)
_VARINT_WEIGHTS = np.uint64(128) ** _VARINT_BYTE_OFFSETS.astype(np.uint64)
_VARINT_MAX_LAST_BYTE = np.array([0x7F] * 9 + [1], np.uint8)
_SINGLE_BYTE_ZIGZAG_VALUES = np.array(
    [(byte >> 1) ^ -(byte & 1) for byte in range(256)]
)


class _PayloadReader:
    """Reads one payload. A fault raises ``ValueError`` or ``IndexError``."""

    def __init__(self, payload: bytes | memoryview):
        self.payload, self.at = payload, 0

    def take(self, size: int) -> bytes:
        start, self.at = self.at, self.at + size
        if not start <= self.at <= len(self.payload):
            raise ValueError("length out of range")
        return self.payload[start : self.at]

    def long(self) -> int:
        byte = self.payload[self.at]
        zigzag, shift = byte & 0x7F, 7
        while byte > 0x7F:
            self.at += 1
            byte = self.payload[self.at]
            if shift == 63 and byte > 1:
                raise ValueError("integer wider than 64 bits")
            zigzag = zigzag | (byte & 0x7F) << shift
            shift = shift + 7
        self.at += 1
        return (zigzag >> 1) ^ -(zigzag & 1)

    def branch(self) -> int:
        if (branch := self.long()) not in (0, 1):
            raise ValueError("unknown union branch")
        return branch

    def single(self) -> float:
        return struct.unpack("<f", self.take(4))[0]

    def string(self) -> str:
        return str(self.take(self.long()), "utf-8")

    def items(self, item: Callable[[], object]) -> list:
        found = []
        while count := self.long():
            if count < 0:
                self.long()
            found += [item() for _ in range(abs(count))]
        return found

    def codes(self) -> list | None:
        return (
            None
            if self.branch()
            else self.items(lambda: self.string() if self.branch() else None)
        )

    def trade(self) -> tuple:
        return self.codes(), self.string(), self.single(), self.long(), self.single()


def _decode_one(payload: bytes) -> tuple | None:
    reader = _PayloadReader(payload)
    try:
        trades = reader.items(reader.trade)
        return reader.string(), trades
    except (IndexError, ValueError):
        return None


def _try_parse_field(
    field: bytes, read: Callable[[_PayloadReader], object]
) -> tuple[object, bool]:
    """A field's value, and whether it is sound and ends just where its bytes do."""
    reader = _PayloadReader(field)
    try:
        return read(reader), reader.at == len(field)
    except (IndexError, ValueError):
        return None, False


class _BatchReader:
    """Payloads end to end, with a cursor in each. Those that must be read one by one are ``left_out``."""

    def __init__(self, values: pa.Array):
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        self.starts = bounds[:-1] - bounds[0]
        self.ends = bounds[1:] - bounds[0]
        self.data = np.append(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]],
            np.zeros(len(_VARINT_BYTE_OFFSETS), np.uint8),
        )
        self.varints = np.lib.stride_tricks.sliding_window_view(
            self.data, len(_VARINT_BYTE_OFFSETS)
        )
        self.zeros = np.flatnonzero(self.data == 0)
        self.left_out = np.zeros(len(values), bool)

    def _longs(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = self.data.take(at, mode="clip")
        values = _SINGLE_BYTE_ZIGZAG_VALUES.take(first)
        ends = at + 1
        if len(wide := (first > 0x7F).nonzero()[0]):
            groups = self.varints[at[wide]]
            last = (groups <= _VARINT_MAX_LAST_BYTE).argmax(axis=1)
            zigzag = (
                (groups & 0x7F) * (_VARINT_BYTE_OFFSETS <= last[:, None])
            ) @ _VARINT_WEIGHTS
            values[wide] = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
            ends[wide] += np.where(last, last, _INVALID_OFFSET)
        return values, ends

    def _string_ends(self, at: np.ndarray) -> np.ndarray:
        sizes, starts = self._longs(at)
        return starts + np.minimum(sizes.view(np.uint64), _INVALID_OFFSET).view(
            np.int64
        )

    def _exact_codes_end(self, at: int, limit: int) -> int:
        reader = _PayloadReader(self.data.data[at:limit])
        with contextlib.suppress(IndexError, ValueError):
            reader.codes()
            return at + reader.at
        return _INVALID_OFFSET

    def _codes_ends(self, payloads: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Codes are one byte for null, or run to the next zero unless that is a null code. Parsing checks the guess."""
        ends = (
            np.where(self.data[at], at, self.zeros[self.zeros.searchsorted(at + 1)]) + 1
        )
        may_go_on = (self.data[ends] <= 2) & (ends > at + 2)
        ends[may_go_on] = [
            *map(
                self._exact_codes_end,
                at[may_go_on].tolist(),
                self.ends[payloads[may_go_on]].tolist(),
            )
        ]
        return ends

    def _locate_trades(self, payloads: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of the payload, the starts of codes, symbol and price, the time, and the start of the volume."""
        symbol_at = self._codes_ends(payloads, at)
        price_at = self._string_ends(symbol_at)
        return np.array([payloads, at, symbol_at, price_at, *self._longs(price_at + 4)])

    def _walk(self) -> tuple[np.ndarray, np.ndarray]:
        """Go through all lists of trades, block by block. Returns the located trades in order, and the lists' ends."""
        at = self.starts.copy()
        going = np.arange(len(self.starts))
        lengths = np.zeros_like(at)
        located = [np.empty((6, 0), np.int64)]
        for done in itertools.count():
            if len(starting := going[lengths[going] == done]):
                counts, at[starting] = self._longs(at[starting])
                if len(sized := starting[counts < 0]):
                    _, at[sized] = self._longs(at[sized])
                lengths[starting] = done + np.abs(counts)
            going = going[(lengths[going] != done) & (at[going] < self.ends[going])]
            if len(going) <= min(done, _MIN_VECTORIZED_PAYLOADS):
                self.left_out[going] = True
                trades = np.concatenate(located, axis=1)
                return trades.take(np.argsort(trades[0], kind="stable"), axis=1), at
            located.append(self._locate_trades(going, at[going]))
            at[going] = located[-1][-1] + 4

    def _parse(
        self,
        holders: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        read: Callable,
        kind,
    ) -> tuple:
        """The fields in these rising ranges, and the payloads that hold a faulty one."""
        bounds = np.append(0, np.minimum([starts, ends], self.ends[holders]).T)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        cut = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        fields = cut.take(np.arange(1, len(cut), 2)).dictionary_encode()
        parsed = [
            _try_parse_field(field, read) for field in fields.dictionary.to_pylist()
        ]
        is_sound = np.array([sound for _, sound in parsed], bool)
        values = pa.array([value for value, _ in parsed], kind).take(fields.indices)
        return values, holders[~is_sound[fields.indices.to_numpy()]]

    def decode(self) -> pa.Array:
        """An envelope for each payload, which means nothing for those left out."""
        (holders, codes_at, symbol_at, price_at, times, volume_at), type_at = (
            self._walk()
        )
        floats = np.ndarray(
            len(self.varints), "<f4", self.data, strides=1
        )  # a float starts at every byte
        prices, volumes = (
            floats[np.minimum(at, len(floats) - 1)] for at in (price_at, volume_at)
        )
        codes, doubtful = self._parse(
            holders, codes_at, symbol_at, _PayloadReader.codes, _CODES
        )
        symbols, garbled = self._parse(
            holders, symbol_at, price_at, _PayloadReader.string, pa.string()
        )
        trades = pa.StructArray.from_arrays(
            [codes, symbols, prices, times, volumes], fields=list(_TRADE)
        )
        payloads = np.arange(len(self.starts) + 1)
        data = pa.ListArray.from_arrays(
            holders.searchsorted(payloads).astype(np.int32), trades
        )
        types, unfinished = self._parse(
            payloads[:-1],
            type_at,
            self._string_ends(type_at),
            _PayloadReader.string,
            pa.string(),
        )
        self.left_out[doubtful] = True
        faulty = np.isin(payloads[:-1], np.append(garbled, unfinished))
        return pa.StructArray.from_arrays(
            [types, data], fields=list(_ENVELOPE), mask=pa.array(faulty)
        )


def decode_batch(values: pa.Array) -> pa.Array:
    """Each value's envelope, or null if the value is null or does not start with a whole payload."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    batch = _BatchReader(values)
    in_step = batch.decode()
    one_by_one = pa.array(
        [_decode_one(payload) for payload in values.filter(batch.left_out).to_pylist()],
        _ENVELOPE,
    )
    places = np.where(
        batch.left_out,
        len(values) - 1 + np.cumsum(batch.left_out),
        np.arange(len(values)),
    )
    return pa.concat_arrays([in_step, one_by_one]).take(places)

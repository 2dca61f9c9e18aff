"""Stream VByte: variable-length encoding of 32-bit integers with separate control and data streams.

Each integer takes one to four little-endian data bytes. One control byte holds the lengths of four
integers, two bits each, starting from the lowest bits (Lemire, Kurz and Rupp, 2018).
"""

import numpy as np

_UINT32_DTYPE = np.dtype("<u4")
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
# For each control byte, a mask of which of its four integers' 16 bytes are in the data stream.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def num_control_bytes(count: int) -> int:
    """The number of control bytes for so many numbers."""
    return -(-count // 4)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The control bytes and the data bytes."""
    values = np.ascontiguousarray(values, _UINT32_DTYPE)
    extra_bytes = np.zeros(4 * num_control_bytes(len(values)), np.uint8)
    for bits in (8, 16, 24):
        extra_bytes[: len(values)] += values >= 1 << bits
    control = np.zeros(num_control_bytes(len(values)), np.uint8)
    for slot, shift in enumerate(_SHIFTS):
        control |= extra_bytes[slot::4] << shift
    return control, values.view(np.uint8).compress(
        _decode_byte_mask(control, len(values))
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The numbers: one table lookup per control byte says where the data bytes belong."""
    byte_positions = np.flatnonzero(_decode_byte_mask(control, count))
    if len(control) != num_control_bytes(count) or len(byte_positions) != len(data):
        raise ValueError("The control bytes do not describe the data bytes")
    padded_bytes = np.zeros(4 * count, np.uint8)
    padded_bytes[byte_positions] = data
    return padded_bytes.view(_UINT32_DTYPE)


def _decode_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).reshape(-1)[: 4 * count]

"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, using two bits per integer and four integers per
control byte, lowest bits first. Data bytes are little-endian. Decoding is branchless: a lookup
table maps each control byte to a mask of which of its 16 output bytes are filled from the data.
"""

import numpy as np

_BYTE_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(4) & 3) + 1
_DATA_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    values = np.ascontiguousarray(values, dtype="<u4")
    codes = np.zeros(4 * control_size(len(values)), np.uint8)
    for num_bytes in (1, 2, 3):
        codes[: len(values)] += values >= 1 << 8 * num_bytes
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8)[_data_byte_indices(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` integers from the control and data bytes produced by `encode`."""
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[_data_byte_indices(control, count)] = data
    return values


def _data_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_DATA_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])

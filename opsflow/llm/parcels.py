"""Pack small NumPy records into a few binary packets per shuffle key (`address`).

Shuffling one row per record would multiply the data size and take far longer than processing it.
"""

from math import prod

import numpy as np
import numpy.typing as npt
import pandas as pd
import pyarrow as pa

from opsflow.llm.arrays import positions_within_lists

PACKET_SCHEMA = "address long, records binary"
PACKET_BYTES = 1 << 14


def pack_records(
    records: np.ndarray, addresses: np.ndarray, **constant_columns: int
) -> pa.Table:
    """Pack records by address into `PACKET_SCHEMA` rows, adding `constant_columns` as longs."""
    record_bytes = records.itemsize * prod(records.shape[1:])
    codes, unique_addresses = pd.factorize(addresses.astype(np.int64, copy=False))
    # Downcast the codes because NumPy sorts narrow integer types in linear time.
    sort_order = np.argsort(
        codes.astype(np.min_scalar_type(len(unique_addresses))), kind="stable"
    )
    counts = np.bincount(codes)
    records_per_packet = max(1, PACKET_BYTES // record_bytes)
    n_packets = -(-counts // records_per_packet)
    starts = np.repeat(np.cumsum(counts) - counts, n_packets)
    starts += positions_within_lists(n_packets) * records_per_packet
    return pa.table(
        {
            "address": np.repeat(unique_addresses, n_packets),
            "records": to_binary_array(
                records.take(sort_order, axis=0), starts * record_bytes
            ),
            **{
                name: np.full(len(starts), value, np.int64)
                for name, value in constant_columns.items()
            },
        }
    )


def to_binary_array(values: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Convert `values` to an Arrow binary array with a row starting at each of `byte_offsets`."""
    offsets_buffer = pa.array(
        np.append(byte_offsets, values.nbytes), pa.int32()
    ).buffers()[1]
    data_buffer = pa.py_buffer(values.ravel().view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(byte_offsets), [None, offsets_buffer, data_buffer]
    )


def unpack_records(
    packets: pa.Table | pa.RecordBatch, dtype: npt.DTypeLike
) -> np.ndarray:
    """Deserialize the `records` column of `packets` into a single array of `dtype`."""
    return np.frombuffer(
        b"".join(packet.as_buffer() for packet in packets["records"]), dtype
    )

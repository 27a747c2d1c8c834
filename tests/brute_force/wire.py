"""Byte-by-byte reference encoder and decoder for the binary record formats."""

import io
import struct

from tests.brute_force.city import HEADER_COLUMNS


def whole(number):
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    varint_bytes = []
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        varint_bytes.append(low_bits + 128)
    return bytes([*varint_bytes, zigzag])


def text(value):
    data = (value or "").encode()
    return whole(len(data)) + data


def encode_array(items, block_length=None, sized=False):
    data, step = b"", block_length or len(items) or 1
    for start in range(0, len(items), step):
        block = items[start : start + step]
        body = b"".join(block)
        data += (
            whole(-len(block)) + whole(len(body)) if sized else whole(len(block))
        ) + body
    return data + whole(0)


def encode_floats(vals, **block_options):
    return encode_array([struct.pack("<f", v) for v in vals], **block_options)


def encode_header(row):
    return b"".join(
        whole(row[name]) if name == "rtime" else text(row[name])
        for name in HEADER_COLUMNS
    )


def encode_detail_record(row):
    return (
        encode_header(row)
        + whole(row["alarm_level"])
        + whole(row["time_ms"])
        + encode_floats(row["vals"])
    )


def encode_packet_record(packet, **block_options):
    entries = [
        whole(entry["time_ms"])
        + whole(entry["alarm_level"])
        + encode_floats(entry["vals"], **block_options)
        for entry in packet["entries"]
    ]
    return encode_header(packet) + encode_array(entries, **block_options)


def decode_packet(payload):
    """Decode a payload into a packet, or return None if it is malformed or has trailing bytes."""
    stream = io.BytesIO(payload or b"")

    def read(length):
        data = stream.read(min(length, len(payload or b"")))
        if len(data) != length:
            raise ValueError("cut short")
        return data

    def read_varint(bits=64):
        varint_bytes = [read(1)[0]]
        while varint_bytes[-1] >= 128:
            varint_bytes.append(read(1)[0])
        zigzag = sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes))
        if zigzag >= 2**bits:
            raise ValueError("too wide")
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    def read_array(read_item):
        items = []
        for count in iter(read_varint, 0):
            if count < 0:
                read_varint()
            items += [read_item() for _ in range(abs(count))]
        return items

    def read_entry():
        entry = {"time_ms": read_varint(), "alarm_level": read_varint(32)}
        return entry | {"vals": read_array(lambda: struct.unpack("<f", read(4))[0])}

    try:
        packet = {
            n: read_varint() if n == "rtime" else read(read_varint()).decode()
            for n in HEADER_COLUMNS
        }
        packet["entries"] = read_array(read_entry)
    except ValueError:
        return None
    return None if stream.read() else packet

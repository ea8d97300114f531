"""Build small Excel 97-2003 (.xls) files from raw BIFF8 records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from struct import pack

from laurel.schema import GRADE_SHEET, SHEET_HEADERS

_FREE, _END, _FAT = -1, -2, -3


def record(kind: int, payload: bytes = b"") -> bytes:
    return pack("<HH", kind, len(payload)) + payload


def cell(kind: int, row: int, column: int, value: bytes) -> bytes:
    return record(kind, pack("<HHH", row, column, 0) + value)


def encode_unicode_string(text: str, length_format: str = "<H") -> bytes:
    encoded = text.encode("utf-16-le")
    return pack(length_format, len(encoded) // 2) + b"\x01" + encoded


def build_substream(records: bytes, kind: int = 0x10) -> bytes:
    return record(0x809, pack("<HH12x", 0x600, kind)) + records + record(0x0A)


def build_cell_records(rows: Iterable[Sequence]) -> bytes:
    """Encode ``rows`` as text and number cell records. A None value leaves the cell empty."""
    return b"".join(
        (
            cell(0x204, row, column, encode_unicode_string(value))
            if isinstance(value, str)
            else cell(0x203, row, column, pack("<d", value))
        )
        for row, values in enumerate(rows)
        for column, value in enumerate(values)
        if value is not None
    )


def build_workbook(sheets: dict[str, bytes], global_records: bytes = b"") -> bytes:
    """Build a workbook from a mapping of sheet names to cell records."""
    substreams = [build_substream(records) for records in sheets.values()]

    def build_globals_substream(sheet_offset: int) -> bytes:
        boundsheet_records = b""
        for name, substream in zip(sheets, substreams):
            boundsheet_records += record(
                0x85, pack("<IH", sheet_offset, 0) + encode_unicode_string(name, "<B")
            )
            sheet_offset += len(substream)
        return build_substream(boundsheet_records + global_records, kind=0x05)

    return _build_compound_file(
        build_globals_substream(len(build_globals_substream(0))) + b"".join(substreams)
    )


def build_grade_workbook(*rows: dict, sheet: str = GRADE_SHEET) -> bytes:
    """Build a workbook whose ``sheet`` has the 20 column headers and one row per dict of grade values."""
    data_rows = [[row[name] for name in SHEET_HEADERS] for row in rows]
    return build_workbook(
        {sheet: build_cell_records([list(SHEET_HEADERS.values()), *data_rows])}
    )


def _build_compound_file(stream: bytes) -> bytes:
    sectors, fat = b"", []

    def build_sector_chain(first_sector: int, sector_count: int) -> list[int]:
        return [*range(first_sector + 1, first_sector + sector_count), _END]

    def allocate_sectors(data: bytes, pad_byte: bytes = b"\0") -> int:
        nonlocal sectors
        first_sector, sector_count = len(fat), -(-len(data) // 512)
        fat.extend(build_sector_chain(first_sector, sector_count))
        sectors += data.ljust(sector_count * 512, pad_byte)
        return first_sector

    def build_directory_entry(
        name: str, kind: int, child_id: int, first_sector: int, size: int
    ) -> bytes:
        encoded_name = f"{name}\0".encode("utf-16-le")
        return pack(
            "<64sHBB3i36xiQ",
            encoded_name,
            len(encoded_name),
            kind,
            1,
            _FREE,
            _FREE,
            child_id,
            first_sector,
            size,
        )

    stream_sector = allocate_sectors(stream)
    if len(stream) < 4096:
        mini_sector_count = -(-len(stream) // 64)
        mini_fat_sector, root_extent = allocate_sectors(
            pack(f"<{mini_sector_count}i", *build_sector_chain(0, mini_sector_count)),
            b"\xff",
        ), (stream_sector, mini_sector_count * 64)
    else:
        mini_fat_sector, root_extent = _END, (_END, 0)
    directory_sector = allocate_sectors(
        build_directory_entry("Root Entry", 5, 1, *root_extent)
        + build_directory_entry("Workbook", 2, _FREE, 0, len(stream))
    )

    fat_sectors = list(range(len(fat), len(fat) + -(-len(fat) // 127)))
    fat += [_FAT] * len(fat_sectors)
    header = bytes.fromhex("D0CF11E0A1B11AE1") + pack(
        "<16x5H10x", 0x3E, 3, 0xFFFE, 9, 6
    )
    header += pack(
        "<8i",
        len(fat_sectors),
        directory_sector,
        0,
        4096,
        mini_fat_sector,
        mini_fat_sector != _END,
        _END,
        0,
    )
    header += pack(f"<{len(fat_sectors)}i", *fat_sectors)
    return (
        header.ljust(512, b"\xff")
        + sectors
        + pack(f"<{len(fat)}i", *fat).ljust(len(fat_sectors) * 512, b"\xff")
    )

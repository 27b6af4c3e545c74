"""Column functions: PE decoding and small helpers over paths."""

from bincatalog.functions.paths import directory_of, extension_of, name_of
from bincatalog.functions.pe import (
    architecture_of_machine,
    corrupt_reason,
    file_size,
    file_type_of_characteristics,
    is_valid_pe,
    pe_architecture,
    pe_export_count,
    pe_file_type,
    pe_import_count,
    pe_info,
)

__all__ = [
    "architecture_of_machine",
    "corrupt_reason",
    "directory_of",
    "extension_of",
    "file_size",
    "file_type_of_characteristics",
    "is_valid_pe",
    "name_of",
    "pe_architecture",
    "pe_export_count",
    "pe_file_type",
    "pe_import_count",
    "pe_info",
]

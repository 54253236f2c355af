"""Table schemas, readers and writers."""

from citeweave.sources.files import (convert_format, load_table, read_csv, read_json_array,
                                     read_json_document, read_json_records, write_csv,
                                     write_json_array, write_json_document,
                                     write_json_records)
from citeweave.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["convert_format", "load_table", "read_csv", "read_json_array",
           "read_json_document", "read_json_records", "write_csv", "write_json_array",
           "write_json_document", "write_json_records", "SCHEMAS", "Tables", "read_table"]

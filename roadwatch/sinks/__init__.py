"""Writers for report outputs: headerless or headed CSV folders and text folders."""

from roadwatch.sinks.files import read_csv_folder, write_csv, write_text

__all__ = ["read_csv_folder", "write_csv", "write_text"]

"""Writers: raw tab-separated text, routed text folders, committed batch stores."""

from linetally.sinks.text import tsv_line, write_lines, write_routed, write_tsv
from linetally.sinks.workspace import new_output_dir, work_root

__all__ = ["new_output_dir", "tsv_line", "work_root", "write_lines", "write_tsv"]

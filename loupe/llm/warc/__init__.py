"""Read and write web archives in the WARC 1.1 format."""

from loupe.llm.warc.reader import read_warc, resolve_revisits
from loupe.llm.warc.writer import PAGE_ID_HEADER, write_warc

__all__ = ["PAGE_ID_HEADER", "read_warc", "resolve_revisits", "write_warc"]

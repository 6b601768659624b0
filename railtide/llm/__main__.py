"""Command-line entry point for the corpus queries: ``python -m railtide.llm``."""

from railtide.__main__ import main
from railtide.catalogue import discover_jobs
from railtide.llm import queries

if __name__ == "__main__":
    main(catalogue=discover_jobs([queries]))

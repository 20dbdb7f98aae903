"""Training-data operations over text corpora: formatting, mixing, tokenizing, deduplication,
archives, search, secret scans and language identification. Nothing else in the library
depends on this subpackage."""

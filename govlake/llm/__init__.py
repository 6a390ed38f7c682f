"""Operators that prepare training corpora: filtering, de-duplication, mixing, packing and output."""

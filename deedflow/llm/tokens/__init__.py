"""Byte-level BPE encoding, decoding and token counting, with results identical to the ``tokenizers`` library."""

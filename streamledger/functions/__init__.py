"""Column expressions shared by batch and streaming jobs (all JVM-side)."""

from streamledger.functions.codec import decode_int, encode_int, is_int_text, utf8_text

__all__ = [
    "decode_int", "encode_int", "is_int_text", "utf8_text",
    
]

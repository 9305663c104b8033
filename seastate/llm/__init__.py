"""Operators that prepare text for language-model training: deduplication, scoring,
language and licence detection, source mixing, subword encoding and chat formatting."""

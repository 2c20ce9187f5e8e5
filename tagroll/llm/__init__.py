"""Operators that prepare text for training language models: near-duplicate
search, fingerprints, language and quality models, chat formatting, mixing,
tokenising and packing. Nothing outside this subpackage imports it."""

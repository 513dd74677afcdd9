"""Executor-side byte-pair encoding (BPE): pre-tokenization, lexicon lookup and merges for words not in the lexicon."""

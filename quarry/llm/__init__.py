"""Preparing text corpora for language-model training.

One module per operation, each with its own operator on DataFrames; ``queries`` applies
them to the ``documents`` and ``pages`` tables of a data folder.

* ``personal_data``       – find emails, addresses, card and phone numbers and secrets
* ``repeated_passages``   – find passages that recur across documents
* ``near_duplicates``     – group documents whose word shingles overlap by 75 % or more
* ``exact_duplicates``    – group documents with the same text
* ``byte_bpe``            – byte-level BPE encoding and decoding
* ``token_counts``        – token count of every prefix of a text
* ``mixing``              – draw a mix of sources with given token shares
* ``quality``             – learn from rules which documents to keep
* ``repeated_lines``      – remove lines that recur across documents
* ``page_text``           – main text of web pages
* ``phrases``             – phrases whose words belong together
* ``token_files``         – token ids as ORC files in document order
* ``spelling``            – group words that are one edit apart
"""

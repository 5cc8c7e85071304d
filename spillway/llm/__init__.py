"""Preparing text for language-model training: packing, deduplication,
decontamination, licence and language detection, quality rules and sharding.

Every operator takes a DataFrame of documents with an id and a text column;
``jobs`` applies them to the ``documents`` table of a data folder.
"""

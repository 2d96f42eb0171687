"""Preparation of text corpora for training language models.

Operators on DataFrames of documents, web pages, conversations and embeddings:
quality scores and rules, URL filters, language identification, removal of near
duplicates and repeated passages, source mixing, token counts and alignment,
packing, main-text extraction and prefix tries of conversations.
``jobs`` applies each of them to the tables of a data folder.
"""

"""Preparation of text corpora for language-model training.

Each module is one operator on a table of documents: language identification,
near-duplicate search, page text extraction, secret scans, benchmark
decontamination, sequence packing, toxicity, token counts, personal data,
quality rules, ranked search and hard negatives.  ``queries`` applies them to the tables of a data folder.
"""

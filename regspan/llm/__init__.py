"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents; ``jobs`` applies them to a folder of
tables. Words are maximal runs of bytes other than ASCII white space (0x20 and 0x09 to 0x0D).
"""

"""Text and embedding preprocessing for language-model training.

Each module implements one DataFrame operator, and ``plans`` runs them on a folder of tables. Unless
documented otherwise, words are delimited by ASCII whitespace, null text has no words, and an output
column overwrites any input column of the same name.
"""

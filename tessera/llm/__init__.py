"""Training-data operators: cleaning, de-duplicating, scoring, mixing and packing documents.

Each module holds one operator as a function over DataFrames; :mod:`tessera.llm.jobs` applies
them to the tables of a folder.
"""

"""Operations for preparing text corpora for language-model training.

Each module holds one operation over tables of documents or pages, taking
and returning DataFrames; ``queries`` applies them to the tables of a folder.
"""

"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface; :mod:`hirelens.llm.queries`
applies them to the tables of a folder.
"""
